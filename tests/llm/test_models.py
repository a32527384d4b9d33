"""Models on made-up texts: held-out accuracy and defined results for odd rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from chatlens.llm import quality, toxicity
from chatlens.llm.language import UNKNOWN, document_languages, fit_languages, grams_of, identify

SYLLABLES = {"xx": ["ka", "to", "mi", "ru", "so"], "yy": ["bel", "dor", "gan", "hin", "fle"]}


def text_of(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_words(spark):
    rng = random.Random(1)
    rows = [(i, text_of(rng, lang), lang) for i, lang in enumerate(["xx", "yy"] * 40)] + [(90, None, "xx"), (91, "...", "yy"), (92, "x", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    # Words longer than any that was learned from.
    asked = [("".join(rng.choices(SYLLABLES[lang], k=7)), lang) for lang in ["xx", "yy"] * 20] + [(None, UNKNOWN), ("12 !", UNKNOWN), ("", UNKNOWN), ("² ½ ① Ⅷ", UNKNOWN)]
    df = spark.createDataFrame(asked, "text string, lang string").selectExpr("text", "lang", "1 as score")
    rows = identify(df, model).collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows) and len(rows) == 44
    empty = fit_languages(spark.createDataFrame([], "doc_id int, text string, lang string"))
    assert {r["lang_pred"] for r in identify(df, empty).collect()} == {UNKNOWN}


def test_language_scores_equal_a_plain_count(spark):
    # Made-up texts: words that both languages use, that one does, and that none does.
    texts = {1: ("aa bb bb Cc", "xx"), 2: ("aa dd", "yy"), 3: ("dd dd ee", "yy"), 4: ("cc " * 500, "xx")}
    rows = [(i, *v) for i, v in texts.items()]
    uses = {lang: Counter(w for t, own in texts.values() if own == lang for w in t.lower().split()) for lang in ("xx", "yy")}
    grams = {lang: {k: Counter() for k in range(1, 5)} for lang in uses}
    for lang, words in uses.items():
        for w, n in words.items():
            for k in grams[lang]:
                grams[lang][k].update({g: n * grams_of(w, k).count(g) for g in grams_of(w, k)})

    def share(table, term):
        return math.log((table[term] or 0.5) / table.total())

    def score(word, lang):
        if any(uses[x][word] for x in uses):
            return share(uses[lang], word)
        for k in range(min(4, len(word) + 2), 0, -1):
            known = [g for g in grams_of(word, k) if any(grams[x][k][g] for x in uses)]
            if known:
                return sum(share(grams[lang][k], g) for g in known) / len(known)
        return 0.0

    asked = ["aa", "aa bb dd", "ddd", "ccdd aa", "zz", "ee ee bb", "long " * 20_000 + "aa"]
    model = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    for text, lang, found in identify(spark.createDataFrame([(t,) for t in asked], "text string"), model).collect():
        words = text.split()
        logs = {x: sum(score(w, x) for w in words) / math.sqrt(len(words)) for x in sorted(uses)}
        best = max(logs, key=logs.get)
        assert lang == best and abs(found - 1 / sum(math.exp(v - logs[best]) for v in logs.values())) < 1e-4, text[:20]


def test_documents_of_one_fold_are_held_out(spark, sf0001):
    ids = {r[0] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    for query, folds, rest, least in ((document_languages, 5, 0, None), (toxicity.document_toxicity, 3, 1, 0.7), (quality.document_quality, 5, 0, 0.3)):
        rows = query(spark, sf0001).collect()
        assert {r["doc_id"] for r in rows} == ids and len(rows) == len(ids)
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == rest) for r in rows)
        assert least is None or all(r["predicted"] == (r["score"] >= least) for r in rows)


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)

    def row(i):
        words = text_of(rng, "xx", rng.randint(20, 200)).split()
        if i % 4 == 0:  # stand-ins for insults
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["badword", "worseword"]))
        return i, " ".join(words), int(i % 4 == 0)

    rows = [row(i) for i in range(900)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:600] + [(1000, None, None), (1001, None, 0)], "doc_id int, text string, label int"))
    assert len(model.buckets) < 200
    asked = spark.createDataFrame(rows[600:] + [(2000, None, 0), (2001, "", 0)], "doc_id int, text string, label int")
    scored = toxicity.score_toxicity(asked, model).collect()
    assert np.mean([(r["score"] >= toxicity.TOXIC_AT) == r["label"] for r in scored]) > 0.97
    untrained = toxicity.fit_toxicity(asked.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(asked, untrained).collect()} == {0.5}


def test_bad_passages_are_learned(spark):
    rng = random.Random(3)

    def row(i):
        parts = [text_of(rng, "xx", 80) for _ in range(rng.randint(1, 6))]
        if i % 3 == 0:  # one passage of made-up junk
            parts[rng.randrange(len(parts))] = " ".join(w + "%%%" for w in text_of(rng, "xx", 80).split())
        return i, "\n".join(parts), int(i % 3 > 0)

    rows = [row(i) for i in range(700)]
    model = quality.fit_quality(spark.createDataFrame(rows[:500], "doc_id int, text string, label int"))
    asked = spark.createDataFrame(rows[500:] + [(2000, None, 1), (2001, "", 1), (2002, "İ" * 300, 1)], "doc_id int, text string, label int")
    scored = quality.score_quality(asked, model).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in scored if r["doc_id"] < 2000]) > 0.95
    untrained = quality.fit_quality(asked.limit(0))
    assert quality.score_quality(asked, untrained).count() == 203


def test_gradient_is_right():
    rng = np.random.default_rng(4)
    bags, y = [rng.normal(size=(n, quality.WIDTH)) for n in (1, 3, 5)], np.array([0.0, 1.0, 1.0])
    p = quality.train(bags, [0, 1, 1], hidden=5, gates=3, epochs=2)
    x, bounds = np.concatenate(bags), np.array([0, 1, 4, 9])

    def loss():
        s = quality.forward(p, x, bounds)["score"]
        return -np.mean(y * np.log(s) + (1 - y) * np.log(1 - s))

    for name, g in quality.gradient(p, x, bounds, y).items():
        at = tuple(rng.integers(0, n) for n in p[name].shape)
        kept = p[name][at]
        p[name][at] = kept + 1e-5
        up = loss()
        p[name][at] = kept - 1e-5
        down = loss()
        p[name][at] = kept
        assert abs((up - down) / 2e-5 - g[at]) < 1e-6, name
