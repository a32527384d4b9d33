"""Near duplicates, benchmark passages and multiset fingerprints against brute force."""

import random

from pyspark.sql import functions as F

from chatlens.llm import fingerprints as P
from chatlens.llm.batches import words_of
from chatlens.llm.decontamination import RADIUS, BenchmarkIndex, find_items
from chatlens.llm.near_duplicates import keep_one_of_each, near_duplicate_classes


def words(rng, n):
    return [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(n)]


def shingle_counts(text):
    w, seen = (text or "").lower().split(), {}
    for i in range(max(len(w) - 4, 1) if w else 0):
        seen[tuple(w[i : i + 5])] = seen.get(tuple(w[i : i + 5]), 0) + 1
    return {(k, i) for k, n in seen.items() for i in range(n)}


def alike(a, b):
    return len(a & b) / max(len(a | b), 1)


def test_classes_equal_brute_force(spark):
    rng = random.Random(3)
    rows = []
    shared = words(rng, 60)  # a passage in many documents, which alone joins none
    for base in range(12):
        text = words(rng, rng.randint(30, 300))
        for copy in range(rng.choice([1, 2, 6, 25])):
            own = list(text)
            for _ in range(copy and rng.randint(0, 8)):
                own[rng.randrange(len(own))] = "edit" + str(rng.randint(0, 10**6))
            rows.append(own + shared * (base % 2))
    rows = [(i, " ".join(w)) for i, w in enumerate(rows)]
    rows += [(900, "..."), (901, "..."), (902, "!!!"), (903, None), (904, None), (905, ""), (906, ""), (907, "two words"), (908, "Two, words."), (0, rows[0][1])]
    found = {r[0]: r[1] for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()}

    sets = {i: shingle_counts(t.replace(",", "").replace(".", "")) for i, t in rows if t and "." not in t[:1] and "!" not in t}
    parent = {i: i for i in found}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and alike(sets[a], sets[b]) >= 0.8:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    parent[901], parent[906] = 900, 905  # equal texts without words
    assert found == {i: root(i) for i in found}


def test_one_of_each_class_stays(spark):
    text = " ".join(words(random.Random(4), 50))
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (5, "other", 3), (6, None, 4)]
    df = spark.createDataFrame(rows, "doc_id int, text string, class_id int")
    assert sorted(map(tuple, keep_one_of_each(df).collect())) == [(2, text, 2), (5, "other", 3), (6, None, 4)]
    assert keep_one_of_each(df.limit(0)).count() == 0
    # Made-up rows whose id is missing or stands for several texts.
    other = " ".join(words(random.Random(5), 60))
    rows = [(None, "a b c", 1), (None, "d e f", 2), (7, "g h i", 3), (7, "j k l", 4), (7, "j k l", 5), (None, text, 6), (7, other, 7), (9, text, 8), (None, other, 9)]
    kept = {r["class_id"] for r in keep_one_of_each(spark.createDataFrame(rows, "doc_id int, text string, class_id int")).collect()}
    assert {1, 2, 3, 8} <= kept and len(kept & {4, 5}) == len(kept & {7, 9}) == 1 and len(kept) == 6


def test_benchmark_items_are_found_anywhere(spark):
    rng = random.Random(6)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([5, 6, 14, 30, 47, 80, 300, 1000])]
    docs, planted = [], set()
    for d in range(40):
        text = words(rng, rng.randint(0, 400))
        for i in rng.sample(range(len(items)), rng.randint(0, 2)):
            at = rng.randint(0, len(text))
            text[at:at] = items[i][1].upper().split()
            planted.add((d, i))
        docs.append((d, ", ".join(text)))
    docs += [(100, None), (101, ""), (102, items[3][1]), (102, items[3][1]), (103, " ".join(items[5][1].split()[:40]))]
    items += [(50, None), (51, ""), (52, "too short")]
    df, bench = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_items(df, bench).collect()]
    # An item may be broken by another one planted inside it; all others must be there.
    broken = {(d, i) for d, i in planted if " ".join(items[i][1].split()) not in docs[d][1].replace(",", "").lower()}
    assert planted - broken <= set(found) and {d for d, _ in found} <= {d for d, _ in planted} | {102}
    assert found.count((102, 3)) == 2
    assert find_items(df, bench.limit(0)).count() == 0 and find_items(df.limit(0), bench).count() == 0


def test_edited_benchmark_items_equal_brute_force(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in [9, 14, 25, 34, 50, 51, 66, 100, 130, 200] for _ in range(3)]
    items.append(items[4][:6] * 8)  # repeats itself
    docs = []
    for item in items * 6:
        own, edits = list(item), rng.randint(1, 1 + len(item) // 50)
        for _ in range(edits):
            at, run = rng.randrange(len(own)), rng.choice([0, 1, 1, 2, 6])
            own[at : at + run] = words(rng, rng.choice([run, run, 1]))
        if rng.random() < 0.2:
            own = own[: -rng.randint(1, 1 + len(own) // 6)]
        docs.append(words(rng, rng.randint(0, 40)) + own + words(rng, rng.choice([0, 3, 60])))
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            if len(set(doc) & set(item)) > len(set(item)) / 2:
                whole = shingle_counts(" ".join(item))
                share = max(alike(whole, shingle_counts(" ".join(doc[at : at + len(item)]))) for at in range(len(doc)))
                if share >= 0.8:
                    expected[d, i] = share
    df = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(docs)], "doc_id int, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_items(df, bench).collect()}
    assert len(expected) > 50 and found == expected

    # Item-sized windows alone find nearly all of them, thanks to their radius.
    texts = words_of([" ".join(w) for w in docs])
    shares = []
    for radius in (0, RADIUS):
        index = BenchmarkIndex(list(range(len(items))), [" ".join(w) for w in items], radius)
        shares.append(len(index.search(texts, index.windows)) / len(expected))
    assert shares[1] >= 0.9 and shares[0] < shares[1] - 0.1, shares


def test_fingerprints_add_up(spark):
    rng = random.Random(8)
    parts = [" ".join(words(rng, 7)) for _ in range(40)]
    whole, shuffled = "\n".join(parts), "\n".join(rng.sample(parts, 40))
    rows = [(whole, shuffled, "\n".join(parts[:30]), "\n".join(parts[30:])), (None, "", "", "\n\n")]
    df = spark.createDataFrame(rows, "a string, b string, head string, tail string").select(*[P.fingerprint(F.col(c)).alias(c) for c in ("a", "b", "head", "tail")])
    a, b, head, tail = map(F.col, df.columns)
    checks = df.select(a == b, P.insert(head, tail) == a, P.delete(a, tail) == head, P.likeness(a, b), P.likeness(a, head), P.likeness(head, tail), F.length(P.as_text(a)))
    full, empty = checks.collect()
    assert full[:4] == (True, True, True, 1.0) and empty[:6] == (True, True, True, 1.0, 1.0, 1.0)
    assert abs(full[4] - 60 / 70) < 0.05 and full[5] < 0.2 and full[6] == empty[6] == 16 * 3 + 8 * P.LANES


def test_likeness_of_long_texts(spark):
    rng = random.Random(10)
    rows = []
    for n in (300, 1000, 3300, 30_000):
        parts = [f"part {rng.random()}" for _ in range(n)]
        other = [f"part {rng.random()}" for _ in range(n)]
        rows.append(tuple("\n".join(p) for p in (parts, parts[: n * 3 // 4] + other[n * 3 // 4 :], other)))
    df = spark.createDataFrame(rows, "whole string, edited string, other string").select(*[P.fingerprint(F.col(c)).alias(c) for c in ("whole", "edited", "other")])
    for near, far in df.select(P.likeness(F.col("whole"), F.col("edited")), P.likeness(F.col("whole"), F.col("other"))).collect():
        assert abs(near - 0.75) < 0.12 and far < 0.3
