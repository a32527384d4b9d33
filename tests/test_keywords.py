"""Segmentation and keyword jobs: golden tokens, laws, and reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import helpers
from chatlens.operators import keywords as K
from chatlens.operators import logs as L
from chatlens.operators import segment as S
from chatlens.plans import keywords
from test_cleaning import golden_lines, log_frame

# An invented lexicon, stop list and group list for the golden log.
LEXICON = ["蓝牙", "蓝牙耳机", "耳机", "充电", "充电宝", "全新", "冰红茶", "红茶", "维生素E"]
STOP = ["出", "收", "收", "还", "全新", "(", ")", ""]
GROUPS = ["二手群(1001)", "超市群(1002)"]


def lexicon_frame(spark):
    return S.scan_lexicon(spark.createDataFrame([(w,) for w in LEXICON], "entry string"))


def tokens(df):
    return [r.word for r in df.orderBy("pos", "len").collect()]


def test_golden_tokens(spark):
    lex = lexicon_frame(spark)
    texts = {
        2: "出蓝牙耳机",
        3: "收耳机还收充电宝(全新)",
        13: "冰红茶",
        99: "维生素E，10r!!",
    }
    df = spark.createDataFrame([(k, v) for k, v in texts.items()], "id long, message string")
    full = S.segment_full(df, lex, ["id"])
    precise = S.segment_precise(df, lex, ["id"])
    assert tokens(full.where("id = 2")) == ["出", "蓝牙", "蓝牙耳机", "耳机"]
    assert tokens(precise.where("id = 2")) == ["出", "蓝牙耳机"]
    assert tokens(full.where("id = 3")) == ["收", "耳机", "还", "收", "充电", "充电宝", "(", "全新", ")"]
    assert tokens(precise.where("id = 3")) == ["收", "耳机", "还", "收", "充电宝", "(", "全新", ")"]
    assert tokens(full.where("id = 13")) == ["冰红茶", "红茶"]
    assert tokens(precise.where("id = 13")) == ["冰红茶"]
    assert tokens(full.where("id = 99")) == ["维生素E", "，", "10r", "!!"]
    assert tokens(precise.where("id = 99")) == ["维生素E", "，", "10r", "!!"]


def test_word_lists_of_any_size_give_the_same_tokens(spark, monkeypatch):
    # Random strings of letters that make or break words, some beyond U+FFFF.
    pick = random.Random(5)
    letters = ["二", "手", "车", "𠮷", "a", "b", "7", " ", "!", "-", "]", "👍", "é"]
    words = {"".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(400)}
    lex = S.scan_lexicon(spark.createDataFrame([(w,) for w in sorted(words)], "entry string")).localCheckpoint()
    texts = [(i, "".join(pick.choices(letters, k=pick.randint(0, 40)))) for i in range(500)]
    df = spark.createDataFrame(texts, "id long, message string")

    def results():
        runs = S.uncovered_runs(df, lex, ["id"])
        return [helpers.rows_of(d) for d in (S.segment_full(df, lex, ["id"]), S.segment_precise(df, lex, ["id"]), runs)]

    searched = results()
    monkeypatch.setattr(S, "PATTERN_WORDS", 10)
    assert S.word_pattern(lex) is None
    assert searched == results()


@pytest.mark.parametrize("segment", [S.segment_full, S.segment_precise])
def test_segmentation_needs_no_window_over_tokens(spark, segment):
    df = spark.createDataFrame([(1, "出蓝牙耳机")], "id long, message string")
    plan = segment(df, lexicon_frame(spark).localCheckpoint(), ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_golden_keyword_counts(spark):
    msgs = L.clean_logs(golden_lines(spark))
    groups = spark.createDataFrame([(g, "market") for g in GROUPS], "group_label string, report string")
    picked = K.watched(msgs, groups)
    counts = K.keyword_counts(picked, lexicon_frame(spark))
    assert counts.agg(F.sum("frequency")).first()[0] == 15
    assert counts.count() == 13
    stop = K.stop_words(spark.createDataFrame([(w,) for w in STOP], "entry string"))
    assert stop.count() == 7
    kept = dict(K.remove_stopwords(counts, stop).select("word", "frequency").collect())
    assert kept == {"耳机": 2, "蓝牙": 1, "蓝牙耳机": 1, "充电": 1, "充电宝": 1, "冰红茶": 1, "红茶": 1}
    cloud = K.cloud_weights(K.remove_stopwords(counts, stop), 3).orderBy("rank").collect()
    assert [(r.word, r.weight) for r in cloud] == [("耳机", 1.0), ("充电", 0.5), ("充电宝", 0.5)]


def test_null_and_empty_give_no_tokens(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "id long, message string")
    assert S.segment_full(df, lexicon_frame(spark), ["id"]).count() == 0
    assert S.segment_precise(df, lexicon_frame(spark), ["id"]).count() == 0


def test_segmentation_laws(spark, sf001):
    msgs = keywords._faceless_messages(spark, sf001)
    lex = keywords.lexicon(spark, sf001)
    key = keywords.MESSAGE_KEY
    precise = S.segment_precise(msgs, lex, key)
    rebuilt = precise.groupBy(*key).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))), lambda x: x["word"]), "").alias("t")
    )
    joined = rebuilt.join(msgs.select(*key, "message"), key)
    assert joined.where(F.col("t") != F.col("message")).count() == 0
    assert joined.count() == msgs.where(F.col("message") != "").count()
    full = S.segment_full(msgs, lex, key)
    multi = precise.where("len >= 2").select(*key, "pos", "len", "word")
    assert multi.join(full, [*key, "pos", "len", "word"], "left_anti").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    msgs = keywords._faceless_messages(spark, sf0001)
    lex = keywords.lexicon(spark, sf0001)
    one = K.keyword_counts(msgs.coalesce(1), lex)
    many = K.keyword_counts(msgs.repartition(13), lex)
    assert helpers.rows_of(one) == helpers.rows_of(many)


@pytest.mark.parametrize(
    "name",
    [
        "scan_lexicon",
        "keyword_report",
        "top_words",
        "cloud_weights",
        "segment_full",
        "segment_precise",
        "daily_keywords",
        "keyword_trend",
        "word_frequency_daily",
        "dedupe_word_list",
    ],
)
def test_jobs_match_reference(spark, odd, name):
    sql = getattr(keywords, name.upper() + "_SQL")
    helpers.assert_same(getattr(keywords, name)(spark, odd), helpers.duck(odd), sql)


def test_word_postings_law(spark, sf0001):
    postings = keywords.word_postings(spark, sf0001)
    toks = keywords.segment_full(spark, sf0001)
    assert postings.agg(F.sum("n")).first()[0] == toks.count()


@pytest.mark.parametrize("task_lines", [1, 1 << 15])
def test_word_postings_of_odd_messages(spark, scratch_dir, monkeypatch, task_lines):
    # Made-up chat: a repeated word, a message without words, a continued one and lines before any header.
    said = "[2024-01-01 10:00:00] [INFO]: 收到群 g(1) 内 u(2) 的消息: "
    lines = ["耳机", "x (1)", f"{said}耳机a耳机 (2)", f"{said}[CQ:face,id=1] (3)", f"{said}买", "耳机 (4)"]
    log_frame(spark, {"logs/a/2024-01-01.log": lines}, copies=2).write.parquet(f"{scratch_dir}/log_lines.parquet")
    spark.createDataFrame([("耳机", 1), ("耳机", 2), (" ", 3)], "entry string, line_no long").write.parquet(f"{scratch_dir}/user_dict.parquet")
    monkeypatch.setattr(keywords, "TASK_LINES", task_lines)
    got = sorted((r.line_no, r.word, r.positions, r.n) for r in keywords.word_postings(spark, scratch_dir).collect())
    assert got == [(1, "x", [2], 1), (1, "耳机", [0], 1), (3, "a", [2], 1), (3, "耳机", [0, 3], 2), (5, "买", [0], 1), (5, "耳机", [1], 1)]


def test_cooccurrence_matches_pairs_by_brute_force(spark, sf0001):
    got = {(r.word_a, r.word_b): r.messages for r in keywords.word_cooccurrence(spark, sf0001, min_messages=2).collect()}
    msgs = K.watched(keywords.messages(spark, sf0001), keywords.watch_groups(spark, sf0001))
    toks = S.segment_full(msgs.withColumn("message", F.regexp_replace("message", r"\[CQ:face,id=[0-9]+\]", "")),
                          keywords.lexicon(spark, sf0001), ["log_file", "block", "line_no"])
    stop = {r.word for r in keywords.stopwords(spark, sf0001).collect()}
    sets: dict = {}
    for r in toks.select("log_file", "line_no", "word").collect():
        if r.word not in stop:
            sets.setdefault((r.log_file, r.line_no), set()).add(r.word)
    want: dict = {}
    for words in sets.values():
        ws = sorted(words)
        for i, a in enumerate(ws):
            for b in ws[i + 1:]:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 2}
