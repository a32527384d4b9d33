"""Topics, new words, sentiment, retention, staged reports and streams over several files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chatlens.functions.text import last_number, strip_markup, trailing_msg_id
from chatlens.operators import keywords as K
from chatlens.operators import segment as S
from chatlens.plans import activity, cleaning, faces, keywords, sentiment
from chatlens.sources import tables
from chatlens.streaming import logs as streams
from helpers import assert_same, duck, rows_of


def write_log(spark, folder, texts):
    """A made-up log table of one message for each text, in two groups on two days."""
    rows = []
    for i, text in enumerate(texts):
        day = f"2025-01-0{1 + i % 2}"
        line = f"[{day} 10:00:{i % 60:02d}] [INFO]: 收到群 g{i % 3}({i % 3}) 内 某人({i}) 的消息: {text} ({i})"
        rows.append((f"logs/a/{day}.log", i + 1, line, day, "a", f"{day} 11:00:00.123456"))
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, line string, log_date string, instance string, shipped_at string")
    df = df.withColumn("log_date", F.to_date("log_date")).withColumn("shipped_at", F.to_timestamp("shipped_at"))
    df.write.parquet(f"{folder}/log_lines.parquet")
    for name, words in (("user_dict", ["天气", "考试"]), ("stop_list", ["的"])):
        spark.createDataFrame([(w, i) for i, w in enumerate(words)], "entry string, line_no bigint").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_sentiment_adds_up(spark, sf0001):
    row = sentiment.message_sentiment_metrics(spark, sf0001).first()
    predicted = sentiment.message_sentiment(spark, sf0001).cache()
    assert predicted.where("predicted not in (-1, 0, 1) or not score between 0 and 1").count() == 0
    known = predicted.join(sentiment.key_labels(tables.read_sentiment_labels(spark, sf0001)), ["chat_group", "msg_id"]).collect()
    held = [r for r in known if r["msg_id"] % 5 == 0]
    assert (row["train_keys"], row["heldout_keys"]) == (len(known) - len(held), len(held))
    if held:
        assert row["accuracy"] == pytest.approx(sum(r["predicted"] == r["sentiment"] for r in held) / len(held))
    daily = sentiment.daily_sentiment(spark, sf0001)
    assert daily.where("messages <> negative + neutral + positive or positive_share <> positive / messages").count() == 0
    assert daily.agg(F.sum("messages")).first()[0] == predicted.count()


@pytest.mark.parametrize("moods", [(-1, 0, 1), (-1, 0), (1,)])
def test_looked_up_weights_give_the_models_own_predictions(spark, moods):
    # Messages and labels are made up for the test.
    rows = [("g", i, "好坏天气"[i % 4] * (i % 3 + 1) + "x" * (i % 5), None) for i in range(20)]
    msgs = spark.createDataFrame([*rows, ("g", 98, "", None), ("g", 99, None, None)], "chat_group string, msg_id long, message string, log_time string")
    labels = spark.createDataFrame([("g", i, moods[i % 4 % len(moods)]) for i in range(20)], "chat_group string, msg_id long, sentiment int")
    model = sentiment.fit_sentiment(msgs, labels)
    own = {r["msg_id"]: (r["prediction"] - 1, max(r["probability"])) for r in model.transform(msgs).collect()}
    scored = sentiment.predict(model, msgs)
    assert {r["msg_id"]: (r["predicted"], pytest.approx(r["score"])) for r in scored.collect()} == own
    # The model's own step would go through all weights for every message.
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()


def test_characters_are_split_without_a_pattern(spark):
    # Made up for the test.
    texts = ["好 a\n𠀀", "", None, "😀"]
    split = sentiment.pipeline().getStages()[0].transform(spark.createDataFrame([(t,) for t in texts], "message string"))
    assert [r["chars"] for r in split.collect()] == [list(t or "") for t in texts]
    assert "regexp" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_retention_by_hand(spark, sf0001):
    rows = [tuple(r) for r in activity.member_retention(spark, sf0001).collect()]
    msgs = cleaning.clean_logs(spark, sf0001).where("chat_group is not null").select("chat_group", last_number("sender").alias("m"), "log_file")
    first, seen = {}, set()
    for group, member, file in msgs.collect():
        if member is None:
            continue
        day = dt.date.fromisoformat(os.path.basename(file)[:10])
        week = day.toordinal() - day.weekday()
        seen.add((group, member, week))
        first[group, member] = min(first.get((group, member), week), week)
    last = tables.read_log_lines(spark, sf0001).agg(F.max("log_date")).first()[0]
    expected = {}
    for (group, _), week in first.items():
        for number in range((last.toordinal() - last.weekday() - week) // 7 + 1):
            expected.setdefault((group, week, number), [0, 0])[0] += 1
    for group, member, week in seen:
        start = first[group, member]
        expected[group, start, (week - start) // 7][1] += 1
    assert {(g, w.toordinal(), n): [m, a] for g, w, n, m, a, _ in rows} == expected
    assert all(rate == a / m for *_, m, a, rate in rows)


def test_staged_reports_equal_the_direct_ones(spark, sf0001):
    found = keywords.staged_reports(spark, sf0001)
    msgs = cleaning.clean_logs(spark, sf0001).select("log_time", "chat_group", "sender", "message")
    words = K.keyword_counts(K.watched(msgs, tables.read_watch_groups(spark, sf0001)), keywords.lexicon(spark, sf0001))
    words = K.remove_stopwords(words, keywords.stopwords(spark, sf0001)).selectExpr("'word'", "word", "frequency")
    direct = words.union(faces.FO.face_report(msgs).selectExpr("'face'", "face_id", "frequency"))
    assert rows_of(found) == rows_of(direct)


def test_patterns_end_where_they_should(spark):
    rows = [("[CQ:at,name=a＿b]x", "a(1)b(22)c", "hi (5)\n"), ("[CQ:at,name=a_b]x", "none", "hi (5)")]
    df = spark.createDataFrame(rows, "code string, sender string, body string")
    got = [tuple(r) for r in df.select(strip_markup("code"), last_number("sender"), trailing_msg_id("body")).collect()]
    assert got == [("[CQ:at,name=a＿b]x", 22, None), ("x", None, 5)]
