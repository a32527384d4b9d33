"""Physical plan checks: no Python evaluation, broadcast lookups, pruned scans."""

from __future__ import annotations

import re

import pytest

from chatlens.plans import activity, cleaning, faces, keywords


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        cleaning.stitch_lines,
        faces.log_face_report,
        keywords.segment_full,
        keywords.daily_keywords,
        activity.group_daily_activity,
    ],
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = plan_of(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_lexicon_and_stop_words_are_broadcast(spark, sf0001):
    plan = plan_of(keywords.daily_keywords(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = faces.face_report(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<message:string>" in plan


@pytest.mark.parametrize("job", [cleaning.stitch_lines, cleaning.stitch_lines_across_files, cleaning.number_lines, cleaning.parse_lines])
def test_log_is_read_once(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()  # the plan that ran, after Spark adapted it
    ran = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 1


def test_tasks_sort_no_more_lines_of_a_longer_log(spark, sf0001, monkeypatch):
    from chatlens.operators import logs
    from chatlens.plans.common import messages

    usual = sorted(messages(spark, sf0001).collect())
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet").count()
    monkeypatch.setattr(logs, "TASK_LINES", lines // 20)
    longer = messages(spark, sf0001)
    assert re.search(r"hashpartitioning\(log_file#\d+, block#\d+L, 2[01]\)", plan_of(longer))
    assert sorted(longer.collect()) == usual


def test_messages_are_scrubbed_once(spark, sf0001):
    from chatlens.plans.common import messages

    plan = messages(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # Once for the records within a block of lines, once for those across blocks.
    assert 1 <= plan.count("[CQ:(?!face,)") <= 2


def test_full_mode_reads_each_text_once(spark):
    from chatlens.operators import segment as S

    # Made up for the test.
    lexicon = spark.createDataFrame([("耳机", 2), ("充电宝", 3)], "word string, atoms int")
    tokens = S.segment_full(spark.createDataFrame([(1, "耳机和充电宝")], "id int, body string"), lexicon, ["id"], text="body")
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(body") == 1


def test_words_are_grouped_by_message_without_a_shuffle(spark, sf0001):
    df = keywords.segment_full(spark, sf0001).groupBy("word", "log_file", "line_no").count()
    assert not re.search(r"hashpartitioning\(word#\d+, log_file", plan_of(df))


def test_postings_are_gathered_in_more_tasks_for_a_longer_log(spark, sf0001, monkeypatch):
    usual = sorted(keywords.word_postings(spark, sf0001).collect())
    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet").count()
    monkeypatch.setattr(keywords, "TASK_LINES", lines // 20)
    monkeypatch.setattr(keywords, "materialize", lambda df, *_, **__: df)
    longer = keywords.word_postings(spark, sf0001)
    # The messages are dealt out once, with the number of tasks that the log asks for.
    assert re.findall(r"hashpartitioning\(log_file#\d+, line_no#\d+L, (\d+)\)", plan_of(longer).split("== Initial Plan ==")[0]) == ["21"]
    assert sorted(longer.collect()) == usual


def test_search_segments_the_messages_once(spark, sf0001):
    from chatlens.plans.search import search_messages

    found = search_messages(spark, sf0001)
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_merged_messages_are_shuffled_once(spark, sf0001):
    from chatlens.plans.stores import merge_messages

    plan = merge_messages(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_conversation_starts_are_found_once(spark, sf0001):
    from chatlens.operators.conversations import conversation_starts
    from chatlens.plans.conversations import conversation_digests

    def ran(df, exchange: str) -> int:
        df.collect()  # the plan that ran, with the shuffles that Spark used again
        return len(re.findall(exchange, df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]))

    # Made-up seconds.
    seconds = spark.range(1000).selectExpr("concat('group ', id % 7) chat_group", "id * 700 second")
    assert ran(conversation_starts(seconds, 1800), r" Exchange hashpartitioning\(chat_group#\d+, day#\d+L, second") == 1
    digests = conversation_digests(spark, sf0001)
    assert any("/starts/" in f for f in digests.inputFiles())
    assert "lag(" not in digests._jdf.queryExecution().optimizedPlan().toString()


def test_long_and_short_word_lists_cover_alike(spark, monkeypatch):
    from chatlens.operators import segment as S

    # Made up for the test.
    lexicon = S.scan_lexicon(spark.createDataFrame([("蓝牙耳机",), ("耳机盒",), ("充电",)], "entry string"))
    texts = spark.createDataFrame([(1, "买蓝牙耳机盒子a1充电"), (2, "耳机"), (3, "充电𠀀")], "id int, message string")
    near = S.segment_full(texts, lexicon, ["id"]).collect()
    monkeypatch.setattr(S, "NEAR", 1)
    assert sorted(near) == sorted(S.segment_full(texts, lexicon, ["id"]).collect())
    assert sorted(r.word for r in near if r.id == 1) == ["a1", "买", "充电", "子", "耳机盒", "蓝牙耳机"]


def test_group_keywords_count_the_words_once(spark, sf0001):
    read = keywords.tfidf_group_keywords(spark, sf0001).inputFiles()
    assert read and not any("log_lines" in f for f in read)


def test_messages_are_scored_in_small_tasks(spark, sf0001, monkeypatch):
    from chatlens.plans import sentiment

    monkeypatch.setattr(sentiment, "TASK_MESSAGES", 50)
    scored = sentiment.message_sentiment(spark, sf0001)
    assert len(scored.inputFiles()) >= scored.count() // 50 > 1
