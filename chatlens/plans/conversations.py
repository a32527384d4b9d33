"""What groups talk about when: conversations, and days that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.text import log_time_utc
from chatlens.operators import keywords as K
from chatlens.operators.conversations import conversation_starts
from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize, messages, run_folder
from chatlens.plans.keywords import lexicon, stopwords
from chatlens.plans.stores import merged_messages
from chatlens.sources import tables


def _first_words(scored: DataFrame, by: list[str], order: list, n: int, name: str) -> DataFrame:
    """The ``n`` first words of each ``by`` key in the given order, as a list."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    listed = F.array_sort(F.collect_list(F.struct("place", "word")))
    return (
        scored.withColumn("place", place)
        .where(F.col("place") <= n)
        .groupBy(*by)
        .agg(F.transform(listed, lambda x: x["word"]).alias(name))
    )


def _with_words(rows: DataFrame, words: DataFrame, by: list[str], name: str) -> DataFrame:
    return rows.join(words, by, "left").withColumn(name, F.coalesce(name, F.array().cast("array<string>")))


def conversation_digests(
    spark: SparkSession, data_dir: str, gap_minutes: int = 30, n_words: int = 5, out_dir: str | None = None
) -> DataFrame:
    """One row per conversation: when it ran, its messages and senders, and its main words.

    A conversation ends when its group stays silent for more than
    ``gap_minutes``. Copies of a message from several bot instances count once;
    messages without a readable time are left out.
    """
    folder = run_folder(spark, "conversation_digests", out_dir)
    timed = merged_messages(spark, data_dir).withColumn("second", F.unix_seconds(log_time_utc("log_time")))
    timed = materialize(timed.where("second is not null").select("chat_group", "second", "sender", "message"), f"{folder}/messages")
    # Stored, as both the digests and the words need them. A start is never null; the
    # words are asked for one that isn't, and would else shuffle the starts for themselves.
    starts = materialize(conversation_starts(timed, gap_minutes * 60), f"{folder}/starts").where("start is not null")
    talks = timed.join(starts, ["chat_group", "second"])
    by = ["chat_group", "start"]
    digests = talks.groupBy(*by).agg(
        F.max("second").alias("end"), F.count(F.lit(1)).alias("messages"), F.count_distinct("sender").alias("senders")
    )
    counts = K.remove_stopwords(K.keyword_counts(talks, lexicon(spark, data_dir), by=by), stopwords(spark, data_dir))
    words = _first_words(counts, by, [F.desc("frequency"), F.asc("word")], n_words, "top_words")
    return _with_words(digests, words, by, "top_words").select(
        "chat_group",
        F.timestamp_seconds("start").alias("started_at"),
        F.timestamp_seconds("end").alias("ended_at"),
        "messages",
        "senders",
        "top_words",
    )


def busy_days(counts: DataFrame, n_days: int, least: int, times: int) -> DataFrame:
    """Days of ``counts`` (``log_date, chat_group, messages``) far above the group's median day.

    Days without a row count as 0 messages, so that the median is over all ``n_days``.
    """
    per_group = counts.groupBy("chat_group").agg(F.sort_array(F.collect_list("messages")).alias("days"))

    def ranked(at: int):
        place = F.lit(at) - (F.lit(n_days) - F.size("days"))
        return F.when(place < 0, F.lit(0)).otherwise(F.get("days", place))

    usual = (ranked((n_days - 1) // 2) + ranked(n_days // 2)) / F.lit(2.0)
    medians = per_group.select("chat_group", usual.alias("usual"))
    return counts.join(medians, "chat_group").where((F.col("messages") >= least) & (F.col("messages") >= times * F.col("usual")))


def word_lifts(counts: DataFrame, days: DataFrame) -> DataFrame:
    """``log_date, chat_group, word, lift`` for words that are more frequent on one of ``days`` than on all others.

    ``counts`` has the words of every day. Lifts are shares multiplied by what
    all words of one day have in common, so they are whole numbers and compare exactly.
    """
    exact = "decimal(38,0)"
    words = counts.groupBy("chat_group", "word").agg(F.sum("frequency").alias("ever"))
    totals = counts.groupBy("chat_group").agg(F.sum("frequency").alias("all"))
    on_day = counts.join(small_side(days.select("log_date", "chat_group")), ["log_date", "chat_group"], "left_semi")
    in_day = on_day.groupBy("log_date", "chat_group").agg(F.sum("frequency").alias("day"))
    joined = on_day.join(words, ["chat_group", "word"]).join(small_side(totals), "chat_group").join(small_side(in_day), ["log_date", "chat_group"])
    here, day = F.col("frequency").cast(exact), F.col("day").cast(exact)
    elsewhere, others = (F.col("ever") - F.col("frequency")).cast(exact), (F.col("all") - F.col("day")).cast(exact)
    lift = F.when(others == 0, here).otherwise((here * others - elsewhere * day).cast(exact))
    return joined.select("log_date", "chat_group", "word", lift.alias("lift")).where("lift > 0")


def event_days(
    spark: SparkSession,
    data_dir: str,
    least: int = 20,
    times: int = 3,
    n_words: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Days on which a group wrote ``times`` its usual number of messages, and the words that set them apart.

    Usual is the median over the whole calendar of the log, silent days
    included. Copies of a message logged by two bot instances count twice.
    """
    folder = run_folder(spark, "event_days", out_dir)
    log = tables.read_log_lines(spark, data_dir)
    span = log.agg(F.datediff(F.max("log_date"), F.min("log_date"))).first()[0]
    stored = messages(spark, data_dir).where("chat_group is not null").select("log_date", "chat_group", "message")
    stored = materialize(stored, f"{folder}/messages")
    by = ["log_date", "chat_group"]
    found = busy_days(stored.groupBy(*by).agg(F.count(F.lit(1)).alias("messages")), (span or 0) + 1, least, times)
    found = materialize(found, f"{folder}/days")
    talked = stored.join(small_side(found.select("chat_group").distinct()), "chat_group", "left_semi")
    counts = K.remove_stopwords(K.keyword_counts(talked, lexicon(spark, data_dir), by=by), stopwords(spark, data_dir))
    counts = materialize(counts, f"{folder}/words")
    words = _first_words(word_lifts(counts, found), by, [F.desc("lift"), F.asc("word")], n_words, "words")
    return _with_words(found, words, by, "words").select(*by, "messages", "usual", "words")
