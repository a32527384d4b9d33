"""Searching the clean messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.search import rank_messages
from chatlens.plans.common import materialize, run_folder
from chatlens.plans.keywords import lexicon, stopwords
from chatlens.plans.stores import merged_messages

DEFAULT_SEARCH = "二手自行车"


def search_messages(
    spark: SparkSession, data_dir: str, text: str = DEFAULT_SEARCH, n: int = 100, out_dir: str | None = None
) -> DataFrame:
    """The ``n`` messages that match ``text`` best, newest first among equals.

    Copies of a message from several bot instances count once. Word order and
    repeats in ``text`` don't matter; a message without any of its words is no match.
    """
    folder = run_folder(spark, "search_messages", out_dir)
    columns = ["chat_group", "msg_id", "log_time", "sender", "message"]
    messages = materialize(merged_messages(spark, data_dir).select(*columns), f"{folder}/messages")
    ties = [F.desc("log_time"), F.asc("chat_group"), F.asc("msg_id")]
    return rank_messages(messages, lexicon(spark, data_dir), stopwords(spark, data_dir), text, n, ties)
