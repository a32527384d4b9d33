"""Preparing messages for people who must not learn who wrote them."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.functions.text import keyed_hash
from chatlens.plans.common import messages

# Session setting with the secret; Spark hides values of settings so named from its logs.
SECRET_CONF = "spark.chatlens.pseudonym.secret"


def member_identity(sender: Column | str) -> Column:
    """What tells members apart: the number in the last parenthesis of a label, else the whole label."""
    label = F.col(sender) if isinstance(sender, str) else sender
    number = F.regexp_replace(F.regexp_extract(label, P.LAST_NO, 1), "^0+(?=.)", "")
    return F.when(label.rlike(P.LAST_NO), F.concat(F.lit("number "), number)).otherwise(F.concat(F.lit("label "), label))


def pseudonymized_messages(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Clean messages with pseudonyms for senders, and long numbers in the text masked.

    A pseudonym is a keyed hash: the same for a member wherever the same
    ``secret`` is used, and not to be found by trying out member numbers without
    it. The secret comes from the caller or the session; without either, a new
    one is made for this run and forgotten. Runs of five or more digits in a
    message become ``#``.
    """
    key = secret or spark.conf.get(SECRET_CONF, None) or secrets.token_hex(32)
    return messages(spark, data_dir).select(
        "log_file",
        "line_no",
        "log_time",
        "chat_group",
        keyed_hash(member_identity("sender"), key).alias("member"),
        F.regexp_replace("message", "[0-9]{5,}", "#").alias("message"),
    )
