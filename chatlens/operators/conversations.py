"""Splitting message streams into conversations parted by silence.

A group that never rests would put its whole history into one task if its
messages were numbered in time order. Only distinct seconds decide where a
conversation starts, so they are gathered first and compared day by day: a
day has at most 86,400 of them, however busy the group. What one day hands on
to the next is one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def conversation_starts(messages: DataFrame, gap_seconds: int) -> DataFrame:
    """``chat_group, second, start``: for each second with messages, when its conversation began.

    ``messages`` has ``chat_group`` and ``second`` (since 1970). A conversation
    begins when more than ``gap_seconds`` have passed since the message before.
    """
    day = F.floor(F.col("second") / DAY_SECONDS).alias("day")
    # The join below asks for keys that are not null. Asking both its sides for
    # them here lets Spark shuffle the seconds once for the two.
    moments = messages.select("chat_group", day, "second").where("chat_group is not null and day is not null").distinct()
    own = Window.partitionBy("chat_group", "day").orderBy("second")
    fresh = F.when(F.col("second") - F.lag("second").over(own) > gap_seconds, F.col("second"))
    marked = moments.withColumn("fresh", fresh)

    days = marked.groupBy("chat_group", "day").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.max("fresh").alias("newest")
    )
    in_group = Window.partitionBy("chat_group").orderBy("day")
    silence = F.col("first") - F.lag("last").over(in_group)
    days = days.withColumn("opened", F.when(silence.isNull() | (silence > gap_seconds), F.col("first")))
    earlier = F.max(F.coalesce("newest", "opened")).over(in_group.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("chat_group", "day", F.coalesce("opened", earlier).alias("running"))

    latest = F.max("fresh").over(own.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("latest", latest).join(days, ["chat_group", "day"]).select(
        "chat_group", "second", F.coalesce("latest", "running").alias("start")
    )
