"""Jobs that maintain keyed tables across runs: the message store and the member registry.

Both keep per-file facts in a table that takes upserts (see ``operators.upserts``)
and fold them into one row per key when read. A file's facts are replaced as a
whole when the file is seen again, so merging the same input twice changes
nothing, and copies of one message in several files count once per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import trailing_msg_id
from chatlens.operators import logs as L
from chatlens.operators.upserts import upsert
from chatlens.plans import activity
from chatlens.plans.cleaning import DELIVERED_LINES_SQL
from chatlens.plans.common import records, run_folder

MESSAGE_KEY = ["chat_group", "msg_id", "log_file"]
MEMBER_KEY = ["chat_group", "member_no", "log_file"]


def file_day() -> Column:
    """The day in a log file's name, by which the stores are partitioned."""
    day = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})\.log$", 1)
    return F.when(day != "", day).otherwise("other")


def message_copies(recs: DataFrame) -> DataFrame:
    """Received records that pass the cleaning and end in a message id, one row per copy.

    ``msg_id`` is the signed integer in a trailing ``(<digits>)`` of the
    stitched body; ``message`` is the clean text of that copy.
    """
    received = recs.where(
        F.col("sender").isNotNull() & (F.col("sender") != "self") & F.col("chat_group").isNotNull()
    ).withColumn("msg_id", trailing_msg_id("message"))
    with_id = received.where(F.col("msg_id").isNotNull())
    clean = L.clean_records(with_id)
    return clean.select("chat_group", "msg_id", "log_file", "line_no", "log_time", "sender", "message")


def fold_messages(copies: DataFrame) -> DataFrame:
    """One row per ``(chat_group, msg_id)``: the copy of the smallest file, and the number of files."""
    out = copies.groupBy("chat_group", "msg_id").agg(
        F.min_by(F.struct("log_time", "sender", "message", "log_file", "line_no"), F.struct("log_file", "line_no")).alias("_c"),
        F.count_distinct("log_file").alias("copies"),
    )
    return out.select(
        "chat_group",
        "msg_id",
        F.col("_c.log_time").alias("log_time"),
        F.col("_c.sender").alias("sender"),
        F.col("_c.message").alias("message"),
        F.col("_c.log_file").alias("log_file"),
        F.col("_c.line_no").alias("line_no"),
        "copies",
    )


def merged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`merge_messages`, without a store."""
    return fold_messages(message_copies(records(spark, data_dir)))


def merge_message_store(spark: SparkSession, root: str, copies: DataFrame) -> DataFrame:
    """Upsert message copies into the store at ``root`` and return the folded messages.

    New keys are inserted and changed copies replaced; the same input again
    adds no row.
    """
    per_file = copies.groupBy(*MESSAGE_KEY).agg(
        F.min_by(F.struct("line_no", "log_time", "sender", "message"), "line_no").alias("_c")
    ).select(*MESSAGE_KEY, "_c.line_no", "_c.log_time", "_c.sender", "_c.message")
    return fold_messages(upsert(spark, root, per_file, MESSAGE_KEY, file_day(), MESSAGE_KEY[:2]))


def merge_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Received messages keyed by group and message id, copies from several instances merged.

    Merges into the message store under the run folder (or ``out_dir``).
    """
    root = run_folder(spark, "merge_messages", out_dir) + "/store"
    return merge_message_store(spark, root, message_copies(records(spark, data_dir)))


def merge_member_registry(spark: SparkSession, root: str, events: DataFrame) -> DataFrame:
    """Upsert per-file member facts into the registry at ``root`` and return one row per member."""
    return activity.member_registry(upsert(spark, root, events, MEMBER_KEY, file_day(), MEMBER_KEY[:2]))


def member_registry_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members per group with first and last seen times, last name, messages, joins and leaves."""
    root = run_folder(spark, "member_registry_upsert", out_dir) + "/store"
    return merge_member_registry(spark, root, activity.member_events(spark, data_dir))


# Reference SQL for DuckDB; see cleaning.py for the shared log CTEs.
MERGE_MESSAGES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", ids AS (
  SELECT *, CAST(regexp_extract(raw_message, '\((-?[0-9]+)\)$', 1) AS BIGINT) AS msg_id FROM scrubbed
  WHERE sender IS NOT NULL AND sender <> 'self' AND chat_group IS NOT NULL
    AND regexp_matches(raw_message, '\((-?[0-9]+)\)$') AND message <> '' AND NOT contains(message, '[CQ:json,')
)
SELECT chat_group, msg_id, arg_min(log_time, (log_file, line_no)) AS log_time, arg_min(sender, (log_file, line_no)) AS sender,
       arg_min(message, (log_file, line_no)) AS message, min(log_file) AS log_file,
       arg_min(line_no, (log_file, line_no)) AS line_no, count(DISTINCT log_file) AS copies
FROM ids GROUP BY chat_group, msg_id
"""
)

MEMBER_REGISTRY_UPSERT_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", sys AS (
  SELECT log_file, line,
    CASE WHEN regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: 群 S+ 内 .+ 上传了文件: ') THEN 'upload'
         WHEN regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 S+ 进入了群 ') THEN 'join'
         ELSE 'leave' END AS kind
  FROM dedup WHERE regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: (群 S+ 内 .+ 上传了文件: |新成员 S+ 进入了群 |成员 S+ 离开了群 ).')
), ev AS (
  SELECT kind, regexp_extract(line, '^(\[S+ S+\])', 1) AS log_time,
    CASE kind WHEN 'upload' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 群 (S+) 内 (.+) 上传了文件: ', 1)
              WHEN 'join' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 (S+) 进入了群 (.*)$', 2)
              ELSE regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 成员 (S+) 离开了群 (.*)$', 2) END AS chat_group,
    CASE kind WHEN 'upload' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 群 (S+) 内 (.+) 上传了文件: ', 2)
              WHEN 'join' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 (S+) 进入了群 ', 1)
              ELSE regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 成员 (S+) 离开了群 ', 1) END AS member
  FROM sys
), allm AS (
  SELECT 'message' AS kind, log_time, chat_group, sender AS member FROM clean
  UNION ALL SELECT kind, log_time, chat_group, member FROM ev
), m AS (
  SELECT *, TRY_CAST(regexp_extract(member, '(?s)^(.*)\(([0-9]+)\)$', 2) AS BIGINT) AS member_no,
         regexp_extract(member, '(?s)^(.*)\(([0-9]+)\)$', 1) AS name
  FROM allm WHERE regexp_matches(member, '(?s)^(.*)\(([0-9]+)\)$') AND chat_group IS NOT NULL
)
SELECT chat_group, member_no, arg_max(name, (log_time, name)) AS last_name, min(log_time) AS first_seen,
       max(log_time) AS last_seen, count(*) FILTER (WHERE kind = 'message') AS messages,
       count(*) FILTER (WHERE kind = 'join') AS joins, count(*) FILTER (WHERE kind = 'leave') AS leaves
FROM m GROUP BY chat_group, member_no
""".replace("S+", r"[^\t\n\x0B\f\r\x{85}\p{Z}]+")
)
