"""Cleaning jobs: from delivered log lines to parsed lines, records and messages.

Each job takes the session and the folder holding the tables, and returns a
DataFrame. Jobs with a sink also take ``out_dir``; without one they write to a
fresh folder of their own for the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import logs as L
from chatlens.plans.common import materialize, run_folder
from chatlens.sources import files, tables

CLEAN_COLUMNS = L.RECORD_COLUMNS


def clean_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean message table, one row per received message.

    Writes the table as Parquet and the four message columns as a headerless
    CSV (edge white space kept) under the run folder, then returns the table
    read back.
    """
    out = run_folder(spark, "clean_logs", out_dir)
    msgs = L.clean_logs(tables.read_log_lines(spark, data_dir)).select(*CLEAN_COLUMNS, "log_date")
    table = materialize(msgs, f"{out}/messages")
    files.write_messages(table, f"{out}/csv")
    return table.select(*CLEAN_COLUMNS)


def clean_log_day(spark: SparkSession, data_dir: str, day: str | dt.date = "2025-04-18") -> DataFrame:
    """Clean messages of one day, reading only that day's lines.

    The day filter sits on the scan, below the dedupe and the stitching, so
    Parquet row-group statistics skip other days. Stitching never crosses
    files, so the result equals the day's rows of the full clean table.
    """
    day_value = dt.date.fromisoformat(day) if isinstance(day, str) else day
    lines = tables.read_log_lines(spark, data_dir).where(F.col("log_date") == F.lit(day_value))
    return L.clean_logs(lines).select(*CLEAN_COLUMNS)


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-system line, classified and split into header fields and body."""
    parsed = L.parsed_lines(tables.read_log_lines(spark, data_dir))
    return parsed.select("log_file", "line_no", "kind", "log_time", "chat_group", "sender", "message")


def stitch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole raw records per file: header plus continuations, unscrubbed."""
    return L.stitched_records(tables.read_log_lines(spark, data_dir)).select(*CLEAN_COLUMNS, "n_lines")


def stitch_lines_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole raw records where a file's leading continuations join the previous file of the instance."""
    recs = L.stitched_records(tables.read_log_lines(spark, data_dir), across_files=True)
    return recs.select(*CLEAN_COLUMNS, "n_lines")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consecutive 0-based index over all non-system lines, in file then line order."""
    return L.number_lines(L.kept_lines(tables.read_log_lines(spark, data_dir)))


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line with its earliest delivery and the number of deliveries."""
    out = L.dedupe_deliveries(tables.read_log_lines(spark, data_dir), with_stats=True)
    return out.select("log_file", "line_no", "line", "log_date", "instance", "first_shipped_at", "deliveries")


# Reference SQL for DuckDB (RE2 regular expressions), over views named after
# the tables. RE2 has no look-ahead and an ASCII ``\S``, so non-space is spelled
# out as a class and face codes are skipped by matching them first and putting
# them back. Each constant is one complete query.
_NONSPACE = r"[^\t\n\x0B\f\r\x{85}\p{Z}]"

DELIVERED_LINES_SQL = r"""
dedup AS (
  SELECT log_file, line_no,
         arg_min(line, shipped_at) AS line,
         arg_min(log_date, shipped_at) AS log_date,
         arg_min(instance, shipped_at) AS instance
  FROM log_lines GROUP BY log_file, line_no
),
kept AS (
  SELECT * FROM dedup
  WHERE NOT regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: (群 S+ 内 .+ 上传了文件: |新成员 S+ 进入了群 |成员 S+ 离开了群 ).')
),
parsed AS (
  SELECT log_file, line_no, log_date, instance,
    CASE WHEN regexp_matches(line, '(?s)^(\[S+ S+\]) \[INFO\]: 发送群 (S+) 的消息: (.+)') THEN 'sent'
         WHEN regexp_matches(line, '(?s)^(\[S+ S+\]) \[INFO\]: 收到群 (S+) 内 (.+) 的消息: (.+)') THEN 'received'
         ELSE 'continuation' END AS kind,
    line
  FROM kept
),
split AS (
  SELECT log_file, line_no, log_date, instance, kind,
    CASE kind WHEN 'sent' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 发送群 (S+) 的消息: (.+)', 1)
              WHEN 'received' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 收到群 (S+) 内 (.+) 的消息: (.+)', 1) END AS log_time,
    CASE kind WHEN 'sent' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 发送群 (S+) 的消息: (.+)', 2)
              WHEN 'received' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 收到群 (S+) 内 (.+) 的消息: (.+)', 2) END AS chat_group,
    CASE kind WHEN 'sent' THEN 'self'
              WHEN 'received' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 收到群 (S+) 内 (.+) 的消息: (.+)', 3) END AS sender,
    CASE kind WHEN 'sent' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 发送群 (S+) 的消息: (.+)', 3)
              WHEN 'received' THEN regexp_extract(line, '(?s)^(\[S+ S+\]) \[INFO\]: 收到群 (S+) 内 (.+) 的消息: (.+)', 4)
              ELSE line END AS message
  FROM parsed
),
assigned AS (
  SELECT *, coalesce(
      max(CASE WHEN kind <> 'continuation' THEN line_no END)
        OVER (PARTITION BY log_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      min(line_no) OVER (PARTITION BY log_file)) AS rec
  FROM split
),
stitched AS (
  SELECT log_file, rec AS line_no, max(log_time) AS log_time, max(chat_group) AS chat_group,
         max(sender) AS sender, string_agg(message, '' ORDER BY line_no) AS message,
         count(*) AS n_lines, max(log_date) AS log_date
  FROM assigned GROUP BY log_file, rec
),
scrubbed AS (
  SELECT log_file, line_no, log_time, chat_group, sender, log_date, n_lines,
    replace(regexp_replace(regexp_replace(message, '(?s)\([^(]*$|.$', ''),
      '(\[CQ:face,)|\[CQ:[\pL\pN_]+,[\pL\pN_!-/:<-@\\^|…￥‘’“”！？《》、：]+\]', '\1', 'g'), ' ', '') AS message,
    message AS raw_message
  FROM stitched
),
clean AS (
  SELECT * FROM scrubbed
  WHERE sender IS DISTINCT FROM 'self' AND message <> '' AND NOT contains(message, '[CQ:json,')
)
""".replace("S+", _NONSPACE + "+")

CLEAN_LOGS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + "SELECT log_file, line_no, log_time, chat_group, sender, message FROM clean"
)

PARSE_LINES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + "SELECT log_file, line_no, kind, log_time, chat_group, sender, message FROM split"
)

STITCH_LINES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + "SELECT log_file, line_no, log_time, chat_group, sender, message, n_lines FROM stitched"
)

NUMBER_LINES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + "SELECT log_file, line_no, row_number() OVER (ORDER BY log_file, line_no) - 1 AS idx FROM kept"
)

DEDUPE_DELIVERIES_SQL = """
SELECT log_file, line_no, arg_min(line, shipped_at) AS line, arg_min(log_date, shipped_at) AS log_date,
       arg_min(instance, shipped_at) AS instance, min(shipped_at) AS first_shipped_at,
       count(DISTINCT shipped_at) AS deliveries
FROM log_lines GROUP BY log_file, line_no
"""

CLEAN_LOG_DAY_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + "SELECT log_file, line_no, log_time, chat_group, sender, message FROM clean WHERE log_date = DATE '2025-04-18'"
)

STITCH_LINES_ACROSS_FILES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""",
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY instance ORDER BY log_file, line_no) AS ord FROM split
),
assigned_x AS (
  SELECT *, coalesce(max(CASE WHEN kind <> 'continuation' THEN ord END)
      OVER (PARTITION BY instance ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS rec
  FROM ordered
)
SELECT arg_min(log_file, ord) AS log_file, arg_min(line_no, ord) AS line_no, max(log_time) AS log_time,
       max(chat_group) AS chat_group, max(sender) AS sender, string_agg(message, '' ORDER BY ord) AS message,
       count(*) AS n_lines
FROM assigned_x GROUP BY instance, rec
"""
)
