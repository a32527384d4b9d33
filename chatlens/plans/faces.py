"""Emoticon jobs over the archived export and the cleaned log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import faces as FO
from chatlens.plans.cleaning import DELIVERED_LINES_SQL
from chatlens.plans.common import messages
from chatlens.sources import files, tables


def face_report(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """Face counts over the archived messages, every row counted as read.

    The export is the four-column message table; ``csv_path`` reads it from
    the headerless CSV form with the declared all-string schema instead.
    """
    archive = files.scan_messages(spark, csv_path) if csv_path else tables.read_archived_messages(spark, data_dir)
    return FO.face_report(archive.select("message")).select("face_id", "frequency")


def name_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived face counts with the catalog shortcut and name attached."""
    freq = face_report(spark, data_dir)
    return FO.name_faces(freq, tables.read_face_catalog(spark, data_dir))


def extract_face_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean message holding face codes: its face ids in order and their number."""
    msgs = messages(spark, data_dir)
    return FO.with_face_ids(msgs).select("log_file", "line_no", "chat_group", "face_ids", "n_faces")


def collect_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and group, the sorted list of all face ids used."""
    occ = FO.face_occurrences(messages(spark, data_dir), keep=["log_date", "chat_group"])
    return FO.collect_terms(occ, ["log_date", "chat_group"]).select("log_date", "chat_group", "face_ids", "n")


def log_face_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face counts per day, group and id, straight from the raw log."""
    msgs = messages(spark, data_dir)
    return FO.face_report(msgs, by=["log_date", "chat_group"]).select("log_date", "chat_group", "face_id", "frequency")


def unknown_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face ids used in the log that the catalog does not know."""
    occ = FO.face_occurrences(messages(spark, data_dir), keep=["log_file", "line_no", "chat_group"])
    return FO.unknown_faces(occ, tables.read_face_catalog(spark, data_dir)).select(
        "face_id", "occurrences", "messages", "groups"
    )


def face_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sender's total and distinct faces and favourite face."""
    msgs = messages(spark, data_dir).where(F.col("sender").isNotNull())
    occ = FO.face_occurrences(msgs, keep=["sender"])
    return FO.favourite_faces(occ).select("sender", "faces", "distinct_faces", "top_face", "top_count")


# Reference SQL for DuckDB; see cleaning.py for the shared log CTEs.
_FACE_RE2 = r"\[CQ:face,id=([0-9]+)\]"

FACE_REPORT_SQL = r"""
SELECT face_id, count(*) AS frequency
FROM (SELECT unnest(regexp_extract_all(message, '\[CQ:face,id=([0-9]+)\]', 1)) AS face_id
      FROM archived_messages WHERE message IS NOT NULL AND message <> 'null')
GROUP BY face_id
"""

_CATALOG_SQL = r"""
catalog AS (
  SELECT CAST(trim(regexp_replace(face_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS BIGINT) AS face_int,
         arg_min(shortcut, face_code) AS shortcut, arg_min(face_name, face_code) AS face_name
  FROM face_catalog
  WHERE regexp_matches(regexp_replace(face_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '^[0-9]+$')
  GROUP BY 1
)
"""

NAME_FACES_SQL = (
    "WITH" + _CATALOG_SQL + r""",
freq AS (""" + FACE_REPORT_SQL + r""")
SELECT f.face_id, f.frequency, c.shortcut, c.face_name
FROM freq f LEFT JOIN catalog c ON TRY_CAST(f.face_id AS BIGINT) = c.face_int
"""
)

_OCCURRENCES_SQL = r""",
occ AS (
  SELECT log_file, line_no, chat_group, sender, log_date, message,
         unnest(regexp_extract_all(message, '\[CQ:face,id=([0-9]+)\]', 1)) AS face_id
  FROM clean
)
"""

EXTRACT_FACE_IDS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r"""
SELECT log_file, line_no, chat_group, regexp_extract_all(message, '\[CQ:face,id=([0-9]+)\]', 1) AS face_ids,
       len(regexp_extract_all(message, '\[CQ:face,id=([0-9]+)\]', 1)) AS n_faces
FROM clean WHERE len(regexp_extract_all(message, '\[CQ:face,id=([0-9]+)\]', 1)) > 0
"""
)

COLLECT_TERMS_SQL = (
    "WITH" + DELIVERED_LINES_SQL + _OCCURRENCES_SQL
    + r"""
SELECT log_date, chat_group, list_sort(list(face_id)) AS face_ids, count(*) AS n
FROM occ GROUP BY log_date, chat_group
"""
)

LOG_FACE_REPORT_SQL = (
    "WITH" + DELIVERED_LINES_SQL + _OCCURRENCES_SQL
    + """
SELECT log_date, chat_group, face_id, count(*) AS frequency FROM occ WHERE message <> 'null'
GROUP BY log_date, chat_group, face_id
"""
)

UNKNOWN_FACES_SQL = (
    "WITH" + DELIVERED_LINES_SQL + _OCCURRENCES_SQL + "," + _CATALOG_SQL
    + """
SELECT face_id, count(*) AS occurrences, count(DISTINCT (log_file, line_no)) AS messages,
       count(DISTINCT chat_group) AS groups
FROM occ WHERE TRY_CAST(face_id AS BIGINT) NOT IN (SELECT face_int FROM catalog)
GROUP BY face_id
"""
)

FACE_BY_SENDER_SQL = (
    "WITH" + DELIVERED_LINES_SQL + _OCCURRENCES_SQL
    + """,
per AS (SELECT sender, face_id, count(*) AS n FROM occ WHERE sender IS NOT NULL GROUP BY sender, face_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sender ORDER BY n DESC, CAST(face_id AS HUGEINT), length(face_id)) AS r
  FROM per
)
SELECT sender, sum(n) AS faces, count(*) AS distinct_faces,
       max(CASE WHEN r = 1 THEN face_id END) AS top_face, max(CASE WHEN r = 1 THEN n END) AS top_count
FROM ranked GROUP BY sender
"""
)
