"""Activity jobs: volumes per group, day and hour, top senders, floods, duplicates, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.functions.text import last_number, log_time_utc, member_name, member_no, trailing_msg_id
from chatlens.operators import logs as L
from chatlens.plans.cleaning import DELIVERED_LINES_SQL
from chatlens.plans.common import messages, records
from chatlens.sources import tables


def group_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and group: messages, distinct senders, messages with faces, characters."""
    msgs = messages(spark, data_dir)
    has_face = F.col("message").contains("[CQ:face,id=") & F.col("message").rlike(P.FACE)
    return msgs.groupBy("log_date", "chat_group").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("sender").alias("senders"),
        F.count(F.when(has_face, 1)).alias("face_messages"),
        F.sum(F.length("message")).cast("bigint").alias("chars"),
    )


def top_senders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most active senders of each group, ties by sender text."""
    msgs = messages(spark, data_dir).where(F.col("chat_group").isNotNull() & F.col("sender").isNotNull())
    counts = msgs.groupBy("chat_group", "sender").agg(F.count(F.lit(1)).alias("messages"))
    order = Window.partitionBy("chat_group").orderBy(F.col("messages").desc(), F.col("sender"))
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
    return ranked.select("chat_group", "rank", "sender", "messages")


def bot_reply_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and group: records the bot sent, records it received, and the sent share."""
    recs = records(spark, data_dir).where(F.col("sender").isNotNull())
    out = recs.groupBy("log_date", "chat_group").agg(
        F.count(F.when(F.col("sender") == "self", 1)).alias("sent"),
        F.count(F.when(F.col("sender") != "self", 1)).alias("received"),
    )
    return out.withColumn("sent_share", F.col("sent") / (F.col("sent") + F.col("received")))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts per group and hour of day, with the number of distinct days."""
    msgs = messages(spark, data_dir).where(F.col("log_time").rlike(P.LOG_TIME))
    hour = F.substring("log_time", 13, 2).try_cast("int")
    timed = msgs.withColumn("hour", hour).where(F.col("hour").between(0, 23))
    return timed.groupBy("chat_group", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct(F.substring("log_time", 2, 10)).alias("days")
    )


def _received_with_ids(spark: SparkSession, data_dir: str, spaced: bool = True) -> DataFrame:
    recs = records(spark, data_dir).where(F.col("sender").isNotNull() & (F.col("sender") != "self"))
    return recs.withColumn("msg_id", trailing_msg_id("message", spaced=spaced)).where(F.col("msg_id").isNotNull())


def cross_instance_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Received messages logged in two or more files, by group and message id."""
    recs = _received_with_ids(spark, data_dir)
    per_key = recs.groupBy("chat_group", "msg_id").agg(
        F.array_sort(F.collect_set("log_file")).alias("files"),
        F.count_distinct("message").alias("_texts"),
    )
    out = per_key.withColumn("copies", F.size("files").cast("bigint")).where(F.col("copies") >= 2)
    return out.select("chat_group", "msg_id", "copies", "files", (F.col("_texts") == 1).alias("same_text"))


def late_lines(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Per file: lines first delivered more than ``hours`` after they were written.

    A line's writing time is its bracketed time read as UTC, else its file's
    day at midnight UTC.
    """
    lines = L.dedupe_deliveries(tables.read_log_lines(spark, data_dir), with_stats=True)
    stamp = F.regexp_extract("line", r"^(\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\])", 1)
    written = F.coalesce(
        F.unix_micros(log_time_utc(stamp)) / F.lit(1e6),
        F.unix_date("log_date").cast("double") * F.lit(86400.0),
    )
    delay = (F.unix_micros("first_shipped_at") / F.lit(1e6) - written) / F.lit(3600.0)
    late = lines.withColumn("_delay", delay).where(F.col("_delay") > hours)
    return late.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max("_delay").alias("max_delay_hours"),
        F.min("line_no").alias("first_late_line_no"),
    )


def flood_detection(spark: SparkSession, data_dir: str, min_repeats: int = 3) -> DataFrame:
    """Senders posting the same text at least ``min_repeats`` times in one group on one day."""
    msgs = messages(spark, data_dir).where(
        F.col("chat_group").isNotNull() & F.col("sender").isNotNull() & (F.col("message") != "")
    )
    counts = msgs.groupBy("log_date", "chat_group", "sender", "message").agg(F.count(F.lit(1)).alias("repeats"))
    return counts.where(F.col("repeats") >= min_repeats)


def _system_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """System lines, one delivery each, with kind, group, member text and bracketed time."""
    lines = L.dedupe_deliveries(tables.read_log_lines(spark, data_dir))
    text = F.col("line")
    system = lines.where(text.contains("] [INFO]: ") & text.rlike(P.SYSTEM))
    kind = (
        F.when(text.rlike(P.UPLOAD), "upload").when(text.rlike(P.JOIN), "join").when(text.rlike(P.LEAVE), "leave")
    )
    typed = system.withColumn("kind", kind)

    def field(upload: int, join: int, leave: int):
        k = F.col("kind")
        return (
            F.when(k == "upload", F.regexp_extract(text, P.UPLOAD, upload))
            .when(k == "join", F.regexp_extract(text, P.JOIN, join))
            .when(k == "leave", F.regexp_extract(text, P.LEAVE, leave))
        )

    return typed.select(
        "log_file",
        "line_no",
        "log_date",
        "kind",
        field(1, 1, 1).alias("log_time"),
        field(2, 3, 3).alias("chat_group"),
        field(3, 2, 2).alias("member"),
    )


def system_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and group: member joins, leaves, file uploads and distinct members involved."""
    events = _system_lines(spark, data_dir)
    return events.groupBy("log_date", "chat_group").agg(
        F.count(F.when(F.col("kind") == "join", 1)).alias("joins"),
        F.count(F.when(F.col("kind") == "leave", 1)).alias("leaves"),
        F.count(F.when(F.col("kind") == "upload", 1)).alias("uploads"),
        F.count_distinct("member").alias("distinct_members"),
    )


def markup_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inline-code type: occurrences in received records and in their clean messages."""
    recs = records(spark, data_dir).where(F.col("sender").isNotNull() & (F.col("sender") != "self"))
    cleaned = L.scrub_records(recs.withColumnRenamed("message", "raw").withColumn("message", F.col("raw")))
    passes = ~F.col("message").contains("[CQ:json,") & (F.col("message") != "")
    codes = cleaned.select(
        F.regexp_extract_all("raw", F.lit(P.ANY_CODE), 1).alias("_seen"),
        F.when(passes, F.regexp_extract_all("message", F.lit(P.ANY_CODE), 1)).otherwise(F.array()).alias("_kept"),
    )
    seen = codes.select(F.explode("_seen").alias("code_type")).groupBy("code_type").agg(F.count(F.lit(1)).alias("seen"))
    kept = codes.select(F.explode("_kept").alias("code_type")).groupBy("code_type").agg(F.count(F.lit(1)).alias("kept"))
    out = seen.join(kept, "code_type", "left")
    return out.select("code_type", "seen", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))


def group_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of groups sharing senders: shared senders and Jaccard similarity of the sender sets.

    Pairs come from a self-join of distinct ``(group, sender)`` on sender, so
    each sender yields pairs only among the groups it posts in.
    """
    members = (
        messages(spark, data_dir)
        .where(F.col("chat_group").isNotNull() & F.col("sender").isNotNull())
        .select("chat_group", "sender")
        .distinct()
    )
    sizes = members.groupBy("chat_group").agg(F.count(F.lit(1)).alias("_size"))
    a = members.select(F.col("chat_group").alias("group_a"), "sender")
    b = members.select(F.col("chat_group").alias("group_b"), "sender")
    pairs = a.join(b, "sender").where(F.col("group_a") < F.col("group_b"))
    shared = pairs.groupBy("group_a", "group_b").agg(F.count(F.lit(1)).alias("shared"))
    sa = sizes.select(F.col("chat_group").alias("group_a"), F.col("_size").alias("_sa"))
    sb = sizes.select(F.col("chat_group").alias("group_b"), F.col("_size").alias("_sb"))
    out = shared.join(sa, "group_a").join(sb, "group_b")
    jaccard = F.col("shared") / (F.col("_sa") + F.col("_sb") - F.col("shared"))
    return out.select("group_a", "group_b", "shared", jaccard.alias("jaccard"))


def member_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file member facts from clean messages and system lines.

    One row per ``(chat_group, member_no, log_file)``: the latest name with its
    time, first and last seen times, and message, join and leave counts.
    Senders without a trailing number are left out.
    """
    msgs = messages(spark, data_dir).select(
        "chat_group", "log_file", "log_time", F.col("sender").alias("member"), F.lit("message").alias("kind")
    )
    events = _system_lines(spark, data_dir).select("chat_group", "log_file", "log_time", "member", "kind")
    both = msgs.unionByName(events).withColumn("member_no", member_no("member")).where(
        F.col("member_no").isNotNull() & F.col("chat_group").isNotNull()
    )
    named = both.withColumn("_name", member_name("member"))
    return named.groupBy("chat_group", "member_no", "log_file").agg(
        F.max(F.struct("log_time", "_name")).alias("_last"),
        F.min("log_time").alias("first_seen"),
        F.max("log_time").alias("last_seen"),
        F.count(F.when(F.col("kind") == "message", 1)).alias("messages"),
        F.count(F.when(F.col("kind") == "join", 1)).alias("joins"),
        F.count(F.when(F.col("kind") == "leave", 1)).alias("leaves"),
    )


def member_registry(events: DataFrame) -> DataFrame:
    """Per-file member facts folded into one row per ``(chat_group, member_no)``."""
    out = events.groupBy("chat_group", "member_no").agg(
        F.max("_last").alias("_last"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").cast("bigint").alias("messages"),
        F.sum("joins").cast("bigint").alias("joins"),
        F.sum("leaves").cast("bigint").alias("leaves"),
    )
    return out.select(
        "chat_group",
        "member_no",
        F.col("_last._name").alias("last_name"),
        "first_seen",
        "last_seen",
        "messages",
        "joins",
        "leaves",
    )


def member_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the members who first spoke in a group in one week still speak in each later week.

    Returns ``chat_group, cohort_week, week_no, members, active, rate`` with
    weeks named by their Monday and counted from the cohort's own, up to the
    last week of the log; weeks without activity have rows too.
    """
    msgs = messages(spark, data_dir).where("chat_group is not null")
    week = F.trunc("log_date", "week")
    seen = msgs.select("chat_group", last_number("sender").alias("member"), week.alias("week")).where("member is not null").distinct()
    first = seen.groupBy("chat_group", "member").agg(F.min("week").alias("cohort_week"))
    since = (F.date_diff("week", "cohort_week") / 7).cast("int")
    active = seen.join(first, ["chat_group", "member"]).groupBy("chat_group", "cohort_week", since.alias("week_no")).agg(F.count("*").alias("active"))
    size = active.where("week_no = 0").select("chat_group", "cohort_week", F.col("active").alias("members"))
    last = tables.read_log_lines(spark, data_dir).agg(F.max(week)).first()[0]
    weeks = F.sequence(F.lit(0), (F.date_diff(F.lit(last), "cohort_week") / 7).cast("int"))
    every = size.select("*", F.explode(weeks).alias("week_no"))
    counted = every.join(active, ["chat_group", "cohort_week", "week_no"], "left").fillna(0, ["active"])
    return counted.select("chat_group", "cohort_week", "week_no", "members", "active", (F.col("active") / F.col("members")).alias("rate"))


# Reference SQL for DuckDB; see cleaning.py for the shared log CTEs.
GROUP_DAILY_ACTIVITY_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r"""
SELECT log_date, chat_group, count(*) AS messages, count(DISTINCT sender) AS senders,
       count(*) FILTER (WHERE regexp_matches(message, '\[CQ:face,id=[0-9]+\]')) AS face_messages,
       sum(length(message)) AS chars
FROM clean GROUP BY log_date, chat_group
"""
)

TOP_SENDERS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + """, c AS (
  SELECT chat_group, sender, count(*) AS messages FROM clean
  WHERE chat_group IS NOT NULL AND sender IS NOT NULL GROUP BY chat_group, sender
), r AS (SELECT *, row_number() OVER (PARTITION BY chat_group ORDER BY messages DESC, sender) AS rank FROM c)
SELECT chat_group, rank, sender, messages FROM r WHERE rank <= 10
"""
)

BOT_REPLY_VOLUME_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + """
SELECT log_date, chat_group, count(*) FILTER (WHERE sender = 'self') AS sent,
       count(*) FILTER (WHERE sender <> 'self') AS received,
       (count(*) FILTER (WHERE sender = 'self')) / count(*) AS sent_share
FROM stitched WHERE sender IS NOT NULL GROUP BY log_date, chat_group
"""
)

HOURLY_ACTIVITY_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r"""
SELECT chat_group, CAST(substr(log_time, 13, 2) AS INTEGER) AS hour, count(*) AS messages,
       count(DISTINCT substr(log_time, 2, 10)) AS days
FROM clean WHERE regexp_matches(log_time, '^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\]$')
  AND CAST(substr(log_time, 13, 2) AS INTEGER) BETWEEN 0 AND 23
GROUP BY 1, 2
"""
)

CROSS_INSTANCE_DUPLICATES_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", ids AS (
  SELECT *, CAST(regexp_extract(message, ' \((-?[0-9]+)\)$', 1) AS BIGINT) AS msg_id FROM stitched
  WHERE sender IS NOT NULL AND sender <> 'self' AND regexp_matches(message, ' \((-?[0-9]+)\)$')
)
SELECT chat_group, msg_id, count(DISTINCT log_file) AS copies,
       list_sort(list(DISTINCT log_file)) AS files, count(DISTINCT message) = 1 AS same_text
FROM ids GROUP BY chat_group, msg_id HAVING count(DISTINCT log_file) >= 2
"""
)

FLOOD_DETECTION_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + """
SELECT log_date, chat_group, sender, message, count(*) AS repeats FROM clean
WHERE chat_group IS NOT NULL AND sender IS NOT NULL AND message <> ''
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
"""
)

LATE_LINES_SQL = r"""
WITH d AS (
  SELECT log_file, line_no, arg_min(line, shipped_at) AS line, arg_min(log_date, shipped_at) AS log_date,
         min(shipped_at) AS first_ship
  FROM log_lines GROUP BY log_file, line_no
), w AS (
  SELECT *, coalesce(
      epoch(try_strptime(regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]', 1), '%Y-%m-%d %H:%M:%S')),
      epoch(CAST(log_date AS TIMESTAMP))) AS written
  FROM d
), x AS (SELECT *, (epoch(first_ship) - written) / 3600.0 AS delay FROM w)
SELECT log_file, count(*) AS late_lines, max(delay) AS max_delay_hours, min(line_no) AS first_late_line_no
FROM x WHERE delay > 24 GROUP BY log_file
"""

GROUP_MEMBER_OVERLAP_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + """, m AS (SELECT DISTINCT chat_group, sender FROM clean WHERE chat_group IS NOT NULL AND sender IS NOT NULL),
s AS (SELECT chat_group, count(*) AS n FROM m GROUP BY chat_group),
p AS (SELECT a.chat_group AS group_a, b.chat_group AS group_b, count(*) AS shared
      FROM m a JOIN m b ON a.sender = b.sender AND a.chat_group < b.chat_group GROUP BY 1, 2)
SELECT group_a, group_b, shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.chat_group = group_a JOIN s sb ON sb.chat_group = group_b
"""
)

SYSTEM_EVENT_COUNTS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", sys AS (
  SELECT log_date, line,
    CASE WHEN regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: 群 S+ 内 .+ 上传了文件: ') THEN 'upload'
         WHEN regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 S+ 进入了群 ') THEN 'join'
         ELSE 'leave' END AS kind
  FROM dedup WHERE regexp_matches(line, '(?s)^\[S+ S+\] \[INFO\]: (群 S+ 内 .+ 上传了文件: |新成员 S+ 进入了群 |成员 S+ 离开了群 ).')
), ev AS (
  SELECT log_date, kind,
    CASE kind WHEN 'upload' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 群 (S+) 内 (.+) 上传了文件: ', 1)
              WHEN 'join' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 (S+) 进入了群 (.*)$', 2)
              ELSE regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 成员 (S+) 离开了群 (.*)$', 2) END AS chat_group,
    CASE kind WHEN 'upload' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 群 (S+) 内 (.+) 上传了文件: ', 2)
              WHEN 'join' THEN regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 新成员 (S+) 进入了群 ', 1)
              ELSE regexp_extract(line, '(?s)^\[S+ S+\] \[INFO\]: 成员 (S+) 离开了群 ', 1) END AS member
  FROM sys
)
SELECT log_date, chat_group, count(*) FILTER (WHERE kind = 'join') AS joins, count(*) FILTER (WHERE kind = 'leave') AS leaves,
       count(*) FILTER (WHERE kind = 'upload') AS uploads, count(DISTINCT member) AS distinct_members
FROM ev GROUP BY log_date, chat_group
""".replace("S+", r"[^\t\n\x0B\f\r\x{85}\p{Z}]+")
)

MARKUP_TYPE_COUNTS_SQL = (
    "WITH" + DELIVERED_LINES_SQL
    + r""", recs AS (SELECT * FROM scrubbed WHERE sender IS NOT NULL AND sender <> 'self'),
seen_codes AS (
  SELECT unnest(regexp_extract_all(raw_message, '\[CQ:([\pL\pN_]+)(\]|,[^\]]*\])', 1)) AS code_type FROM recs
), kept_codes AS (
  SELECT unnest(regexp_extract_all(message, '\[CQ:([\pL\pN_]+)(\]|,[^\]]*\])', 1)) AS code_type FROM recs
  WHERE message <> '' AND NOT contains(message, '[CQ:json,')
), s AS (SELECT code_type, count(*) AS seen FROM seen_codes GROUP BY 1),
k AS (SELECT code_type, count(*) AS kept FROM kept_codes GROUP BY 1)
SELECT s.code_type, s.seen, coalesce(k.kept, 0) AS kept FROM s LEFT JOIN k USING (code_type)
"""
)
