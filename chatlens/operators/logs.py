"""Operators that turn delivered log lines into whole, clean message records.

The chain is ``parse_lines -> first_deliveries -> stitch_lines -> scrub_records
-> filter_messages``, without system events; :func:`clean_logs` runs it.

Stitching is order-dependent: a continuation line belongs to the record whose
header precedes it in the same file. A window over whole files would put a
hot file into one task, so lines are clustered by ``(log_file, block)``, where
a block is a fixed range of line numbers. That one shuffle serves to drop
repeated deliveries, to find each line's header by a running maximum, and to
join the lines of a record. Only the first and last piece of each block, which
may belong to a record of another block, are then put together by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.functions.text import scrub_message

# Lines per stitching block. Bounds the rows a task sorts for one block and the
# pieces one record can be split into.
BLOCK_LINES = 1 << 16

# Lines that one task sorts on average, however long the log.
TASK_LINES = 8 * BLOCK_LINES

# What stands between the sender and the message of a received header.
SAYS = " 的消息: "

RECORD_COLUMNS = ["log_file", "line_no", "log_time", "chat_group", "sender", "message"]


def dedupe_deliveries(lines: DataFrame, with_stats: bool = False) -> DataFrame:
    """One row per ``(log_file, line_no)``, carrying its earliest delivery.

    Rows equal in file, line and ``shipped_at`` are copies of one delivery, so
    the earliest row is well defined. The aggregation combines copies on the
    map side before the shuffle, so a file delivered many times costs no more
    than its distinct lines downstream. With ``with_stats`` it adds
    ``first_shipped_at`` and ``deliveries`` (distinct ``shipped_at`` values).
    """
    first = F.min_by(F.struct("line", "log_date", "instance"), "shipped_at").alias("_first")
    aggs = [first]
    if with_stats:
        aggs += [
            F.min("shipped_at").alias("first_shipped_at"),
            F.count_distinct("shipped_at").alias("deliveries"),
        ]
    out = lines.groupBy("log_file", "line_no").agg(*aggs)
    cols = [
        "log_file",
        "line_no",
        F.col("_first.line").alias("line"),
        F.col("_first.log_date").alias("log_date"),
        F.col("_first.instance").alias("instance"),
    ]
    if with_stats:
        cols += ["first_shipped_at", "deliveries"]
    return out.select(*cols)


def first_deliveries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The earliest delivery of every line, with the line's ``block`` and without ``shipped_at``.

    Equals :func:`dedupe_deliveries`, but leaves the lines clustered and sorted
    for the steps that follow.
    """
    blocked = _clustered(lines.withColumn("block", _block(F.col("line_no"), block_lines)), lines.count())
    order = Window.partitionBy("log_file", "block").orderBy("line_no", "shipped_at")
    fresh = F.col("_before").isNull() | (F.col("_before") != F.col("line_no"))
    return blocked.withColumn("_before", F.lag("line_no").over(order)).where(fresh).drop("_before", "shipped_at")


def _clustered(blocked: DataFrame, n_lines: int) -> DataFrame:
    """Lines of a long log, clustered by block in more partitions than the session's, so that no task grows with the log."""
    parts = -(-n_lines // TASK_LINES)
    usual = int(blocked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocked.repartition(parts, "log_file", "block") if parts > usual else blocked


def drop_system_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Drop file upload, member join and member leave lines."""
    return lines.where(~_is_system(F.col(line)))


def _is_system(line: Column) -> Column:
    # The cheap substring tests guard the regular expression.
    return (_opens(line, "群 ") | _opens(line, "新成员 ") | _opens(line, "成员 ")) & line.rlike(P.SYSTEM)


def _opens(line: Column, words: str) -> Column:
    return line.contains(f"] [INFO]: {words}")


def parse_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify lines as sent header, received header or continuation.

    Adds ``kind``, ``log_time``, ``chat_group``, ``sender`` and ``message``.
    A sent header gets sender ``self``; a received header takes the sender as
    the longest text before `` 的消息: ``. Any other line, blank included, has
    null header fields and is its own ``message``. The ``line`` column is
    dropped.
    """
    text = F.col(line)
    sent = _opens(text, "发送群 ") & text.rlike(P.SENT_TEST)
    received = _opens(text, "收到群 ") & ~sent & text.rlike(P.RECEIVED_TEST)
    kind = F.when(sent, "sent").when(received, "received").otherwise("continuation")
    parsed = lines.withColumn("kind", kind)

    # No field before the sender holds a space, so counting spaces finds the fields of
    # a header once its kind is known, without matching the whole line for each.
    header = F.col("kind") != "continuation"
    rest = _after(text, F.substring_index(text, " ", 6), 1)
    body = F.substring_index(rest, SAYS, -1)
    # A line that ends like a sender's label has its message after an earlier one.
    plain = ~text.endswith(SAYS)
    sender = F.left(rest, F.length(rest) - F.length(body) - len(SAYS))
    return parsed.select(
        *[c for c in lines.columns if c != line],
        "kind",
        F.when(header, F.substring_index(text, " ", 2)).alias("log_time"),
        F.when(header, F.substring_index(F.substring_index(text, " ", 5), " ", -1)).alias("chat_group"),
        F.when(F.col("kind") == "sent", "self")
        .when(F.col("kind") == "received", F.when(plain, sender).otherwise(F.regexp_extract(text, P.RECEIVED, 3)))
        .alias("sender"),
        F.when(F.col("kind") == "sent", rest)
        .when(F.col("kind") == "received", F.when(plain, body).otherwise(F.regexp_extract(text, P.RECEIVED, 4)))
        .otherwise(text)
        .alias("message"),
    )


def _after(text: Column, start: Column, more: int) -> Column:
    """What follows ``start`` and ``more`` characters in ``text``."""
    return F.right(text, F.length(text) - F.length(start) - more)


def _block(line_no: Column, block_lines: int) -> Column:
    return F.floor(line_no / F.lit(block_lines)).cast("bigint")


def stitch_lines(parsed: DataFrame, across_files: bool = False, block_lines: int | None = None) -> DataFrame:
    """Join continuation lines to the header before them, in line order.

    ``parsed`` holds ``log_file, line_no, kind, log_time, chat_group, sender,
    message, log_date`` and ``instance``, and may hold the ``block`` that
    :func:`first_deliveries` gave; ``block_lines`` sets other blocks. Within
    each file, or with ``across_files`` within each instance's files in name
    order, every header starts a record and each continuation joins the record
    before it. Continuations before the first header form one record with null
    header fields. Returns one row per record: ``log_file``, ``line_no`` and
    ``block`` of its first line, the header fields, the messages of its lines
    concatenated in order with no separator, ``n_lines`` and ``log_date``.
    """
    if block_lines or "block" not in parsed.columns:
        parsed = parsed.withColumn("block", _block(F.col("line_no"), block_lines or BLOCK_LINES))
    own = Window.partitionBy("log_file", "block")
    header = F.when(F.col("kind") != "continuation", F.col("line_no"))
    marked = parsed.withColumn("_head", F.max(header).over(own.orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)))
    # File properties become keys, so that both branches below need the same
    # columns and Spark shuffles the lines once for the two.
    marked = marked.withColumns({"_last": F.max(header).over(own), **{c: F.max(c).over(own) for c in ("instance", "log_date")}})

    def joined(*order: str) -> Column:
        parts = F.array_sort(F.collect_list(F.struct(*order, "message")))
        return F.array_join(F.transform(parts, lambda p: p["message"]), "").alias("message")

    fields = [F.max(c).alias(c) for c in ("log_time", "chat_group", "sender")]
    pieces = marked.groupBy("instance", "log_file", "log_date", "block", "_head", "_last").agg(
        F.min("line_no").alias("line_no"), *fields, joined("line_no"), F.count(F.lit(1)).alias("n_lines")
    )
    inner = (F.col("_head") != F.col("_last")) & F.col("_head").isNotNull()

    # At most two pieces of each block: the lines before its first header, and
    # its last record, which those of later blocks may continue.
    edges = pieces.where(~F.coalesce(inner, F.lit(False)))
    sequence = "instance" if across_files else "log_file"
    so_far = Window.partitionBy(sequence).orderBy("log_file", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.when(F.col("_head").isNotNull(), F.struct("log_file", "line_no"))
    place = F.struct("log_file", "line_no", "block", "log_date")
    whole = (
        edges.withColumn("_record", F.max(starts).over(so_far))
        .groupBy(sequence, "_record")
        .agg(F.min(place).alias("_place"), *fields, joined("log_file", "line_no"), F.sum("n_lines").alias("n_lines"))
    )
    columns = ["log_time", "chat_group", "sender", "message", "n_lines"]
    return pieces.where(inner).select("log_file", "line_no", *columns, "log_date", "block").union(
        whole.select("_place.log_file", "_place.line_no", *columns, "_place.log_date", "_place.block")
    )


def scrub_records(records: DataFrame) -> DataFrame:
    """Cut the id trailer, remove non-face markup and every U+0020, in that order."""
    return records.withColumn("message", scrub_message("message"))


def filter_messages(df: DataFrame) -> DataFrame:
    """Drop the bot's own messages, empty ones and any still holding a JSON card.

    The sender test is null-safe: a record with no header is kept.
    """
    return df.where(
        ~F.col("sender").eqNullSafe("self") & (F.col("message") != "") & ~F.col("message").contains("[CQ:json,")
    )


def parsed_lines(log_lines: DataFrame) -> DataFrame:
    """Delivered lines to parsed, non-system lines with one delivery each."""
    marked = log_lines.withColumn("_system", _is_system(F.col("line")))
    return first_deliveries(parse_lines(marked)).where(~F.col("_system")).drop("_system")


def kept_lines(log_lines: DataFrame) -> DataFrame:
    """``log_file, line_no, block`` of every delivered non-system line."""
    marked = log_lines.select("log_file", "line_no", "shipped_at", _is_system(F.col("line")).alias("_system"))
    return first_deliveries(marked).where(~F.col("_system")).drop("_system")


def stitched_records(log_lines: DataFrame, across_files: bool = False) -> DataFrame:
    """Delivered lines to raw records, before scrubbing and filtering."""
    return stitch_lines(parsed_lines(log_lines), across_files=across_files)


def clean_records(records: DataFrame) -> DataFrame:
    """Raw records to clean messages: :func:`scrub_records`, then :func:`filter_messages`.

    Spark would scrub a message again for each condition on it, so the conditions
    are put to the one scrubbed text.
    """
    kept = F.filter(F.array(scrub_message("message")), lambda m: (m != "") & ~m.contains("[CQ:json,"))
    others = [c for c in records.columns if c != "message"]
    received = records.where(~F.col("sender").eqNullSafe("self"))
    return received.select(*others, F.explode(kept).alias("message")).select(*records.columns)


def clean_lines(lines: DataFrame, across_files: bool = False) -> DataFrame:
    """Numbered lines read once each (for example from text files) to clean messages.

    ``lines`` holds ``log_file, line_no, line`` and optionally ``log_date``
    and ``instance``; no delivery dedupe is needed.
    """
    for name, value in (("log_date", F.lit(None).cast("date")), ("instance", F.lit(None).cast("string"))):
        if name not in lines.columns:
            lines = lines.withColumn(name, value)
    return clean_records(stitch_lines(parse_lines(drop_system_events(lines)), across_files=across_files))


def clean_logs(log_lines: DataFrame) -> DataFrame:
    """Delivered log lines to the clean message table.

    Returns ``log_file, line_no, log_time, chat_group, sender, message`` plus
    ``log_date``, ``n_lines`` and ``block`` for downstream jobs.
    """
    return clean_records(stitched_records(log_lines))


def number_lines(lines: DataFrame, block_lines: int | None = None) -> DataFrame:
    """A global 0-based index over lines in ``(log_file, line_no)`` order.

    Lines are numbered within blocks of a file, those that ``lines`` has or
    others of ``block_lines``; per-block counts, one small row per block, give
    each block's offset by a running sum.
    """
    if block_lines or "block" not in lines.columns:
        lines = lines.withColumn("block", _block(F.col("line_no"), block_lines or BLOCK_LINES))
    own = Window.partitionBy("log_file", "block").orderBy("line_no")
    # The join below asks for keys that are not null. Asking both its sides for
    # them here lets Spark shuffle the lines once for the two.
    within = lines.where("log_file is not null and block is not null").select("log_file", "block", "line_no")
    counts = within.groupBy("log_file", "block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("log_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("log_file", "block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return within.withColumn("_k", F.row_number().over(own) - 1).join(offsets, ["log_file", "block"]).select(
        "log_file", "line_no", (F.col("_off") + F.col("_k")).cast("bigint").alias("idx")
    )
