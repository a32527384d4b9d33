"""Recurring problems of the bot, from the warnings and errors in its log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions import patterns as P
from chatlens.operators.logs import BLOCK_LINES, first_deliveries
from chatlens.sources import tables

QUIET_LEVELS = ["INFO", "DEBUG"]


def template(text: Column | str) -> Column:
    """``text`` with every run of ASCII digits as ``#``, so that repeats of one problem are equal."""
    return F.regexp_replace(text, "[0-9]+", "#")


def log_entries(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per entry of any level: ``level, at, text, instance`` of its opening line and ``last_line``.

    ``last_line`` is the last line after it, up to the next entry of the file,
    that is not blank. Lines are compared within blocks of a file; only the
    first lines of a block, which may belong to an entry of an earlier one, and
    its last entry are then put together by file.
    """
    line = F.col("line")
    opens = line.rlike(P.ENTRY)
    read = lines.select(
        "log_file",
        "line_no",
        "shipped_at",
        "instance",
        F.when(opens, F.regexp_extract(line, P.ENTRY, 2)).alias("level"),
        # An entry of a quiet level only ends the one before; its text is not needed.
        F.when(~opens | ~F.regexp_extract(line, P.ENTRY, 2).isin(QUIET_LEVELS), line).alias("line"),
    )
    own = Window.partitionBy("log_file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    head = F.when(F.col("level").isNotNull(), F.col("line_no"))
    marked = first_deliveries(read, block_lines).withColumn("head", F.max(head).over(own))
    opening = F.when(F.col("level").isNotNull(), F.struct("level", "line", "instance"))
    further = F.when(F.col("level").isNull() & F.col("line").rlike(r"(?U)\S"), F.struct("line_no", "line"))
    pieces = marked.groupBy("log_file", "block", "head").agg(F.max(opening).alias("opening"), F.max(further).alias("further"))

    # Lines before a block's first entry, and the last entry of a block, which they may belong to.
    last = F.max("head").over(Window.partitionBy("log_file", "block"))
    pieces = pieces.withColumn("edge", F.col("head").isNull() | (F.col("head") == last))
    in_file = Window.partitionBy("log_file").orderBy("block", F.asc_nulls_first("head")).rowsBetween(Window.unboundedPreceding, 0)
    joined = (
        pieces.where("edge")
        .withColumn("head", F.max("head").over(in_file))
        .where("head is not null")
        .groupBy("log_file", "head")
        .agg(F.max("opening").alias("opening"), F.max("further").alias("further"))
    )
    whole = pieces.where("not edge").select("opening", "further").union(joined.select("opening", "further"))
    return whole.select(
        "opening.level",
        F.regexp_extract("opening.line", P.ENTRY, 1).alias("at"),
        F.regexp_replace("opening.line", P.ENTRY, "").alias("text"),
        "opening.instance",
        F.col("further.line").alias("last_line"),
    )


def bot_incidents(spark: SparkSession, data_dir: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Warnings and errors grouped into problems, with how often, where and when each came up.

    Entries are alike when level, opening text and last line (where a stack
    trace names its exception) agree apart from numbers.
    """
    entries = log_entries(tables.read_log_lines(spark, data_dir), block_lines).where(~F.col("level").isin(QUIET_LEVELS))
    return entries.groupBy("level", template("text").alias("problem"), template("last_line").alias("cause")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("instance").alias("instances"),
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
    )
