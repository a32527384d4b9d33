"""Text and CSV sources and sinks.

Raw logs are plain UTF-8 text, one ``YYYY-MM-DD.log`` file per bot instance
and day. The cleaned export and the word counts are headerless CSV. CSV is
written and read with edge white space kept, so a tab-only message survives a
round trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.sources.tables import MESSAGES_SCHEMA

# CSV options that keep every value exactly as written: no trimming of edge
# white space, quotes escaped by doubling, and values may span lines. Writing
# puts an empty string as "" and a null as nothing.
CSV_EXACT = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

# Reading adds a null marker no text holds, so only an unquoted empty field
# reads as null and a quoted "" stays an empty string.
CSV_READ = {**CSV_EXACT, "nullValue": "\u0001"}

# What stands for line breaks, and for itself, in an export of one line per row.
LINE_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}


def scan_logs(spark: SparkSession, glob: str) -> DataFrame:
    """Every matching text log, one row per physical line, blank lines kept.

    Returns ``log_file, line_no, line, log_date, instance``: ``line_no`` is
    the 1-based position of the line in its file, computed from each line's
    byte offset, so it holds however the files are split. ``log_date`` comes
    from the file name and ``instance`` from its folder.
    """
    raw = spark.read.option("lineSep", "\n").text(glob).select(
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mono_id"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    # Lines are numbered within the blocks that the files are read in, and each
    # block starts after the lines of the blocks before it.
    counts = raw.groupBy("log_file", "block_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("log_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("log_file", "block_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("log_file", "block_start").orderBy("mono_id")
    numbered = raw.withColumn("_k", F.row_number().over(order)).join(starts, ["log_file", "block_start"])
    return numbered.select(
        "log_file",
        (F.col("_before") + F.col("_k")).cast("bigint").alias("line_no"),
        "line",
        F.try_to_date(F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2})\.log$", 1)).alias("log_date"),
        F.regexp_extract("log_file", r"([^/]+)/[^/]+$", 1).alias("instance"),
    )


def scan_log_day(spark: SparkSession, log_dir: str, day: str) -> DataFrame:
    """One day's text logs, chosen by file name, across all instances."""
    return scan_logs(spark, f"{log_dir.rstrip('/')}/*/{day}.log")


def _escaped(name: str) -> Column:
    text = F.col(name)
    for character, sign in LINE_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(sign))
    return text.alias(name)


def _unescaped(name: str) -> Column:
    # Split at escaped backslashes first, as one may stand before an n or r.
    parts = F.split(name, r"\\\\")
    plain = F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.array_join(plain, "\\").alias(name)


def write_messages(df: DataFrame, path: str, one_line: bool = False) -> None:
    """Write time, group, sender and message as a headerless CSV, overwriting ``path``.

    With ``one_line`` line breaks within values are written as ``\\n`` and
    ``\\r`` and backslashes doubled. A large file of this form can be read by
    many tasks, as every line break ends a row.
    """
    columns = MESSAGES_SCHEMA.fieldNames()
    (
        df.select(*[_escaped(c) if one_line else c for c in columns])
        .write.mode("overwrite")
        .options(**CSV_EXACT)
        .csv(path)
    )


def scan_messages(spark: SparkSession, path: str, one_line: bool = False) -> DataFrame:
    """Read a headerless four-column message CSV as declared strings.

    ``one_line`` is for exports written with it, whose files Spark can split.
    """
    rows = spark.read.schema(MESSAGES_SCHEMA).options(**CSV_READ | ({"multiLine": "false"} if one_line else {})).csv(path)
    return rows.select(*map(_unescaped, rows.columns)) if one_line else rows


def write_frequencies(df: DataFrame, path: str) -> None:
    """Write ``word, frequency`` rows as a headerless CSV, overwriting ``path``."""
    (
        df.select("word", "frequency")
        .write.mode("overwrite")
        .options(**CSV_EXACT)
        .csv(path)
    )


def write_word_list(df: DataFrame, path: str, column: str = "word") -> None:
    """Write one word per line as text, overwriting ``path``.

    Null words are skipped; a word holding a newline would read back as two.
    """
    (
        df.select(F.col(column).alias("value"))
        .where(F.col("value").isNotNull())
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def scan_word_file(spark: SparkSession, path: str) -> DataFrame:
    """A word file as ``entry, line_no`` rows, one per line, untrimmed.

    Text rather than CSV, as entries hold commas and quotes. ``line_no`` counts
    lines within each file; a folder of several files gives ``file`` too.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mono_id"),
        F.col("value").alias("entry"),
    )
    order = Window.partitionBy("file").orderBy("block_start", "mono_id")
    return raw.select("file", "entry", F.row_number().over(order).cast("bigint").alias("line_no"))
