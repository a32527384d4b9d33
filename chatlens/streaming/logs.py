"""Structured Streaming over delivered log lines.

Lines are read as a file stream of Parquet in delivery order. Each
micro-batch is folded into the incremental state (see
``plans.incremental``): files that gain lines are cleaned again from all
their stored lines, so late lines reopen the records they belong to, and
repeated deliveries add nothing. The stream's checkpoint records source
progress; each committed run also records its batch id, so a batch replayed
after a restart is recognised and skipped, and no output is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators import faces as FO
from chatlens.operators import keywords as K
from chatlens.operators import segment as S
from chatlens.plans import incremental as INC
from chatlens.plans.cleaning import CLEAN_LOGS_SQL
from chatlens.plans.faces import LOG_FACE_REPORT_SQL
from chatlens.plans.keywords import KEYWORD_TREND_SQL
from chatlens.plans.common import run_folder
from chatlens.sources import tables
from chatlens.sources.paths import is_folder

FACE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("chat_group", T.StringType()),
        T.StructField("face_id", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]
)

WORD_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("word", T.StringType()),
        T.StructField("frequency", T.LongType()),
    ]
)


def line_stream(spark: SparkSession, folder: str, name_glob: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of delivered log lines from the Parquet files arriving in ``folder``.

    A batch takes ``files_per_batch`` files, or with None all that are waiting. Every
    batch cleans the log files it touches anew, so many small batches over a
    backlog clean the same files again and again.
    """
    reader = spark.readStream.schema(tables.LOG_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.parquet(folder)


def run_stream(
    lines: DataFrame,
    root: str,
    derived: dict[str, INC.Derived] | None = None,
    before_commit=None,
) -> None:
    """Run the cleaning stream until the files available now are processed.

    ``root`` holds the incremental state and, under ``_checkpoint``, the
    stream checkpoint; starting again with the same ``root`` resumes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        high = batch.agg(F.max(F.unix_micros("shipped_at"))).first()[0]
        if high is not None:
            INC.process(spark, root, batch, upto=high, batch_id=batch_id, derived=derived, before_commit=before_commit)

    query = (
        lines.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def face_counts_per_file(msgs: DataFrame) -> DataFrame:
    counted = FO.face_report(msgs, by=["log_file", "log_date", "chat_group"])
    return counted.select("log_file", "log_date", "chat_group", "face_id", F.col("frequency").cast("bigint"))


def watched_word_counts(lexicon: DataFrame, groups: DataFrame):
    """A per-file report: full-mode word counts of the watched groups, stop words kept."""

    def per_file(msgs: DataFrame) -> DataFrame:
        picked = K.watched(msgs, groups)
        counts = K.keyword_counts(picked, lexicon, by=["log_file", "log_date"])
        return counts.select("log_file", "log_date", "word", F.col("frequency").cast("bigint"))

    return per_file


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered log table of ``data_dir`` read as a stream, a folder of files or a single one."""
    table = tables.table_path(data_dir, "log_lines")
    if is_folder(spark, table):
        return line_stream(spark, table, files_per_batch=None)
    return line_stream(spark, data_dir, name_glob="log_lines.parquet")


def clean_logs_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean messages kept current by a stream over the delivered lines; the final table."""
    root = run_folder(spark, "clean_logs_stream", out_dir)
    run_stream(stream_source(spark, data_dir), root)
    return INC.current_messages(spark, root).select("log_file", "line_no", "log_time", "chat_group", "sender", "message")


def face_counts_from_state(spark: SparkSession, root: str) -> DataFrame:
    per_file = INC.current_derived(spark, root, "faces", FACE_COUNT_SCHEMA)
    return per_file.groupBy("log_date", "chat_group", "face_id").agg(
        F.sum("frequency").cast("bigint").alias("frequency")
    )


def face_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Emoticon counts per day, group and id, kept current by the cleaning stream."""
    root = run_folder(spark, "face_counts_stream", out_dir)
    run_stream(stream_source(spark, data_dir), root, derived={"faces": face_counts_per_file})
    return face_counts_from_state(spark, root)


def keyword_counts_from_state(
    spark: SparkSession, root: str, stop: DataFrame, days: DataFrame | None = None, runs: list | None = None
) -> DataFrame:
    per_file = INC.current_derived(spark, root, "words", WORD_COUNT_SCHEMA, runs)
    if days is not None:
        per_file = per_file.join(days, "log_date", "left_semi")
    daily = per_file.groupBy("log_date", "word").agg(F.sum("frequency").cast("bigint").alias("frequency"))
    return K.remove_stopwords(daily, stop).where(F.col("frequency") > 0).select("log_date", "word", "frequency")


def keyword_stream_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily keyword counts of the watched groups, kept current by the cleaning stream.

    The revised counts of the days that a batch touches are written under
    ``revisions`` in a folder named like the batch's run, before that run is
    committed. So a stop at any time loses none, and folders of runs that were
    never committed are to be ignored.
    """
    root = run_folder(spark, "keyword_stream_daily", out_dir)
    lexicon = S.scan_lexicon(tables.read_user_dict(spark, data_dir))
    groups = tables.read_watch_groups(spark, data_dir)
    stop = K.stop_words(tables.read_stop_list(spark, data_dir))

    def revise(runs: list, days: DataFrame) -> None:
        keyword_counts_from_state(spark, root, stop, days, runs).write.parquet(f"{root}/revisions/{runs[-1][1]}")

    run_stream(
        stream_source(spark, data_dir), root, derived={"words": watched_word_counts(lexicon, groups)}, before_commit=revise
    )
    return keyword_counts_from_state(spark, root, stop)


# Reference SQL for DuckDB: once the whole table has streamed in, the results
# equal the batch jobs'.
CLEAN_LOGS_STREAM_SQL = CLEAN_LOGS_SQL
FACE_COUNTS_STREAM_SQL = LOG_FACE_REPORT_SQL
KEYWORD_STREAM_DAILY_SQL = (
    "SELECT log_date, word, frequency FROM (" + KEYWORD_TREND_SQL + ")"
)
