"""Incremental cleaning: keep the clean message table current as log lines arrive.

State lives under one root folder:

* ``lines/<run>``    -- the lines first seen in that run, partitioned by ``log_date``;
* ``messages/<run>`` -- clean messages of the files the run touched, by ``log_date``;
* ``files/<run>``    -- the files the run touched;
* ``derived/<name>/<run>`` -- per-file results of derived reports for those files;
* ``_runs``          -- one commit record per finished run: its folder, the
  highest ``shipped_at`` it covered, and the stream batch it came from.

Only committed runs are read, so a run that stops half-way is ignored and
simply redone. Every folder is written once and never changed: a file's
current rows are those of the latest committed run that touched it. A run
rewrites only the files that received new lines; a file delivered again
adds no new line and so touches nothing. Earlier versions of a file stay until
:func:`compact` copies the current state to a new root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.operators import logs as L
from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize, run_folder
from chatlens.sources import tables
from chatlens.sources.paths import exists

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("upto", T.LongType()),  # microseconds, which text times would cut
        T.StructField("batch_id", T.LongType()),
    ]
)

LINE_COLUMNS = ["log_file", "line_no", "line", "log_date", "instance", "shipped_at"]
MESSAGE_COLUMNS = [*L.RECORD_COLUMNS, "log_date"]

# A derived report: clean messages of some files -> rows holding ``log_file``.
Derived = Callable[[DataFrame], DataFrame]


def committed_runs(spark: SparkSession, root: str) -> list[tuple[int, str, object, int | None]]:
    """Finished runs in order: ``(run, folder, upto, batch_id)`` (a few rows per run, never data)."""
    path = f"{root}/_runs"
    if not exists(spark, path):
        return []
    rows = spark.read.schema(RUNS_SCHEMA).json(path).orderBy("run").collect()
    return [(r.run, r.folder, r.upto, r.batch_id) for r in rows]


def _read_runs(
    spark: SparkSession, root: str, part: str, schema: T.StructType, runs, days: list | None = None
) -> DataFrame | None:
    """Rows of ``part`` from the committed runs, with ``_run``; one scan of the folder.

    Run folders are partitions (``run=<n>-<tag>``), so the committed ones are
    picked by partition pruning; ``days`` prunes ``log_date`` partitions too.
    """
    base = f"{root}/{part}"
    folders = [folder.split("=", 1)[1] for _, folder, _, _ in runs]
    if not folders or not exists(spark, base):
        return None
    full = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    rows = spark.read.option("basePath", base).schema(full).parquet(base).where(F.col("run").isin(folders))
    if days is not None:
        rows = rows.where(F.col("log_date").isin(days))
    return rows.withColumn("_run", F.split("run", "-")[0].cast("long")).drop("run")


def _latest(spark: SparkSession, root: str, part: str, schema: T.StructType, runs) -> DataFrame | None:
    """Rows of ``part`` from each file's latest committed run."""
    rows = _read_runs(spark, root, part, schema, runs)
    touched = _read_runs(spark, root, "files", T.StructType([T.StructField("log_file", T.StringType())]), runs)
    if rows is None or touched is None:
        return None
    latest = touched.groupBy("log_file").agg(F.max("_run").alias("_run"))
    return rows.join(latest, ["log_file", "_run"], "left_semi").drop("_run")


def current_messages(spark: SparkSession, root: str) -> DataFrame:
    """The stored clean message table as of the last committed run."""
    schema = T.StructType(
        [f for f in tables.LOG_LINES_SCHEMA.fields if f.name in ("log_file", "log_date")]
        + [
            T.StructField("line_no", T.LongType()),
            T.StructField("log_time", T.StringType()),
            T.StructField("chat_group", T.StringType()),
            T.StructField("sender", T.StringType()),
            T.StructField("message", T.StringType()),
        ]
    )
    out = _latest(spark, root, "messages", schema, committed_runs(spark, root))
    if out is None:
        return spark.createDataFrame([], schema).select(*MESSAGE_COLUMNS)
    return out.select(*MESSAGE_COLUMNS)


def current_derived(spark: SparkSession, root: str, name: str, schema: T.StructType, runs=None) -> DataFrame:
    """A derived report's per-file rows as of the last of ``runs``, by default the last committed run."""
    out = _latest(spark, root, f"derived/{name}", schema, runs or committed_runs(spark, root))
    return out if out is not None else spark.createDataFrame([], schema)


def process(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    upto: object = None,
    batch_id: int | None = None,
    derived: dict[str, Derived] | None = None,
    before_commit: Callable[[list, DataFrame], None] | None = None,
    days: list | None = None,
) -> bool:
    """Fold one batch of delivered lines into the state at ``root``; True if a run was committed.

    Lines already stored, by ``(log_file, line_no)``, are ignored: batches
    arrive in ``shipped_at`` order, so the stored delivery is the earliest.
    The files that gain lines are cleaned again from all their stored lines,
    and their messages (and derived rows) are written as this run's version.
    ``before_commit`` gets the runs with this one and the days it touched, to
    write what must not be lost if the job stops right after the commit.
    ``days`` are the batch's ``log_date`` values, for a caller that knows them.
    """
    runs = committed_runs(spark, root)
    if batch_id is not None and any(b is not None and b >= batch_id for *_, b in runs):
        return False
    run = (runs[-1][0] if runs else 0) + 1
    folder = f"run={run:06d}-{uuid.uuid4().hex[:8]}"
    line_schema = tables.LOG_LINES_SCHEMA
    # Files are per day, so only the stored lines of the batch's days can
    # clash with it or need cleaning again; a handful of dates per batch.
    if runs and days is None:
        days = [r[0] for r in batch.select("log_date").distinct().collect()]
    stored = _read_runs(spark, root, "lines", line_schema, runs, days=days)

    incoming = L.dedupe_deliveries(batch.select(*LINE_COLUMNS), with_stats=True).select(
        "log_file", "line_no", "line", "log_date", "instance", F.col("first_shipped_at").alias("shipped_at")
    )
    fresh = incoming if stored is None else incoming.join(stored.select("log_file", "line_no"), ["log_file", "line_no"], "left_anti")
    fresh_path = f"{root}/lines/{folder}"
    # Few files for each day, or every task would write one for each.
    fresh.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(fresh_path)
    fresh = spark.read.schema(line_schema).parquet(fresh_path).select(*LINE_COLUMNS)
    # Stored first, as the steps below need the few files again and again.
    touched = materialize(fresh.select("log_file", "log_date").distinct(), f"{root}/files/{folder}")
    if touched.limit(1).count() == 0:
        _commit(spark, root, run, folder, upto, batch_id)
        return True

    touched_files = small_side(touched)
    history = fresh if stored is None else stored.drop("_run").select(*LINE_COLUMNS).unionByName(fresh)
    file_lines = history.join(touched_files, ["log_file", "log_date"], "left_semi")
    msgs = L.clean_logs(file_lines).select(*MESSAGE_COLUMNS)
    msgs.hint("rebalance", "log_date").write.mode("errorifexists").partitionBy("log_date").parquet(f"{root}/messages/{folder}")
    written = spark.read.schema(msgs.schema).parquet(f"{root}/messages/{folder}").select(*MESSAGE_COLUMNS)
    for name, fn in (derived or {}).items():
        fn(written).write.mode("errorifexists").parquet(f"{root}/derived/{name}/{folder}")
    if before_commit is not None:
        before_commit([*runs, (run, folder, upto, batch_id)], touched.select("log_date").distinct())
    _commit(spark, root, run, folder, upto, batch_id)
    return True


def compact(spark: SparkSession, root: str, new_root: str, derived: dict[str, Derived] | None = None) -> None:
    """Copies the current state at ``root`` to ``new_root`` as a single run, without earlier versions.

    Later runs, and streams with their batch numbers, go on from the copy, and
    the old root may then be dropped. Nothing at ``root`` changes. The copy
    counts only once it is committed, as the last step, so after a stop at any
    point the same call does it again.
    """
    runs = committed_runs(spark, root)
    if not runs or committed_runs(spark, new_root):
        raise ValueError(f"no runs at {root}, or already some at {new_root}")
    run, _, upto, batch_id = runs[-1]
    folder = f"run={run:06d}-{uuid.uuid4().hex[:8]}"
    lines = _read_runs(spark, root, "lines", tables.LOG_LINES_SCHEMA, runs).select(*LINE_COLUMNS)
    lines.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(f"{new_root}/lines/{folder}")
    messages = current_messages(spark, root)
    messages.hint("rebalance", "log_date").write.partitionBy("log_date").parquet(f"{new_root}/messages/{folder}")
    written = spark.read.schema(messages.schema).parquet(f"{new_root}/messages/{folder}").select(*MESSAGE_COLUMNS)
    for name, fn in (derived or {}).items():
        fn(written).write.parquet(f"{new_root}/derived/{name}/{folder}")
    lines.select("log_file").distinct().write.parquet(f"{new_root}/files/{folder}")
    _commit(spark, new_root, run, folder, upto, batch_id)


def _commit(spark: SparkSession, root: str, run: int, folder: str, upto, batch_id) -> None:
    record = spark.createDataFrame([(run, folder, _micros(upto), batch_id)], RUNS_SCHEMA)
    record.coalesce(1).write.mode("append").json(f"{root}/_runs")


def _micros(moment: dt.datetime | int | None) -> int | None:
    """A time in microseconds since 1970; a time without a zone is local, as Spark returns it."""
    return round(moment.timestamp() * 1_000_000) if isinstance(moment, dt.datetime) else moment


def run_once(spark: SparkSession, root: str, source: DataFrame, upto=None, derived=None) -> bool:
    """One scheduled run: take the lines shipped since the last committed run, up to ``upto``."""
    runs = committed_runs(spark, root)
    last = runs[-1][2] if runs else None
    batch = source
    if last is not None:
        batch = batch.where(F.col("shipped_at") > F.timestamp_micros(F.lit(last)))
    if upto is not None:
        batch = batch.where(F.col("shipped_at") <= F.timestamp_micros(F.lit(_micros(upto))))
    by_day = batch.where("shipped_at is not null").groupBy("log_date").agg(F.max(F.unix_micros("shipped_at")).alias("high")).collect()
    if not by_day:
        return False
    high = _micros(upto) if upto is not None else max(r.high for r in by_day)
    batch = batch.where(F.col("shipped_at") <= F.timestamp_micros(F.lit(high)))
    return process(spark, root, batch, upto=high, derived=derived, days=[r.log_date for r in by_day])


def shipping_cuts(source: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs - 1`` delivery times splitting the log into runs of about equal size (a few scalars)."""
    if runs <= 1:
        return []
    probs = [i / runs for i in range(1, runs)]
    micros = source.select(F.unix_micros("shipped_at").alias("_us")).approxQuantile("_us", probs, 0.001)
    return sorted({dt.datetime.fromtimestamp(us / 1e6, tz=dt.timezone.utc) for us in micros})


def clean_logs_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 4) -> DataFrame:
    """Replays the delivered log as ``runs`` scheduled runs and returns the stored message table.

    Each run reads the lines shipped since the previous committed run, so a
    stop between runs loses and repeats nothing: the next run resumes from
    the last commit.
    """
    root = run_folder(spark, "clean_logs_incremental", out_dir)
    source = tables.read_log_lines(spark, data_dir)
    for cut in shipping_cuts(source, runs):
        run_once(spark, root, source, upto=cut)
    run_once(spark, root, source)
    return current_messages(spark, root).select(*L.RECORD_COLUMNS)
