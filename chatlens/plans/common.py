"""Shared inputs of the jobs: the clean message table and the word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import logs as L
from chatlens.session import output_dir
from chatlens.sources import tables


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean messages of the delivered log, with ``log_date``, ``n_lines`` and ``block``."""
    return L.clean_logs(tables.read_log_lines(spark, data_dir))


def records(spark: SparkSession, data_dir: str, across_files: bool = False) -> DataFrame:
    """Stitched raw records of the delivered log, before scrubbing."""
    return L.stitched_records(tables.read_log_lines(spark, data_dir), across_files=across_files)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a fresh ``path`` and return it read back.

    Reading back cuts the lineage, so later actions neither recompute the
    plan nor depend on executors that held its shuffle output.
    """
    if partition_by:
        # Few files for each partition value, and more than one task for a large one.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def run_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """``out_dir`` when the caller names one, else a fresh folder for this run."""
    return out_dir.rstrip("/") if out_dir else output_dir(spark, job)
