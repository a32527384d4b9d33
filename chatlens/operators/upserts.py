"""Upserts into a plain Parquet table to which rows are only ever appended.

A merge appends the rows that are new or changed, numbered by merge, and a key's
row is the one appended last. Rows stand in partitions, for example one for
each day, and a merge reads only those it touches. Nothing is rewritten, so a
merge that stops half-way has at most appended some of its rows, and the same
merge again adds just the others. One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.plans.common import materialize
from chatlens.sources.paths import exists

PLACES = [T.StructField("_merge", T.LongType()), T.StructField("_part", T.StringType())]


def _appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, *PLACES])
    path = f"{root}/rows"
    return spark.read.schema(full).parquet(path) if exists(spark, path) else spark.createDataFrame([], full)


def _last_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Of every key the row appended last."""
    columns = [c for c in rows.columns if c not in ("_merge", "_part")]
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in columns if c not in key]), "_merge").alias("_row"))
    return last.select(*key, "_row.*").select(*columns)


def read_table(spark: SparkSession, root: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The table's current rows; none, with ``schema``, before the first merge."""
    return _last_rows(_appended(spark, root, schema), key)


def upsert(
    spark: SparkSession, root: str, updates: DataFrame, key: Sequence[str], part: Column | None = None, together: Sequence[str] = ()
) -> DataFrame:
    """Merge ``updates`` into the table at ``root``: new keys are inserted, existing ones replaced.

    Returns the table's rows after the merge. ``updates`` must hold one row per
    key, and at least one column besides. ``part`` names a row's partition; it
    must follow from the key and be the same for every merge. ``together`` names
    columns of the key by which the caller groups the result, which then needs
    no further shuffle.
    """
    # Stored once, as the merge reads the updates several times.
    own = F.lit("all") if part is None else part
    updates = materialize(updates, f"{root}/updates/{uuid.uuid4().hex}")
    rows = _appended(spark, root, updates.schema)
    number = (rows.agg(F.max("_merge")).first()[0] or 0) + 1
    touched = [r[0] for r in updates.select(own).distinct().collect()]
    stored = rows.where(F.col("_part").isin(touched))
    # Without rows to compare with, all are new, and need no shuffle to tell.
    changed = updates if stored.isEmpty() else updates.exceptAll(_last_rows(stored, key))
    changed = changed.withColumns({"_merge": F.lit(number).cast("bigint"), "_part": own})
    changed.hint("rebalance", "_part").write.mode("append").partitionBy("_part").parquet(f"{root}/rows")
    rows = _appended(spark, root, updates.schema)
    return _last_rows(rows.repartition(*together) if together else rows, key)
