"""Fitting a small model on a bounded sample of labelled texts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts a model is fitted on. Beyond a few thousand the small models
# here gain nothing, while the one task that fits them would grow.
MAX_SAMPLE = 10_000


def fold(key: Column, folds: int) -> Column:
    """Stable fold of a row by its key, from 0 to ``folds`` - 1."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, max_rows: int = MAX_SAMPLE) -> DataFrame:
    """About ``max_rows`` rows of ``df`` at most, the same ones in every run.

    Rows are picked by a hash of ``key``, so the sample is spread evenly over
    the table and needs no sort. Smaller tables are taken whole.
    """
    rows = df.select(key).count()
    if rows <= max_rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 20)) < int(max_rows / rows * (1 << 20)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, text, label`` for a bounded sample of the labelled documents.

    Documents of fold ``held_out`` are left out, so that a model can be measured on them.
    """
    usable = labels.select("doc_id", F.col(label).alias("label")).where("label is not null").where(fold(F.col("doc_id"), folds) != held_out)
    return docs.select("doc_id", "text").join(bounded_sample(usable, "doc_id"), "doc_id")


def fit(
    sample: DataFrame,
    key: str,
    features: Callable[[list[str]], list[Any]],
    train: Callable[[list[Any], list[int]], Any],
) -> Any:
    """The model that ``train`` makes of a bounded sample with ``text`` and ``label``.

    One task computes the features batch by batch and trains on them; the texts
    themselves are not kept. Without any row, the model is that of no examples. Rows come in a stable order, so a task that runs
    again after a lost executor gives the same model.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, labels = [], []
        for batch in parts:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            for low in range(0, len(texts), 256):
                kept += features(texts[low : low + 256])
            labels += batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(kept, labels))], pa.binary())], names=["model"])

    ordered = (
        sample.select(F.col("text"), F.col("label").cast("int"), F.xxhash64(key).alias("at"), F.col(key).alias("tie"))
        .where("label is not null")
        .repartition(1)
        .sortWithinPartitions("at", "tie", "text")
        .select("text", "label")
    )
    model = ordered.mapInArrow(run, "model binary").first()
    return pickle.loads(model[0]) if model else train([], [])
