"""Toxicity scores from a sparse linear model over hashed word n-grams.

A document's features are its words, pairs of neighbouring words and pairs with
one word between them, hashed into a fixed number of buckets and counted once
each. Logistic regression is trained by follow-the-regularised-leader with
per-coordinate learning rates; its L1 term leaves few weights that are not zero,
so the model is a small table to broadcast, and the many harmless words of a
long text add nothing to its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import Words, map_texts, mix, words_of
from chatlens.llm.training import MAX_SAMPLE, bounded_sample, fit, fold, labelled_texts

BUCKETS_LOG2 = 20
TOXIC_AT = 0.7

# Labels of one fold are never learned from, so that results can be measured there.
FOLDS, HELD_OUT = 3, 1


@dataclass
class SparseModel:
    """Buckets with a weight, in ascending order, their weights, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def gram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of every text, and each text's range of them."""
    h, doc = words.hash, words.doc().astype(np.uint64)
    found = [(doc << np.uint64(32)) | (h >> np.uint64(64 - BUCKETS_LOG2))]
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        pair = mix(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same]
        found.append((doc[gap:][same] << np.uint64(32)) | (pair >> np.uint64(64 - BUCKETS_LOG2)))
    both = np.unique(np.concatenate(found))
    bounds = np.searchsorted(both >> np.uint64(32), np.arange(len(words.bounds), dtype=np.uint64))
    return (both & np.uint64(0xFFFFFFFF)).astype(np.int64), bounds


def features(texts: list[str]) -> list[np.ndarray]:
    buckets, bounds = gram_buckets(words_of(texts))
    return [buckets[a:b].astype(np.int32) for a, b in zip(bounds, bounds[1:])]


def _descend(rows: list[np.ndarray], labels: list[int], size: int, l1: float, alpha: float, epochs: int) -> np.ndarray:
    """FTRL-proximal weights for ``size`` buckets and, last, an intercept free of L1."""
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == size, 0.0, l1)
        own = z[at]
        return np.where(np.abs(own) <= pull, 0.0, -(own - np.sign(own) * pull) / ((1 + np.sqrt(n[at])) / alpha + 0.1))

    for _ in range(epochs):
        for row, label in zip(rows, labels):
            at = np.append(row, size)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(np.arange(size + 1))


def train(rows: list[np.ndarray], labels: list[int], l1: float = 15.0, alpha: float = 1.0, epochs: int = 5) -> SparseModel:
    """Logistic regression over rows of distinct buckets.

    L1 also shrinks the weights that it keeps. So a first descent only chooses
    the buckets, and a second one over those alone sets their weights.
    """
    found = _descend(rows, labels, 1 << BUCKETS_LOG2, l1, alpha, epochs)
    buckets = np.flatnonzero(found[:-1])
    place = np.full(1 << BUCKETS_LOG2, -1)
    place[buckets] = np.arange(len(buckets))
    kept = [own[own >= 0] for own in (place[row] for row in rows)]
    w = _descend(kept, labels, len(buckets), l1 / 10, alpha, epochs)
    return SparseModel(buckets[w[:-1] != 0], w[:-1][w[:-1] != 0].astype(np.float32), float(w[-1]))


def fit_toxicity(labelled: DataFrame, key: str = "doc_id", max_sample: int = MAX_SAMPLE) -> SparseModel:
    """A model from rows with ``key``, ``text`` and ``label`` (1 toxic, 0 not).

    At most about ``max_sample`` rows are used. Rows without a label are
    skipped; without any row the model scores every text 0.5.
    """
    return fit(bounded_sample(labelled, key, max_sample), key, features, train)


def score_toxicity(df: DataFrame, model: SparseModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``: the probability, from 0 to 1, that a text is toxic.

    Every word of every text counts. A null or empty text gets the score of the
    intercept alone.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> list[pa.Array]:
        own = shared.value
        dense = np.zeros(1 << BUCKETS_LOG2, np.float32)
        dense[own.buckets] = own.weights
        buckets, bounds = gram_buckets(words_of([t or "" for t in texts]))
        total = np.concatenate(([0.0], np.cumsum(dense[buckets], dtype=np.float64)))
        logit = total[bounds[1:]] - total[bounds[:-1]] + own.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))))]

    return map_texts(df, text_col, "score double", compute, keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, having learned from two thirds of the labelled ones.

    Returns ``doc_id, held_out, score, predicted``: ``held_out`` marks the third
    of the documents whose labels were not used, so quality can be measured on
    them, and ``predicted`` is 1 from a score of 0.7.
    """
    folder = data_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", FOLDS, HELD_OUT))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"),
    )
