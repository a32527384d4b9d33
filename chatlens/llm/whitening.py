"""Whitening embeddings: principal components with unit variance.

The covariance of all vectors is summed up in the tasks; only its square of
numbers reaches the driver. Its eigenvectors are found by spectral
divide-and-conquer: the polar factor of the covariance, less a value amid its
eigenvalues, is a matrix sign, which gives the projector on the eigenvectors
above that value. Either side is split again until single components are left.
The few wanted ones are then broadcast and applied to every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8

# Embedding entries become whole numbers: so many steps a unit, from an offset.
STEPS, OFFSET = 1024, 100_000

# Entries from this size on can't be summed up as whole numbers.
TOO_LARGE = float(1 << 40)

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, by QR-based dynamically weighted Halley steps.

    For eigenvalues other than zero it has the same eigenvectors, and their signs as eigenvalues.
    """
    x = a / np.linalg.norm(a)
    size, least = len(a), EPS
    for _ in range(30):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both = np.linalg.qr(np.concatenate([np.sqrt(r) * x, np.eye(size)]))[0]
        new = q / r * x + (p - q / r) / np.sqrt(r) * both[:size] @ both[size:].T
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, least = new, min(1 - EPS, least * (p + q * square) / (1 + r * square))
        if moved < np.cbrt(EPS) * 1e-3 and 1 - least < 1e-8:
            break
    return x


def split_space(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors of ``a`` above and below some value between its eigenvalues."""
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    # Some eigenvalue lies on either side of the mean. One that meets the value itself has no sign, so others near it are tried.
    for step in range(200):
        shift = mean + spread * 0.01 * ((step + 1) // 2) * (-1) ** step
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    start = projector @ np.random.default_rng(0).standard_normal((size, above))
    basis = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")[0]
    return basis[:, :above], basis[:, above:]


def leading_components(a: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    limit = len(a) * EPS * np.linalg.norm(a)
    found, spaces = [], [np.eye(len(a))]
    while spaces and sum(b.shape[1] for b in found) < wanted:
        basis = spaces.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        mean = np.trace(part) / len(part)
        if np.linalg.norm(part - mean * np.eye(len(part))) <= limit:
            found.append(basis)  # one component, or several of equal variance
            continue
        above, below = split_space(part)
        spaces += [basis @ below, basis @ above]
    vectors = np.concatenate(found, axis=1)[:, :wanted] if found else np.zeros((len(a), 0))
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitener:
    """Sums and size of the fitted vectors, and the scaled components as columns."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean, rounded once where the exact difference fits 64 bits."""
    if n * (np.abs(x).max(initial=0) + 1.0) < 2.0**61:
        return (n * x - sums) / n
    return x - sums / n


def usable_vectors(df: DataFrame, column: str, *keep: str) -> DataFrame:
    """``keep`` and the whole-number vector ``x`` of every row that has one.

    Vectors that are null or hold a null, infinite, not-a-number or very large
    entry (2^40 or more) are left out.
    """
    whole = F.col(column).cast("array<double>")
    bad = F.exists(whole, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= TOO_LARGE))
    steps = F.transform(whole, lambda c: F.floor(c * float(STEPS)).cast("bigint") + OFFSET)
    return df.where(F.col(column).isNotNull() & ~bad).select(*keep, steps.alias("x"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the square matrix ``part`` of a batch; each task sends one matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0), size))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "v"])

    rows = vectors.select("x").mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    side = int(rows["j"].max()) + 1 if len(rows) else 0
    out = np.zeros((side, side))
    out[rows["i"], rows["j"]] = out[rows["j"], rows["i"]] = rows["v"]
    return out


def _sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sums of the vectors that have the most frequent length (the longer one of equals)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            for size in np.unique(lengths):
                own = batch.filter(pa.array(lengths == size)).column(0)
                sums = _matrix(own, size).sum(0) if size else np.zeros(0, np.int64)
                place = np.arange(-1, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size + 1, size), pa.int32()), pa.array(place, pa.int32()), pa.array([len(own), *sums.tolist()], pa.int64())],
                    names=["size", "i", "v"],
                )

    totals = vectors.select("x").mapInArrow(run, "size int, i int, v bigint").groupBy("size", "i").agg(F.sum("v").alias("v"))
    most = totals.where("i = -1").orderBy(F.desc("v"), F.desc("size")).first()
    if most is None:
        return 0, np.zeros(0, np.int64)
    rows = totals.where((F.col("size") == most["size"]) & (F.col("i") >= 0)).orderBy("i").collect()
    return most["v"], np.array([r["v"] for r in rows], np.int64)


def fit_whitener(vectors: DataFrame, components: int = COMPONENTS) -> Whitener:
    """A whitener from all ``vectors`` of :func:`usable_vectors`."""
    n, sums = _sums(vectors)
    if not len(sums):
        return Whitener(n, sums, np.zeros((0, 0)), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x, n, sums)
        return c.T @ c

    covariance = _summed(vectors.where(F.size("x") == len(sums)), len(sums), products) / n
    values, vectors_ = leading_components(covariance, components)
    flat = values <= len(sums) * EPS * np.linalg.norm(covariance)
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1, values)))
    total = np.trace(covariance)
    return Whitener(n, sums, vectors_ / scale, values / total if total else np.zeros(len(values)))


def whiten(df: DataFrame, column: str, key: str, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``df`` on its leading components, each scaled to unit variance.

    One row per vector and component: ``key``, ``component`` from 1 by falling
    variance, ``n`` vectors fitted, ``deviation`` (the vector's squared distance
    from the mean, times n squared; null if it exceeds 64 bits), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error``, the largest difference of the result's covariance from
    the identity. A component without variance has null ``whitened``. Rows
    without a usable vector, or with one shorter or longer than most, are left out.
    """
    spark = df.sparkSession
    vectors = usable_vectors(df, column, key)
    model = fit_whitener(vectors, components)
    vectors = vectors.where(F.size("x") == len(model.sums))
    shared = spark.sparkContext.broadcast(model)
    there = ~np.isnan(model.weights).any(0)
    error = 0.0
    if there.any():

        def outcome(x: np.ndarray) -> np.ndarray:
            w = shared.value.centred(x) @ shared.value.weights[:, there]
            return w.T @ w

        error = float(np.abs(_summed(vectors, len(model.sums), outcome) / model.n - np.eye(there.sum())).max())
    kind = vectors.schema[key].dataType.simpleString()
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        count = own.weights.shape[1]
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(1), len(own.sums))
            scores = own.centred(x) @ own.weights
            # Whole numbers wrap around at 64 bits, so a sum that fits is exact.
            apart = own.n * x - own.sums
            deviation = (apart * apart).sum(1)
            fits = ((own.n * own.centred(x)) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
            rows = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                    pa.array(np.full(rows, own.n), pa.int64()),
                    pa.array(np.repeat(deviation, count), pa.int64(), mask=np.repeat(~fits, count)),
                    pa.array(scores.ravel(), pa.float64(), from_pandas=True),
                    pa.array(np.tile(own.explained, len(x))),
                    pa.array(np.full(rows, error)),
                ],
                names=names,
            )

    added = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    return vectors.mapInArrow(run, f"`{key}` {kind}, {added}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading components, whitened."""
    return whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), "embedding", "vec_id")
