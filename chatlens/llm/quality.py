"""Document quality from attention over passages.

Labels exist for whole documents, while what makes a document bad may sit in a
few passages. Each document is a bag of passages; a small network encodes every
passage, a gated attention layer weighs them, and the weighted mean is scored.
All three parts are learned together from the document labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import code_points, map_texts, mix, words_of
from chatlens.llm.training import MAX_SAMPLE, bounded_sample, fit, fold, labelled_texts

PASSAGE_WORDS = 80
GOOD_AT = 0.3

# Labels of one fold are never learned from, so that results can be measured there.
FOLDS, HELD_OUT = 5, 0

# Random directions that words are projected on, besides the measured traits.
PROJECTIONS = 16
TRAITS = 11
WIDTH = TRAITS + PROJECTIONS


def _shares(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Running counts over all characters: upper case, digits, common marks, other marks, breaks."""
    points = code_points(" ".join(texts))
    upper = (points >= 65) & (points <= 90)
    digit = (points >= 48) & (points <= 57)
    common = np.isin(points, np.array([ord(c) for c in ".,;:?'\"-()"], np.uint32))
    letter = ((points | 32) >= 97) & ((points | 32) <= 122) | (points >= 0xAA)
    space = (points == 32) | (points == 10) | (points == 9) | (points == 13)
    other = ~(letter | digit | common | space)
    kinds = np.stack([upper, digit, common, other, points == 10, letter]).astype(np.float32)
    return np.concatenate([np.zeros((6, 1)), np.cumsum(kinds, axis=1, dtype=np.float64)], axis=1), points


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Trait vectors of all passages, and each text's range of them.

    A passage is a run of 80 words with all that stands between them, the last
    one of a text being shorter. A text without words is one passage.
    """
    lowered = [t.lower() for t in texts]
    # Places in the words' text must hold in the original too.
    plain = [t if len(t) == len(low) else low for t, low in zip(texts, lowered)]
    words = words_of(texts)
    count = np.diff(words.bounds)
    size = np.maximum(-(-count // PASSAGE_WORDS), 1)
    bounds = np.concatenate(([0], np.cumsum(size)))
    number = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
    first = np.repeat(words.bounds[:-1], size) + number * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, np.repeat(words.bounds[1:], size))
    length = np.fromiter(map(len, plain), np.int64, len(plain))
    text_at = np.concatenate(([0], np.cumsum(length + 1)))
    start = np.concatenate((words.start, [0]))
    left = np.where(number == 0, np.repeat(text_at[:-1], size), start[np.minimum(first, len(words.start))])
    right = np.where(number == np.repeat(size, size) - 1, np.repeat(text_at[:-1] + length, size), start[np.minimum(last, len(words.start))])

    total, _ = _shares(plain)
    chars = np.maximum(right - left, 1)
    shares = (total[:, right] - total[:, left]) / chars

    doc = words.doc()
    own = mix(words.hash ^ doc.astype(np.uint64))
    new = np.zeros(len(own) + 1)
    new[np.unique(own, return_index=True)[1]] = 1
    again = np.zeros(len(own) + 1)
    again[1:-1] = words.hash[1:] == words.hash[:-1]
    letters = np.concatenate((words.end - words.start, [0]))
    n = np.maximum(last - first, 1)

    def mean(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        return (sums[last] - sums[first]) / n

    traits = [*shares, mean(new), mean(again), mean(letters) / 10, np.log1p(last - first) / 5, np.log1p(chars) / 10]
    signs = ((words.hash[:, None] >> np.arange(PROJECTIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.float32) * 2 - 1
    sums = np.concatenate([np.zeros((1, PROJECTIONS)), np.cumsum(signs, axis=0, dtype=np.float64)])
    bag = (sums[last] - sums[first]) / n[:, None]
    return np.concatenate([np.stack(traits, 1), bag], axis=1).astype(np.float32), bounds


def features(texts: list[str]) -> list[np.ndarray]:
    rows, bounds = passages(texts)
    return [rows[a:b] for a, b in zip(bounds, bounds[1:])]


def forward(p: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of bags of passages, with what the gradient needs."""
    first, size = bounds[:-1], np.diff(bounds)
    h = np.tanh((x - p["mean"]) / p["scale"] @ p["E"] + p["e"])
    t, s = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-h @ p["U"]))
    a = (t * s) @ p["w"]
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), size))
    a /= np.repeat(np.add.reduceat(a, first), size)
    z = np.add.reduceat(a[:, None] * h, first)
    score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -35, 35)))
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "score": score}


def gradient(p: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradient of the mean logistic loss for every learned part."""
    f, first, size = forward(p, x, bounds), bounds[:-1], np.diff(bounds)
    d = (f["score"] - y) / len(y)
    dz = np.repeat(d[:, None] * p["c"], size, axis=0)
    da = (dz * f["h"]).sum(1)
    da = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), size))
    dt = da[:, None] * p["w"] * f["s"] * (1 - f["t"] ** 2)
    ds = da[:, None] * p["w"] * f["t"] * f["s"] * (1 - f["s"])
    dh = (f["a"][:, None] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - f["h"] ** 2)
    return {
        "E": ((x - p["mean"]) / p["scale"]).T @ dh,
        "e": dh.sum(0),
        "V": f["h"].T @ dt,
        "U": f["h"].T @ ds,
        "w": (f["t"] * f["s"]).T @ da,
        "c": f["z"].T @ d,
        "b": d.sum(keepdims=True),
    }


def train(bags: list[np.ndarray], labels: list[int], hidden: int = 24, gates: int = 12, epochs: int = 30, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Learned weights, by Adam over small batches of bags."""
    rng = np.random.default_rng(7)
    every = np.concatenate(bags) if bags else np.zeros((1, WIDTH), np.float32)
    shapes = {"E": (WIDTH, hidden), "e": (hidden,), "V": (hidden, gates), "U": (hidden, gates), "w": (gates,), "c": (hidden,), "b": (1,)}
    p = {k: rng.normal(0, 0.2, s) if len(s) > 1 or k in "wc" else np.zeros(s) for k, s in shapes.items()}
    p |= {"mean": every.mean(0), "scale": every.std(0) + 0.01}
    y = np.array(labels, np.float64)
    m, v, step = {k: 0.0 for k in shapes}, {k: 0.0 for k in shapes}, 0
    for _ in range(epochs if bags else 0):
        order = rng.permutation(len(bags))
        for low in range(0, len(order), 128):
            chosen = order[low : low + 128]
            x = np.concatenate([bags[i] for i in chosen])
            bounds = np.concatenate(([0], np.cumsum([len(bags[i]) for i in chosen])))
            step += 1
            for k, g in gradient(p, x, bounds, y[chosen]).items():
                g = g + 1e-4 * p[k]
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                p[k] = p[k] - rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return p


def fit_quality(labelled: DataFrame, key: str = "doc_id", max_sample: int = MAX_SAMPLE) -> dict[str, np.ndarray]:
    """A model from rows with ``key``, ``text`` and ``label`` (1 good, 0 bad).

    At most about ``max_sample`` rows are used; rows without a label are skipped.
    """
    return fit(bounded_sample(labelled, key, max_sample), key, features, train)


def score_quality(df: DataFrame, model: dict[str, np.ndarray], text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``score``: the probability, from 0 to 1, that a text is of good quality.

    Every passage of every text is read. A null text counts as empty, and an
    empty one is a single passage without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> list[pa.Array]:
        rows, bounds = passages([t or "" for t in texts])
        return [pa.array(forward(shared.value, rows, bounds)["score"])]

    return map_texts(df, text_col, "score double", compute, keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, having learned from four fifths of the labelled ones.

    Returns ``doc_id, held_out, score, predicted``: ``held_out`` marks the fifth
    of the documents whose labels were not used, and ``predicted`` is 1 (keep)
    from a score of 0.3.
    """
    folder = data_dir.rstrip("/")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_quality(labelled_texts(docs, labels, "quality", FOLDS, HELD_OUT))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_AT).cast("int").alias("predicted"),
    )
