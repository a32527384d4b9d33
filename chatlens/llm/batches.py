"""Texts of an Arrow batch as flat numpy arrays: code points, words and their hashes.

The operators that read every word of every document work on whole batches at
once. A batch is cut into chunks of bounded size first, so memory follows the
chunk (or the longest single text), never the partition.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Code points handled at once. A longer text forms a chunk of its own.
CHUNK_CHARS = 1 << 19

# Rows of an Arrow batch that become Python strings at once.
BATCH_ROWS = 512

# Odd multiplier of the word hash and the two of its final mixing step.
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

SEPARATOR, WORD, SINGLE = 0, 1, 2


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * MIX_1
    x = x ^ (x >> np.uint64(27))
    x = x * MIX_2
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def word_classes() -> np.ndarray:
    """Class of every code point: part of a word, a word by itself, or neither.

    Letters, digits and marks form words. Scripts written without spaces (Han
    and kana) count one word for each character.
    """
    kinds = np.zeros(0x110000, np.uint8)
    for cp in range(0x110000):
        if unicodedata.category(chr(cp))[0] in "LNM":
            kinds[cp] = WORD
    for low, high in ((0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)):
        part = kinds[low : high + 1]
        part[part == WORD] = SINGLE
    return kinds


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


@dataclass
class Words:
    """The words of several texts, in order.

    ``hash`` has one 64-bit value for each word (equal words, equal values),
    ``start`` and ``end`` its place in ``text``, and ``bounds[i]:bounds[i+1]``
    are the words of text ``i``.
    """

    text: str
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def doc(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words_of(texts: list[str]) -> Words:
    """Lower-cased words of ``texts``; a text without words has an empty range."""
    lowered = [t.lower() for t in texts]
    joined = " ".join(lowered)
    lengths = np.fromiter(map(len, lowered), np.int64, len(lowered))
    text_end = np.cumsum(lengths + 1)
    points = code_points(joined)
    kind = word_classes()[points]
    inside = kind != SEPARATOR
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    single = kind == SINGLE
    begins = inside & ~before
    begins |= single
    begins[1:] |= inside[1:] & single[:-1]
    start = np.flatnonzero(begins)
    if not len(start):
        empty = np.zeros(0, np.int64)
        return Words(joined, np.zeros(0, np.uint64), empty, empty, np.zeros(len(texts) + 1, np.int64))
    # A word ends where the next one begins or where its run of word characters stops.
    stop = np.flatnonzero(before & ~inside)
    if inside[-1]:
        stop = np.append(stop, len(points))
    end = stop[np.searchsorted(stop, start, side="right")]
    end[:-1] = np.minimum(end[:-1], start[1:])
    place = np.flatnonzero(inside)
    first = np.concatenate(([0], np.cumsum(end - start)[:-1]))
    offset = np.arange(len(place)) - np.repeat(first, end - start)
    power = np.cumprod(np.full(int(offset.max()) + 1, WORD_BASE, np.uint64))
    value = np.add.reduceat((points[place].astype(np.uint64) + np.uint64(1)) * power[offset], first)
    bounds = np.concatenate(([0], np.searchsorted(start, text_end)))
    return Words(joined, mix(value), start, end, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words, and each text's range of them.

    A text with fewer words gives one shingle of all it has; without words, none.
    """
    count = np.diff(bounds)
    rows = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    out = np.concatenate(([0], np.cumsum(rows)))
    if not len(hashes):
        return np.zeros(0, np.uint64), out
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], rows)
    last = np.repeat(bounds[1:], rows)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < last
        value = value * WORD_BASE + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)], np.uint64(k))
    return mix(value), out


def label_repeats(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashes`` with the number of each value's occurrence in its text mixed in.

    All labels of a text differ, and texts with equal counts have equal labels.
    """
    own = mix(hashes ^ mix(np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    at = np.arange(len(own))
    times = np.empty(len(own), np.uint64)
    times[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mix(hashes + times), bounds


def chunks(texts: list[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with at most ``limit`` characters each, or a single text."""
    low, size = 0, 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > low and size + n > limit:
            yield low, i
            low, size = i, 0
        size += n
    if low < len(texts):
        yield low, len(texts)


def map_texts(
    df: DataFrame,
    text_col: str,
    added: str,
    compute: Callable[[list[str | None]], list[pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df``'s columns ``keep`` (default all) plus the columns ``added`` computed from each text.

    ``added`` is a DDL schema; ``compute`` gets a chunk of texts, nulls
    included, and returns one Arrow array for each added column. An input column
    with the name of an added one is replaced.
    """
    names = T.StructType.fromDDL(added).fieldNames()
    taken = {n.lower() for n in names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    # The text travels under a name of its own, whatever else the table holds.
    source = df.select(*[df[_quoted(c)] for c in kept], df[_quoted(text_col)].alias("__text"))
    schema = ", ".join([f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in source.schema[:-1]] + [added])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for top in range(0, batch.num_rows, BATCH_ROWS):
                rows = batch.slice(top, BATCH_ROWS)
                texts = rows.column(len(kept)).to_pylist()
                for low, high in chunks(texts):
                    own = [rows.column(i).slice(low, high - low) for i in range(len(kept))]
                    yield pa.RecordBatch.from_arrays([*own, *compute(texts[low:high])], names=[*kept, *names])

    return source.mapInArrow(run, schema)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
