"""Finding benchmark passages in documents.

Windows of about the size of the benchmark items slide over every document, one
word at a time. Each has a SimHash of its words: bit counts of a long window are
sums of those of shorter ones, so a size costs a few additions. An index over
the items' fingerprints finds all within the radius: 64 bits in four blocks
cannot hold seven errors without a block that has at most one, and each item is
listed under every value that is one bit off. Passages that were edited more
than the radius allows, yet are similar enough, still have one of the item's
five-word runs, listed at every fifth word, unchanged; an exact lookup finds
those. Wherever either finds something, the five-word shingles of all places
that the item may take are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import WORD_BASE, Words, map_texts, mix, shingles, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A similar passage lacks at most one in so many of an item's shingles. With a
# window listed at every such step, and at the end, one more is listed than can be lacking.
STEP = int(1 / (1 - SIMILARITY) + 1e-9)

# Differing bits up to which every fingerprint is found: one error for each
# block, and three more.
BLOCKS, BLOCK_BITS, RADIUS = 4, 16, 7

# Words whose windows are counted at once, so that the counts stay in the cache.
BLOCK_WORDS = 2048

# Items whose index is broadcast at once. A larger benchmark is searched in turns.
MAX_ITEMS = 20_000


def window_words(words: int) -> int:
    """Words in the window for an item of so many: the number with only its first three binary digits kept."""
    shift = max(words.bit_length() - 3, 0)
    return words >> shift << shift


def window_prints(words: np.ndarray, widths: set[int]) -> dict[int, np.ndarray]:
    """SimHash of every run of so many words, for each of ``widths``: the bits that most of its words have set."""
    values, longest = mix(words), max(widths)
    kind = np.uint8 if longest < 256 else np.uint32
    found: dict[int, list[np.ndarray]] = {w: [np.zeros(0, np.uint64)] for w in widths}
    for low in range(0, len(values), BLOCK_WORDS):
        own = values[low : low + BLOCK_WORDS + longest - 1]
        counts = [np.unpackbits(own.view(np.uint8)).reshape(-1, 64).astype(kind, copy=False)]
        while 2 << len(counts) - 1 <= min(longest, len(own)):
            half = 1 << len(counts) - 1
            counts.append(counts[-1][:-half] + counts[-1][half:])
        for width in widths:
            places = min(len(own) - width + 1, BLOCK_WORDS)
            if places <= 0:
                continue
            total, at = np.zeros((places, 64), kind), 0
            for power in range(width.bit_length()):
                if width >> power & 1:
                    total += counts[power][at : at + places]
                    at += 1 << power
            found[width].append(np.packbits(total > width // 2).view(np.uint64))
    return {w: np.concatenate(parts) for w, parts in found.items()}


class Shelf:
    """Fingerprints listed by each of their blocks, under its value and all that are one bit off."""

    def __init__(self, codes: list[int], items: list[int]):
        self.codes, self.items = np.array(codes, np.uint64), np.array(items, np.int64)
        near = np.concatenate(([0], 1 << np.arange(BLOCK_BITS))).astype(np.uint64)
        self.listed, self.starts = [], []
        for b in range(BLOCKS):
            value = (((self.codes >> np.uint64(b * BLOCK_BITS)) & np.uint64(0xFFFF))[:, None] ^ near).ravel()
            order = np.argsort(value, kind="stable")
            self.listed.append(order // len(near))
            self.starts.append(np.searchsorted(value[order], np.arange((1 << BLOCK_BITS) + 1)).astype(np.int32))

    def search(self, windows: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item within ``radius``, which is ``RADIUS`` at most."""
        found = []
        for b, (listed, starts) in enumerate(zip(self.listed, self.starts)):
            value = windows.view(np.uint16)[b::BLOCKS].astype(np.int64)
            hit = np.flatnonzero((starts[1:] > starts[:-1])[value])
            which, at = spread(hit, starts[value[hit]], starts[value[hit] + 1])
            entry = listed[at]
            near = np.bitwise_count(windows[which] ^ self.codes[entry]) <= radius
            found.append(which[near] * len(self.codes) + entry[near])
        window, entry = np.divmod(np.unique(np.concatenate(found)), len(self.codes))
        return window, self.items[entry]


def spread(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``low`` to before ``high``, beside its key."""
    size = (high - low).astype(np.int64)
    return np.repeat(keys, size), np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def best_place(own: np.ndarray, last: int, values: np.ndarray, times: np.ndarray) -> tuple[float, int]:
    """Highest similarity of an item to a run of as many shingles of ``own``, and where that run begins.

    Runs begin at ``last`` or before, and are shorter where ``own`` ends. The item
    has the sorted ``values``, each so many ``times``.
    """
    size = int(times.sum())
    kind = np.minimum(np.searchsorted(values, own), len(values) - 1)
    at = np.flatnonzero(values[kind] == own)
    at = at[np.argsort(kind[at], kind="stable")]
    kind = kind[at]
    # A shingle counts in the runs that hold it but not yet all the item's occurrences of it.
    before = np.arange(len(at)) - times[kind]
    full, before = before >= 0, np.maximum(before, 0)
    full &= kind[before] == kind
    first = np.maximum(np.where(full, at[before], -1), at - size) + 1
    ends = len(own) + 1
    common = np.cumsum(np.bincount(first, minlength=ends) - np.bincount(at + 1, minlength=ends))[: last + 1]
    share = common / (size + np.minimum(size, len(own) - np.arange(last + 1)) - common)
    best = int(share.argmax())
    return float(share[best]), best


class BenchmarkIndex:
    """The windows and listed runs of a set of items, and each item's shingles."""

    def __init__(self, ids: list[int], texts: list[str | None], radius: int = RADIUS):
        words = words_of([t or "" for t in texts])
        self.ids, self.radius = np.array(ids, np.int64), radius
        self.size = np.maximum(np.diff(words.bounds) - SHINGLE_WORDS + 1, 0)
        labels, bounds = shingles(words.hash, words.bounds, SHINGLE_WORDS)
        self.counts = [np.unique(labels[a:b], return_counts=True) for a, b in zip(bounds, bounds[1:])]
        listed: dict[int, tuple[list[int], list[int]]] = {}
        runs, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for i in np.flatnonzero(self.size).tolist():
            own = words.hash[words.bounds[i] : words.bounds[i + 1]]
            width = window_words(len(own))
            prints = window_prints(own, {width})[width]
            # Both ends of an item are listed, so a change near one end leaves the other.
            for code in {int(prints[0]), int(prints[-1])}:
                codes, items = listed.setdefault(width, ([], []))
                codes.append(code)
                items.append(i)
            item = labels[bounds[i] : bounds[i + 1]]
            runs.append(np.unique(item[[*range(0, len(item), STEP), -1]]))
            owner.append(np.full(len(runs[-1]), i))
        self.shelves = {width: Shelf(*own) for width, own in listed.items()}
        order = np.argsort(np.concatenate(runs), kind="stable")
        self.runs, self.owner = np.concatenate(runs)[order], np.concatenate(owner)[order]

    def windows(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places of item-sized windows near an item's, the items, and the windows' size."""
        if self.shelves:
            prints = window_prints(words.hash, set(self.shelves))
            for width, shelf in self.shelves.items():
                if len(prints[width]):
                    yield *shelf.search(prints[width], self.radius), width

    def unchanged(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Places of five-word runs that an item has listed, the items, and the runs' size."""
        if len(words.hash) >= SHINGLE_WORDS:
            found = shingles(words.hash, np.array([0, len(words.hash)]), SHINGLE_WORDS)[0]
            low, high = (np.searchsorted(self.runs, found, side) for side in ("left", "right"))
            hit = np.flatnonzero(high > low)
            which, at = spread(hit, low[hit], high[hit])
            yield which, self.owner[at], SHINGLE_WORDS

    def search(self, words: Words, *ways: Callable) -> dict[tuple[int, int], tuple[float, int]]:
        """Best similarity and first word of every text and item that are similar.

        ``ways`` are the methods that find places to look at, by default both.
        """
        best: dict[tuple[int, int], tuple[float, int]] = {}
        places = [np.zeros((3, 0), np.int64)]
        for way in ways or (self.windows, self.unchanged):
            for window, item, width in way(words):
                text = np.searchsorted(words.bounds, window, side="right") - 1
                inside = window + width <= words.bounds[text + 1]
                places.append(np.stack([window, text, item])[:, inside])
        window, text, item = np.concatenate(places, axis=1)
        order = np.lexsort((window, item, text))
        window, text, item = window[order], text[order], item[order]
        # Windows too far apart for one passage are looked at apart.
        apart = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(window) >= self.size[item[1:]])
        groups = np.split(np.arange(len(window)), np.flatnonzero(apart) + 1) if len(window) else []
        for group in groups:
            t, i = int(text[group[0]]), int(item[group[0]])
            begin, last = int(words.bounds[t]), int(window[group[-1]])
            low = max(int(window[group[0]]) - int(self.size[i]) + 1, begin)
            own = words.hash[low : min(last + int(self.size[i]) + SHINGLE_WORDS - 1, int(words.bounds[t + 1]))]
            share, first = best_place(shingles(own, np.array([0, len(own)]), SHINGLE_WORDS)[0], last - low, *self.counts[i])
            if share >= SIMILARITY and share > best.get((t, i), (0.0, 0))[0]:
                best[t, i] = share, low + first - begin
        return best


def mark_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``hits``: the benchmark items that each text holds, at their best places.

    ``items`` has ``item_id`` and ``text``. Similarity is the share of five-word
    shingles in common, each weighted by its occurrences, between the item and
    as many words of the document; 0.8 or more counts. Items of fewer than five
    words hold no shingle and match nothing, nor do null or empty documents.
    """
    spark = docs.sparkSession
    turns = max(1, -(-items.count() // MAX_ITEMS))
    marked = docs.withColumn("hits", F.array().cast("array<struct<item_id:bigint,similarity:double,first_word:int>>"))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int32())]))
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).select(F.col("item_id").cast("bigint"), "text").collect()
        shared = spark.sparkContext.broadcast(BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows]))

        def compute(texts: list[str | None], shared=shared) -> list[pa.Array]:
            hits: list[list[dict]] = [[] for _ in texts]
            index = shared.value
            for (text, item), (share, first) in index.search(words_of([t or "" for t in texts])).items():
                hits[text].append({"item_id": int(index.ids[item]), "similarity": share, "first_word": first})
            return [pa.array(hits, kind)]

        found = map_texts(marked, text_col, f"__hits {marked.schema['hits'].dataType.simpleString()}", compute)
        marked = found.withColumn("hits", F.concat("hits", "__hits")).drop("__hits")
    return marked


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key, item_id, similarity, first_word``: one row per document and benchmark item that it holds."""
    own = docs.select(F.col(key), F.col(text_col).alias("text"))
    return mark_items(own, items).select(key, F.inline("hits"))


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    whole = docs.select(F.struct("*").alias("whole"), F.col(text_col).alias("text"))
    return mark_items(whole, items).where(F.size("hits") == 0).select("whole.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: ``doc_id, item_id, similarity, first_word``."""
    folder = data_dir.rstrip("/")
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
