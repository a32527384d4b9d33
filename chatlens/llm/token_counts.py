"""Token counts that follow edits without encoding whole documents again.

A tokenizer cuts text into pieces and encodes each alone. Runs of pieces are the
leaves of a tree that holds, for every subtree, its characters and tokens. An
edit is found from the top by character sums; only the leaves that it touches
and their neighbours are encoded again, and the sums above them are renewed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.batches import chunks
from chatlens.llm.byte_bpe import ByteBpe

# Pieces that a new leaf holds.
LEAF_PIECES = 64

# Unchanged characters needed before an edit: the tokenizer's cuts look ahead by
# two characters at most.
CONTEXT_CHARS = 3


class CountTree:
    """Characters and tokens of a document by subtree.

    Node ``i`` has the children ``2i`` and ``2i + 1``; node 1 is the whole
    document and the second half of the arrays are the leaves.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, chars: np.ndarray, tokens: np.ndarray) -> CountTree:
        """The tree over leaves with so many characters and tokens."""
        size = 1 << max(len(chars) - 1, 0).bit_length()
        own = []
        for leaves in (chars, tokens):
            level = np.concatenate([leaves, np.zeros(size - len(leaves), np.int64)])
            levels = [level]
            while len(level) > 1:
                level = level.reshape(-1, 2).sum(1)
                levels.append(level)
            own.append(np.concatenate([np.zeros(1, np.int64), *reversed(levels)]))
        return cls(*own)

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it begins. The end belongs to the last one."""
        node, begin, half = 1, 0, len(self.chars) // 2
        at = min(at, max(int(self.chars[1]) - 1, 0))
        while node < half:
            node *= 2
            if at - begin >= self.chars[node]:
                begin += int(self.chars[node])
                node += 1
        return node - half, begin

    def put(self, first: int, chars: np.ndarray, tokens: np.ndarray) -> None:
        """Replace the leaves from ``first`` on and renew the sums above them."""
        half = len(self.chars) // 2
        low, high = half + first, half + first + len(chars) - 1
        self.chars[low : high + 1], self.tokens[low : high + 1] = chars, tokens
        while low > 1:
            low, high = low // 2, high // 2
            for sums in (self.chars, self.tokens):
                sums[low : high + 1] = sums[2 * low : 2 * high + 2].reshape(-1, 2).sum(1)


def _leaves(start: np.ndarray, counts: np.ndarray, end: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tokens of pieces dealt to ``groups`` leaves in order."""
    cut = np.arange(groups + 1) * len(start) // groups
    edge = np.append(start, end)[cut]
    sums = np.concatenate(([0], np.cumsum(counts)))[cut]
    return np.diff(edge), np.diff(sums)


def build_trees(texts: list[str | None], vocabulary: ByteBpe) -> list[CountTree]:
    start, coded, marks = vocabulary.encode_pieces(texts)
    counts = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
    trees, low = [], 0
    for mark in marks.tolist():
        groups = max(1, -(-(mark - low) // LEAF_PIECES))
        trees.append(CountTree.build(*_leaves(start[low:mark], counts[low:mark], int(start[mark]), groups)))
        low = mark + 1
    return trees


def apply_edits(texts: list[str], trees: list[CountTree], vocabulary: ByteBpe, edits: list[tuple[int, int, str] | None]) -> list[int]:
    """Apply one edit to each text, and bring its tree up to date.

    An edit is the place, the number of characters removed there, and the text
    put in; places outside the text are moved to its nearest end. ``texts`` is
    changed in place. Returns the characters of each text that were encoded
    again; the parts of all texts are encoded together.
    """
    encoded = [0] * len(texts)
    waiting = []
    for i, edit in enumerate(edits):
        if edit is None:
            continue
        text, tree = texts[i], trees[i]
        at = min(max(edit[0], 0), len(text))
        removed = min(max(edit[1], 0), len(text) - at)
        first, begin = tree.find(at)
        while begin > 0 and at - begin < CONTEXT_CHARS:
            first, begin = tree.find(begin - 1)
        last, last_begin = tree.find(at + removed)
        end = last_begin + int(tree.chars[len(tree.chars) // 2 + last])
        texts[i] = text[:at] + edit[2] + text[at + removed :]
        waiting.append((i, first, begin, last, end, len(edit[2]) - removed))
    while waiting:
        # The next characters show whether a piece still begins where the region ends.
        regions = [texts[i][begin : end + moved + CONTEXT_CHARS] for i, _, begin, _, end, moved in waiting]
        start, coded, marks = vocabulary.encode_pieces(regions)
        counts = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        low, base, again = 0, 0, []
        for (i, first, begin, last, end, moved), mark in zip(waiting, marks.tolist()):
            tree, size = trees[i], end + moved - begin
            own = start[low:mark] - base
            inside = int(np.searchsorted(own, size))
            if end + moved == len(texts[i]) or (inside < len(own) and own[inside] == size):
                tree.put(first, *_leaves(own[:inside], counts[low : low + inside], size, last - first + 1))
                encoded[i] = size
            else:
                last, last_begin = tree.find(end)
                again.append((i, first, begin, last, last_begin + int(tree.chars[len(tree.chars) // 2 + last]), moved))
            low, base = mark + 1, int(start[mark]) + 1
        waiting = again
    return encoded


def count_edited(df: DataFrame, vocabulary: ByteBpe, key: str = "doc_id", text_col: str = "text", edits_col: str = "edits", tree_col: str | None = None) -> DataFrame:
    """Token counts before and after each row's edits.

    ``edits`` is an array of ``at, removed, inserted``, applied in order, each to
    the text that the one before left; null stands for none. ``tree_col`` names
    the ``tree`` that an earlier call returned for the same text; rows without
    one get it built. Returns ``key, tokens_before, tokens_after,
    chars_encoded`` (those that the edits needed), the edited ``text`` and its
    ``tree``. A null text counts as empty.
    """
    kind = "struct<chars:array<bigint>,tokens:array<bigint>>"
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    source = df.select(
        F.col(key),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.col(edits_col).cast("array<struct<at:bigint,removed:bigint,inserted:string>>").alias("edits"),
        (F.col(tree_col) if tree_col else F.lit(None)).cast(kind).alias("tree"),
    )
    schema = f"`{key}` {source.schema[0].dataType.simpleString()}, tokens_before bigint, tokens_after bigint, chars_encoded bigint, text string, tree {kind}"

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            texts = batch.column(1).to_pylist()
            for low, high in chunks(texts):
                own, edits, kept = texts[low:high], batch.column(2).slice(low, high - low).to_pylist(), batch.column(3).slice(low, high - low).to_pylist()
                new = iter(build_trees([t for t, k in zip(own, kept) if k is None], shared.value))
                trees = [next(new) if k is None else CountTree(np.array(k["chars"]), np.array(k["tokens"])) for k in kept]
                before, encoded = [int(t.tokens[1]) for t in trees], [0] * len(own)
                for step in range(max((len(e or []) for e in edits), default=0)):
                    now = [e[step] if e and step < len(e) else None for e in edits]
                    now = [e and (e["at"] or 0, e["removed"] or 0, e["inserted"] or "") for e in now]
                    encoded = [n + m for n, m in zip(encoded, apply_edits(own, trees, shared.value, now))]
                after = [int(t.tokens[1]) for t in trees]
                shown = pa.StructArray.from_arrays([_lists([t.chars for t in trees]), _lists([t.tokens for t in trees])], ["chars", "tokens"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(before), pa.array(after), pa.array(encoded), pa.array(own), shown],
                    names=[key, "tokens_before", "tokens_after", "chars_encoded", "text", "tree"],
                )

    return source.mapInArrow(run, schema)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays).astype(np.int64)))
