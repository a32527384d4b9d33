"""Byte-level BPE encoding and decoding over whole tables.

Text is first cut into pieces (words with their leading space, numbers, runs of
other characters, white space, English contractions) and each piece is then
merged separately. Cutting needs no regular expression: every character stands
for a transition function between nine states, composition of such functions is
associative, so a blocked prefix scan gives the state at every character of a
batch at once, and the places where pieces begin follow from neighbouring
states. Pieces seen before come from a bounded cache; all new pieces of a batch
are merged together as one ragged array.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import code_points, map_texts

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pieces whose tokens a worker remembers; the cache starts anew beyond that.
CACHE_PIECES = 250_000

# Classes of characters, as far as cutting tells them apart.
END, SPACE, BLANK, NUMBER, OTHER, QUOTE, LETTER, SUFFIX, L, R_OR_V, E = range(11)
# States after a character: what the piece it belongs to can go on with.
GAP, AFTER_SPACE, IN_LETTERS, IN_NUMBER, IN_OTHER, AT_QUOTE, QUOTE_RV, QUOTE_L, DONE = range(9)

NO_RANK = np.int32(2**31 - 1)


@lru_cache(maxsize=1)
def piece_classes() -> np.ndarray:
    """Class of every code point, by the Unicode version that Python knows."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for cp in range(0x110000):
        major = unicodedata.category(chr(cp))[0]
        if major in "LN":
            kinds[cp] = LETTER if major == "L" else NUMBER
    # Unicode's White_Space property.
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    for text, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", SUFFIX), ("l", L), ("rv", R_OR_V), ("e", E)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


def _next_state(state: int, kind: int) -> int:
    if kind in (END, BLANK):
        return GAP
    if kind == SPACE:
        return AFTER_SPACE
    if kind == NUMBER:
        return IN_NUMBER
    if kind == OTHER:
        return IN_OTHER
    if kind == QUOTE:  # only a quote that begins a piece can open a contraction
        return IN_OTHER if state in (AFTER_SPACE, IN_OTHER, AT_QUOTE) else AT_QUOTE
    ends = {(AT_QUOTE, SUFFIX): DONE, (AT_QUOTE, L): QUOTE_L, (AT_QUOTE, R_OR_V): QUOTE_RV, (QUOTE_RV, E): DONE, (QUOTE_L, L): DONE}
    return ends.get((state, kind), IN_LETTERS)


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that characters can compose to.

    Returns the function of each character class, the table that composes two
    functions, and each function's value for each state.
    """
    single = [tuple(_next_state(s, k) for s in range(9)) for k in range(11)]
    found = list(dict.fromkeys(single))
    for f in found:  # grows while it is read, until it is closed under composition
        for g in single:
            if (h := tuple(g[s] for s in f)) not in found:
                found.append(h)
    index = {f: i for i, f in enumerate(found)}
    compose = np.array([[index[tuple(g[s] for s in f)] for g in found] for f in found], np.uint8)
    return np.array([index[f] for f in single], np.uint8), compose, np.array(found, np.uint8)


def _scan(steps: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of ``steps[0..i]`` for every ``i``: within blocks, then over them."""
    n = len(steps)
    if n == 0:
        return steps
    size, table = len(compose), compose.ravel()
    padded = np.zeros(-(-n // width) * width, np.uint8)
    padded[:n] = steps
    grid = np.ascontiguousarray(padded.reshape(-1, width).T)
    for k in range(1, width):
        grid[k] = table[grid[k - 1].astype(np.uint16) * size + grid[k]]
    if grid.shape[1] > 1:
        before = _scan(grid[-1, :-1].copy(), compose, width)
        grid[:, 1:] = table[before.astype(np.uint16)[None, :] * size + grid[:, 1:]]
    return grid.T.ravel()[:n]


def piece_starts(points: np.ndarray) -> np.ndarray:
    """Places in ``points`` where a piece begins. Code point 0x10FFFF stands between texts.

    The end marker itself begins a piece, so a piece never spans two texts.
    """
    kind = piece_classes()[points]
    kind[points == 0x10FFFF] = END
    function, compose, value = transition_functions()
    state = value[_scan(function[kind], compose), GAP]
    before = np.concatenate(([GAP], state[:-1])).astype(np.uint8)
    after = np.concatenate((state[1:], [GAP])).astype(np.uint8)
    blank = (kind == SPACE) | (kind == BLANK)
    last_blank = blank & ~np.concatenate((blank[1:] | (kind[1:] == END), [True]))
    was_blank = np.concatenate(([False], blank[:-1]))
    begins = np.where(blank, ~was_blank | last_blank, True)
    follows_space = ~blank & (before == AFTER_SPACE)
    letter, number = kind >= LETTER, kind == NUMBER
    other = (kind == OTHER) | (kind == QUOTE)
    contraction = (before == AT_QUOTE) & ((state == DONE) | (((state == QUOTE_RV) | (state == QUOTE_L)) & (after == DONE)))
    goes_on = (
        letter & ((before == IN_LETTERS) | (before == QUOTE_RV) | (before == QUOTE_L) | contraction)
        | number & (before == IN_NUMBER)
        | other & ((before == IN_OTHER) | (before == AT_QUOTE))
    )
    return np.flatnonzero((begins & ~follows_space & ~goes_on) | (kind == END))


class ByteBpe:
    """A rank vocabulary with its merge tables. Only the ranks travel to the executors."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens

    @classmethod
    def load(cls, path: str) -> ByteBpe:
        """Read a rank file: one base64 token and its rank for each line."""
        with open(path, "rb") as lines:
            ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        return cls([ranked.get(i, b"") for i in range(max(ranked) + 1)])

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens}

    def __setstate__(self, state: dict) -> None:
        self.tokens = state["tokens"]

    def _prepare(self) -> None:
        rank = {t: i for i, t in enumerate(self.tokens) if t}
        self.byte_rank = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        pairs: dict[int, int] = {}
        self.single_step = np.zeros(len(self.tokens), bool)
        for token, r in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = r
                # A token inside one of lower rank must be merged one at a time, as
                # each merge can open a better one beside it.
                for part in (left, right):
                    if part is not None and part > r:
                        self.single_step[part] = True
        # Open-addressing hash table of pairs, at most a quarter full.
        self.bits = max(4, (4 * len(pairs)).bit_length())
        size = 1 << self.bits
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NO_RANK, np.int32)
        key, value = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slot = self._slot(key)
        while len(key):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = key[free]
            stays = self.keys[slot] == key
            self.values[slot[stays]] = value[stays]
            key, value, slot = key[~stays], value[~stays], (slot[~stays] + 1) & (size - 1)
        self.cache: dict[bytes, bytes] = {}

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``NO_RANK`` where the pair is no token."""
        key = left.astype(np.int64) << 32 | right
        slot = self._slot(key)
        out, found = self.values[slot], self.keys[slot]
        open_ = np.flatnonzero((found != key) & (found != -1))
        out[found != key] = NO_RANK
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            at = self.keys[slot[open_]]
            hit = at == key[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (at != -1)]
        return out

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as the bytes of 32-bit integers."""
        done: list[bytes] = [b""] * len(pieces)
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        which = np.flatnonzero(length)
        length = length[which]
        token = self.byte_rank[np.frombuffer(b"".join(pieces), np.uint8)]
        while len(which):
            first = np.concatenate(([0], np.cumsum(length)[:-1]))
            rank = np.full(len(token), NO_RANK, np.int32)
            rank[:-1] = self._ranks(token[:-1], token[1:])
            rank[first + length - 1] = NO_RANK
            best = np.minimum.reduceat(rank, first)
            over = best == NO_RANK
            if over.any():
                raw = token.astype("<i4").tobytes()
                for k, a, b in zip(which[over].tolist(), (4 * first[over]).tolist(), (4 * (first + length)[over]).tolist()):
                    done[k] = raw[a:b]
                rest = np.repeat(~over, length)
                token, rank = token[rest], rank[rest]
                which, length, best = which[~over], length[~over], best[~over]
                if not len(which):
                    break
                first = np.concatenate(([0], np.cumsum(length)[:-1]))
            hit = rank == np.repeat(best, length)
            place = np.flatnonzero(hit)
            # Of overlapping pairs (a a a) every second one merges; of a token that must
            # go step by step only the leftmost.
            run = np.concatenate(([True], np.diff(place) > 1))
            odd = (np.arange(len(place)) - np.maximum.accumulate(np.where(run, np.arange(len(place)), 0))) & 1
            leftmost = np.concatenate(([True], np.diff(np.searchsorted(first, place, side="right")) > 0))
            place = place[np.where(self.single_step[rank[place]], leftmost, odd == 0)]
            token[place] = rank[place]
            gone = np.zeros(len(token), bool)
            gone[place + 1] = True
            length = length - np.add.reduceat(gone, first, dtype=np.int64)
            token = token[~gone]
        return done

    def encode_pieces(self, texts: list[str | None]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Where every piece of all texts begins, its ids as bytes, and the end marker of each text.

        Places count the characters of the texts in a row, with one marker after
        each. A marker is a piece without ids.
        """
        if not hasattr(self, "cache"):
            self._prepare()
        # The marker is a code point that no character has.
        joined = "\U0010ffff".join([*[(t or "").replace("\U0010ffff", "\U0010fffe") for t in texts], ""])
        raw = "\U0010ffff".join([*[t or "" for t in texts], ""]).encode("utf-8", "surrogatepass")
        points = code_points(joined)
        start = piece_starts(points)
        width = 1 + (points >= 0x80).astype(np.int64) + (points >= 0x800) + (points >= 0x10000)
        at = np.concatenate(([0], np.cumsum(width)))
        marks = np.flatnonzero(points[start] == 0x10FFFF)
        edge = at[np.append(start, len(points))].tolist()
        pieces = [raw[a:b] for a, b in zip(edge, edge[1:])]
        for k in marks.tolist():
            pieces[k] = b""
        cache = self.cache
        new = list({p for p in pieces if p not in cache})
        if len(cache) + len(new) > CACHE_PIECES:
            cache.clear()
            new = list(set(pieces))
        cache.update(zip(new, self.merge(new)))
        return start, [cache[p] for p in pieces], marks

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the byte offset of each in its text, and the ids of each text."""
        _, coded, marks = self.encode_pieces(texts)
        ids = np.frombuffer(b"".join(coded), "<i4")
        count = np.concatenate(([0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)) // 4)))
        bounds = np.concatenate(([0], count[marks]))
        size = self.token_sizes()[ids]
        ends = np.concatenate(([0], np.cumsum(size)))
        offsets = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        return ids, offsets, bounds

    def token_sizes(self) -> np.ndarray:
        if not hasattr(self, "sizes"):
            self.sizes = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
            self.first_byte = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
            self.all_bytes = np.frombuffer(b"".join(self.tokens), np.uint8)
        return self.sizes

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bytes of ``ids``, each token laid down at its offset."""
        size = self.token_sizes()[ids]
        return self.all_bytes[np.repeat(self.first_byte[ids] - offsets, size) + np.arange(size.sum())]


def load_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> ByteBpe:
    """The vocabulary ``name`` in ``folder``, which defaults to TOKENIZER_DIR."""
    return ByteBpe.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encode(df: DataFrame, vocabulary: ByteBpe, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``ids`` and ``offsets``: each text's tokens and where each begins, in UTF-8 bytes.

    A null text counts as empty and gives empty arrays. Special tokens are never
    produced: their spelling is ordinary text. ``keep`` names the columns to
    carry along (default all); input columns named ``ids`` or ``offsets`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: list[str | None]) -> list[pa.Array]:
        ids, offsets, bounds = shared.value.encode(texts)
        at = pa.array(bounds.astype(np.int32))
        return [pa.ListArray.from_arrays(at, pa.array(v.astype(np.int32))) for v in (ids, offsets)]

    return map_texts(df, text_col, "ids array<int>, offsets array<int>", compute, keep)


def decode(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Replaces ``offsets`` by ``decoded``: the bytes that ``ids`` stand for. Null ids decode to nothing."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in df.columns if c != "offsets"]
    source = df.select(*kept, "offsets")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema] + ["decoded binary"])

    def run(parts):
        for batch in parts:
            ids, offsets = batch.column(kept.index("ids")), batch.column(len(kept))
            for low in range(0, max(batch.num_rows, 1), 256):
                part, own = ids.slice(low, 256), offsets.slice(low, 256)
                flat, place = part.flatten().to_numpy(zero_copy_only=False), own.flatten().to_numpy(zero_copy_only=False)
                count = np.array([len(x) if x.is_valid else 0 for x in part], np.int64)
                bounds = np.concatenate(([0], np.cumsum(count)))
                ends = np.concatenate(([0], np.cumsum(shared.value.token_sizes()[flat])))
                text_at = ends[bounds]
                raw = shared.value.decode(flat, place + np.repeat(text_at[:-1], count))
                data = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(text_at.astype(np.int32)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(low, 256) for i in range(len(kept))], data], names=[*kept, "decoded"])

    return source.mapInArrow(run, schema)


def token_digests(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of the ids
    joined by single spaces and of the decoded bytes, so that two runs, or two
    tokenizers, compare without storing the tokens.
    """
    vocabulary = load_vocabulary(vocabulary_dir)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return decode(encode(docs.select("doc_id", "text"), vocabulary, keep=["doc_id"]), vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
