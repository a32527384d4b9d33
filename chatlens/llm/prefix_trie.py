"""The prefix trie of conversations: which openings they share, and what sharing saves.

A conversation is a key of turn ids, each of 16 bytes, so that equal openings
are equal bytes. The distinct keys are sorted into parts of bounded size, and
every part becomes an adaptive radix tree: nodes grow with their children, and
bytes without a branch are kept as one label. Only depths that are a multiple
of the id size are trie nodes.

Neighbouring parts share the openings at their border. Each part therefore also
gets the last key before it and the first one after it, without weight. A node
on the way to the key before is counted by an earlier part; one on the way to
either is added up over all parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize
from chatlens.session import output_dir

TURN_BYTES = 16

# Keys, and bytes of keys, that one tree holds at most, about.
PART_KEYS, PART_BYTES = 20_000, 32 << 20

# Conversations with the same turns are listed in runs of so many ids.
ID_RUN = 1024

# Children up to which a node lists their bytes, and up to which it keeps a slot for each child only.
LISTED, SLOTS = 16, 48

BEFORE, AFTER = 1, 2

NODES = (
    "node_id binary, parent_id binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string"
)


class Node:
    """A radix tree node whose layout follows the number of its children.

    Up to 16 children stand beside a list of their first bytes, up to 48 behind
    a table from byte to slot, and more in a slot for each possible byte.
    """

    __slots__ = ("label", "value", "bytes", "slots")

    def __init__(self, label: bytes, value=None):
        self.label, self.value = label, value
        self.bytes, self.slots = bytearray(), []

    def _slot(self, byte: int) -> int:
        if len(self.slots) == 256:
            return byte
        return self.bytes.find(byte) if len(self.slots) <= LISTED else self.bytes[byte] - 1

    def child(self, byte: int) -> Node | None:
        slot = self._slot(byte)
        return self.slots[slot] if slot >= 0 else None

    def put(self, child: Node) -> None:
        """Adds ``child``, or replaces the one whose label begins with the same byte."""
        byte = child.label[0]
        slot = self._slot(byte)
        if slot >= 0:
            self.slots[slot] = child
            return
        if len(self.slots) == LISTED:
            table = bytearray(256)
            for i, b in enumerate(self.bytes):
                table[b] = i + 1
            self.bytes = table
        elif len(self.slots) == SLOTS:
            self.slots = [self.slots[i - 1] if i else None for i in self.bytes]
            self.slots[byte] = child
            return
        self.slots.append(child)
        if len(self.slots) <= LISTED:
            self.bytes.append(byte)
        else:
            self.bytes[byte] = len(self.slots)

    def children(self) -> Iterator[Node]:
        return (c for c in self.slots if c is not None)


def common_length(a: bytes, b: bytes) -> int:
    """Bytes at the start that ``a`` and ``b`` share."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differ.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value) -> None:
    """Puts ``value`` at ``key``, splitting a label where the key leaves it."""
    above, node, at = None, root, 0
    while True:
        if not key.startswith(node.label, at):
            shared = common_length(node.label, key[at : at + len(node.label)])
            fork = Node(node.label[:shared])
            node.label = node.label[shared:]
            fork.put(node)
            above.put(fork)
            node = fork
        at += len(node.label)
        if at == len(key):
            node.value = value
            return
        following = node.child(key[at])
        if following is None:
            node.put(Node(key[at:], value))
            return
        above, node = node, following


class Below:
    """What is known of the trie under a place in the radix tree."""

    __slots__ = ("convs", "first", "words", "side", "tops", "deeper", "children", "leaves", "tokens", "ends")

    def __init__(self):
        self.convs = self.side = self.children = self.leaves = self.tokens = 0
        self.first = self.words = self.ends = None
        self.deeper, self.tops = False, []

    def add(self, other: Below) -> None:
        if other.convs:
            self.first = other.first if self.first is None else min(self.first, other.first)
        self.convs += other.convs
        self.words = other.words if self.words is None else self.words
        self.side |= other.side
        self.deeper |= other.deeper
        self.children += other.children
        self.leaves += other.leaves
        self.tokens += other.tokens
        self.tops += other.tops


def border_ids(key: bytes | None) -> list[bytes]:
    """An id for every opening of ``key``, from the empty one to the whole."""
    if key is None:
        return []
    state = hashlib.md5()
    ids = [state.digest()]
    for at in range(0, len(key), TURN_BYTES):
        state.update(key[at : at + TURN_BYTES])
        ids.append(state.digest())
    return ids


def trie_nodes(root: Node, before: bytes | None, after: bytes | None) -> list[list]:
    """Rows of ``NODES`` for a part's tree; values are ``(convs, first, ends, words, side)``."""
    order, stack = [], [(root, 0, -1)]
    while stack:
        node, begin, above = stack.pop()
        stack += [(child, begin + len(node.label), len(order)) for child in node.children()]
        order.append((node, begin, above))
    sides = (border_ids(before), border_ids(after))
    rows: list[list] = []
    found = [Below() for _ in order]
    for number in range(len(order) - 1, -1, -1):
        node, begin, above = order[number]
        own, found[number] = found[number], None
        if node.value:
            convs, first, ends, words, side = node.value
            own.convs, own.words, own.side, own.ends = own.convs + convs, words, own.side | side, ends
            if convs:
                own.first = first if own.first is None else min(own.first, first)
        end = begin + len(node.label)
        lowest = begin // TURN_BYTES + 1 if above >= 0 else 0
        for depth in range(end // TURN_BYTES, lowest - 1, -1):
            if own.convs:
                last = own.words[depth - 1] if depth else 0
                counted_before = own.side & BEFORE
                own.leaves += not own.deeper
                own.tokens += own.convs * last - (0 if counted_before else last)
                border = sides[0 if counted_before else 1][depth] if own.side else None
                for row in own.tops:
                    rows[row][1], rows[row][4] = (border, None) if border else (None, own.first)
                rows.append([border, None, own.first, depth, None, own.convs, own.children, own.leaves, own.tokens, own.ends])
                own.tops, own.children = [len(rows) - 1], 0 if counted_before else 1
            else:
                own.children = 0
            own.deeper, own.ends = True, None
        if above >= 0:
            found[above].add(own)
    return rows


def ordered_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``role`` and ``text``.

    A null turn number comes first and equal numbers go by role and text; a null
    role or text becomes empty. Rows without ``conv_id`` belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return gathered.agg(turns.alias("turns"))


def _keyed(conversations: DataFrame) -> DataFrame:
    """Runs of ids that have the same turns: ``key, run, n, first, ids, words``."""
    marked = F.transform("turns", lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    words = F.transform("turns", lambda t: F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")))
    rows = conversations.select(
        "conv_id", F.unhex(F.array_join(marked, "")).alias("key"), words.alias("words"), F.floor(F.col("conv_id") / ID_RUN).alias("run")
    )
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return rows.groupBy("key", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"), ids.alias("ids"), F.first("words").alias("words")
    )


def _fold_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key from its runs, which come one after the other, without keeping the ids."""
    names = ["key", "n", "first", "ends", "words"]

    def batch(rows: list[list]) -> pa.RecordBatch:
        types = (pa.binary(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    current, digest, done = None, None, []
    for part in batches:
        for key, n, first, ids, words in zip(*(part.column(i).to_pylist() for i in range(5))):
            if current and current[0] == key:
                current[1] += n
                digest.update(b",")
            else:
                if current:
                    done.append([*current[:3], digest.hexdigest(), current[4]])
                current, digest = [key, n, first, None, words], hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield batch(done)
            done = []
    if current:
        yield batch([[*current[:3], digest.hexdigest(), current[4]]])


def _part_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trie nodes of every part, whose keys come one after the other."""

    def finished() -> Iterator[pa.RecordBatch]:
        columns = zip(*trie_nodes(root, *borders))
        types = (pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string())
        names = [field.split()[0] for field in NODES.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    current, root, borders = None, None, None
    for batch in batches:
        for part, key, n, first, ends, words, side in zip(*(batch.column(i).to_pylist() for i in range(7))):
            if part != current:
                if root:
                    yield from finished()
                current, root, borders = part, Node(b""), [None, None]
            if side:
                borders[side - 1] = key
            insert(root, key, (n, first, ends, words, side))
    if root:
        yield from finished()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all openings of ``conversations`` (``conv_id, turns``, one row for each).

    Every distinct sequence of first turns is a node; its members are the
    conversations that start with it. Returns one row per node:

    * ``conv_id``, the smallest member, and ``depth``, which name the node;
    * ``parent_conv_id``, the parent's ``conv_id``, null for the root;
    * ``n_convs``, ``n_children`` and ``n_leaves``: members, children, and childless nodes at or below it;
    * ``saved_tokens``: words that need no second reading when members share their opening, at or below it;
    * ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending and joined by commas.

    Conversations without turns are members of the root. No conversations give no rows.
    """
    spark = conversations.sparkSession
    folder = output_dir(spark, "prefix_trie")
    runs = materialize(_keyed(conversations), f"{folder}/runs")
    size = runs.agg(F.count(F.lit(1)), F.sum(F.length("key"))).first()
    parts = max(1, -(-size[0] // PART_KEYS), -(-(size[1] or 0) // PART_BYTES))
    in_order = runs.select("key", "n", "first", "ids", "words", "run").repartitionByRange(parts, "key").sortWithinPartitions("key", "run")
    keys = in_order.drop("run").mapInArrow(_fold_runs, "key binary, n bigint, first bigint, ends string, words array<int>")
    keys = materialize(keys.withColumn("part", F.spark_partition_id()), f"{folder}/keys")

    ends = keys.groupBy("part").agg(F.min(F.struct("key", "words")).alias("low"), F.max(F.struct("key", "words")).alias("high"))
    by_part = Window.orderBy("part")
    borders = ends.select("part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after"))
    columns = ["part", "key", "n", "first", "ends", "words", "side"]
    rows = keys.withColumn("side", F.lit(0)).select(*columns)
    for name, side in (("before", BEFORE), ("after", AFTER)):
        nothing = [F.lit(0).cast("bigint"), F.lit(None).cast("bigint"), F.lit(None).cast("string")]
        rows = rows.union(borders.where(F.col(name).isNotNull()).select("part", f"{name}.key", *nothing, f"{name}.words", F.lit(side)))
    nodes = rows.repartition("part").sortWithinPartitions("part", "key").mapInArrow(_part_nodes, NODES)
    nodes = materialize(nodes, f"{folder}/nodes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    shared = nodes.where("node_id is not null").groupBy("node_id").agg(
        F.first("parent_id", ignorenulls=True).alias("parent_id"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in counts],
        F.max("ends").alias("ends"),
    )
    parents = small_side(shared.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("shared_parent")))
    fields = ["parent_id", "conv_id", "depth", "parent_conv_id", *counts, "ends"]
    every = nodes.where("node_id is null").select(*fields).union(shared.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(*fields))
    return every.join(parents, "parent_id", "left").select(
        "conv_id",
        "depth",
        F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"),
        *counts,
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
