"""Near-duplicate documents by order-aware MinHash.

A document is the sequence of its five-word shingles, each labelled with the
number of its occurrence, so repeats count and no label comes twice. A sketch
takes the few labels with the smallest hash and keeps them in the order of the
text: two documents share a sketch when they share those passages in the same
order, which follows edit similarity rather than mere overlap. Documents that
share any sketch are candidates, and an alignment of the full sequences decides.

Groups of copies can be very large, so pairs are never listed within a group:

1. Equal texts count as one.
2. A document with too many shingles that no other candidate has cannot be near
   anything and drops out. This removes documents that only share a passage.
3. The others are compared with one leader of each sketch, the one with the
   fewest shingles of its own, which is the original among edited copies.
4. Only documents left outside their leader's component may meet others that
   share the sketch. What each of the two has changed of the leader is known as
   a small bit map, which bounds the changes that they can have in common. Pairs
   are compared only where similarity is still possible, so no link between
   components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import chunks, label_repeats, map_texts, mix, shingles, words_of
from chatlens.llm.components import connected_components
from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize
from chatlens.session import output_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair at similarity 0.8 shares one sketch with probability 0.8^4 = 0.41, and
# at least one of 16 with 0.9998.
SKETCHES, MINIMA = 16, 4

# Size of the bit map of a text's differences from its leader.
CHANGE_BITS = 512

# Labels looked at first when the smallest are sought; nearly always enough.
LIKELY = 24


def labelled_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Labels of every text's shingles in order, and each text's range of them."""
    words = words_of([t or "" for t in texts])
    return label_repeats(*shingles(words.hash, words.bounds, SHINGLE_WORDS))


def sketches(labels: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SKETCHES`` keys of every text that has words; the rows of others are zero."""
    size = np.diff(bounds)
    doc = np.repeat(np.arange(len(size)), size)
    out = np.zeros((len(size), SKETCHES), np.uint64)
    full = np.uint64(2**64 - 1)
    likely = np.where(size > LIKELY, (LIKELY / np.maximum(size, LIKELY + 1) * 2.0**64).astype(np.uint64), full)
    for k in range(SKETCHES if len(labels) else 0):
        value = mix(labels ^ mix(np.array([k + 1], np.uint64)))
        limit = likely.copy()
        while True:
            near = np.flatnonzero(value <= limit[doc])
            short = (np.bincount(doc[near], minlength=len(size)) < np.minimum(size, MINIMA)) & (limit != full)
            if not short.any():
                break
            limit[short] = full
        near = near[np.lexsort((value[near], doc[near]))]
        chosen = np.sort(near[_rank(doc[near]) < MINIMA])  # back in the order of the text
        owner = doc[chosen]
        term = mix(labels[chosen] + _rank(owner).astype(np.uint64))
        first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
        out[owner[first], k] = mix(np.add.reduceat(term, first) + np.uint64(k))
    return out


def _rank(groups: np.ndarray) -> np.ndarray:
    """Position of each element within its run of equal values."""
    at = np.arange(len(groups))
    new = np.ones(len(groups), bool)
    new[1:] = groups[1:] != groups[:-1]
    return at - np.maximum.accumulate(np.where(new, at, 0))


def align(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> tuple[float, np.ndarray]:
    """Share of shingles that an alignment of two labelled sequences matches, and those that only one has.

    Labels are unique within a text, so the best alignment is the longest
    rising run of matched places. Matches far off the diagonal are left out: at
    a share of ``least`` no more than that many shingles can have moved.
    """
    changed = np.setxor1d(a, b, assume_unique=True)
    if not len(a) or not len(b):
        return 0.0, changed
    _, x, y = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - least) / (1 + least) * (len(a) + len(b)) + 1
    inside = np.abs(x - y) <= band
    x, y = x[inside], y[inside]
    y = y[np.argsort(x)]
    if (np.diff(y) > 0).all():
        matched = len(y)
    else:
        tails = np.full(len(y) + 1, len(b), np.int64)
        matched = 0
        for place in y.tolist():
            at = int(np.searchsorted(tails[:matched], place))
            tails[at] = place
            matched = max(matched, at + 1)
    return matched / (len(a) + len(b) - matched), changed


def compare_pairs(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (``src``, ``dst`` and more) with the result of comparing their ``texts`` (``id, text``).

    Adds ``near``, ``differ`` (shingles that only one of the two has) and
    ``changes``, a bit map of those.
    """
    joined = pairs.join(texts.toDF("src", "src_text"), "src").join(texts.toDF("dst", "dst_text"), "dst")
    kept = pairs.columns

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            left, right = batch.column(len(kept)).to_pylist(), batch.column(len(kept) + 1).to_pylist()
            for low, high in chunks([a + b for a, b in zip(left, right)]):
                labels, bounds = labelled_shingles(left[low:high] + right[low:high])
                own = [labels[a:b] for a, b in zip(bounds, bounds[1:])]
                n = high - low
                share, changed = zip(*[align(own[i], own[n + i], least) for i in range(n)])
                bits = np.zeros((n, CHANGE_BITS), bool)
                for i, own_ in enumerate(changed):
                    bits[i, (own_ % np.uint64(CHANGE_BITS)).astype(np.int64)] = True
                maps = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * (CHANGE_BITS // 64)), pa.array(np.packbits(bits).view(np.int64)))
                found = [pa.array(np.array(share) >= least), pa.array([len(c) for c in changed], pa.int64()), maps]
                yield pa.RecordBatch.from_arrays([*[batch.column(i).slice(low, n) for i in range(len(kept))], *found], names=[*kept, "near", "differ", "changes"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pairs.schema] + ["near boolean, differ bigint, changes array<bigint>"])
    return joined.select(*kept, "src_text", "dst_text").mapInArrow(run, schema)


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text_col: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``key, class_id`` for every row: the smallest key among its near duplicates.

    Classes are closed under similarity: a chain of near pairs is one class.
    Equal texts are always in one class, texts without any word included. A
    null text is in a class of its own. Rows with equal keys share a class.
    """
    spark = docs.sparkSession
    folder = output_dir(spark, "near_duplicates")
    every = docs.select(F.col(key).alias("id"), F.col(text_col).alias("text")).withColumn("digest", F.md5("text"))

    def compute(texts: list[str | None]) -> list[pa.Array]:
        labels, bounds = labelled_shingles(texts)
        keys = sketches(labels, bounds)
        size = np.diff(bounds)
        flat = pa.array(keys.view(np.int64)[size > 0].ravel())
        ends = np.concatenate(([0], np.cumsum((size > 0) * SKETCHES))).astype(np.int32)
        return [pa.array(size), pa.ListArray.from_arrays(pa.array(ends), flat)]

    known = materialize(map_texts(every, "text", "n bigint, keys array<bigint>", compute, keep=["id", "digest"]), f"{folder}/sketches")
    originals = known.where("digest is not null").groupBy("digest").agg(F.min("id").alias("original"))
    distinct = known.join(originals, "digest").where("id = original")
    keyed = distinct.select("id", "n", F.array_distinct("keys").alias("keys")).select("*", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key")
    crowded = materialize(keyed.join(shared, "key"), f"{folder}/crowded")

    ids = crowded.select("id").distinct()
    texts = materialize(every.select("id", "text").join(ids, "id", "left_semi").dropDuplicates(["id"]), f"{folder}/texts")
    members = crowded.join(_with_own(texts), "id").where(F.col("n") - F.col("own") >= least * F.col("n"))
    members = materialize(members, f"{folder}/members")

    # The leader has the smallest part of shingles that are its own alone.
    leaders = members.groupBy("key").agg(F.min_by("id", F.struct(F.col("own") / F.col("n"), "id")).alias("leader"))
    members = materialize(members.join(leaders, "key"), f"{folder}/led")
    star = members.where("id <> leader").select(F.col("id").alias("src"), F.col("leader").alias("dst")).distinct()
    tried = materialize(compare_pairs(star, texts, least), f"{folder}/tried")
    parts = materialize(connected_components(tried.where("near")).toDF("id", "part"), f"{folder}/parts")

    placed = members.join(parts, "id", "left").join(parts.toDF("leader", "main"), "leader", "left")
    placed = placed.join(tried.select(F.col("src").alias("id"), F.col("dst").alias("leader"), "differ", "changes"), ["id", "leader"], "left")
    unchanged = F.array_repeat(F.lit(0).cast("bigint"), CHANGE_BITS // 64)  # the leader itself
    placed = placed.select(
        "key",
        *("id", "n", "own", "keys"),
        F.coalesce("part", "id").alias("part"),
        F.coalesce("main", "leader").alias("main"),
        F.coalesce("differ", F.lit(0)).alias("differ"),
        F.coalesce("changes", unchanged).alias("changes"),
    )
    placed = materialize(placed, f"{folder}/placed")
    other = placed.select("key", F.struct(*[c for c in placed.columns if c != "key"]).alias("to"))
    rest = (
        placed.where("part <> main")
        .join(other, "key")
        .where("part <> to.part and (to.part = to.main or id < to.id)")
        .where(_possible(least))
        .where(F.array_min(F.array_intersect("keys", "to.keys")) == F.col("key"))  # each pair once
        .select(F.col("id").alias("src"), F.col("to.id").alias("dst"), "part", F.col("to.part").alias("to_part"))
        .join(tried.select("src", "dst"), ["src", "dst"], "left_anti")
    )
    joins = compare_pairs(materialize(rest, f"{folder}/rest"), texts, least).where("near").select(F.col("part").alias("src"), F.col("to_part").alias("dst"))
    wholes = connected_components(joins).toDF("part", "whole")

    # A part that is joined to others may be a single document, which is in no link of its own.
    single = wholes.join(parts, F.col("id") == wholes["part"], "left_anti").select(F.col("part").alias("original"), F.col("whole").alias("class_id"))
    classes = parts.join(wholes, "part", "left").select(F.col("id").alias("original"), F.coalesce("whole", "part").alias("class_id")).union(single)
    result = known.join(originals, "digest", "left").join(classes, "original", "left")
    return result.select(F.col("id").alias(key), F.coalesce("class_id", "original", "id").alias("class_id"))


def _with_own(texts: DataFrame) -> DataFrame:
    """``id, own``: how many of a text's labelled shingles no other text has."""

    def compute(own: list[str | None]) -> list[pa.Array]:
        labels, bounds = labelled_shingles(own)
        return [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(labels.view(np.int64)))]

    labels = map_texts(texts, "text", "labels array<bigint>", compute, keep=["id"]).select("id", F.explode("labels").alias("label"))
    single = labels.groupBy("label").agg(F.count("*").alias("texts"), F.min("id").alias("id")).where("texts = 1")
    return texts.select("id").join(single.groupBy("id").agg(F.count("*").alias("own")), "id", "left").fillna(0, ["own"])


def _possible(least: float) -> Column:
    """Whether a member and another one, ``to``, can be similar, by how they differ from their leader.

    Two sets differ in what each has changed of a third, less twice the changes
    they have in common. A shingle that no other text has is never in common.
    Nor are there more common changes than common bits, but for those changes
    that share a bit within one map.
    """

    def total(bits: Column) -> Column:
        return F.aggregate(F.transform(bits, lambda b: F.bit_count(b).cast("bigint")), F.lit(0).cast("bigint"), lambda s, b: s + b)

    changes, others = F.col("changes"), F.col("to.changes")
    hidden = F.least(F.col("differ") - total(changes), F.col("to.differ") - total(others))
    shared = total(F.zip_with(changes, others, lambda a, b: a.bitwiseAND(b))) + hidden
    alone = F.least(F.col("differ") - F.col("own"), F.col("to.differ") - F.col("to.own"))
    most = (1 - least) / (1 + least) * (F.col("n") + F.col("to.n"))
    both = F.col("differ") + F.col("to.differ")
    return (both - 2 * alone <= most) & (both - 2 * shared <= most)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id, class_id``."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of every class the row with the smallest key, a whole number, stays.

    Rows are judged by their texts, also where a key is null or stands for
    several texts; such rows come after those with a key of their own. Of
    repeated rows with one key and text a single one is kept.
    """
    folder = output_dir(docs.sparkSession, "kept")
    text = F.col(text_col)
    by_key = docs.groupBy(F.col(key).alias("key")).agg(F.count_distinct(F.coalesce(F.md5(text), F.lit(""))).alias("texts"))
    unclear = materialize(by_key.where("key is null or texts > 1").select(F.col("key").alias("unclear")), f"{folder}/unclear")
    rows = docs.select(F.struct("*").alias("whole"), F.col(key).cast("bigint").alias("key"), text.alias("text"))
    rows = rows.join(small_side(unclear.withColumn("own", F.lit(False))), F.col("key").eqNullSafe(F.col("unclear")), "left")
    # Ids from the text lie in the upper half of the positive numbers.
    of_text = F.shiftrightunsigned(F.xxhash64("key", "text"), 2) + F.lit(1 << 62)
    rows = rows.select("whole", F.when(F.col("own").isNull(), F.col("key")).otherwise(of_text).alias("id"), "text")
    first = near_duplicate_classes(rows.select("id", "text"), "id").where("id = class_id").groupBy("id").agg(F.count("*").alias("times"))
    first = materialize(first, f"{folder}/first")
    once = rows.join(first.where("times = 1"), "id", "left_semi").select("whole.*")
    return once.union(rows.join(first.where("times > 1"), "id", "left_semi").dropDuplicates(["id"]).select("whole.*"))
