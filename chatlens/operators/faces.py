"""Emoticon ("face") operators: extraction, counting and catalog lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import extract_face_ids, trim_space
from chatlens.operators.joins import small_side


def with_face_ids(df: DataFrame, msg: str = "message") -> DataFrame:
    """Messages holding at least one well-formed face code, with ``face_ids`` and ``n_faces``.

    A substring test guards the regular expression, so messages without any
    face code cost one scan of their text.
    """
    ids = F.when(F.col(msg).contains("[CQ:face,id="), extract_face_ids(msg)).otherwise(F.array())
    return (
        df.withColumn("face_ids", ids)
        .withColumn("n_faces", F.size("face_ids"))
        .where(F.col("n_faces") > 0)
    )


def face_occurrences(df: DataFrame, keep: Sequence[str] = (), msg: str = "message") -> DataFrame:
    """One row per face code occurrence: ``keep`` columns plus ``face_id``."""
    return with_face_ids(df, msg).select(*keep, F.explode("face_ids").alias("face_id"))


def drop_null_messages(df: DataFrame, msg: str = "message") -> DataFrame:
    """Drop SQL nulls and the literal text ``null``."""
    return df.where(F.col(msg).isNotNull() & (F.col(msg) != "null"))


def face_frequency(ids: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per face id text (and ``by`` keys); partial counts combine map-side."""
    return ids.groupBy(*by, "face_id").agg(F.count(F.lit(1)).alias("frequency"))


def face_report(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Messages to face counts: skip null messages, extract ids, count."""
    return face_frequency(face_occurrences(drop_null_messages(messages), keep=by), by)


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by integer id: ``face_code`` trimmed and read as an integer.

    Codes that are not integers are left out; where two codes share an
    integer, the smallest code's row stands for it.
    """
    code = trim_space("face_code")
    parsed = catalog.select(
        F.when(code.rlike(r"^[0-9]+$"), code.try_cast("bigint")).alias("face_int"),
        "face_code",
        "shortcut",
        "face_name",
    ).where(F.col("face_int").isNotNull())
    return parsed.groupBy("face_int").agg(
        F.min_by(F.struct("shortcut", "face_name"), "face_code").alias("_entry")
    ).select("face_int", F.col("_entry.shortcut").alias("shortcut"), F.col("_entry.face_name").alias("face_name"))


def face_int(face_id: Column | str) -> Column:
    c = F.col(face_id) if isinstance(face_id, str) else face_id
    return F.when(trim_space(c).rlike("^[0-9]+$"), trim_space(c).try_cast("bigint"))


def name_faces(freq: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog ``shortcut`` and ``face_name`` to face counts; unknown ids get nulls."""
    ids = small_side(catalog_ids(catalog))
    return (
        freq.withColumn("face_int", face_int("face_id"))
        .join(ids, "face_int", "left")
        .select("face_id", "frequency", "shortcut", "face_name")
    )


def unknown_faces(occurrences: DataFrame, catalog: DataFrame) -> DataFrame:
    """Face ids with no catalog entry: occurrences, distinct messages and groups.

    ``occurrences`` holds ``log_file, line_no, chat_group, face_id``. Counts are
    first combined per message, so the distinct counts see one row per
    message and id.
    """
    ids = small_side(catalog_ids(catalog).select("face_int"))
    unknown = occurrences.withColumn("face_int", face_int("face_id")).join(ids, "face_int", "left_anti")
    per_message = unknown.groupBy("face_id", "log_file", "line_no", "chat_group").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_message.groupBy("face_id").agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("chat_group").alias("groups"),
    )


def collect_terms(occurrences: DataFrame, by: Sequence[str], term: str = "face_id") -> DataFrame:
    """Per ``by`` key, all terms sorted ascending by code point, repeats kept, and their number.

    Terms are counted per key first, so each key gathers only its distinct
    terms with their counts before the list is expanded.
    """
    counted = occurrences.groupBy(*by, term).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counted.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct(F.col(term).alias("t"), F.col("_n").alias("n")))).alias("_terms"),
        F.sum("_n").cast("bigint").alias("n"),
    )
    expanded = F.flatten(F.transform("_terms", lambda x: F.array_repeat(x["t"], x["n"].cast("int"))))
    return gathered.select(*by, expanded.alias(f"{term}s"), "n")


def favourite_faces(occurrences: DataFrame) -> DataFrame:
    """Per sender: total faces, distinct faces, the most used id and its count.

    Ties go to the smallest integer value, then the shortest text. Integer
    order is read from the digits (length without leading zeros, then text),
    so long ids never overflow.
    """
    per_face = occurrences.groupBy("sender", "face_id").agg(F.count(F.lit(1)).alias("_n"))
    stripped = F.regexp_replace("face_id", "^0+(?=.)", "")
    key = F.struct((-F.col("_n")).alias("a"), F.length(stripped).alias("b"), stripped.alias("c"), F.length("face_id").alias("d"))
    return per_face.groupBy("sender").agg(
        F.sum("_n").cast("bigint").alias("faces"),
        F.count(F.lit(1)).alias("distinct_faces"),
        F.min_by(F.struct("face_id", "_n"), key).alias("_top"),
    ).select("sender", "faces", "distinct_faces", F.col("_top.face_id").alias("top_face"), F.col("_top._n").alias("top_count"))
