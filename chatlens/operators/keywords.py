"""Keyword counting, stop-word removal, rankings and cloud weights.

Counts are computed over distinct texts: messages are first grouped by their
keys and text, each distinct text is segmented once, and its tokens count
once per message that holds it. Reposted adverts, floods and copies logged
by two bot instances are thus segmented once, and a hot text is collapsed by
the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import strip_faces
from chatlens.operators import segment as S
from chatlens.operators.joins import small_side


def watched(messages: DataFrame, groups: DataFrame, label: str = "group_label") -> DataFrame:
    """Messages whose group equals one of the watched labels exactly."""
    labels = small_side(groups.select(F.col(label).alias("chat_group")).distinct())
    return messages.join(labels, "chat_group", "left_semi")


def text_key(text: Column | str) -> dict[str, Column]:
    """The compact 128-bit key of a text, as two columns."""
    return {"_h1": F.xxhash64(F.lit(1), text), "_h2": F.xxhash64(F.lit(2), text)}


def keyed_texts(messages: DataFrame, text: str = "message") -> DataFrame:
    """Messages with the key under which :func:`distinct_texts` lists their text."""
    return messages.withColumns(text_key(strip_faces(text)))


def distinct_texts(
    messages: DataFrame, by: Sequence[str] = (), keep_faces: bool = False, text: str = "message"
) -> DataFrame:
    """Per ``by`` key, each distinct text (faces removed unless kept) and ``_mult``, its message count.

    The grouping combines repeats map-side, so a hot text never reaches one
    task whole. Each distinct text then gets a compact 128-bit key
    (``_h1, _h2``) for the segmentation rows to carry instead of the text,
    and the texts are spread over the session's shuffle partitions: the
    segmentation multiplies rows many times over, so the partition count is
    fixed rather than left to adaptive coalescing of the small text shuffle.
    """
    body = F.col(text) if keep_faces else strip_faces(text)
    counted = (
        messages.where(F.col(text).isNotNull())
        .select(*by, body.alias("_text"))
        .groupBy(*by, "_text")
        .agg(F.count(F.lit(1)).alias("_mult"))
        .withColumns(text_key("_text"))
    )
    parts = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counted.repartition(parts, *by, "_h1", "_h2")


def text_tokens(
    texts: DataFrame, lexicon: DataFrame, by: Sequence[str] = (), mode: str = "full"
) -> DataFrame:
    """Tokens of distinct texts: ``by, _h1, _h2, _mult, pos, len, word``."""
    key = [*by, "_h1", "_h2", "_mult"]
    segment = S.segment_full if mode == "full" else S.segment_precise
    return segment(texts, lexicon, key, text="_text")


def word_frequency(tokens: DataFrame, by: Sequence[str] = (), weight: str | None = "_mult") -> DataFrame:
    """Token counts per ``by`` key and word; a word repeated in a message counts each time."""
    amount = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return tokens.groupBy(*by, "word").agg(amount.alias("frequency"))


def keyword_counts(
    messages: DataFrame,
    lexicon: DataFrame,
    by: Sequence[str] = (),
    mode: str = "full",
    keep_faces: bool = False,
) -> DataFrame:
    """Messages to word counts per ``by`` key, stop words included."""
    texts = distinct_texts(messages, by, keep_faces)
    return word_frequency(text_tokens(texts, lexicon, by, mode), by)


def stop_words(stop_list: DataFrame, column: str = "entry") -> DataFrame:
    """Distinct stop entries as ``word``, compared exactly (untrimmed; the empty entry counts)."""
    return stop_list.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def remove_stopwords(freq: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose word equals a stop word; exact and case-sensitive."""
    return freq.join(small_side(stopwords.select("word")), "word", "left_anti")


def top_words(freq: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, ties by word in code-point order, with their rank.

    The limit runs as a distributed top-k, so only ``n`` rows per partition
    reach the final ranking.
    """
    order = [F.col("frequency").desc(), F.col("word")]
    return numbered(freq.orderBy(*order).limit(n), order).select("rank", "word", "frequency")


def numbered(top: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Adds ``rank`` to the few rows of a limited result."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def ranked(freq: DataFrame, by: Sequence[str], n: int) -> DataFrame:
    """Per ``by`` key: rank words by frequency then word, keep ranks 1 to ``n``, weight by the top count."""
    if not by:
        top = top_words(freq, n)
        return top.withColumn("weight", F.col("frequency") / F.max("frequency").over(Window.partitionBy()))
    order = Window.partitionBy(*by).orderBy(F.col("frequency").desc(), F.col("word"))
    out = freq.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= n)
    return out.withColumn("weight", F.col("frequency") / F.max("frequency").over(Window.partitionBy(*by)))


def cloud_weights(freq: DataFrame, n: int = 200, by: Sequence[str] = ()) -> DataFrame:
    """The word-to-weight table behind a word cloud: ``by, word, frequency, rank, weight``."""
    return ranked(freq, by, n).select(*by, "word", "frequency", "rank", "weight")
