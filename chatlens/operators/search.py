"""Ranked full-text search over segmented messages.

Relevance follows the usual probabilistic ranking: a word counts more the
fewer messages hold it, repeats count less and less, and long messages are
marked down. Each distinct text is segmented and scored once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators import keywords as K
from chatlens.operators.joins import small_side
from chatlens.plans.common import materialize, run_folder

# How soon repeats of a word stop counting, and how much the length matters.
REPEATS, LENGTH = 1.2, 0.75

TEXT_KEY = ["_h1", "_h2"]


def search_words(text: str, lexicon: DataFrame, stopwords: DataFrame) -> list[str]:
    """Distinct words of a search text, in alphabetical order; as many as the text holds at most."""
    asked = lexicon.sparkSession.createDataFrame([(text,)], "message string")
    counts = K.remove_stopwords(K.keyword_counts(asked, lexicon), stopwords)
    return sorted(r[0] for r in counts.select("word").distinct().collect())


def word_hits(texts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, words: Sequence[str]) -> DataFrame:
    """Per distinct text: ``_h1, _h2, _mult``, its ``length`` in words and ``hits``, a map from word to count.

    ``texts`` comes from :func:`keywords.distinct_texts`. Texts without any word are left out.
    """
    tokens = K.remove_stopwords(K.text_tokens(texts, lexicon), stopwords)
    wanted = F.when(F.col("word").isin(list(words)), F.col("word"))
    counted = tokens.groupBy(*TEXT_KEY, "_mult", wanted.alias("word")).agg(F.count(F.lit(1)).alias("n"))
    found = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "n")))
    return counted.groupBy(*TEXT_KEY, "_mult").agg(F.sum("n").alias("length"), F.map_from_entries(found).alias("hits"))


def rank_messages(
    messages: DataFrame, lexicon: DataFrame, stopwords: DataFrame, text: str, n: int, ties: Sequence
) -> DataFrame:
    """The ``n`` messages that match ``text`` best, with ``score`` and ``rank``.

    ``messages`` is read several times, so it should be a stored table. ``ties``
    orders messages whose scores agree to six decimals.
    """
    words = search_words(text, lexicon, stopwords)
    # Stored, as the hits are read for the totals, the best score and the result.
    hits = word_hits(K.distinct_texts(messages), lexicon, stopwords, words)
    texts = materialize(hits, f"{run_folder(messages.sparkSession, 'search', None)}/hits")
    holding = [F.sum(F.when(F.col("hits").getItem(w).isNotNull(), F.col("_mult"))).alias(f"_{i}") for i, w in enumerate(words)]
    total = messages.count()
    totals = texts.agg(F.sum(F.col("length") * F.col("_mult")).alias("length"), *holding).first()
    mean = (totals["length"] or 0) / total if total else 0.0
    score = F.lit(0.0)
    if mean:
        weight = F.lit(REPEATS) * (F.lit(1 - LENGTH) + F.lit(LENGTH) * F.col("length") / F.lit(mean))
        parts = []
        for i, word in enumerate(words):
            df = totals[f"_{i}"] or 0
            times = F.coalesce(F.col("hits").getItem(word), F.lit(0))
            rarity = F.log(F.lit(1 + (total - df + 0.5) / (df + 0.5)))
            parts.append(rarity * (REPEATS + 1) * times / (times + weight))
        score = reduce(lambda a, b: a + b, parts, score)
    scored = texts.where(F.size("hits") > 0).select(*TEXT_KEY, score.alias("score"), F.round(score, 6).alias("_order"))
    # A text below the n-th best one can't bring a message among the first n.
    least = scored.orderBy(F.desc("_order")).limit(n).agg(F.min("_order")).first()[0]
    best = scored.where(F.col("_order") >= F.lit(least).cast("double"))
    order = [F.desc("_order"), *ties]
    found = K.keyed_texts(messages).join(small_side(best), TEXT_KEY).orderBy(*order).limit(n)
    return K.numbered(found, order).select("rank", *messages.columns, "score")
