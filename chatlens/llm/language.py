"""Language identification, word first.

A word seen in training is scored by how often each language uses it. Only a
word that no language used falls back to its character n-grams, longest first:
the first length with any known n-gram decides. Most running text is made of
frequent words, so the exact table does most of the work and the n-grams cover
the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.batches import chunks, map_texts
from chatlens.llm.training import MAX_SAMPLE, bounded_sample, fold
from chatlens.plans.common import materialize
from chatlens.session import output_dir

UNKNOWN = "und"
LONGEST_GRAM = 4

# Unseen words whose scores a worker remembers.
REMEMBERED = 100_000

LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters."""
    found = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, found)):
        return found
    # The pattern also takes numbers that are no digits, such as fractions.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams_of(word: str, size: int) -> list[str]:
    """Character n-grams of a word between its edge marks; one-letter n-grams have no marks."""
    marked = f"<{word}>" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequency of words and n-grams: one row for each, words first, and one column for each language."""

    languages: list[str]
    words: pa.Array
    grams: pa.Array
    scores: np.ndarray


class WordScores(dict):
    """Row of every word in ``table``; scores unseen words when they first come up."""

    def __init__(self, model: LanguageModel):
        super().__init__(zip(model.words.to_pylist(), range(len(model.words))))
        self.scores = model.scores
        self.grams = dict(zip(model.grams.to_pylist(), range(len(model.words), len(model.scores))))
        self.table = np.concatenate([model.scores, np.zeros((REMEMBERED, len(model.languages)), np.float32)])
        self.next = len(model.scores)
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self.next
        self.table[row] = 0
        for size in range(min(LONGEST_GRAM, len(word) + 2), 0, -1):
            found = [r for g in grams_of(word, size) if (r := self.grams.get(g)) is not None]
            if found:
                self.table[row] = self.scores[found].mean(0)
                break
        self[word] = row
        self.unseen.append(word)
        self.next += 1
        return row

    def make_room(self, wanted: int) -> None:
        """Forget the unseen words when ``wanted`` more might not fit."""
        if self.next + wanted <= len(self.table):
            return
        for word in self.unseen:
            del self[word]
        self.unseen, self.next = [], len(self.scores)
        if self.next + wanted > len(self.table):
            self.table = np.concatenate([self.table, np.zeros((wanted, self.table.shape[1]), np.float32)])


def count_terms(labelled: DataFrame) -> DataFrame:
    """How often each ``lang`` uses each word and n-gram: ``lang, size, term, n``; words have size 0."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for low, high in chunks(texts):
                counts: dict[str, Counter] = {}
                for text, lang in zip(texts[low:high], langs[low:high]):
                    counts.setdefault(lang, Counter()).update(words_of(text))
                rows: Counter = Counter()
                for lang, words in counts.items():
                    for word, n in words.items():
                        rows[lang, 0, word] += n
                        for size in range(1, LONGEST_GRAM + 1):
                            for gram in grams_of(word, size):
                                rows[lang, size, gram] += n
                if rows:
                    lang, size, term = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lang), pa.array(size, pa.int32()), pa.array(term), pa.array(rows.values(), pa.int64())],
                        names=["lang", "size", "term", "n"],
                    )

    terms = labelled.select("text", "lang").mapInArrow(run, "lang string, size int, term string, n bigint")
    return terms.groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, key: str = "doc_id", max_sample: int = MAX_SAMPLE) -> LanguageModel:
    """A model from rows with ``key``, ``text`` and ``lang``; rows with a null in either are skipped.

    At most about ``max_sample`` texts are used, which bounds the model: it keeps
    every word and n-gram of theirs.
    """
    spark = labelled.sparkSession
    usable = labelled.where("lang is not null and text is not null")
    terms = materialize(count_terms(bounded_sample(usable, key, max_sample)), output_dir(spark, "language"))
    total = {(r["lang"], r["size"]): r["n"] for r in terms.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    languages = sorted({lang for lang, _ in total})
    if not languages:
        nothing = pa.array([], pa.string())
        return LanguageModel([], nothing, nothing, np.zeros((0, 0), np.float32))
    uses = F.map_from_entries(F.collect_list(F.struct("lang", "n")))
    # A term that a language never used counts as half of one use.
    rated = terms.groupBy("size", "term").agg(uses.alias("uses"))
    sizes = {lang: F.element_at(F.create_map(*[F.lit(v) for (a, size), n in total.items() if a == lang for v in (size, float(n))]), F.col("size")) for lang in languages}
    columns = [
        F.log(F.coalesce(F.col("uses").getItem(lang), F.lit(0.5)) / F.coalesce(sizes[lang], F.lit(1.0))).cast("float").alias(f"_{i}")
        for i, lang in enumerate(languages)
    ]
    tables = [rated.where(which).orderBy("term").select("term", *columns).toArrow() for which in ("size = 0", "size > 0")]
    scores = [np.stack([t.column(i + 1).to_numpy() for i in range(len(languages))], axis=1) for t in tables]
    return LanguageModel(languages, *[t.column(0).combine_chunks() for t in tables], np.concatenate(scores))


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` from every word of each text.

    ``score`` is the share of the winner's likelihood among all languages, from
    0 to 1, with evidence growing as the root of the number of words, as words
    of one text are not independent. A null text or one without letters gives
    ``und`` and 0; ties go to the language first in the alphabet.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str | None]) -> list[pa.Array]:
        own = shared.value
        if not hasattr(own, "lookup"):
            own.lookup = WordScores(own)  # stays with the worker, as the broadcast value does
        words = [words_of(t) for t in texts]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if own.languages:
            for i, found in enumerate(words):
                if not found:
                    continue
                own.lookup.make_room(len(found))
                rows = np.fromiter(map(own.lookup.__getitem__, found), np.int64, len(found))
                logs = own.lookup.table[rows].sum(0, dtype=np.float64) / np.sqrt(len(found))
                best = int(logs.argmax())
                names[i], scores[i] = own.languages[best], 1 / np.exp(logs - logs[best]).sum()
        return [pa.array(names, pa.string()), pa.array(scores)]

    return map_texts(df, text_col, "lang_pred string, score double", compute, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document, having learned from four fifths of the labelled ones.

    Returns ``doc_id, held_out, lang_pred, score``; ``held_out`` marks the fifth
    that was not learned from.
    """
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    model = fit_languages(docs.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", "text"), model, keep=["doc_id"]).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
