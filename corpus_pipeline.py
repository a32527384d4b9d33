"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Every stage takes the documents that the one before kept and returns them with
the same columns, except the last, which returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import byte_bpe, decontamination, near_duplicates, quality, toxicity
from chatlens.llm.training import labelled_texts
from chatlens.plans.common import materialize
from chatlens.session import output_dir


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def _keep(docs: DataFrame, score, model, wanted: Column) -> DataFrame:
    """Rows of ``docs``, whatever their columns are named, whose ``score`` is ``wanted``."""
    whole = docs.select(F.struct("*").alias("whole"), "text")
    return score(whole, model, keep=["whole"]).where(wanted).select("whole.*")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model rejects."""
    model = quality.fit_quality(labelled_texts(docs, _read(spark, sf_dir, "labels"), "quality", quality.FOLDS, quality.HELD_OUT))
    return _keep(docs, quality.score_quality, model, F.col("score") >= quality.GOOD_AT)


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity model rejects."""
    model = toxicity.fit_toxicity(labelled_texts(docs, _read(spark, sf_dir, "labels"), "toxic", toxicity.FOLDS, toxicity.HELD_OUT))
    return _keep(docs, toxicity.score_toxicity, model, F.col("score") < toxicity.TOXIC_AT)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of every class of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.without_items(docs, _read(spark, sf_dir, "benchmark"))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, exact``; ``exact`` tells that the ids decode to the very text."""
    vocabulary = byte_bpe.load_vocabulary()
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    tokens = byte_bpe.decode(byte_bpe.encode(own, vocabulary, keep=["doc_id", "digest"]), vocabulary)
    return tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", (F.md5("decoded") == F.col("digest")).alias("exact"))


STAGES = [
    ("quality classifier", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("byte-level BPE", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read by the next."""
    folder = output_dir(spark, "corpus_pipeline")
    docs = _read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
