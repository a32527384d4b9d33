"""Message sentiment learned from hand labels, and the daily mood of each group.

Features are the message's characters and character pairs, hashed into a
sparse vector; the model is a Spark ML pipeline fitted on the labelled
messages whose id is not held out (``msg_id % 5 == 0`` is held out for
evaluation and never trained on). The fitted pipeline is saved under the run
folder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import log_time_day
from chatlens.plans.common import materialize, records, run_folder
from chatlens.plans.stores import fold_messages, message_copies
from chatlens.sources import tables

HOLDOUT_MODULUS = 5
FEATURES = 1 << 18
# Scoring takes far longer than its input's size tells, so its tasks are cut by messages.
TASK_MESSAGES = 20_000


def key_labels(labels: DataFrame) -> DataFrame:
    """One label per ``(chat_group, msg_id)``: the most common non-null sentiment; ties left out."""
    key = ["chat_group", "msg_id"]
    counted = labels.where(F.col("sentiment").isNotNull()).groupBy(*key, "sentiment").agg(F.count(F.lit(1)).alias("_n"))
    top = counted.groupBy(*key).agg(F.max("_n").alias("_top"))
    at_top = counted.join(top, key).where(F.col("_n") == F.col("_top"))
    return (
        at_top.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_k"), F.max("sentiment").alias("sentiment"))
        .where(F.col("_k") == 1)
        .select(*key, "sentiment")
    )


def pipeline() -> Pipeline:
    chars = SQLTransformer(
        statement="SELECT *, if(message <> '', split(message, ''), cast(array() AS array<string>)) AS chars FROM __THIS__"
    )
    pairs = NGram(n=2, inputCol="chars", outputCol="pairs")
    grams = SQLTransformer(statement="SELECT *, concat(chars, pairs) AS grams FROM __THIS__")
    tf = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=200)
    return Pipeline(stages=[chars, pairs, grams, tf, model])


def held_out(msg_id: str = "msg_id") -> Column:
    return F.pmod(F.col(msg_id), F.lit(HOLDOUT_MODULUS)) == 0


def fit_sentiment(msgs: DataFrame, labels: DataFrame) -> PipelineModel:
    """The model of the labelled messages that are not held out."""
    labelled = msgs.join(key_labels(labels), ["chat_group", "msg_id"]).where(~held_out())
    return pipeline().fit(labelled.withColumn("label", (F.col("sentiment") + 1).cast("double")))


def accuracy(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """One row: ``train_keys, heldout_keys, accuracy, majority_rate``; the rates are null without held-out keys."""
    known = predicted.join(key_labels(labels), ["chat_group", "msg_id"]).withColumn("_held", held_out())
    right = F.avg(F.when(F.col("_held"), (F.col("predicted") == F.col("sentiment")).cast("double")))
    shares = [F.avg(F.when(F.col("_held"), (F.col("sentiment") == s).cast("double"))) for s in (-1, 0, 1)]
    return known.agg(
        F.count_if(~F.col("_held")).alias("train_keys"),
        F.count_if("_held").alias("heldout_keys"),
        right.alias("accuracy"),
        F.greatest(*shares).alias("majority_rate"),
    )


def class_probabilities(model: LogisticRegressionModel, features: str = "features") -> Column:
    """The probability of each class, as ``model`` gives it for a sparse vector.

    The model keeps its weights sparsely, and its own step goes through all of
    them for every row. Here a row only looks up the weights of its own features.
    """
    weights, offsets = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    if len(weights) == 1:
        # A model of two classes weighs the second one against the first.
        weights, offsets = np.vstack([np.zeros_like(weights), weights]), np.array([0.0, offsets[0]])
    # A class that is certain, or never seen, has an infinite offset.
    offsets = np.nan_to_num(offsets)

    @F.arrow_udf("array<double>")
    def probabilities(indices: pa.Array, values: pa.Array) -> pa.Array:
        n, sizes = len(indices), indices.value_lengths().to_numpy(zero_copy_only=False)
        row, at, value = np.repeat(np.arange(n), sizes), indices.flatten().to_numpy(), values.flatten().to_numpy()
        margins = np.stack([np.bincount(row, w[at] * value, n) + b for w, b in zip(weights, offsets)], axis=1)
        with np.errstate(over="ignore"):
            odds = np.exp(margins - margins.max(axis=1, keepdims=True))
        shares = odds / odds.sum(axis=1, keepdims=True)
        ends = np.arange(n + 1, dtype=np.int32) * len(weights)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(shares.ravel()))

    vector = F.unwrap_udt(features)
    return probabilities(vector["indices"], vector["values"])


def predict(model: PipelineModel, msgs: DataFrame) -> DataFrame:
    *steps, classifier = model.stages
    scored = PipelineModel(steps).transform(msgs).withColumn("probability", class_probabilities(classifier))
    best = F.array_max("probability")
    return scored.select(
        "chat_group",
        "msg_id",
        (F.array_position("probability", best).cast("int") - 2).alias("predicted"),
        best.alias("score"),
        "log_time",
    )


def _predicted(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Every received message with its predicted sentiment. Stored, as fitting and scoring both read the messages."""
    msgs = fold_messages(message_copies(records(spark, data_dir))).select("chat_group", "msg_id", "message", "log_time")
    msgs = materialize(msgs, f"{out}/messages")
    model = fit_sentiment(msgs, tables.read_sentiment_labels(spark, data_dir))
    model.write().save(f"{out}/model")
    spread = msgs.repartition(msgs.count() // TASK_MESSAGES + 1)
    return materialize(predict(model, spread), f"{out}/predicted")


def message_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted sentiment (-1, 0, 1) and confidence for every received message key.

    Saves the fitted pipeline under the run folder.
    """
    return _predicted(spark, data_dir, run_folder(spark, "message_sentiment", out_dir)).drop("log_time")


def message_sentiment_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well the sentiment model does on labelled messages that it never saw, as one row."""
    predicted = _predicted(spark, data_dir, run_folder(spark, "message_sentiment", out_dir))
    return accuracy(predicted, tables.read_sentiment_labels(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per day and group: messages and their counts by predicted sentiment, with the positive share."""
    predicted = _predicted(spark, data_dir, run_folder(spark, "message_sentiment", out_dir))
    out = predicted.withColumn("day", log_time_day("log_time")).groupBy("day", "chat_group").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("predicted") == -1).alias("negative"),
        F.count_if(F.col("predicted") == 0).alias("neutral"),
        F.count_if(F.col("predicted") == 1).alias("positive"),
    )
    return out.withColumn("positive_share", F.col("positive") / F.col("messages"))
