"""Declared schemas and readers for the tables the jobs consume.

Every reader takes the folder holding the Parquet tables and selects only the
columns a job needs, so column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("instance", T.StringType()),
        T.StructField("shipped_at", T.TimestampType()),
    ]
)

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("log_time", T.StringType()),
        T.StructField("chat_group", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

WORD_LIST_SCHEMA = T.StructType(
    [T.StructField("entry", T.StringType()), T.StructField("line_no", T.LongType())]
)

FACE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("face_code", T.StringType()),
        T.StructField("shortcut", T.StringType()),
        T.StructField("face_name", T.StringType()),
    ]
)

WATCH_GROUPS_SCHEMA = T.StructType(
    [T.StructField("group_label", T.StringType()), T.StructField("report", T.StringType())]
)

SENTIMENT_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("label_id", T.LongType()),
        T.StructField("chat_group", T.StringType()),
        T.StructField("msg_id", T.LongType()),
        T.StructField("sentiment", T.IntegerType()),
        T.StructField("annotator", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "archived_messages": MESSAGES_SCHEMA,
    "user_dict": WORD_LIST_SCHEMA,
    "stop_list": WORD_LIST_SCHEMA,
    "face_catalog": FACE_CATALOG_SCHEMA,
    "watch_groups": WATCH_GROUPS_SCHEMA,
    "sentiment_labels": SENTIMENT_LABELS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema, columns in that order."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*schema.fieldNames())


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archived_messages")


def read_user_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_dict")


def read_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_list")


def read_face_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "face_catalog")


def read_watch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_groups")


def read_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_labels")
