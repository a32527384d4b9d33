"""Looking at files through the file system that Spark reads them from."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    system, hadoop_path = _system(spark, path)
    return system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, hadoop_path = _system(spark, path)
    return system.exists(hadoop_path) and system.getFileStatus(hadoop_path).isDirectory()
