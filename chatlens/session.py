"""Session helpers: building a local session and finding shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session setting naming the folder where jobs write their sink outputs.
OUTPUT_DIR_CONF = "spark.chatlens.output.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "chatlens") -> SparkSession:
    """A local session tuned for small runs: AQE on, UTC, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; that value is used as is.
    Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="chatlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``'s sink outputs.

    The base is ``spark.chatlens.output.dir`` when set, else a folder beside the
    checkpoints. Each call returns a new, unused sub-folder, so writing with
    overwrite semantics never replaces earlier results.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "-outputs"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
