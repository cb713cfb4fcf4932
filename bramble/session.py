"""Session construction and the shared work folder used for durable job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "bramble",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here expects.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    On a cluster pass the cluster master and a shuffle partition count sized so a
    partition stays around 128-256 MB at the target data volume.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    settings = dict(extra or {})
    if master.startswith("local"):
        # In local mode every executor thread shares the driver's heap.
        settings.setdefault("spark.driver.memory", "8g")
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and durable job state.

    Reads ``spark.checkpoint.dir`` (or a folder already set on the context). Only a
    local-mode session without one gets a fresh private folder, because there the
    local disk is the whole cluster; a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "iterative and restartable jobs keep their state there")
        configured = tempfile.mkdtemp(prefix="bramble-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/bramble-work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that is used more than once to the shared folder and read it back.

    It is computed once, survives lost executors, and Spark knows its true size afterwards.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
