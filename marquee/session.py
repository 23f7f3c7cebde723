"""Session settings every job relies on, and the shared scratch folder for intermediate results."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct results; they are applied to whatever session the caller passes in.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only tune execution; applied when the caller has not chosen a value.
TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Ten thousand long texts or vectors at once, Spark's default, would take hundreds of MB in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on (UTC session clock) and default tuning."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A session for local runs and tests; on a cluster the caller's own session is used instead."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` when one is configured; otherwise a folder below the session's
    warehouse, which all executors can reach as well.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path below the checkpoint root for one run's intermediate output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
