"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "stridelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs.

    UTC session time zone, adaptive execution with skew-join handling, and the
    web UI off. ``shuffle_partitions`` should be sized so one partition of the
    largest shuffle fits comfortably in executor memory (a few hundred MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: days and weeks are UTC calendar units."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def scratch_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables and stream checkpoints.

    It lives under the shared checkpoint folder the cluster names
    (``spark.checkpoint.dir``); only when that is unset does it fall back to the
    SQL warehouse location.
    """
    import os
    import uuid

    base = checkpoint_dir(spark) or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return os.path.join(base, "stridelake", f"{name}-{uuid.uuid4().hex}")
