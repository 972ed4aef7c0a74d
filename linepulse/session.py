"""Spark session settings the jobs rely on.

All time logic is UTC: truncation to days, shifts and weeks and the text form of timestamps
follow the session time zone, so every job pins it.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", app: str = "linepulse", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is `spark.checkpoint.dir`, a folder every executor can reach, and it must be set.
    Only a session that runs in one process takes a fresh local folder where none is named.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="linepulse-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one job's intermediate output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write `df` to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches of a plan: it is computed once, and
    the rest of the plan starts from the stored rows instead of repeating the upstream lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
