"""Table reader: one Parquet folder or file per table under a base path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linepulse.session import ensure_utc


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` stored as `<base>/<name>.parquet` (time zone pinned to UTC)."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(base, name))
