"""Result tables in which a later write of a key replaces the earlier one.

A write puts its rows into a new folder and then lists that folder under `writes`. Readers take listed folders
only, so a write that fails on the way changes nothing, and repeating it is safe. For each key the rows of its
latest write count; replaced rows stay on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators.joins import join_same


def replace_rows(rows: DataFrame, path: str) -> None:
    """Add `rows` to the table at `path`, in place of all earlier rows of their keys."""
    name = f"w{uuid.uuid4().hex}"
    rows.write.parquet(f"{path}/rows/write={name}")
    (rows.sparkSession.range(1).select(F.lit(name).alias("write"), F.current_timestamp().alias("written_at"))
     .write.mode("append").parquet(f"{path}/writes"))


def read_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Valid rows of the table at `path`: for each key, null included, those of the latest write that has it."""
    writes = spark.read.parquet(f"{path}/writes").select("write", F.struct("written_at", "write").alias("_written"))
    rows = spark.read.parquet(f"{path}/rows").join(writes, "write")
    latest = rows.groupBy(*keys).agg(F.max("_written").alias("_latest"))
    return join_same(rows, latest, keys).filter(F.col("_written") == F.col("_latest")).drop("write", "_written", "_latest")
