"""Small tables that tests make up, in the layout of the given ones."""

from __future__ import annotations

from pyspark.sql import SparkSession


def write_table(spark: SparkSession, layout: str, folder: str, name: str, rows: list[dict]) -> None:
    """`rows` as table `name` in `folder`, with the columns of that table in `layout`; missing ones are null."""
    schema = spark.read.parquet(f"{layout}/{name}.parquet").schema
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
