"""Streaming queries over machine-message records."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from linepulse.plans.messages import production_rows, session_records, summarize_production, window_readings
from linepulse.session import ensure_utc
from linepulse.sources.messages import RECORD_KEY, parse_records, rejection_reason

RECORD_SCHEMA = T.StructType([
    T.StructField("topic_offset", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()), T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_value", T.StringType())])


def file_records(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Record stream from Parquet files with the record schema (tests, replays). `path` is a folder of
    record files, or one file (its folder is watched for files of that name)."""
    ensure_utc(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Record stream from a Kafka topic (needs the Kafka source on the classpath); connection settings
    come from the caller."""
    ensure_utc(spark)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("topic_offset"), F.col("partition").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"), F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("msg_value"))


def deduplicated(records: DataFrame) -> DataFrame:
    """Drop redelivered copies of a record (same partition and offset), however late they or it arrive.

    Without a time limit no late record is lost; the state keeps one small key for each record, so
    long-running streams should use the RocksDB state store, which holds it on disk."""
    return records.dropDuplicates(RECORD_KEY)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Process everything available now and wait for the query to stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def batch_writer(path: str, partition_by: list[str] | None = None, sort_by: list | None = None):
    """foreachBatch writer that stores each micro-batch under batch_id=<n>, overwriting it on replay,
    so a batch re-run after a failure is written once."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = df
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def start_production_summary(records: DataFrame, out_path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running totals per (workstation, product); each trigger writes the updated keys."""
    rows = production_rows(parse_records(deduplicated(records)))
    agg = summarize_production(rows)
    return (agg.writeStream.outputMode("update").foreachBatch(batch_writer(out_path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def latest_summary(spark: SparkSession, out_path: str) -> DataFrame:
    """Current summary: for each key the row of the latest micro-batch that updated it."""
    df = spark.read.parquet(out_path)
    latest = F.max_by(F.struct(*[c for c in df.columns if c not in ("work_station_id", "stock_no", "batch_id")]),
                      "batch_id")
    return df.groupBy("work_station_id", "stock_no").agg(latest.alias("_r")).select("work_station_id", "stock_no", "_r.*")


def start_session_windows(records: DataFrame, out_path: str, checkpoint: str, gap_sec: int = 900,
                          trigger: dict | None = None) -> StreamingQuery:
    """Event-time session windows per workstation; complete mode keeps late rows in the result."""
    rows = session_records(parse_records(deduplicated(records)))
    sess = F.session_window("event_time", f"{gap_sec} seconds")
    agg = (rows.groupBy("work_station_id", "customer", sess.alias("s")).agg(F.count(F.lit(1)).alias("n_msgs"))
           .select("work_station_id", "customer", F.col("s.start").alias("session_start"),
                   F.col("s.end").alias("session_end"), "n_msgs"))
    return (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def _overwrite(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def start_tumbling_stats(records: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Count, mean, min and max per (workstation, sensor) in 1 min, 10 min and 8 h event-time windows."""
    from linepulse.plans.messages import WINDOW_SIZES, _floor_seconds
    rows = window_readings(parse_records(deduplicated(records)))
    tagged = rows.withColumn("_w", F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), _floor_seconds(F.col("measurement_date"), v).alias("window_start"))
        for k, v in WINDOW_SIZES.items()])))
    agg = (tagged.groupBy("work_station_id", "sensor", F.col("_w.size").alias("size"),
                          F.col("_w.window_start").alias("window_start"))
           .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                F.max("value").alias("max_value")))
    return (agg.writeStream.outputMode("complete").foreachBatch(_overwrite(out_path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


TRIGGER_STATE = T.StructType([T.StructField("count", T.IntegerType()), T.StructField("clock", T.DoubleType())])
