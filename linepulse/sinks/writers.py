"""Result writers. Every writer takes the target path from the caller and only adds data under it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.numbers import sink_safe


def write_by_workstation(readings: DataFrame, path: str) -> None:
    """Readings partitioned by plant, work center and workstation, newest first inside each file, so
    history reads of one workstation touch only its folder and stop early."""
    keys = ["plant_id", "work_center_id", "work_station_id"]
    (readings.repartition(*keys).sortWithinPartitions(*keys, F.col("measurement_date").desc(), "unique_code")
     .write.mode("overwrite").partitionBy(*keys).parquet(path))


def matrix_maps(matrix: DataFrame, keys: list[str]) -> DataFrame:
    """Long matrix rows -> one nested map per key: sensor_a -> (sensor_b -> rho), values sink-safe.
    A map has no null keys, so unnamed sensors are left out."""
    named = matrix.filter(F.col("sensor_a").isNotNull() & F.col("sensor_b").isNotNull())
    inner = (named.groupBy(*keys, "sensor_a")
             .agg(F.map_from_entries(F.collect_list(F.struct("sensor_b", sink_safe(F.col("rho"))))).alias("row")))
    return inner.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("sensor_a", "row"))).alias("matrix"))


def importance_maps(importance: DataFrame, keys: list[str]) -> DataFrame:
    """Importance rows -> {side: {feature: weight}} per key."""
    inner = (importance.groupBy(*keys, "side")
             .agg(F.map_from_entries(F.collect_list(F.struct("feature", sink_safe(F.col("weight"))))).alias("w")))
    return inner.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("side", "w"))).alias("importance"))


def prediction_maps(pred: DataFrame, keys: list[str]) -> DataFrame:
    """Prediction rows -> {sensor: {actual, predicted, mean}} per key; unnamed sensors are left out, as in matrices."""
    vals = F.create_map(F.lit("actual"), sink_safe(F.col("actual")), F.lit("predicted"), sink_safe(F.col("predicted")),
                        F.lit("mean"), F.when(F.col("smoothed").isNotNull(), sink_safe(F.col("smoothed"))))
    return (pred.filter(F.col("sensor").isNotNull()).groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("sensor", vals))).alias("payload")))


def write_reports(report: DataFrame, path: str) -> None:
    """One report table per granularity (folder granularity=<g>)."""
    report.write.mode("overwrite").partitionBy("granularity").parquet(path)


def write_archive(archive: DataFrame, path: str) -> None:
    """Raw message archive partitioned by month of message time."""
    archive.withColumn("month", F.date_format("msg_time", "yyyy-MM")).write.mode("overwrite") \
        .partitionBy("month").parquet(path)


def export_csv(rows: DataFrame, path: str) -> None:
    """One CSV folder with a header line; timestamps as ISO-8601 UTC text, nested values as JSON."""
    cols = []
    for field in rows.schema.fields:
        name = field.name
        kind = field.dataType.typeName()
        if kind == "timestamp":
            cols.append(F.date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias(name))
        elif kind in ("array", "map", "struct"):
            cols.append(F.to_json(name).alias(name))
        else:
            cols.append(F.col(name))
    rows.select(*cols).write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def run_csv_backload(exports: DataFrame, manifest: DataFrame, readings_path: str, rejects_path: str,
                     manifest_path: str, dry_run: bool = False) -> dict:
    """Back-load pending export files: upsert accepted rows into the readings table (appended as a new
    version with inserted_at = load time), write rejected lines with their reason and record the
    loaded files in the manifest. With `dry_run` nothing is written; the counts are returned."""
    from linepulse.plans.backload import accepted, rejected, typed_lines

    done = manifest.filter(F.col("status") == "done").select("source_file")
    pending = exports.join(done, "source_file", "left_anti")
    lines = typed_lines(pending)
    ok = accepted(lines)
    bad = rejected(lines)
    stats = {"accepted": ok.count(), "rejected": bad.count()}
    if dry_run:
        return stats
    ok.withColumn("inserted_at", F.current_timestamp()).write.mode("append").parquet(readings_path)
    bad.write.mode("append").parquet(rejects_path)
    loaded = (lines.groupBy("source_file")
              .agg(F.count(F.when(F.size("missing") == 0, 1)).alias("rows_loaded"))
              .select("source_file", F.current_timestamp().alias("loaded_at"), "rows_loaded",
                      F.lit("done").alias("status")))
    loaded.write.mode("append").parquet(manifest_path)
    return stats


def save_lag_models(metrics: DataFrame, path: str) -> None:
    """Metrics rows of trained lag models in the registry layout, appended to the registry folder."""
    (metrics.withColumn("trained_at", F.current_timestamp())
     .withColumn("model_path", F.concat_ws("/", F.lit(os.path.basename(path.rstrip("/"))),
                                           F.col("work_station_id").cast("string"), F.col("target")))
     .write.mode("append").parquet(path))
