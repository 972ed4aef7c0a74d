"""Warehouse readings: current version per reading code and the sensor/value view of a reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.numbers import finite
from linepulse.functions.text import clean_stock, trimmed

READING_COLUMNS = [
    "unique_code", "measurement_date", "inserted_at", "customer", "plant_id", "work_center_id",
    "work_station_id", "equipment_id", "equipment_no", "equipment_name", "equipment_type",
    "counter_reading", "gen_read_val", "good", "workstation_state", "produced_stock_no",
    "operationtaskcode", "job_order_operation_id", "job_order_reference_no", "prod_order_reference_no",
]


def current_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per unique_code: the row with the greatest inserted_at.

    The table is written by upsert, so a later write of a code replaces the earlier one; rows equal
    in (inserted_at, unique_code) are copies. One aggregation shuffle on unique_code, with partial
    aggregation before the shuffle.
    """
    cols = [c for c in (columns or readings.columns) if c not in ("unique_code", "inserted_at")]
    latest = F.max_by(F.struct(*[F.col(c) for c in ["inserted_at", *cols]]), F.col("inserted_at"))
    return (readings.select("unique_code", "inserted_at", *cols)
            .groupBy("unique_code").agg(latest.alias("_r"))
            .select("unique_code", *[F.col(f"_r.{c}").alias(c) for c in ["inserted_at", *cols]]))


def sensor_name() -> Column:
    return trimmed(F.col("equipment_name"))


def reading_value() -> Column:
    """gen_read_val for input settings, counter_reading for output sensors; NaN and +-Inf as null."""
    et = F.col("equipment_type")
    return F.when(et, finite(F.col("gen_read_val"))).when(~et, finite(F.col("counter_reading")))


def is_production() -> Column:
    return F.upper(F.trim(F.col("workstation_state"))) == F.lit("PRODUCTION")


def stock_clean() -> Column:
    return clean_stock(F.col("produced_stock_no"))


def output_series(current: DataFrame) -> DataFrame:
    """Output readings with a finite value: (work_station_id, sensor, measurement_date, unique_code,
    value), the input of the per-sensor series jobs."""
    return (current.filter(F.col("equipment_type") == F.lit(False))
            .select("work_station_id", sensor_name().alias("sensor"), "measurement_date", "unique_code",
                    finite(F.col("counter_reading")).alias("value"))
            .filter(F.col("value").isNotNull()))


def latest_cell_value(df: DataFrame, keys: list[str], value: str = "value",
                      order: tuple[str, ...] = ("inserted_at", "unique_code")) -> DataFrame:
    """One value per key: the value of the row with the greatest `order` (it may be null)."""
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(value))
