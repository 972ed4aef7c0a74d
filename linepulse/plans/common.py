"""Inputs shared by the plans: tables and the resolved current readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.operators.readings import (
    current_readings,
    is_production,
    latest_cell_value,
    reading_value,
    sensor_name,
    stock_clean,
)
from linepulse.sources.messages import parse_records
from linepulse.sources.tables import read_table


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


#: Columns that tell a reading's sensor, side, value and time.
VALUE_COLUMNS = ["measurement_date", "equipment_name", "equipment_type", "counter_reading", "gen_read_val"]


def current(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Current warehouse readings (latest write per unique_code), of all columns or of `columns`.

    Finding the latest write moves every column asked for, so jobs over all readings name theirs."""
    return current_readings(read_table(spark, base, "sensor_readings"), columns)


def records(spark: SparkSession, base: str) -> DataFrame:
    """Stored message records with the parsed message attached (all rows, copies included)."""
    return parse_records(read_table(spark, base, "machine_messages"))


def production_cells(spark: SparkSession, base: str, keys: list[str]) -> DataFrame:
    """One value per (keys, measurement_date, sensor) from production readings with a product:
    the value of the latest (inserted_at, unique_code); NaN counts as missing."""
    owners = ["work_station_id", "produced_stock_no", "job_order_operation_id", "workstation_state"]
    cur = current(spark, base, [*VALUE_COLUMNS, *owners]).filter(is_production())
    cells = cur.select(
        "work_station_id", stock_clean().alias("stock_no"), "job_order_operation_id", "measurement_date",
        sensor_name().alias("sensor"), reading_value().alias("value"), "inserted_at", "unique_code")
    return latest_cell_value(cells, [*keys, "measurement_date", "sensor"])


def prod_value_cells(cur: DataFrame, keys: list[str]) -> DataFrame:
    cells = cur.select(
        "work_station_id", stock_clean().alias("stock_no"), "job_order_operation_id", "measurement_date",
        sensor_name().alias("sensor"), reading_value().alias("value"), "inserted_at", "unique_code")
    return latest_cell_value(cells, [*keys, "measurement_date", "sensor"])


__all__ = ["table", "current", "records", "production_cells", "prod_value_cells", "F"]
