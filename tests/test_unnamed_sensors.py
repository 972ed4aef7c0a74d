"""Readings without a sensor name form a series of their own in grids, matrices and maps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from linepulse.operators.series import resample_last
from linepulse.plans import anomaly, correlation

START = dt.datetime(2026, 1, 1)


def cells(spark):
    rows = [(1, START + dt.timedelta(hours=i), name, f"{name}{i}", value)
            for i in range(5) for name, value in ((None, float(i)), ("a", float(i * i)))]
    return spark.createDataFrame(rows, "ws int, measurement_date timestamp, sensor string, unique_code string, value double")


def test_grid_keeps_unnamed_values(spark):
    got = resample_last(cells(spark), ["ws", "sensor"], 3600).filter("sensor is null").orderBy("bucket").collect()
    assert [(r.y, r.n_obs) for r in got] == [(float(i), 1) for i in range(5)]


def test_envelope_counts_unnamed_sensors_without_mapping_them(spark, sf0001):
    assert None not in anomaly.sensor_envelope(spark, sf0001).first().sensor_values


def test_matrix_change_is_the_same_without_a_name(spark, sf0001, tmp_path):
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").filter("equipment_name is not null")
    name = readings.groupBy("equipment_name").count().orderBy(F.desc("count")).first()[0]
    renamed = readings.withColumn("equipment_name", F.nullif("equipment_name", F.lit(name)))
    got = []
    for folder, table in (("named", readings), ("unnamed", renamed)):
        table.write.parquet(str(tmp_path / folder / "sensor_readings.parquet"))
        got.append({r[:3]: r.distance for r in correlation.matrix_change(spark, str(tmp_path / folder)).collect()})
    assert got[0] == pytest.approx(got[1]) and any(v for v in got[0].values())
