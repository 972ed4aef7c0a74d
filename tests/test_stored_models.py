"""Stored lag models on small series made up for the tests, against plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linepulse.plans.stored_models import LIVE_FILL, dot, lag_model_apply, lag_values, offline_override, offline_series, override_live

START = datetime(2026, 3, 1)


def test_lags_take_earlier_values_within_the_limit(spark):
    row = spark.range(1).select(F.expr("array(named_struct('bucket', 3L, 'y', 1.0D), named_struct('bucket', 7L, 'y', 2.0D), named_struct('bucket', 9L, 'y', 4.0D))").alias("w"))
    values = lag_values(F.col("w"), F.lit(9), F.lit(6), F.lit(1))
    got = row.select(values.alias("v"), dot(values, F.array(*[F.lit(1.0)] * 6)).alias("none"),
                     dot(F.slice(values, 1, 3), F.array(F.lit(1.0), F.lit(10.0), F.lit(100.0))).alias("sum")).first()
    assert got.v == [4.0, 2.0, 2.0, None, None, 1.0] and got.none is None and got["sum"] == 4 + 20 + 200


def test_offline_series_equals_one_dot_product_a_step(spark):
    rng = random.Random(6)
    times = sorted(rng.sample(range(0, 4_000), 60))
    points = [("u", "s", START + timedelta(seconds=t), float(rng.randrange(100))) for t in times]
    weights, intercept, step = [0.5, 0.25, 2.0], 3.0, 30
    models = spark.createDataFrame([("u", "s", 7, step, intercept, weights)],
                                   "ws_uid string, target string, model_id long, resample_sec int, intercept double, coefficients array<double>")
    got = {r.made_at: r.offline for r in offline_series(spark.createDataFrame(points, "ws_uid string, target string, at timestamp, y double"), models).collect()}
    last = {t // step: y for t, (*_, y) in zip(times, points)}
    filled = {}
    for b in range(max(last) + LIVE_FILL + 1):
        near = [c for c in last if b - LIVE_FILL <= c <= b]
        if near:
            filled[b] = last[max(near)]
    want = {START + timedelta(seconds=b * step): intercept + sum(w * filled[b - 1 - k] for k, w in enumerate(weights))
            for b in range(1, max(filled) + 4) if all(b - 1 - k in filled for k in range(3))}
    assert {t: pytest.approx(v) for t, v in want.items()} == got and len(got) > 40


def test_live_rows_take_the_latest_finite_offline_value_in_time(spark):
    live = spark.createDataFrame([(i, "u", "s", m, START + timedelta(seconds=t)) for i, m, t in [(1, 7, 10), (2, 7, 100), (3, 7, 500), (4, None, 100), (5, 7, 60)]],
                                 "prediction_id long, ws_uid string, target string, model_id long, predicted_at timestamp")
    offline = spark.createDataFrame([("u", "s", 7, START + timedelta(seconds=t), v) for t, v in [(60, 1.0), (90, float("nan")), (120, 5.0)]],
                                    "ws_uid string, target string, model_id long, made_at timestamp, offline double")
    got = {r.prediction_id: r.offline for r in override_live(live, offline, max_age_sec=300).collect()}
    assert got == {1: None, 2: 1.0, 3: None, 4: None, 5: 1.0}


def test_stored_models_answer_the_tables(spark, sf001):
    applied = lag_model_apply(spark, sf001).toPandas()
    assert len(applied) > 10 and applied["predicted"].notna().sum() > 5 and not applied.duplicated(["work_station_id", "target"]).any()
    live = offline_override(spark, sf001).toPandas()
    log = spark.read.parquet(f"{sf001}/live_predictions.parquet").toPandas()
    assert sorted(live["prediction_id"]) == sorted(log["prediction_id"]) and set(live["source"]) == {"live", "offline"}
    kept = live[live["source"] == "live"].merge(log, on="prediction_id", suffixes=("", "_log"))
    assert kept["predicted"].fillna(-1).equals(kept["predicted_log"].fillna(-1))
