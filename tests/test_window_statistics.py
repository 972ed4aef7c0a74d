"""Statistics of value arrays cost about as much as sorting them."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from linepulse.operators.series import binned_mode, trimmed_mean


def test_mode_of_many_bins_takes_one_pass(spark):
    values = [0.5 * i for i in range(1500)] + [700.0, 700.01, 300.0, 300.01]
    df = spark.createDataFrame([(values,)], "ys array<double>").repartition(1)
    start = time.monotonic()
    assert abs(df.select(binned_mode(F.col("ys"))).first()[0] - 300.1) < 1e-9
    assert time.monotonic() - start < 20


def test_trimmed_mean_sorts_once(spark, capsys):
    values = np.random.default_rng(5).normal(10, 3, 47).tolist()
    means = spark.createDataFrame([(values,)], "ys array<double>").repartition(1).select(trimmed_mean(F.col("ys")).alias("m"))
    assert abs(means.first().m - np.mean(sorted(values)[9:-9])) < 1e-12
    capsys.readouterr()
    means.explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array(") == 1 and "array_sort(" not in plan
