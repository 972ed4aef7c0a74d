"""Hand-made rows for the rules that must hold exactly. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from linepulse.functions.numbers import parse_decimal_text, parse_int_text
from linepulse.functions.text import clean_id
from linepulse.functions.times import parse_epoch_or_iso, parse_event_time
from linepulse.operators.ranking import value_ranks
from linepulse.operators.sequence import positions
from linepulse.operators.series import forward_fill_limited
from linepulse.plans.anomaly import _band

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _cells(spark, columns: dict[str, list]):
    rows = []
    for sensor, values in columns.items():
        for i, v in enumerate(values):
            rows.append((1, T0 + dt.timedelta(minutes=i), sensor, None if v is None else float(v)))
    return spark.createDataFrame(rows, "g int, measurement_date timestamp, sensor string, value double")


def _records(spark, events):
    rows = [Row(customer="c", work_station_id=1, kafka_ts=T0 + dt.timedelta(seconds=i), topic_partition=0, topic_offset=i,
                event_time=T0 + dt.timedelta(seconds=s)) for i, s in enumerate(events)]
    return spark.createDataFrame(rows)


def test_forward_fill_limit(spark):
    df = spark.createDataFrame([(1, 0, 5.0), (1, 1, None), (1, 2, None), (1, 3, None)], "k int, _b long, y double")
    got = forward_fill_limited(df, ["k"], 2).orderBy("_b").collect()
    assert [r.y for r in got] == [5.0, 5.0, 5.0, None]
    assert [r.filled for r in got] == [False, True, True, False]


def test_value_and_id_parsing(spark):
    df = spark.createDataFrame([("0",), ("0,5",), ("NaN",), ("",), (" 12.0 ",), ("x",)], "s string")
    got = df.select(parse_decimal_text("s").alias("v"), parse_int_text("s").alias("i")).collect()
    assert [r.v for r in got] == [0.0, 0.5, None, None, 12.0, None]
    assert [r.i for r in got] == [0, None, None, None, 12, None]


def test_placeholder_ids(spark):
    df = spark.createDataFrame([("null||null",), ("0",), (" N/A ",), ("unknown",), (" PO-1 ",), (None,)], "s string")
    assert [r.c for r in df.select(clean_id("s").alias("c")).collect()] == [None, None, None, None, "PO-1", None]


def test_epoch_forms_agree(spark):
    df = spark.createDataFrame([("1700000000",), ("1700000000000",), ("2023-11-14T22:13:20Z",)], "s string")
    got = df.select(parse_event_time("s").alias("a"), parse_epoch_or_iso("s").alias("b")).collect()
    assert len({r.a for r in got}) == 1 and len({r.b for r in got}) == 1


def test_band_uses_absolute_baseline(spark):
    df = spark.createDataFrame([(0.0, 0.5), (-10.0, -10.2)], "b double, v double")
    lo, hi = _band(F.col("b"))
    got = df.select(((F.col("v") < lo) | (F.col("v") > hi)).alias("out")).collect()
    assert [r.out for r in got] == [False, False]


def test_chunked_ranks_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vals = rng.integers(0, 40, size=300).astype(float)
    df = spark.createDataFrame([(int(i % 2), float(v)) for i, v in enumerate(vals)], "g int, v double")
    got = {(r.g, r.v): r.r for r in value_ranks(df, ["g"], "v", "r", chunk_rows=20, n_chunks=8).collect()}
    for g in (0, 1):
        s = pd.Series(vals[g::2])
        ranks = s.rank()
        for v, r in zip(s, ranks):
            assert got[(g, v)] == pytest.approx(r)


def test_positions_match_row_number(spark):
    rows = [(i % 3, T0 + dt.timedelta(hours=7 * i), i) for i in range(60)]
    df = spark.createDataFrame(rows, "g int, t timestamp, i int")
    got = positions(df, ["g"], ["t"], "pos").collect()
    for r in got:
        assert r.pos == r.i // 3 + 1 and r._n == 20
