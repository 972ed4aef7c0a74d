"""Two-level running values equal the one-window scans over whole groups."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from linepulse.operators.scans import Scan, running


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    start = datetime(2026, 3, 1)
    out = []
    for i in range(n):
        g = rnd.choice(["a", "a", "a", "b", "c"])
        t = start + timedelta(hours=rnd.randint(0, 24 * 9))
        v = None if rnd.random() < 0.2 else float(rnd.randint(-50, 50))
        out.append((g, t, i, v, rnd.choice(["x", "y"])))
    # one group that lives in a single row
    out.append(("d", start, n, 1.0, "x"))
    return out


def test_running_matches_whole_group_windows(spark):
    df = spark.createDataFrame(_rows(), "g string, t timestamp, seq int, v double, tag string")
    order = ["t", "seq"]
    got = running(df, ["g"], order, [Scan("mx", "max_before", "v"), Scan("sm", "sum_upto", "v"),
                                     Scan("lst", "last_upto", "v"), Scan("prev", "previous", "tag"),
                                     Scan("nxt", "first_from", "v")])
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select(
        "g", "t", "seq", "v", "tag",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias("sm"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("lst"),
        F.lag("tag").over(w).alias("prev"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing)).alias("nxt"))
    cols = ["g", "t", "seq", "v", "tag", "mx", "sm", "lst", "prev", "nxt"]
    a = sorted(map(str, got.select(*cols).collect()))
    b = sorted(map(str, want.select(*cols).collect()))
    assert a == b


def test_halo_blocks_match_whole_series_window(spark):
    from linepulse.operators.blocks import halo_blocks

    df = spark.createDataFrame(_rows(), "g string, t timestamp, seq int, v double, tag string")
    order = ["t", "seq"]
    whole = Window.partitionBy("g").orderBy(*order).rowsBetween(-5, -1)
    want = df.withColumn("prev", F.collect_list("v").over(whole))
    blocked = halo_blocks(df, ["g"], order, halo=5, block_rows=11)
    local = Window.partitionBy("g", "_block").orderBy(*order).rowsBetween(-5, -1)
    got = (blocked.withColumn("prev", F.collect_list("v").over(local)).filter(~F.col("_halo"))
           .drop("_block", "_halo"))
    cols = ["g", "t", "seq", "v", "tag", "prev"]
    assert sorted(map(str, got.select(*cols).collect())) == sorted(map(str, want.select(*cols).collect()))
