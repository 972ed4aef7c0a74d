"""Per-sensor time series: fixed grids, bounded forward fill, lags, rolling statistics.

A series is identified by key columns (for example workstation and sensor) and ordered by time,
with unique_code breaking ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.operators.blocks import BLOCK_ROWS, block_position, halo_blocks
from linepulse.operators.joins import join_same


def bucket_index(ts: Column, step_sec: int) -> Column:
    """Index of the fixed bucket of `step_sec` seconds that holds `ts` (floored from the epoch)."""
    return F.floor(F.unix_micros(ts) / F.lit(step_sec * 1_000_000)).cast("long")


def bucket_start(idx: Column, step_sec: int) -> Column:
    return F.timestamp_micros(idx * F.lit(step_sec * 1_000_000))


def resample_last(series: DataFrame, keys: list[str], step_sec: int, time: str = "measurement_date",
                  tie: str = "unique_code", value: str = "value") -> DataFrame:
    """Fixed grid per series with the last value per bucket, every bucket from the first to the
    last kept (empty ones with null y and n_obs 0). Returns keys, `_b` (bucket index), bucket, y, n_obs."""
    obs = (series.withColumn("_b", bucket_index(F.col(time), step_sec))
           .groupBy(*keys, "_b")
           .agg(F.max_by(F.col(value), F.struct(time, tie)).alias("y"), F.count(F.lit(1)).alias("n_obs")))
    span = obs.groupBy(*keys).agg(F.min("_b").alias("_lo"), F.max("_b").alias("_hi"))
    grid = span.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_b"))
    return (join_same(grid, obs, [*keys, "_b"], "left")
            .select(*keys, "_b", bucket_start(F.col("_b"), step_sec).alias("bucket"), "y",
                    F.coalesce(F.col("n_obs"), F.lit(0)).cast("long").alias("n_obs")))


def forward_fill_limited(grid: DataFrame, keys: list[str], limit: int | Column, order: str = "_b",
                         value: str = "y", out: str = "y") -> DataFrame:
    """Fill a null value with the latest earlier non-null one when at most `limit` steps separate
    them (`order` holds consecutive integers). Adds `filled`."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    last_val = F.last(F.col(value), ignorenulls=True).over(w)
    last_pos = F.last(F.when(F.col(value).isNotNull(), F.col(order)), ignorenulls=True).over(w)
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    can = F.col(value).isNull() & last_pos.isNotNull() & ((F.col(order) - last_pos) <= lim)
    return (grid.withColumn("filled", can)
            .withColumn(out, F.when(F.col("filled"), last_val).otherwise(F.col(value))))


def add_lags(df: DataFrame, keys: list[str], order: str, value: str, lags: int, horizon: int = 1) -> DataFrame:
    """lag_1..lag_n of `value` and `label` = value `horizon` rows ahead."""
    w = Window.partitionBy(*keys).orderBy(order)
    cols = [F.lag(value, k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    return df.select("*", *cols, F.lead(value, horizon).over(w).alias("label"))


def rolling_moments(df: DataFrame, keys: list[str], order: list[str], value: str, size: int,
                    include_current: bool, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count, mean and population standard deviation over the `size` rows ending at the current
    row (or just before it).

    The series is cut into blocks of consecutive rows with a `size`-row halo (`operators.blocks`), so
    no sort holds more than one block. A block is cut into stretches of `size` rows. A window is the end
    of one stretch and the beginning of the next; the moments of both come from running aggregates, one
    in each direction, and are merged. That costs O(1) per row, and since nothing is subtracted, a very
    large value has no effect on windows that do not hold it."""
    part = [*keys, "_block"]
    rows = halo_blocks(df, keys, order, halo=size, block_rows=block_rows).withColumn(
        "_r", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    rows = rows.withColumn("_stretch", F.floor((F.col("_r") - 1) / F.lit(size)))
    stretch = Window.partitionBy(*part, "_stretch")
    rows = rows.withColumn("_end", _moments(value, stretch.orderBy(F.desc("_r")).rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("_begin", _moments(value, stretch.orderBy("_r").rowsBetween(Window.unboundedPreceding, 0)))
    w = Window.partitionBy(*part).orderBy("_stretch", "_r")
    first = F.lag(F.struct("_stretch", "_end"), size - 1).over(w)
    rows = rows.withColumn("_first", first).withColumn("_m", F.when(
        F.col("_first._stretch") < F.col("_stretch"), _merged(F.col("_first._end"), F.col("_begin"))).otherwise(F.col("_begin")))
    if not include_current:
        rows = rows.withColumn("_m", F.lag("_m").over(w))
    return (rows.withColumn("_i", block_position(F.col("_r"), size, block_rows))
            .withColumn("_n", F.coalesce(F.col("_m.n"), F.lit(0)))
            .withColumn("_mean", F.col("_m.mean")).withColumn("_std", F.sqrt(F.col("_m.var")))
            .filter(~F.col("_halo"))
            .drop("_r", "_stretch", "_end", "_begin", "_first", "_m", "_block", "_halo"))


def _moments(value: str, window) -> Column:
    return F.struct(F.count(F.lit(1)).over(window).alias("n"), F.avg(value).over(window).alias("mean"),
                    F.var_pop(value).over(window).alias("var"))


def _merged(a: Column, b: Column) -> Column:
    """Count, mean and population variance of two sets of rows together."""
    n = a["n"] + b["n"]
    apart = a["mean"] - b["mean"]
    return F.struct(n.alias("n"), ((a["n"] * a["mean"] + b["n"] * b["mean"]) / n).alias("mean"),
                    ((a["n"] * a["var"] + b["n"] * b["var"] + apart * apart * a["n"] * b["n"] / n) / n).alias("var"))


def trimmed_mean(values: Column, share: float = 0.2) -> Column:
    """Mean after dropping floor(share * n) values from each end of the sorted array (no nulls)."""
    n = F.size(values)
    k = F.floor(n * F.lit(share)).cast("int")
    kept = F.slice(F.sort_array(values), k + 1, n - 2 * k)
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n - 2 * k > 0, total / (n - 2 * k))


def linear_weighted_mean(values: Column) -> Column:
    """Weighted mean with weights rising linearly from 0.1 (first) to 1.0 (last); 1 for one value."""
    n = F.size(values)
    idx = F.sequence(F.lit(0), n - 1)
    w = F.transform(idx, lambda i: F.when(n == 1, F.lit(1.0)).otherwise(F.lit(0.1) + F.lit(0.9) * i / (n - 1)))
    num = F.aggregate(F.zip_with(values, w, lambda x, y: x * y), F.lit(0.0), lambda a, b: a + b)
    den = F.aggregate(w, F.lit(0.0), lambda a, b: a + b)
    return F.when(n > 0, num / den)


def binned_mode(values: Column, width: float = 0.1) -> Column:
    """Upper edge of the first most populated bin of `width`, bins counted from the minimum.

    In sorted values each bin is one run, so a single pass finds the longest. Whatever all steps need is
    carried along, as Spark would work out an outer expression again at every step."""
    lo, hi = F.array_min(values), F.array_max(values)
    last_bin = F.greatest(F.ceil((hi + F.lit(width) - lo) / F.lit(width)) - 2, F.lit(0)).cast("long")
    no_bin, none = F.lit(-1).cast("long"), F.lit(0)
    start = F.struct(lo.alias("lo"), last_bin.alias("last"), no_bin.alias("bin"), none.alias("run"), no_bin.alias("best"), none.alias("most"))

    def step(acc: Column, x: Column) -> Column:
        place = F.least(F.floor((x - acc["lo"]) / F.lit(width)).cast("long"), acc["last"])
        run = F.when(place == acc["bin"], acc["run"] + 1).otherwise(F.lit(1))
        return F.struct(acc["lo"].alias("lo"), acc["last"].alias("last"), place.alias("bin"), run.alias("run"),
                        F.when(run > acc["most"], place).otherwise(acc["best"]).alias("best"), F.greatest(run, acc["most"]).alias("most"))

    return F.when(F.size(values) > 0, F.aggregate(F.sort_array(values), start, step, lambda acc: acc["lo"] + (acc["best"] + 1) * F.lit(width)))


def lowess_at_last(ys: Column, frac: float = 0.25) -> Column:
    """Locally weighted linear fit (tricube weights, one pass) evaluated at the newest point.

    `ys` is ordered oldest first, x = 0..n-1. Fewer than 5 points, fewer than 2 neighbours or a zero
    distance scale return the last value.
    """
    n = F.size(ys)
    f = min(max(frac, 0.05), 0.8)
    k = F.floor(n * F.lit(f)).cast("int")
    last = F.element_at(ys, -1)
    d = (k - 1).cast("double")
    pts = F.slice(ys, n - k + 1, k)
    idx = F.sequence(F.lit(0), k - 1)
    xs = F.transform(idx, lambda i: (n - k + i).cast("double"))
    ws = F.transform(idx, lambda i: F.pow(F.lit(1.0) - F.pow(((k - 1) - i).cast("double") / d, F.lit(3.0)),
                                          F.lit(3.0)))

    def wsum(arr):
        return F.aggregate(arr, F.lit(0.0), lambda a, b: a + b)

    sw = wsum(ws)
    sx = wsum(F.zip_with(ws, xs, lambda a, b: a * b))
    sy = wsum(F.zip_with(ws, pts, lambda a, b: a * b))
    mx = sx / sw
    my = sy / sw
    sxx = wsum(F.zip_with(ws, xs, lambda a, b: a * (b - mx) * (b - mx)))
    sxy = wsum(F.zip_with(F.zip_with(ws, xs, lambda a, b: a * (b - mx)), pts, lambda a, b: a * (b - my)))
    slope = F.when(sxx > 0, sxy / sxx).otherwise(F.lit(0.0))
    fit = my + slope * ((n - 1).cast("double") - mx)
    return F.when((n < 5) | (k < 2) | (d <= 0), last).otherwise(fit)
