"""Per-sensor series jobs: grids, fills, lags, gap statistics, rolling and smoothed values,
moving-mean predictions and their errors, nearest-neighbour forecasts, profiles and plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.numbers import finite
from linepulse.functions.text import clean_stock_or_none
from linepulse.operators.blocks import BLOCK_ROWS, halo_blocks
from linepulse.operators.joins import join_same
from linepulse.operators.newest import newest_per_group
from linepulse.operators.scans import Scan, running
from linepulse.operators.readings import latest_cell_value, output_series, reading_value, sensor_name
from linepulse.operators.series import (
    add_lags,
    bucket_index,
    forward_fill_limited,
    lowess_at_last,
    resample_last,
    rolling_moments,
)
from linepulse.plans.common import VALUE_COLUMNS, current
from linepulse.session import materialize

SERIES = ["work_station_id", "sensor"]
PID = ["job_order_operation_id"]
GRID_STEP_SEC = 6 * 3600
FILL_LIMIT = 4
N_LAGS = 3


def outputs(spark: SparkSession, base: str) -> DataFrame:
    """Current output readings with a finite value, one series per (workstation, sensor)."""
    return output_series(current(spark, base, [*VALUE_COLUMNS, "work_station_id"]))


def _grid(spark: SparkSession, base: str) -> DataFrame:
    return resample_last(outputs(spark, base), SERIES, GRID_STEP_SEC)


def grid_resample(spark: SparkSession, base: str) -> DataFrame:
    """Each output sensor on a 6-hour grid: last value per bucket, empty buckets kept."""
    return _grid(spark, base).select(*SERIES, "bucket", "y", "n_obs")


def _filled(spark: SparkSession, base: str) -> DataFrame:
    return forward_fill_limited(_grid(spark, base), SERIES, FILL_LIMIT)


def forward_fill_limit(spark: SparkSession, base: str) -> DataFrame:
    """Empty grid buckets take the last value, at most four buckets in a row."""
    return _filled(spark, base).select(*SERIES, "bucket", "y", "filled")


def _lagged(spark: SparkSession, base: str) -> DataFrame:
    return add_lags(_filled(spark, base).select(*SERIES, "_b", "bucket", "y"), SERIES, "_b", "y", N_LAGS)


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    """Lags 1..3 and the next-bucket label on the filled grid."""
    return _lagged(spark, base).select(*SERIES, "bucket", "y", "lag_1", "lag_2", "lag_3", "label")


def auto_fill_limit(spark: SparkSession, base: str, step_sec: int = 60, n_lags: int = N_LAGS) -> DataFrame:
    """Median gap between distinct reading times, the automatic fill limit and the maximum gap."""
    times = halo_blocks(outputs(spark, base).select(*SERIES, "measurement_date").distinct(), SERIES,
                        ["measurement_date"], halo=1)
    w = Window.partitionBy(*SERIES, "_block").orderBy("measurement_date")
    gaps = times.withColumn(
        "gap", (F.unix_micros("measurement_date") - F.unix_micros(F.lag("measurement_date").over(w))) / 1e6
    ).filter(~F.col("_halo"))
    med = gaps.groupBy(*SERIES).agg(F.median("gap").alias("median_gap_sec"))
    limit = F.least(F.lit(600), F.greatest(F.lit(n_lags + 1), F.bround(F.col("median_gap_sec") / step_sec)))
    max_gap = F.least(F.lit(86400.0), F.greatest(F.lit(3600.0), F.col("median_gap_sec") * 6))
    return med.select(*SERIES, "median_gap_sec",
                      F.coalesce(limit, F.lit(n_lags + 1)).cast("int").alias("fill_limit"),
                      F.coalesce(max_gap, F.lit(21600.0)).alias("max_gap_sec"))


def _pid_cells(spark: SparkSession, base: str) -> DataFrame:
    cur = current(spark, base, [*VALUE_COLUMNS, *PID]).filter(F.col("job_order_operation_id").isNotNull())
    cells = cur.select(*PID, "measurement_date", sensor_name().alias("sensor"), reading_value().alias("value"),
                       "inserted_at", "unique_code")
    return latest_cell_value(cells, [*PID, "measurement_date", "sensor"])


def fill_forward_backward(grid: DataFrame, keys: list[str], time: str = "measurement_date",
                          value: str = "value") -> DataFrame:
    """`value` filled per `keys` in time order: own value, else the last earlier one, else the first
    later one, else 0. Both fills are one two-level scan over the stored grid (`operators.scans`), so
    a long series is not sorted in one task."""
    stored = materialize(grid)
    scanned = running(stored, keys, [time], [Scan("_fwd", "last_upto", value), Scan("_bwd", "first_from", value)])
    return (scanned.withColumn(value, F.coalesce(F.col(value), F.col("_fwd"), F.col("_bwd"), F.lit(0.0)))
            .drop("_fwd", "_bwd"))


def fill_forward(grid: DataFrame, keys: list[str], time: str = "measurement_date", value: str = "value") -> DataFrame:
    """`value` filled per `keys` in time order with the last earlier non-null one (leading nulls stay),
    as a two-level scan over the stored grid."""
    scanned = running(materialize(grid), keys, [time], [Scan("_fwd", "last_upto", value)])
    return scanned.withColumn(value, F.col("_fwd")).drop("_fwd")


def fill_both_ways(spark: SparkSession, base: str) -> DataFrame:
    """Every (pid, time, sensor): own value, else forward fill, else backward fill, else 0."""
    cells = materialize(_pid_cells(spark, base))
    times = cells.select(*PID, "measurement_date").distinct()
    sensors = cells.select(*PID, "sensor").distinct()
    grid = join_same(times.join(sensors, PID), cells, [*PID, "measurement_date", "sensor"], "left")
    filled = fill_forward_backward(grid.select(*PID, "measurement_date", "sensor", "value"), [*PID, "sensor"])
    return filled.select(*PID, "measurement_date", "sensor", "value")


def sliding_sequences(spark: SparkSession, base: str, steps: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each (pid, sensor, time) the values of the `steps` time points ending there (windows per
    block of consecutive time points with a `steps - 1` halo)."""
    keys = [*PID, "sensor"]
    blocked = halo_blocks(materialize(fill_both_ways(spark, base)), keys, ["measurement_date"], halo=steps - 1,
                          block_rows=block_rows)
    w = Window.partitionBy(*keys, "_block").orderBy("measurement_date").rowsBetween(-(steps - 1), 0)
    seq = blocked.withColumn("window_values", F.collect_list("value").over(w)).filter(~F.col("_halo"))
    return (seq.filter(F.size("window_values") == steps)
            .select(*PID, "sensor", "measurement_date", "window_values"))


ORDER = ["measurement_date", "unique_code"]


def rolling_std(spark: SparkSession, base: str, size: int = 5000, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Population standard deviation of the last `size` readings (0.1 with 10 or fewer)."""
    m = rolling_moments(outputs(spark, base), SERIES, ORDER, "value", size, include_current=True,
                        block_rows=block_rows)
    return m.select("unique_code", *SERIES, F.col("_n").cast("int").alias("n"),
                    F.when(F.col("_n") <= 10, F.lit(0.1)).otherwise(F.col("_std")).alias("std"))


def _newest_first(df: DataFrame, limit: int) -> DataFrame:
    order = [F.col("measurement_date").desc(), F.col("unique_code").desc()]
    return newest_per_group(df, SERIES, "measurement_date", order, limit, out="_rn")


def _ordered_values(df: DataFrame) -> DataFrame:
    """Per series, the kept values as one array, oldest first."""
    return (df.groupBy(*SERIES)
            .agg(F.array_sort(F.collect_list(F.struct("measurement_date", "unique_code", "value"))).alias("_pts"))
            .withColumn("ys", F.transform("_pts", lambda p: p["value"])).drop("_pts"))


def lowess_last_value(spark: SparkSession, base: str, window: int = 300, frac: float = 0.25) -> DataFrame:
    """Smoothed newest value: tricube-weighted local line over the last `window` readings."""
    vals = _ordered_values(_newest_first(outputs(spark, base), window))
    return vals.select(*SERIES, F.size("ys").cast("int").alias("n"), F.element_at("ys", -1).alias("last_value"),
                       lowess_at_last(F.col("ys"), frac).alias("smoothed"))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` with null-safe equality (a null sensor name is a series of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def trailing_run_length(spark: SparkSession, base: str) -> DataFrame:
    """Number of final readings equal to the last value.

    Aggregations and key joins only, no series sort: the last value per series, then the newest
    reading that differs from it, then the count of readings after that one (the whole series when
    none differs)."""
    rows = outputs(spark, base).select(*SERIES, "value", F.struct("measurement_date", "unique_code").alias("_o"))
    last = rows.groupBy(*SERIES).agg(F.max_by("value", "_o").alias("last_value"), F.count(F.lit(1)).alias("n"))
    breaks = (_join_on_keys(rows, last.select(*SERIES, "last_value"), SERIES)
              .filter(F.col("value") != F.col("last_value"))
              .groupBy(*SERIES).agg(F.max("_o").alias("_break")))
    after = (_join_on_keys(rows, breaks, SERIES).filter(F.col("_o") > F.col("_break"))
             .groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_after")))
    out = _join_on_keys(_join_on_keys(last, breaks, SERIES, "left"), after, SERIES, "left")
    run = F.when(F.col("_break").isNotNull(), F.coalesce(F.col("_after"), F.lit(0))).otherwise(F.col("n"))
    return out.select(*SERIES, "last_value", run.cast("long").alias("run_length"), "n")


def _predictions(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    filled = _filled(spark, base)
    w = Window.partitionBy(*SERIES).orderBy("_b")
    frame = w.rowsBetween(-(window - 1), 0)
    df = (filled.withColumn("_cnt", F.count("y").over(frame)).withColumn("_avg", F.avg("y").over(frame))
          .withColumn("actual", F.lead("y", 1).over(w)))
    df = (df.withColumn("predicted", F.when(F.col("_cnt") == window, F.col("_avg")))
          .filter(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
          .withColumn("abs_err", F.abs(F.col("predicted") - F.col("actual")))
          .withColumn("bad", F.col("abs_err") > F.lit(0.1) * F.greatest(F.abs("actual"), F.lit(1e-6))))
    run = Window.partitionBy(*SERIES).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_grp", F.sum((~F.col("bad")).cast("int")).over(run))
    streak_w = Window.partitionBy(*SERIES, "_grp").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("streak", F.sum(F.col("bad").cast("int")).over(streak_w).cast("int"))
            .withColumn("retrain", F.col("streak") >= 3))


def prediction_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    """Moving-mean one-step predictions against the next actual value, with the bad streak."""
    return _predictions(spark, base).select(*SERIES, "bucket", "predicted", "actual", "abs_err", "bad", "streak",
                                            "retrain")


def error_metrics(spark: SparkSession, base: str) -> DataFrame:
    """MSE, MAE, RMSE and MAPE of the moving-mean predictions."""
    p = _predictions(spark, base)
    err = F.col("predicted") - F.col("actual")
    return (p.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs("actual"), F.lit(1e-6))).alias("mape"))
        .select(*SERIES, "n", "mse", "mae", F.sqrt("mse").alias("rmse"), "mape"))


def error_threshold(spark: SparkSession, base: str, q: float = 0.95) -> DataFrame:
    """95th percentile of absolute error (linear interpolation) and rows above it."""
    p = _predictions(spark, base)
    th = p.groupBy(*SERIES).agg(F.percentile("abs_err", q).alias("threshold"))
    return (join_same(p, th, SERIES).groupBy(*SERIES, "threshold")
            .agg(F.count(F.when(F.col("abs_err") > F.col("threshold"), 1)).alias("n_above"))
            .select(*SERIES, "threshold", "n_above"))


def knn_next_value(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Next grid value as the inverse-distance mean of the labels of the k nearest past lag windows."""
    lagged = _lagged(spark, base)
    w = Window.partitionBy(*SERIES).orderBy(F.col("_b").desc())
    last = (lagged.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select(*SERIES, F.col("_b").alias("_qb"), F.col("bucket").alias("q_bucket"),
                    *[F.col(f"lag_{i}").alias(f"q_{i}") for i in (1, 2, 3)]))
    cands = lagged.filter(F.col("lag_1").isNotNull() & F.col("lag_2").isNotNull() & F.col("lag_3").isNotNull()
                          & F.col("label").isNotNull())
    dist = F.sqrt(sum(F.pow(F.col(f"lag_{i}") - F.col(f"q_{i}"), 2) for i in (1, 2, 3)))
    joined = (join_same(cands, last, SERIES).filter(F.col("_b") < F.col("_qb"))
              .withColumn("_d", dist).filter(F.col("_d").isNotNull()))
    near = Window.partitionBy(*SERIES).orderBy("_d", "_b")
    top = joined.withColumn("_r", F.row_number().over(near)).filter(F.col("_r") <= k)
    agg = top.groupBy(*SERIES, "q_bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("_d").alias("_dmin"),
        F.sum(F.when(F.col("_d") == 0, F.col("label"))).alias("_zs"),
        F.count(F.when(F.col("_d") == 0, 1)).alias("_zn"),
        F.sum(F.when(F.col("_d") > 0, F.col("label") / F.col("_d"))).alias("_ws"),
        F.sum(F.when(F.col("_d") > 0, 1 / F.col("_d"))).alias("_w"))
    pred = F.when(F.col("_zn") > 0, F.col("_zs") / F.col("_zn")).otherwise(F.col("_ws") / F.col("_w"))
    return agg.select(*SERIES, F.col("q_bucket").alias("bucket"), pred.alias("predicted"),
                      F.col("n").cast("int").alias("n_neighbours"))


PROFILE_STEP_SEC = 60


def _profile_rows(spark: SparkSession, base: str) -> DataFrame:
    cur = current(spark, base).filter(F.col("equipment_type") == F.lit(False))
    return (cur.select("work_station_id", clean_stock_or_none(F.col("produced_stock_no")).alias("stock_no"),
                       sensor_name().alias("sensor"), finite(F.col("counter_reading")).alias("value"),
                       "measurement_date")
            .filter(F.col("value").isNotNull())
            .withColumn("_b", bucket_index(F.col("measurement_date"), PROFILE_STEP_SEC)))


def workstation_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per (workstation, product, sensor): rows and the share of 60 s buckets holding a value."""
    rows = _profile_rows(spark, base)
    keys = ["work_station_id", "stock_no"]
    span = rows.groupBy(*keys).agg(
        (F.max("_b") - F.min("_b") + 1).alias("_nb"), F.count(F.lit(1)).alias("stock_rows"),
        F.countDistinct("sensor").alias("stock_sensors"))
    per = rows.groupBy(*keys, "sensor").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_b").alias("_cb"))
    return (per.join(span, keys)
            .select(*keys, "sensor", "n_rows", (F.col("_cb") / F.col("_nb")).alias("coverage"), "stock_rows",
                    "stock_sensors"))


def _rank_targets(df: DataFrame, keys: list[str], k: int, min_cov: float) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("coverage").desc(), F.col("n_rows").desc(), "sensor")
    return (df.filter(F.col("coverage") >= min_cov).withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def top_sensors(spark: SparkSession, base: str, k: int = 3, min_cov: float = 0.10) -> DataFrame:
    """Up to k output sensors per workstation by coverage over its whole range, then rows."""
    rows = _profile_rows(spark, base)
    span = rows.groupBy("work_station_id").agg((F.max("_b") - F.min("_b") + 1).alias("_nb"))
    per = rows.groupBy("work_station_id", "sensor").agg(F.count(F.lit(1)).alias("n_rows"),
                                                        F.countDistinct("_b").alias("_cb"))
    cov = per.join(span, "work_station_id").withColumn("coverage", F.col("_cb") / F.col("_nb"))
    return _rank_targets(cov, ["work_station_id"], k, min_cov).select("work_station_id", "rank", "sensor",
                                                                      "coverage", "n_rows")


def training_plan(spark: SparkSession, base: str, top_stocks: int = 3, k: int = 3,
                  min_cov: float = 0.10) -> DataFrame:
    """Per workstation the products with most readings and up to k sensors to train for each."""
    prof = workstation_profile(spark, base).filter(F.col("stock_no") != "NONE")
    stocks = prof.select("work_station_id", "stock_no", "stock_rows").distinct()
    w = Window.partitionBy("work_station_id").orderBy(F.col("stock_rows").desc(), "stock_no")
    chosen = stocks.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top_stocks)
    targets = (_rank_targets(prof, ["work_station_id", "stock_no"], k, min_cov)
               .groupBy("work_station_id", "stock_no")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "sensor"))).alias("_t"))
               .select("work_station_id", "stock_no", F.transform("_t", lambda t: t["sensor"]).alias("targets")))
    return (chosen.join(targets, ["work_station_id", "stock_no"], "left")
            .select("work_station_id", "stock_no", "rank", "stock_rows",
                    F.coalesce(F.col("targets"), F.array().cast("array<string>")).alias("targets")))
