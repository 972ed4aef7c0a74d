"""Anomaly jobs: robust baselines, ±5 % and ±3σ bands per reading, their roll-ups per time bucket,
the per-time envelope over sensors and multi-sensor scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linepulse.operators.blocks import BLOCK_ROWS, halo_blocks
from linepulse.operators.folds import fold_in_order
from linepulse.operators.series import binned_mode, linear_weighted_mean, rolling_moments, trimmed_mean
from linepulse.plans.series import ORDER, SERIES, _newest_first, _ordered_values, outputs

BASELINE_WINDOW = 50
SIGMA_WINDOW = 5000


def baseline_statistics(spark: SparkSession, base: str, window: int = BASELINE_WINDOW) -> DataFrame:
    """Trimmed mean, binned mode and linear-weight average of each sensor's last 50 values."""
    vals = _ordered_values(_newest_first(outputs(spark, base), window))
    return vals.select(*SERIES, F.size("ys").cast("int").alias("n"), trimmed_mean(F.col("ys")).alias("trimmed_mean"),
                       binned_mode(F.col("ys")).alias("mode_value"),
                       linear_weighted_mean(F.col("ys")).alias("weighted"))


def _band(baseline: Column) -> tuple[Column, Column]:
    half = F.when(baseline == 0, F.lit(1.0)).otherwise(F.lit(0.05) * F.abs(baseline))
    return baseline - half, baseline + half


def _baseline_rows(spark: SparkSession, base: str, window: int = BASELINE_WINDOW,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    blocked = halo_blocks(outputs(spark, base), SERIES, ORDER, halo=window, block_rows=block_rows)
    w = Window.partitionBy(*SERIES, "_block").orderBy(*ORDER).rowsBetween(-window, -1)
    df = (blocked.withColumn("_prev", F.collect_list("value").over(w)).filter(~F.col("_halo"))
          .drop("_block", "_halo").filter(F.size("_prev") > 0))
    same = F.array_min("_prev") == F.array_max("_prev")
    baseline = F.when(same, F.array_min("_prev")).otherwise(trimmed_mean(F.col("_prev")))
    df = df.withColumn("baseline", baseline)
    lower, upper = _band(F.col("baseline"))
    return (df.withColumn("lower", lower).withColumn("upper", upper)
            .withColumn("anomaly", ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).cast("int")))


def baseline_band_anomaly(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Readings outside ±5 % of the trimmed-mean baseline of the previous 50 readings (windows run per
    block of consecutive readings with a 50-row halo, so a long series is not sorted in one task)."""
    return _baseline_rows(spark, base, block_rows=block_rows).select("unique_code", *SERIES, "measurement_date", "value", "baseline",
                                              "lower", "upper", "anomaly")


def _sigma_rows(spark: SparkSession, base: str, window: int = SIGMA_WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    m = rolling_moments(outputs(spark, base), SERIES, ORDER, "value", window, include_current=False,
                        block_rows=block_rows)
    m = m.filter(F.col("_n") > 0)
    sigma = F.when(F.col("_n") <= 10, F.lit(0.1)).otherwise(F.greatest(F.col("_std"), F.lit(0.1)))
    m = m.withColumn("mean", F.col("_mean")).withColumn("sigma", sigma)
    up3 = F.col("mean") + 3 * F.col("sigma")
    narrow = up3 < 0.1
    m = (m.withColumn("lower", F.when(narrow, F.col("mean") - 0.1).otherwise(F.col("mean") - 3 * F.col("sigma")))
         .withColumn("upper", F.when(narrow, F.col("mean") + 0.1).otherwise(up3)))
    return m.withColumn("anomaly", ((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).cast("int"))


def sigma_band_anomaly(spark: SparkSession, base: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Readings outside mean ± 3σ of up to 5000 earlier readings of the sensor."""
    return _sigma_rows(spark, base, block_rows=block_rows).select("unique_code", *SERIES, "measurement_date", "value", "mean", "sigma",
                                           "lower", "upper", "anomaly")


def sensor_envelope(spark: SparkSession, base: str) -> DataFrame:
    """Per (workstation, time): widest band over sensors, anomaly count and the value map of its named sensors."""
    rows = _sigma_rows(spark, base)
    keys = ["work_station_id", "measurement_date"]
    per_sensor = rows.groupBy(*keys, "sensor").agg(F.max_by("value", "unique_code").alias("v"))
    env = rows.groupBy(*keys).agg(F.max("upper").alias("upper"), F.min("lower").alias("lower"),
                                  F.sum("anomaly").cast("long").alias("n_out"))
    maps = per_sensor.groupBy(*keys).agg(F.map_from_entries(
        F.collect_list(F.when(F.col("sensor").isNotNull(), F.struct("sensor", "v")))).alias("sensor_values"))
    return env.join(maps, keys)


def _floor_seconds(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


GRANULARITIES = ("1m", "10m", "1h", "1d", "1w", "8h")


def bucket_of(ts: Column, granularity: str) -> Column:
    """Start of the report bucket: minute, ten minutes, hour, UTC day, Monday week, 8-hour shift."""
    return {
        "1m": F.date_trunc("minute", ts), "10m": _floor_seconds(ts, 600), "1h": F.date_trunc("hour", ts),
        "1d": F.date_trunc("day", ts), "1w": F.date_trunc("week", ts), "8h": _floor_seconds(ts, 8 * 3600),
    }[granularity]


def anomaly_report_buckets(spark: SparkSession, base: str) -> DataFrame:
    """±5 % band results rolled up per sensor and bucket at six granularities (one shuffle)."""
    rows = _baseline_rows(spark, base)
    t = F.col("measurement_date")
    tagged = rows.withColumn("_g", F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), bucket_of(t, g).alias("bucket_start")) for g in GRANULARITIES])))
    return (tagged.groupBy("work_station_id", "sensor", F.col("_g.granularity").alias("granularity"),
                           F.col("_g.bucket_start").alias("bucket_start"))
            .agg(F.avg("value").alias("avg_value"), F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                 F.stddev_pop("value").alias("std_value"), F.avg("baseline").alias("avg_baseline"),
                 F.avg("lower").alias("avg_lower"), F.avg("upper").alias("avg_upper"),
                 F.count(F.when(F.col("value") > F.col("upper"), 1)).alias("n_high"),
                 F.count(F.when(F.col("value") < F.col("lower"), 1)).alias("n_low"),
                 F.count(F.when((F.col("value") >= F.col("lower")) & (F.col("value") <= F.col("upper")), 1)).alias("n_normal"),
                 F.count(F.lit(1)).alias("n_total")))


MODE_SCHEMA = T.StructType([
    T.StructField("unique_code", T.StringType()), T.StructField("work_station_id", T.IntegerType()),
    T.StructField("sensor", T.StringType()), T.StructField("measurement_date", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("mode_value", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()), T.StructField("baseline", T.DoubleType()),
    T.StructField("shifted", T.BooleanType())])


def _mode_fold(pdf, base=None):
    """Rows of one series in order, with the baseline carried in from the rows before them."""
    pdf = pdf.sort_values(["measurement_date", "unique_code"], kind="mergesort")
    out_base, out_shift = [], []
    for cand, sig in zip(pdf["mode_value"], pdf["sigma"]):
        shifted = False
        if base is None:
            base = cand
        elif abs(cand - base) > 2.0 * sig:
            base, shifted = cand, True
        out_base.append(base)
        out_shift.append(shifted)
    out = pdf[[f.name for f in MODE_SCHEMA.fields if f.name not in ("baseline", "shifted")]].copy()
    out["baseline"] = out_base
    out["shifted"] = out_shift
    return out, base


def running_mode_shift(spark: SparkSession, base: str, window: int = BASELINE_WINDOW) -> DataFrame:
    """Running baseline mode per sensor: the binned mode of the last 50 readings is the candidate;
    the baseline jumps to it when it leaves ±2σ (σ of the same 50 readings) of the current baseline."""
    blocked = halo_blocks(outputs(spark, base), SERIES, ORDER, halo=window - 1)
    w = Window.partitionBy(*SERIES, "_block").orderBy(*ORDER).rowsBetween(-(window - 1), 0)
    rows = (blocked.withColumn("_vals", F.collect_list("value").over(w))
            .withColumn("mode_value", binned_mode(F.col("_vals")))
            .withColumn("sigma", F.stddev_pop("value").over(w)).filter(~F.col("_halo"))
            .drop("_vals", "_block", "_halo"))
    return fold_in_order(rows, SERIES, ORDER, _mode_fold, MODE_SCHEMA)


def multi_sensor_anomaly_score(spark: SparkSession, base: str) -> DataFrame:
    """Score per workstation time point: 1 when any sensor is outside its ±3σ band; otherwise from the
    day's change of the workstation's rank-correlation matrices (distance > 1.5 gives 1, distance
    ≥ 0.6 gives 1.2 × distance, else 0)."""
    from linepulse.plans.correlation import matrix_change
    env = sensor_envelope(spark, base).withColumn("_day", F.to_date("measurement_date"))
    change = (matrix_change(spark, base).groupBy("work_station_id", F.col("snapshot_day").alias("_day"))
              .agg(F.max("distance").alias("distance")))
    d = F.col("distance")
    score = (F.when(F.col("n_out") > 0, F.lit(1.0)).when(d > 1.5, F.lit(1.0)).when(d >= 0.6, F.lit(1.2) * d)
             .otherwise(F.lit(0.0)))
    return (env.join(change, ["work_station_id", "_day"], "left")
            .select("work_station_id", "measurement_date", "n_out", "distance", score.alias("score")))


def multivariate_anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction anomaly scores rolled up per workstation sensor set and time bucket."""
    from linepulse.operators.readings import is_production, sensor_name
    from linepulse.plans.common import current
    from linepulse.plans.models import reconstruction_anomaly
    sets = (current(spark, base).filter(is_production() & F.col("equipment_type").isNotNull())
            .select("work_station_id", sensor_name().alias("sensor")).filter(F.col("sensor").isNotNull())
            .groupBy("work_station_id").agg(F.array_join(F.array_sort(F.collect_set("sensor")), "|").alias("sensor_set")))
    rows = reconstruction_anomaly(spark, base).join(sets, "work_station_id")
    t = F.col("measurement_date")
    tagged = rows.withColumn("_g", F.explode(F.array(*[
        F.struct(F.lit(g).alias("granularity"), bucket_of(t, g).alias("bucket_start")) for g in GRANULARITIES])))
    return (tagged.groupBy("work_station_id", "sensor_set", F.col("_g.granularity").alias("granularity"),
                           F.col("_g.bucket_start").alias("bucket_start"))
            .agg(F.avg("score").alias("avg_score"), F.max("score").alias("max_score"), F.min("score").alias("min_score"),
                 F.avg("threshold").alias("avg_threshold"), F.count(F.when(F.col("flag"), 1)).alias("n_flagged"),
                 F.count(F.lit(1)).alias("n_total")))
