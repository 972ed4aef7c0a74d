"""Stored lag models applied: next values from the newest window, and live predictions they replace.

A lag model is linear over the last values of its sensor on a grid of `resample_sec` seconds, the newest
first. Its metrics are in `model_runs`, its weights in `lag_model_weights`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.numbers import finite
from linepulse.functions.text import clean_id
from linepulse.plans.common import table
from linepulse.plans.registry import best_models, model_runs
from linepulse.plans.series import auto_fill_limit, outputs

#: Test rows from which a model's error counts as measured.
MIN_TEST = 50
#: Steps of the grid that an empty bucket of the live log may take its value from.
LIVE_FILL = 5
#: Age from which an offline prediction no longer replaces a live one.
MAX_AGE_SEC = 300
LIVE = ["ws_uid", "target"]


def usable_models(spark: SparkSession, base: str) -> DataFrame:
    """Registered models whose weights are stored, one for each of their lags."""
    weights = table(spark, base, "lag_model_weights").filter(
        finite(F.col("intercept")).isNotNull() & (F.size("coefficients") > 0) & F.forall("coefficients", lambda c: finite(c).isNotNull()))
    return model_runs(spark, base).join(weights.dropDuplicates(["model_id"]), "model_id").filter("resample_sec > 0")


def _bucket(time: Column, step_sec: Column) -> Column:
    return F.floor(F.unix_micros(time) / (step_sec * 1_000_000)).cast("long")


def _start(bucket: Column, step_sec: Column) -> Column:
    return F.timestamp_micros(bucket * step_sec * 1_000_000)


def lag_values(window: Column, newest: Column, lags: Column, fill_limit: Column) -> Column:
    """Values of the last `lags` buckets up to `newest`, newest first, from an array of (bucket, y) in order.

    An empty bucket takes the last value before it, if at most `fill_limit` buckets lie between; else it is null.
    """
    def value(k: Column) -> Column:
        last = F.try_element_at(F.filter(window, lambda p: p["bucket"] <= newest - k), F.lit(-1))
        return F.when(last["bucket"] >= newest - k - fill_limit, last["y"])
    return F.transform(F.sequence(F.lit(0), lags - 1), value)


def dot(values: Column, weights: Column) -> Column:
    """Sum of products; null if a value is missing."""
    return F.aggregate(F.zip_with(values, weights, lambda v, w: v * w), F.lit(0.0), lambda total, x: total + x)


def lag_model_apply(spark: SparkSession, base: str) -> DataFrame:
    """Next value of each sensor with a stored model, by its best one, from its newest grid window.

    The best model has the lowest error among those tested on enough rows, else the lowest error, else most
    test rows. Gaps are filled as far as the sensor's own reading rate allows (see `auto_fill_limit`), and
    never over more than its longest plausible gap. Where a lag stays empty, `predicted` is null.
    """
    series = ["work_station_id", "target"]
    measured = F.when(F.col("mae").isNotNull() & (F.col("n_test") >= MIN_TEST), 0).when(F.col("mae").isNotNull(), 1).otherwise(2)
    order = F.struct(measured.alias("c"), F.coalesce("mae", -F.col("n_test")).alias("e"), "model_id")
    models = usable_models(spark, base).groupBy(*series).agg(F.min_by(F.struct("model_id", "horizon_sec", "resample_sec", "intercept", "coefficients"), order).alias("m"))
    limits = auto_fill_limit(spark, base).withColumnRenamed("sensor", "target")
    step, lags = F.col("resample_sec"), F.size("coefficients")
    wanted = F.least(F.lit(600), F.greatest(lags + 1, F.coalesce(F.bround(F.col("median_gap_sec") / step), F.lit(0))))
    models = models.join(limits, series).select(*series, "m.*", "median_gap_sec", "max_gap_sec")
    models = models.withColumn("fill_limit", F.least(wanted, F.floor(F.col("max_gap_sec") / step)).cast("long"))

    points = outputs(spark, base).withColumnRenamed("sensor", "target").join(models, series).withColumn("bucket", _bucket(F.col("measurement_date"), step))
    newest = points.groupBy(*series).agg(F.max("bucket").alias("newest"))
    recent = points.join(newest, series).filter(F.col("bucket") > F.col("newest") - lags - F.col("fill_limit"))
    window = recent.groupBy(*series, "bucket").agg(F.max_by("value", F.struct("measurement_date", "unique_code")).alias("y"))
    window = window.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct("bucket", "y"))).alias("window"))
    values = lag_values(F.col("window"), F.col("newest"), lags, F.col("fill_limit"))
    return models.join(newest, series).join(window, series).select(
        *series, "model_id", _start(F.col("newest"), step).alias("last_bucket"),
        F.timestamp_micros((F.col("newest") * step + F.col("horizon_sec")) * 1_000_000).alias("target_time"), values.alias("lag_values"),
        (F.col("intercept") + dot(values, F.col("coefficients"))).alias("predicted"))


def offline_series(points: DataFrame, models: DataFrame) -> DataFrame:
    """Predictions of each model at every grid step whose lags are known: (ws_uid, target, model_id, made_at, offline).

    `points` holds (ws_uid, target, at, y). Each value is sent to the steps that use it and weighted there, so
    a step's prediction is one sum. Grids are bounded by the time that the log spans.
    """
    keys, step = [*LIVE, "model_id"], F.col("resample_sec")
    grid = points.join(models, LIVE).groupBy(*keys, "resample_sec", "intercept", "coefficients", _bucket(F.col("at"), step).alias("bucket")).agg(
        F.max_by("y", "at").alias("y"))
    following = F.lead("bucket").over(Window.partitionBy(*keys).orderBy("bucket"))
    until = F.least(F.coalesce(following - 1, F.col("bucket") + LIVE_FILL), F.col("bucket") + LIVE_FILL)
    filled = grid.withColumn("until", until).withColumn("bucket", F.explode(F.sequence("bucket", "until")))
    sent = filled.select(*keys, "resample_sec", "intercept", F.size("coefficients").alias("lags"), "bucket", "y", F.posexplode("coefficients").alias("lag", "weight"))
    made = sent.groupBy(*keys, "resample_sec", "intercept", "lags", (F.col("bucket") + F.col("lag") + 1).alias("step")).agg(
        F.sum(F.col("y") * F.col("weight")).alias("sum"), F.count(F.lit(1)).alias("n"))
    return made.filter("n = lags").select(*keys, _start(F.col("step"), step).alias("made_at"), (F.col("intercept") + F.col("sum")).alias("offline"))


def override_live(live: DataFrame, offline: DataFrame, max_age_sec: int = MAX_AGE_SEC) -> DataFrame:
    """Attach to each live row of a model the latest finite offline value made up to its time and not too old."""
    keys = [*LIVE, "model_id"]
    both = live.withColumn("at", F.col("predicted_at")).unionByName(
        offline.filter(finite(F.col("offline")).isNotNull()).select(*keys, F.col("made_at").alias("at"), "made_at", "offline"), allowMissingColumns=True)
    before = Window.partitionBy(*keys).orderBy("at", F.col("offline").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    made = F.last("made_at", ignorenulls=True).over(before)
    value = F.last("offline", ignorenulls=True).over(before)
    return both.withColumns({"made_at": made, "offline": value}).filter("prediction_id is not null").withColumn(
        "offline", F.when(F.unix_micros("predicted_at") - F.unix_micros("made_at") <= max_age_sec * 1_000_000, F.col("offline")))


def offline_override(spark: SparkSession, base: str) -> DataFrame:
    """The log of live predictions, replaced by the best stored model's where that one is finite and recent.

    Models are looked up by product and task code as in `best_models`, among those for the next minute.
    """
    log = table(spark, base, "live_predictions").withColumns({"stock_no": clean_id(F.col("stock_no")), "op_tc": clean_id(F.col("op_tc"))})
    usable = usable_models(spark, base)
    asked = log.select(F.col("ws_uid").alias("work_station_id"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("stock_no", "op_tc")], "target").distinct()
    chosen = best_models(asked, usable.withColumn("work_station_id", F.col("ws_uid"))).withColumnRenamed("work_station_id", "ws_uid").drop("rung")
    live = log.withColumns({c: F.coalesce(c, F.lit("")) for c in ("stock_no", "op_tc")}).join(chosen, [*LIVE, "stock_no", "op_tc"], "left")
    models = chosen.select(*LIVE, "model_id").distinct().join(usable.select("model_id", "resample_sec", "intercept", "coefficients"), "model_id")
    points = log.select(*LIVE, F.col("predicted_at").alias("at"), finite(F.col("actual")).alias("y")).filter("y is not null")
    joined = override_live(live, offline_series(points, models))
    return joined.select(
        "prediction_id", "ws_uid", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("stock_no", "op_tc")], "target", "predicted_at", "actual",
        F.col("predicted").alias("live_predicted"), "model_id", F.when(F.col("offline").isNotNull(), F.col("made_at")).alias("made_at"),
        F.coalesce("offline", "predicted").alias("predicted"), F.when(F.col("offline").isNotNull(), "offline").otherwise("live").alias("source"))
