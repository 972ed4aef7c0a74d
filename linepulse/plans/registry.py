"""Model registry jobs: index of trained lag models, leaderboard, best-model lookup by the
fallback ladder and the retrain decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.text import clean_id
from linepulse.operators.readings import sensor_name
from linepulse.plans.common import current, table
from linepulse.plans.series import _predictions

GENERIC = "ALL"


def model_runs(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "model_runs")


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Models per (workstation, target) ranked by MAE (missing last), then test rows, then id."""
    w = Window.partitionBy("work_station_id", "target").orderBy(F.col("mae").asc_nulls_last(),
                                                               F.col("n_test").desc(), "model_id")
    return model_runs(spark, base).select("work_station_id", "target", F.row_number().over(w).cast("int").alias("rank"),
                                          "model_id", "mae", "n_test")


def model_registry_index(spark: SparkSession, base: str) -> DataFrame:
    """Keys parsed from the workstation uid and metrics with +Infinity for missing errors."""
    m = model_runs(spark, base)
    inf = F.lit(float("inf"))

    def num(tag):
        return F.regexp_extract("ws_uid", f":{tag}(-?\\d+)", 1).try_cast("int")

    return m.select("model_id", F.substring_index("ws_uid", ":", 1).alias("customer"),
                    num("WC").alias("work_center_id"), num("WS").alias("work_station_id"), "stock_no", "op_tc",
                    "target", F.coalesce("mae", inf).alias("mae_or_inf"), F.coalesce("rmse", inf).alias("rmse_or_inf"),
                    F.size("feature_names").cast("int").alias("n_features"),
                    ((F.col("stock_no") == GENERIC) | (F.col("op_tc") == GENERIC)).alias("is_generic"))


def lookup_queries(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (workstation, product, task code, output sensor) of the current readings."""
    cur = current(spark, base).filter(F.col("equipment_type") == F.lit(False))
    return (cur.select("work_station_id", clean_id(F.col("produced_stock_no")).alias("stock_no"),
                       clean_id(F.col("operationtaskcode")).alias("op_tc"), sensor_name().alias("target"))
            .filter(F.col("stock_no").isNotNull() & F.col("op_tc").isNotNull() & F.col("target").isNotNull())
            .distinct())


def best_models(queries: DataFrame, runs: DataFrame, horizon_sec: int = 60, min_test: int = 50) -> DataFrame:
    """Best model per query: first ladder rung with a candidate ((stock, op), (stock, ALL), (ALL, op),
    (ALL, ALL)); inside it lowest MAE with enough test rows, else lowest MAE, else most test rows."""
    keys = ["work_station_id", "stock_no", "op_tc", "target"]
    cand = runs.filter(F.col("horizon_sec") == horizon_sec).select(
        "work_station_id", "target", "model_id", F.col("stock_no").alias("m_stock"), F.col("op_tc").alias("m_op"),
        "mae", "n_test")
    j = queries.join(cand, ["work_station_id", "target"])
    same_s = F.col("m_stock") == F.col("stock_no")
    same_o = F.col("m_op") == F.col("op_tc")
    all_s = F.col("m_stock") == GENERIC
    all_o = F.col("m_op") == GENERIC
    rung = (F.when(same_s & same_o, 1).when(same_s & all_o, 2).when(all_s & same_o, 3).when(all_s & all_o, 4))
    j = j.withColumn("rung", rung).filter(F.col("rung").isNotNull())
    cls = F.when(F.col("mae").isNotNull() & (F.col("n_test") >= min_test), 0).when(F.col("mae").isNotNull(), 1).otherwise(2)
    order = F.struct(F.col("rung"), cls.alias("c"), F.when(cls < 2, F.col("mae")).alias("e"),
                     F.when(cls == 2, -F.col("n_test")).alias("t"), F.col("model_id"))
    best = j.groupBy(*keys).agg(F.min_by(F.struct("model_id", "rung"), order).alias("b"))
    return (queries.join(best, keys, "left")
            .select(*keys, F.col("b.model_id").alias("model_id"), F.col("b.rung").cast("int").alias("rung")))


def best_model_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Best registered lag model for each (workstation, product, task code, target)."""
    return best_models(lookup_queries(spark, base), model_runs(spark, base))


def retrain_decision(spark: SparkSession, base: str, stale_hours: float = 6.0, n_lags: int = 3) -> DataFrame:
    """Whether each model must be retrained: stale, failing predictions, or other features."""
    runs = model_runs(spark, base)
    as_of = current(spark, base).groupBy("work_station_id").agg(F.max("measurement_date").alias("as_of"))
    preds = _predictions(spark, base)
    last = Window.partitionBy("work_station_id", "sensor").orderBy(F.col("_b").desc())
    failing = (preds.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1)
               .select("work_station_id", F.col("sensor").alias("target"), F.col("retrain").alias("_fail")))
    age = (F.unix_micros("as_of") - F.unix_micros("trained_at")) / 1e6
    stale = F.coalesce(age > stale_hours * 3600, F.lit(False))
    out = (runs.join(as_of, "work_station_id", "left").join(failing, ["work_station_id", "target"], "left")
           .select("model_id", stale.alias("stale"), F.coalesce("_fail", F.lit(False)).alias("failing"),
                   (F.size("feature_names") != n_lags).alias("changed")))
    return out.withColumn("retrain", F.col("stale") | F.col("failing") | F.col("changed"))
