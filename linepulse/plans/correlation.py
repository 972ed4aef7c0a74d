"""Correlation jobs: Spearman matrices per workstation/product and per job operation, their
Fisher-z combination, day-over-day change, recent matrices and the frame checks before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.operators.correlation import UNNAMED, fill_one_step, fisher_mean, spearman_matrix
from linepulse.operators.readings import is_production, stock_clean
from linepulse.plans.common import current, production_cells
from linepulse.session import materialize

WS_STOCK = ["work_station_id", "stock_no"]
PID = ["job_order_operation_id"]


def ws_stock_cells(spark: SparkSession, base: str) -> DataFrame:
    return production_cells(spark, base, WS_STOCK).filter(F.col("stock_no").isNotNull())


def pid_cells(spark: SparkSession, base: str) -> DataFrame:
    return production_cells(spark, base, PID).filter(F.col("job_order_operation_id").isNotNull())


def spearman_by_ws_stock(spark: SparkSession, base: str) -> DataFrame:
    """Spearman matrix of all sensors per (workstation, product) over the production history."""
    return spearman_matrix(ws_stock_cells(spark, base), WS_STOCK)


def spearman_by_pid(spark: SparkSession, base: str) -> DataFrame:
    """Spearman matrix per job operation; a missing value takes the previous time's value once."""
    return spearman_matrix(fill_one_step(pid_cells(spark, base), PID), PID)


def fisher_mean_correlation(spark: SparkSession, base: str) -> DataFrame:
    """One matrix per product: Fisher-z mean of its workstations' matrices."""
    return fisher_mean(spearman_by_ws_stock(spark, base), ["stock_no"])


def latest_correlations(spark: SparkSession, base: str) -> DataFrame:
    """The newest three job-operation matrices of each product, newest first."""
    cur = current(spark, base, [*PID, "measurement_date", "produced_stock_no"]).filter(F.col("job_order_operation_id").isNotNull())
    latest = F.max_by(F.struct(stock_clean().alias("stock_no")),
                      F.struct("measurement_date", "unique_code"))
    per_pid = (cur.groupBy("job_order_operation_id")
               .agg(latest["stock_no"].alias("stock_no"), F.max("measurement_date").alias("last_time"))
               .filter(F.col("stock_no").isNotNull()))
    order = Window.partitionBy("stock_no").orderBy(F.col("last_time").desc(), "job_order_operation_id")
    top = (per_pid.withColumn("recency", F.row_number().over(order)).filter(F.col("recency") <= 3))
    return (top.join(spearman_by_pid(spark, base), PID)
            .select("stock_no", F.col("recency").cast("int"), "job_order_operation_id", "last_time",
                    "sensor_a", "sensor_b", "rho"))


def stock_gate(spark: SparkSession, base: str) -> DataFrame:
    """(workstation, product) pairs with at least two distinct production time points."""
    cur = current(spark, base).filter(is_production())
    return (cur.select("work_station_id", stock_clean().alias("stock_no"), "measurement_date")
            .filter(F.col("stock_no").isNotNull())
            .groupBy(*WS_STOCK).agg(F.countDistinct("measurement_date").alias("n_times"))
            .withColumn("passes", F.col("n_times") >= 2))


def frame_diagnostics(spark: SparkSession, base: str) -> DataFrame:
    """Per (workstation, product) frame: times, per-sensor counts and spreads, pair overlaps."""
    cells = ws_stock_cells(spark, base).withColumn("sensor", F.coalesce("sensor", F.lit(UNNAMED)))
    frame = cells.groupBy(*WS_STOCK).agg(F.countDistinct("measurement_date").alias("n_times"))
    per_sensor = (cells.groupBy(*WS_STOCK, "sensor")
                  .agg(F.count("value").alias("cnt"), F.stddev_samp("value").alias("sd")))
    sensor_stats = per_sensor.groupBy(*WS_STOCK).agg(
        F.min("cnt").alias("min_count"), F.max("cnt").alias("max_count"),
        F.min(F.when(F.col("cnt") >= 2, F.col("sd"))).alias("min_std"),
        F.max(F.when(F.col("cnt") >= 2, F.col("sd"))).alias("max_std"),
        F.count(F.lit(1)).alias("n_sensors"))
    present = cells.filter(F.col("value").isNotNull()).select(*WS_STOCK, "measurement_date", "sensor")
    overlaps = (present.alias("a").join(present.alias("b"), [*WS_STOCK, "measurement_date"])
                .filter(F.col("a.sensor") < F.col("b.sensor"))
                .groupBy(*WS_STOCK, F.col("a.sensor"), F.col("b.sensor")).agg(F.count(F.lit(1)).alias("ov"))
                .groupBy(*WS_STOCK).agg(F.min("ov").alias("_min_ov"), F.max("ov").alias("_max_ov"),
                                        F.count(F.lit(1)).alias("_n_pairs")))
    n_pairs_all = F.col("n_sensors") * (F.col("n_sensors") - 1) / 2
    return (frame.join(sensor_stats, WS_STOCK).join(overlaps, WS_STOCK, "left")
            .select(*WS_STOCK, "n_times", "min_count", "max_count", "min_std", "max_std",
                    F.when(F.col("n_sensors") < 2, F.lit(None))
                    .when(F.coalesce(F.col("_n_pairs"), F.lit(0)) < n_pairs_all, F.lit(0))
                    .otherwise(F.col("_min_ov")).cast("long").alias("min_overlap"),
                    F.when(F.col("n_sensors") < 2, F.lit(None))
                    .otherwise(F.coalesce(F.col("_max_ov"), F.lit(0))).cast("long").alias("max_overlap")))


def matrix_change(spark: SparkSession, base: str) -> DataFrame:
    """Frobenius distance between each day's cumulative matrix and the previous day's.

    One row per (workstation, product, day with readings); null on the first day, when either day
    has no matrix, or when the sensor sets differ.
    """
    cells = materialize(ws_stock_cells(spark, base).withColumn("snapshot_day", F.to_date("measurement_date")))
    days = cells.select(*WS_STOCK, "snapshot_day").distinct()
    keys = [*WS_STOCK, "snapshot_day"]
    mats = materialize(spearman_matrix(cells, WS_STOCK, upto="snapshot_day")
                       .withColumns({c: F.coalesce(c, F.lit(UNNAMED)) for c in ("sensor_a", "sensor_b")}))
    sets = mats.groupBy(*keys).agg(F.array_sort(F.collect_set("sensor_a")).alias("_set"))
    order = Window.partitionBy(*WS_STOCK).orderBy("snapshot_day")
    chain = (days.join(sets, keys, "left")
             .withColumn("_prev_day", F.lag("snapshot_day").over(order))
             .withColumn("_prev_set", F.lag("_set").over(order)))
    prev = mats.select(*WS_STOCK, F.col("snapshot_day").alias("_prev_day"), "sensor_a", "sensor_b",
                       F.col("rho").alias("_prev_rho"))
    sq = (mats.join(chain.select(*keys, "_prev_day"), keys)
          .join(prev, [*WS_STOCK, "_prev_day", "sensor_a", "sensor_b"])
          .groupBy(*keys).agg(F.sqrt(F.sum(F.pow(F.col("rho") - F.col("_prev_rho"), 2))).alias("_d")))
    same = F.col("_set").isNotNull() & F.col("_prev_set").isNotNull() & (F.col("_set") == F.col("_prev_set"))
    return (chain.join(sq, keys, "left")
            .select(*keys, F.when(same, F.col("_d")).alias("distance")))
