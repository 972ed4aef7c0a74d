"""Jobs that write correlations, importances, predictions and anomalies to the result tables.

`save_live_results` fills the tables from all current readings, `save_request_results` replaces the keys that
retrain requests ask for. Tables lie below one folder and are read with `sinks.read_rows`:

* `correlations`, `importances` (keys `scope`, `key`): one nested map per job operation (scope `pid`), per
  workstation and product (`ws_stock`, key `5/S-1`), per workstation (`ws`) or production order (`prod_order`);
* `predictions` (keys `scope`, `key`, `at`): a map of sensors to their actual, predicted and smoothed values;
* `anomalies` (keys `work_station_id`, `measurement_date`): points in time that the reconstruction misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.plans import correlation, models, retrain
from linepulse.session import materialize
from linepulse.sinks.results import replace_rows
from linepulse.sinks.writers import importance_maps, matrix_maps, prediction_maps

KEY = ["scope", "key"]


def _keyed(rows: DataFrame, scope: str, *columns: str) -> DataFrame:
    return rows.withColumn("scope", F.lit(scope)).withColumn("key", F.concat_ws("/", *columns))


def save_live_results(spark: SparkSession, base: str, path: str) -> None:
    """Write the results of all current readings in `base` to the tables below `path`."""
    pid, product = ["job_order_operation_id"], ["work_station_id", "stock_no"]
    matrices = (_keyed(correlation.spearman_by_pid(spark, base), "pid", *pid).drop(*pid)
                .unionByName(_keyed(correlation.spearman_by_ws_stock(spark, base), "ws_stock", *product).drop(*product)))
    replace_rows(matrix_maps(matrices, KEY), f"{path}/correlations")
    weights = (_keyed(models.feature_importance_by_pid(spark, base), "pid", *pid).select(*KEY, "side", "feature", "weight")
               .unionByName(_keyed(models.permutation_importance(spark, base), "ws", "work_station_id")
                            .select(*KEY, F.lit("all").alias("side"), "feature", "weight")))
    replace_rows(importance_maps(weights, KEY), f"{path}/importances")
    ahead = _keyed(models.next_step_prediction(spark, base), "ws_stock", *product).withColumnRenamed("target_time", "at")
    replace_rows(prediction_maps(ahead, [*KEY, "at"]), f"{path}/predictions")
    flagged = models.reconstruction_anomaly(spark, base).filter("flag").drop("flag")
    # Each file holds a range of time, so that a reader of some days skips the others.
    replace_rows(flagged.repartitionByRange("measurement_date"), f"{path}/anomalies")


def newest_answers(results: DataFrame, reqs: DataFrame, by_pid: Column) -> DataFrame:
    """Results of requests with `scope` and `key`; of several requests for one key the newest counts.

    Where `by_pid` holds, the key is the job operation of the result."""
    names = reqs.select("request_id", "scope", F.concat_ws("/", "work_station_id", F.when(F.col("scope") == "prod_order", F.col("prod_order"))
                                                           .otherwise(F.col("stock_no"))).alias("_place"))
    keyed = materialize(results.filter("status = 'ok'").drop("scope").join(names, "request_id")
                        .withColumn("key", F.when(by_pid, F.col("job_order_operation_id").cast("string")).otherwise(F.col("_place")))
                        .withColumn("scope", F.when(by_pid, "pid").otherwise(F.col("scope"))).drop("_place"))
    return keyed.join(keyed.groupBy(*KEY).agg(F.max("request_id").alias("request_id")), [*KEY, "request_id"])


def save_request_results(spark: SparkSession, base: str, path: str, models_path: str | None = None) -> None:
    """Answer all retrain requests in `base` and write the results to the tables below `path`."""
    reqs = retrain.requests(spark, base)
    matrices = retrain.retrain_request_recompute(spark, base).join(reqs.select("request_id", "job_order_operation_id"), "request_id")
    replace_rows(matrix_maps(newest_answers(matrices, reqs, F.col("scope") == "pid"), KEY), f"{path}/correlations")
    by_unit = F.col("scope").isin("pid", "prod_order")
    weights = newest_answers(retrain.retrain_request_importance(spark, base), reqs, by_unit)
    replace_rows(importance_maps(weights, KEY), f"{path}/importances")
    predicted = newest_answers(retrain.retrain_request_prediction(spark, base, models_path), reqs, by_unit)
    replace_rows(prediction_maps(predicted.withColumnRenamed("measurement_date", "at").withColumn("smoothed", F.lit(None).cast("double")), [*KEY, "at"]),
                 f"{path}/predictions")
