"""Warehouse reading jobs: current versions, snapshots, scans by key and range, cleaned keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.text import clean_id, clean_stock, clean_stock_or_none, safe_token, trimmed
from linepulse.operators.newest import newest_per_group
from linepulse.operators.readings import current_readings, reading_value, sensor_name
from linepulse.plans.common import current, table

SNAPSHOT_COLUMNS = ["unique_code", "measurement_date", "inserted_at", "work_station_id", "equipment_name",
                    "equipment_type", "counter_reading", "gen_read_val", "good", "workstation_state",
                    "produced_stock_no", "job_order_operation_id"]


def current_where(spark: SparkSession, base: str, predicate: Column) -> DataFrame:
    """Current readings that satisfy `predicate`, reading only the codes that can qualify.

    The predicate is pushed to the Parquet scan to find candidate codes (any stored version
    matching); only their versions are resolved, and the predicate is applied again to the current
    version. Exact whatever the rewrites changed, and the shuffle holds candidates only.
    """
    raw = table(spark, base, "sensor_readings")
    candidates = raw.filter(predicate).select("unique_code").distinct()
    return current_readings(raw.join(candidates, "unique_code", "left_semi")).filter(predicate)


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def current_readings_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per unique_code: the latest write (greatest inserted_at)."""
    return current(spark, base).select(*SNAPSHOT_COLUMNS)


def latest_readings_snapshot(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """The newest `n` current readings, newest first (top-n per partition, then merged)."""
    top = (current(spark, base)
           .select("unique_code", "measurement_date", "work_station_id", "equipment_name", "counter_reading",
                   "gen_read_val")
           .orderBy(F.col("measurement_date").desc(), "unique_code").limit(n))
    order = Window.orderBy(F.col("measurement_date").desc(), "unique_code")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *top.columns)


def snapshot_split_io(spark: SparkSession, base: str) -> DataFrame:
    """Current readings split into input settings and output sensors with one value column."""
    cur = current(spark, base).filter(F.col("equipment_type").isNotNull())
    return cur.select(
        "unique_code", F.when(F.col("equipment_type"), "input").otherwise("output").alias("side"),
        "work_station_id", "measurement_date", sensor_name().alias("sensor"),
        F.when(F.col("equipment_type"), F.col("gen_read_val")).otherwise(F.col("counter_reading")).alias("value"))


def history_for_pid(spark: SparkSession, base: str, limit: int = 20_000) -> DataFrame:
    """Newest `limit` current readings of every job operation."""
    cur = current(spark, base).filter(F.col("job_order_operation_id").isNotNull())
    order = [F.col("measurement_date").desc(), F.col("unique_code")]
    return (newest_per_group(cur, ["job_order_operation_id"], "measurement_date", order, limit)
            .select("job_order_operation_id", "pos", "unique_code", "measurement_date", "equipment_name",
                    "equipment_type", "counter_reading", "gen_read_val"))


def history_for_ws(spark: SparkSession, base: str, limit: int = 20_000) -> DataFrame:
    """Newest `limit` current readings per workstation and product (missing product as 'NONE')."""
    cur = current(spark, base).withColumn("stock_no", clean_stock_or_none(F.col("produced_stock_no")))
    order = [F.col("measurement_date").desc(), F.col("unique_code")]
    return (newest_per_group(cur, ["work_station_id", "stock_no"], "measurement_date", order, limit)
            .select("work_station_id", "stock_no", "pos", "unique_code", "measurement_date", "equipment_name",
                    "counter_reading", "gen_read_val"))


def scan_by_optc_stock(spark: SparkSession, base: str, op_tc: str | None = "OP-MILL",
                       stock: str | None = "ST-70011") -> DataFrame:
    """Current readings of one task code and product across workstations; none for a missing key."""
    cols = ["unique_code", "work_station_id", "measurement_date", "equipment_name", "counter_reading",
            "gen_read_val", "job_order_operation_id"]
    key_op = _clean_param(op_tc)
    key_stock = _clean_param(stock)
    if key_op is None or key_stock is None:
        return current(spark, base).select(*cols).limit(0)
    pred = (F.trim(F.col("operationtaskcode")) == F.lit(key_op)) & (F.trim(F.col("produced_stock_no")) == F.lit(key_stock))
    return current_where(spark, base, pred).select(*cols)


def _clean_param(value: str | None) -> str | None:
    if value is None:
        return None
    text = value.strip()
    parts = [p.strip() for p in text.lower().replace("||", "|").split("|")]
    tokens = {"", "none", "null", "nan", "0", "n/a", "unknown", "unk"}
    return None if all(p in tokens for p in parts) else text


def pid_optc_expansion(spark: SparkSession, base: str) -> DataFrame:
    """Every current reading sharing the task code and product that each job operation last ran."""
    cur = current(spark, base).select(
        "job_order_operation_id", "unique_code", "work_station_id", "measurement_date",
        clean_id(F.col("operationtaskcode")).alias("op_tc"), clean_stock(F.col("produced_stock_no")).alias("stock_no"))
    keyed = cur.filter(F.col("op_tc").isNotNull() & F.col("stock_no").isNotNull())
    per_pid = (keyed.filter(F.col("job_order_operation_id").isNotNull())
               .groupBy("job_order_operation_id")
               .agg(F.max_by(F.struct("op_tc", "stock_no"), F.struct("measurement_date", "unique_code")).alias("k"))
               .select("job_order_operation_id", "k.op_tc", "k.stock_no"))
    rows = keyed.select("op_tc", "stock_no", "unique_code", "work_station_id", "measurement_date")
    return (per_pid.join(rows, ["op_tc", "stock_no"])
            .select("job_order_operation_id", "op_tc", "stock_no", "unique_code", "work_station_id",
                    "measurement_date"))


def prod_order_pids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct job operations of each production order on each workstation."""
    cur = current(spark, base).select("work_station_id", clean_id(F.col("prod_order_reference_no")).alias("prod_order"),
                                      "job_order_operation_id")
    return (cur.filter(F.col("prod_order").isNotNull() & F.col("job_order_operation_id").isNotNull())
            .groupBy("work_station_id", "prod_order", "job_order_operation_id")
            .agg(F.count(F.lit(1)).alias("n_readings")))


def ws_time_range_scan(spark: SparkSession, base: str, work_station_id: int = 77,
                       start: str = "2026-02-10T00:00:00Z", end: str = "2026-02-17T00:00:00Z",
                       stock: str | None = "ST-70012") -> DataFrame:
    """Output readings of a workstation in [start, end) with a value, optionally of one product."""
    pred = ((F.col("work_station_id") == F.lit(work_station_id))
            & (F.col("measurement_date") >= F.lit(_utc(start))) & (F.col("measurement_date") < F.lit(_utc(end)))
            & (F.col("equipment_type") == F.lit(False)))
    if stock is not None:
        pred = pred & (F.trim(F.col("produced_stock_no")) == F.lit(stock.strip()))
    return (current_where(spark, base, pred)
            .filter(F.col("counter_reading").isNotNull() & ~F.isnan("counter_reading"))
            .select("unique_code", "measurement_date", "equipment_name", "counter_reading"))


EXPORT_COLUMNS = ["unique_code", "measurement_date", "work_station_id", "equipment_name", "equipment_type",
                  "counter_reading", "gen_read_val", "good", "workstation_state", "produced_stock_no",
                  "operationtaskcode", "job_order_operation_id"]


def table_export_csv(spark: SparkSession, base: str, work_station_id: int = 77,
                     start: str = "2026-02-08T00:00:00Z", end: str = "2026-02-15T00:00:00Z") -> DataFrame:
    """Current readings of one workstation in [start, end), the rows written by `sinks.export_csv`."""
    pred = ((F.col("work_station_id") == F.lit(work_station_id))
            & (F.col("measurement_date") >= F.lit(_utc(start))) & (F.col("measurement_date") < F.lit(_utc(end))))
    return current_where(spark, base, pred).select(*EXPORT_COLUMNS)


def readings_by_workstation(spark: SparkSession, base: str) -> DataFrame:
    """Current readings with the columns of the by-workstation layout (see `sinks.write_by_workstation`)."""
    return current(spark, base).select(
        "plant_id", "work_center_id", "work_station_id", "measurement_date", "unique_code", "equipment_name",
        "equipment_type", "counter_reading", "gen_read_val", "produced_stock_no", "operationtaskcode",
        "job_order_operation_id")


def id_null_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Reference and product columns with placeholder texts mapped to null."""
    cur = current(spark, base).select(
        "unique_code", clean_id(F.col("produced_stock_no")).alias("stock_no"),
        clean_id(F.col("operationtaskcode")).alias("op_tc"),
        clean_id(F.col("job_order_reference_no")).alias("job_order"),
        clean_id(F.col("prod_order_reference_no")).alias("prod_order"))
    missing = sum(F.col(c).isNull().cast("int") for c in ("stock_no", "op_tc", "job_order", "prod_order"))
    return cur.withColumn("n_missing", missing.cast("int"))


def _floor_seconds(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def calendar_keys(spark: SparkSession, base: str) -> DataFrame:
    """Calendar and granularity keys of every current reading (UTC)."""
    t = F.col("measurement_date")
    return current(spark, base).select(
        "unique_code", F.date_format(t, "yyyy-MM").alias("year_month"), F.to_date(t).alias("partition_date"),
        F.date_format(t, "M-yyyy").alias("month_year"), F.date_format(t, "yyyy").alias("year_text"),
        F.unix_millis(t).cast("string").alias("epoch_ms"), F.date_trunc("minute", t).alias("minute_start"),
        _floor_seconds(t, 600).alias("ten_minute_start"), _floor_seconds(t, 8 * 3600).alias("shift_start"))


def safe_model_key(spark: SparkSession, base: str) -> DataFrame:
    """File-safe model key per (workstation, task code, product, pid)."""
    keys = (current(spark, base)
            .select("work_station_id", clean_id(F.col("operationtaskcode")).alias("op_tc"),
                    clean_id(F.col("produced_stock_no")).alias("stock_no"),
                    F.col("job_order_operation_id").alias("pid"))
            .distinct())
    key = F.concat(F.lit("ws"), F.col("work_station_id").cast("string"), F.lit("__"), safe_token(F.col("op_tc")),
                   F.lit("__"), safe_token(F.col("stock_no")), F.lit("__"),
                   F.coalesce(F.col("pid").cast("string"), F.lit("NA")))
    return keys.withColumn("model_key", key)


def sensor_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display label and unique name per (workstation, equipment id)."""
    name = F.coalesce(F.when(trimmed("equipment_name") != "", trimmed("equipment_name")),
                      F.when(trimmed("equipment_no") != "", trimmed("equipment_no")))
    ids = (current(spark, base).filter(F.col("equipment_id").isNotNull())
           .groupBy("work_station_id", "equipment_id").agg(F.min(name).alias("name")))
    label = F.when(F.col("name").contains("-"),
                   F.trim(F.expr("substr(name, instr(name, '-') + 1)"))).otherwise(F.col("name"))
    order = Window.partitionBy("work_station_id", "name").orderBy("equipment_id")
    nth = F.row_number().over(order)
    unique = F.when(nth == 1, F.col("name")).otherwise(F.concat(F.col("name"), F.lit("_"), nth.cast("string")))
    return ids.select("work_station_id", "equipment_id", "name", label.alias("label"), unique.alias("unique_name"))


def io_contamination_check(spark: SparkSession, base: str) -> DataFrame:
    """Sensor names seen on both the input and the output side of a workstation."""
    return (current(spark, base).select("work_station_id", sensor_name().alias("sensor"), "equipment_type")
            .groupBy("work_station_id", "sensor")
            .agg(F.count(F.when(F.col("equipment_type"), 1)).alias("n_in"),
                 F.count(F.when(~F.col("equipment_type"), 1)).alias("n_out"))
            .filter((F.col("n_in") > 0) & (F.col("n_out") > 0) & F.col("sensor").isNotNull()))


def _point_state(cur: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(F.upper(F.trim("workstation_state")).alias("state"), F.col("good")),
                      F.struct("inserted_at", "unique_code"))
    return cur.groupBy(*keys).agg(latest.alias("_s")).select(*keys, "_s.state", "_s.good")


def good_label(spark: SparkSession, base: str) -> DataFrame:
    """Label per (job operation, time): 1 good production, 0 bad production, else absent."""
    cur = current(spark, base).filter(F.col("job_order_operation_id").isNotNull())
    pts = _point_state(cur, ["job_order_operation_id", "measurement_date"])
    label = F.when((F.col("state") == "PRODUCTION") & F.col("good"), 1).when(
        (F.col("state") == "PRODUCTION") & ~F.col("good"), 0)
    return (pts.select("job_order_operation_id", "measurement_date", label.cast("int").alias("label"))
            .filter(F.col("label").isNotNull()))


def label_balance(spark: SparkSession, base: str) -> DataFrame:
    """Time points per workstation by production state and good flag."""
    pts = _point_state(current(spark, base), ["work_station_id", "measurement_date"])
    return pts.groupBy("work_station_id", "state", "good").agg(F.count(F.lit(1)).alias("n"))


def sparse_sensor_drop(spark: SparkSession, base: str) -> DataFrame:
    """Missing ratio of each sensor over its workstation's time points; dropped above one half."""
    cur = current(spark, base).select("work_station_id", "measurement_date", sensor_name().alias("sensor"),
                                      reading_value().alias("value"))
    times = cur.groupBy("work_station_id").agg(F.countDistinct("measurement_date").alias("_T"))
    present = (cur.groupBy("work_station_id", "sensor")
               .agg(F.countDistinct(F.when(F.col("value").isNotNull(), F.col("measurement_date"))).alias("_p")))
    ratio = F.lit(1.0) - F.col("_p") / F.col("_T")
    return (present.join(times, "work_station_id")
            .select("work_station_id", "sensor", ratio.alias("missing_ratio"), (ratio > 0.5).alias("dropped")))


def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population standard deviation, minimum and maximum per (workstation, sensor)."""
    cur = (current(spark, base).select("work_station_id", sensor_name().alias("sensor"), reading_value().alias("v"))
           .filter(F.col("v").isNotNull()))
    return cur.groupBy("work_station_id", "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean_value"), F.stddev_pop("v").alias("std_pop"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def history_by_side(spark: SparkSession, base: str) -> DataFrame:
    """Per (workstation, time, side) a map of sensor name to value (latest write per name)."""
    cur = current(spark, base).filter(F.col("equipment_type").isNotNull()).select(
        "work_station_id", "measurement_date", F.when(F.col("equipment_type"), "in").otherwise("out").alias("side"),
        sensor_name().alias("sensor"), reading_value().alias("value"), "inserted_at", "unique_code")
    keys = ["work_station_id", "measurement_date", "side"]
    per_name = (cur.filter(F.col("sensor").isNotNull())
                .groupBy(*keys, "sensor")
                .agg(F.max_by(F.col("value"), F.struct("inserted_at", "unique_code")).alias("value"))
                .filter(F.col("value").isNotNull()))
    return per_name.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("sensor", "value"))).alias("sensor_values"))


def sensor_mean_values(spark: SparkSession, base: str) -> DataFrame:
    """Mean of every sensor per (workstation, product, job operation), stored as one map."""
    from linepulse.operators.readings import is_production
    cur = (current(spark, base).filter(is_production() & F.col("job_order_operation_id").isNotNull())
           .select("work_station_id", clean_stock_or_none(F.col("produced_stock_no")).alias("stock_no"),
                   "job_order_operation_id", "measurement_date", sensor_name().alias("sensor"),
                   reading_value().alias("value")))
    keys = ["work_station_id", "stock_no", "job_order_operation_id"]
    means = (cur.filter(F.col("value").isNotNull() & F.col("sensor").isNotNull())
             .groupBy(*keys, "sensor").agg(F.avg("value").alias("m"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("sensor", "m"))).alias("means")))
    times = cur.groupBy(*keys).agg(F.countDistinct("measurement_date").alias("n_times"))
    return (times.join(means, keys, "left")
            .select(*keys, F.coalesce(F.col("means"), F.create_map().cast("map<string,double>")).alias("means"),
                    "n_times"))


def time_ordered_split(spark: SparkSession, base: str) -> DataFrame:
    """First 80 % of each workstation's time points are 'train', the rest 'test'."""
    from linepulse.operators.sequence import positions
    times = current(spark, base).select("work_station_id", "measurement_date").distinct()
    pos = positions(times, ["work_station_id"], ["measurement_date"], "row_no")
    return pos.select("work_station_id", "measurement_date", "row_no",
                      F.when(F.col("row_no") <= F.floor(F.col("_n") * 0.8), "train").otherwise("test").alias("part"))

