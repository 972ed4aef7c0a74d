"""CSV back-load jobs: typed coercion of export lines, rejection reasons, load statistics, files
still to load and the three-tier history that prefers warehouse rows over exports over messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.numbers import finite, parse_int_text
from linepulse.functions.text import CSV_NULL_TOKENS
from linepulse.plans.common import current, table
from linepulse.plans.messages import ingest_machine_messages

REQUIRED = ["plant_id", "work_center_id", "work_station_id", "measurement_date", "unique_code"]
INT_COLS = ["plant_id", "work_center_id", "work_station_id", "job_order_operation_id"]
DOUBLE_COLS = ["counter_reading", "gen_read_val"]
BOOL_COLS = ["equipment_type", "good"]
TEXT_COLS = ["unique_code", "equipment_no", "equipment_name", "workstation_state", "produced_stock_no",
             "operationtaskcode"]
OUTPUT = ["unique_code", "plant_id", "work_center_id", "work_station_id", "measurement_date", "equipment_no",
          "equipment_name", "equipment_type", "counter_reading", "gen_read_val", "good", "workstation_state",
          "produced_stock_no", "operationtaskcode", "job_order_operation_id", "source_file"]

TRUE_TEXTS = ("true", "1", "t", "yes", "y")
FALSE_TEXTS = ("false", "0", "f", "no", "n")


def present(name: str) -> Column:
    """Trimmed text, null when empty or a missing marker (none, null, nan; any case)."""
    t = F.trim(F.col(name))
    return F.when(~F.lower(t).isin(*CSV_NULL_TOKENS), t)


def csv_datetime(c: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS[.ffffff]' or ISO-8601 with an offset, read as wall time (offset dropped)."""
    pattern = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}(:?\d{2})?)?$"
    wall = F.concat(F.regexp_extract(c, pattern, 1), F.lit(" "), F.regexp_extract(c, pattern, 2))
    return F.when(c.rlike(pattern), wall.try_cast("timestamp"))


def csv_bool(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low.isin(*TRUE_TEXTS), F.lit(True)).when(low.isin(*FALSE_TEXTS), F.lit(False))


def csv_double(c: Column) -> Column:
    """Point-decimal number; decimal comma, junk and non-finite values give null."""
    return F.when(c.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), finite(c.try_cast("double")))


def typed_lines(exports: DataFrame) -> DataFrame:
    """Export lines with every field coerced and the missing required fields listed."""
    cols = [F.col("source_file"), F.col("line_no")]
    cols += [parse_int_text(present(c)).alias(c) for c in INT_COLS]
    cols += [csv_double(present(c)).alias(c) for c in DOUBLE_COLS]
    cols += [csv_bool(present(c)).alias(c) for c in BOOL_COLS]
    cols += [present(c).alias(c) for c in TEXT_COLS]
    cols += [csv_datetime(present("measurement_date")).alias("measurement_date")]
    typed = exports.select(*cols)
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED]))
    return typed.withColumn("missing", missing)


def pending_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export lines of files not recorded as fully loaded ('done')."""
    done = table(spark, base, "load_manifest").filter(F.col("status") == "done").select("source_file")
    return table(spark, base, "csv_exports").join(done, "source_file", "left_anti")


def accepted(lines: DataFrame) -> DataFrame:
    """One row per unique_code among accepted lines, from the greatest (source_file, line_no)."""
    ok = lines.filter(F.size("missing") == 0)
    latest = F.max_by(F.struct(*[F.col(c) for c in OUTPUT if c != "unique_code"]), F.struct("source_file", "line_no"))
    return (ok.groupBy("unique_code").agg(latest.alias("_r"))
            .select("unique_code", *[F.col(f"_r.{c}").alias(c) for c in OUTPUT if c != "unique_code"]))


def rejected(lines: DataFrame) -> DataFrame:
    """Lines missing a required field, with the reason."""
    return (lines.filter(F.size("missing") > 0)
            .select("source_file", "line_no",
                    F.concat(F.lit("missing_required:"), F.array_join("missing", ",")).alias("reason")))


def csv_backload(spark: SparkSession, base: str) -> DataFrame:
    """Accepted export rows, one per reading code (see `sinks.run_csv_backload` for the writes)."""
    return accepted(typed_lines(pending_exports(spark, base)))


def csv_load_stats(spark: SparkSession, base: str) -> DataFrame:
    """Lines seen, loaded and rejected per pending export file."""
    lines = typed_lines(pending_exports(spark, base))
    miss = F.size("missing") > 0
    return (lines.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows_seen"), F.count(F.when(~miss, 1)).alias("rows_ok"),
                 F.count(F.when(miss, 1)).alias("missing_required"),
                 F.count(F.when(F.col("measurement_date").isNull(), 1)).alias("bad_datetime"),
                 F.count(F.when(F.col("unique_code").isNull(), 1)).alias("bad_key")))


def skip_loaded_files(spark: SparkSession, base: str) -> DataFrame:
    """Export files still to load, with their line counts."""
    return pending_exports(spark, base).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))


HISTORY = ["work_station_id", "unique_code", "measurement_date", "equipment_name", "counter_reading", "gen_read_val"]


def three_tier_history(spark: SparkSession, base: str) -> DataFrame:
    """Per workstation the rows of the best tier present: warehouse, else exports, else messages."""
    tiers = (current(spark, base).select(*HISTORY).withColumn("tier", F.lit(1))
             .unionByName(csv_backload(spark, base).select(*HISTORY).withColumn("tier", F.lit(2)))
             .unionByName(ingest_machine_messages(spark, base).select(*HISTORY).withColumn("tier", F.lit(3))))
    best = tiers.groupBy("work_station_id").agg(F.min("tier").alias("tier"))
    return (tiers.join(best, ["work_station_id", "tier"], "left_semi")
            .select("work_station_id", F.col("tier").cast("int"), "unique_code", "measurement_date", "equipment_name",
                    "counter_reading", "gen_read_val"))
