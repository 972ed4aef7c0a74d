"""Message-record jobs: validation and quarantine, parsed fields, identity and event time, reading
flattening and upsert, the raw archive, production totals, arrival rates and window statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.numbers import parse_decimal_text, parse_int_text
from linepulse.functions.text import clean_id, trimmed
from linepulse.functions.times import parse_epoch_or_iso
from linepulse.operators.flatten import flatten_messages, given_code, id_text, stable_code, upsert_latest
from linepulse.sources.messages import (
    ARCHIVE_SCHEMA,
    distinct_records,
    event_time,
    event_time_source,
    first_product,
    ingest_customer,
    is_valid,
    list_size,
    message_time,
    namespace_customer,
    numbers_as_text,
    parse_records,
    rejection_reason,
)
from linepulse.sources.tables import read_table

KEY = ["topic_partition", "topic_offset"]

# Machine-state codes (mcSt matched exactly; anything else is -1).
MACHINE_STATE_CODES = {"Closed": 0, "StandBy": 1, "Running": 2, "Setup": 3, "Stopped": 5, "Manipulation": 6,
                       "Malfunction": 7, "Loading": 8}


def raw_records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "machine_messages")


def parsed_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records (by partition and offset) with the parsed message."""
    return parse_records(distinct_records(raw_records(spark, base)))


def objects(spark: SparkSession, base: str) -> DataFrame:
    return parsed_distinct(spark, base).filter("is_object")


def state_code(c: Column) -> Column:
    lookup = F.create_map(*[x for k, v in MACHINE_STATE_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(lookup[c], F.lit(-1)).cast("int")


def machine_state_code(spark: SparkSession, base: str) -> DataFrame:
    """Numeric machine-state code per record, unknown states as -1."""
    return objects(spark, base).select(*KEY, F.col("m.mcSt").alias("state"), state_code(F.col("m.mcSt")).alias("code"))


def message_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Event time: latest output measurement time, else creation time (epoch s / ms or ISO text)."""
    return objects(spark, base).select(*KEY, event_time().alias("event_time"), event_time_source().alias("source"))


def _ws_text(name: str) -> Column:
    return F.coalesce(F.when(trimmed(F.col(name)) != "", id_text(F.col(name))), F.lit(""))


def identity_columns() -> list[Column]:
    cust = namespace_customer()
    return [cust.alias("customer"),
            F.concat(cust, F.lit(":WC"), _ws_text("m.wcId"), F.lit(":WS"), _ws_text("m.wsId")).alias("ws_uid"),
            F.trim(first_product()["stNo"]).alias("stock_no"), parse_int_text(F.col("m.joOpId")).alias("pid"),
            clean_id(F.col("m.joRef")).alias("job_order"), clean_id(F.col("m.refNo")).alias("prod_order"),
            F.trim(F.col("m.opTc")).alias("op_tc")]


def message_identity_fields(spark: SparkSession, base: str) -> DataFrame:
    """Customer namespace, workstation uid, first product and cleaned job references per record."""
    return objects(spark, base).select(*KEY, *identity_columns())


def id_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of records per workstation with a usable production order, job order and job operation."""
    rec = objects(spark, base).select(namespace_customer().alias("customer"),
                                      parse_int_text(F.col("m.wsId")).alias("work_station_id"),
                                      clean_id(F.col("m.refNo")).alias("r"), clean_id(F.col("m.joRef")).alias("j"),
                                      clean_id(F.col("m.joOpId")).alias("p"))
    return rec.groupBy("customer", "work_station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("r").isNotNull().cast("double")).alias("refno_cov"),
        F.avg(F.col("j").isNotNull().cast("double")).alias("joref_cov"),
        F.avg(F.col("p").isNotNull().cast("double")).alias("joop_cov"))


def message_gates(spark: SparkSession, base: str, deny_plants=(3,), allow_workstations=()) -> DataFrame:
    """Whether each valid record feeds analytics: plant not denied, workstation allowed, production."""
    rec = parsed_distinct(spark, base).filter(is_valid())
    plant = parse_int_text(F.col("m.plId"))
    ws = parse_int_text(F.col("m.wsId"))
    denied = plant.isin(list(deny_plants)) if deny_plants else F.lit(False)
    not_allowed = (~ws.isin(list(allow_workstations)) | ws.isNull()) if allow_workstations else F.lit(False)
    not_prod = F.coalesce(F.upper(F.trim(F.col("m.prSt"))) != "PRODUCTION", F.lit(True))
    reason = (F.when(F.coalesce(denied, F.lit(False)), "denied_plant").when(not_allowed, "not_allowed")
              .when(not_prod, "not_production"))
    return rec.select(*KEY, ws.alias("work_station_id"), reason.isNull().alias("passes"), reason.alias("reason"))


def quarantine_bad_messages(spark: SparkSession, base: str) -> DataFrame:
    """Records that cannot become readings, with the first reason that applies."""
    return (parsed_distinct(spark, base).withColumn("reason", rejection_reason())
            .filter(F.col("reason").isNotNull()).select(*KEY, "kafka_ts", "reason", "msg_value"))


def stream_corrupt_records(spark: SparkSession, base: str) -> DataFrame:
    """Records whose value is not a JSON object, with arrival time and length."""
    return (parsed_distinct(spark, base).filter(~F.col("is_object"))
            .select(*KEY, "kafka_ts", F.coalesce(F.char_length("msg_value"), F.lit(0)).cast("int").alias("length"),
                    "msg_value"))


def _text_maps(c: Column) -> Column:
    return F.coalesce(F.transform(c, lambda m: F.transform_values(m, lambda k, v: F.coalesce(v, F.lit("")))),
                      F.array().cast("array<map<string,string>>"))


def raw_message_archive(spark: SparkSession, base: str) -> DataFrame:
    """Each message with a customer, its lists kept as lists of text maps (see `sinks.write_archive`)."""
    rec = objects(spark, base).filter(ingest_customer().isNotNull())
    arch = F.from_json(numbers_as_text(F.col("msg_value")), ARCHIVE_SCHEMA)
    return rec.select(*KEY, ingest_customer().alias("customer"), parse_int_text(F.col("m.wsId")).alias("work_station_id"),
                      message_time().alias("msg_time"), arch.alias("a")).select(
        *KEY, "customer", "work_station_id", "msg_time", _text_maps(F.col("a.outVals")).alias("out_vals"),
        _text_maps(F.col("a.inVars")).alias("in_vars"), _text_maps(F.col("a.prodList")).alias("prod_list"),
        _text_maps(F.col("a.compBats")).alias("comp_bats"), _text_maps(F.col("a.qCList")).alias("q_c_list"))


def reading_value_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every message reading's raw token and parsed value (decimal comma allowed), failures flagged."""
    rec = objects(spark, base)
    outs = rec.select(*KEY, F.lit("out").alias("side"), F.posexplode(F.col("m.outVals")).alias("idx", "e")) \
        .select(*KEY, "side", "idx", F.col("e.cntRead").alias("raw"))
    ins = rec.select(*KEY, F.lit("in").alias("side"), F.posexplode(F.col("m.inVars")).alias("idx", "e")) \
        .select(*KEY, "side", "idx", F.col("e.genReadVal").alias("raw"))
    both = outs.unionByName(ins)
    value = parse_decimal_text(F.col("raw"))
    return both.select(*KEY, "side", F.col("idx").cast("int"), "raw", value.alias("value"),
                       (F.col("raw").isNotNull() & value.isNull()).alias("bad"))


def stable_event_id(spark: SparkSession, base: str) -> DataFrame:
    """Reading id per output element: the given code, else a hash of its identifying fields."""
    rec = objects(spark, base).select(*KEY, namespace_customer().alias("_cust"), F.col("m.wsId").alias("_ws"),
                                      F.posexplode(F.col("m.outVals")).alias("idx", "e"))
    code = F.coalesce(given_code(F.col("e.unqCd")),
                      stable_code(F.col("_cust"), F.col("_ws"), F.lit("out"), F.col("e.eqId"), id_text(F.col("e.measDt"))))
    return rec.select(*KEY, F.col("idx").cast("int"), code.alias("unique_code"))


def message_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of all valid stored records, before the upsert by unique_code."""
    return flatten_messages(parse_records(raw_records(spark, base)))


def ingest_machine_messages(spark: SparkSession, base: str) -> DataFrame:
    """Readings upserted by unique_code from the message records (batch form of the ingest stream)."""
    return upsert_latest(message_readings(spark, base))


def multivariate_feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """One numeric row per record: time, workstation, state code, good, quantity change, product id and
    the output sensor ids and values in list order."""
    rec = objects(spark, base).filter(list_size(F.col("m.outVals")) > 0)
    return rec.select(
        *KEY, message_time().alias("msg_time"), parse_int_text(F.col("m.wsId")).alias("work_station_id"),
        state_code(F.col("m.mcSt")).alias("state_code"),
        F.when(F.lower(F.trim(F.col("m.goodCnt"))) == "true", 1).otherwise(0).cast("int").alias("good"),
        parse_int_text(F.col("m.chngCycQty")).alias("qty_change"),
        parse_int_text(first_product()["stId"]).alias("stock_id"),
        F.transform(F.col("m.outVals"), lambda o: parse_int_text(o["eqId"])).alias("sensor_ids"),
        F.transform(F.col("m.outVals"), lambda o: parse_decimal_text(o["cntRead"])).alias("sensor_values"))


def production_rows(records: DataFrame) -> DataFrame:
    """(work_station_id, stock_no, qty, t) of records with a product, a non-negative quantity and a time."""
    prod = first_product()
    return (records.filter("is_object")
            .select(parse_int_text(F.col("m.wsId")).alias("work_station_id"), F.trim(prod["stNo"]).alias("stock_no"),
                    parse_decimal_text(prod["qty"], comma_as_point=False).alias("qty"), message_time().alias("t"))
            .filter(F.col("stock_no").isNotNull() & F.col("qty").isNotNull() & F.col("t").isNotNull()
                    & (F.col("qty") >= 0)))


def summarize_production(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("work_station_id", "stock_no")
            .agg(F.sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("n_msgs"), F.min("t").alias("first_time"),
                 F.max("t").alias("last_time"))
            .select("work_station_id", "stock_no", "total_qty", "n_msgs",
                    (F.col("total_qty") / F.col("n_msgs")).alias("avg_qty"), "first_time", "last_time"))


def production_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, count, average, first and last time of produced quantity per (workstation, product)."""
    return summarize_production(production_rows(parsed_distinct(spark, base)))


def message_rate_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Records, parsed records, readings and late records per arrival minute."""
    rec = parse_records(raw_records(spark, base))
    n_read = list_size(F.col("m.outVals")) + list_size(F.col("m.inVars"))
    late = F.col("is_object") & (message_time() < F.col("kafka_ts") - F.expr("INTERVAL 60 SECONDS"))
    return (rec.groupBy(F.date_trunc("minute", "kafka_ts").alias("arrival_minute"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("is_object"), 1)).alias("n_parsed"),
                 F.sum(F.when(F.col("is_object"), n_read).otherwise(0)).cast("long").alias("n_readings"),
                 F.count(F.when(late, 1)).alias("n_late")))


def _floor_seconds(ts: Column, seconds: int) -> Column:
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


WINDOW_SIZES = {"1m": 60, "10m": 600, "8h": 8 * 3600}


def window_readings(records: DataFrame) -> DataFrame:
    """Output readings (workstation, sensor, time, value) of valid records for the window statistics."""
    return (flatten_messages(records)
            .filter((F.col("equipment_type") == F.lit(False)) & F.col("counter_reading").isNotNull())
            .select("work_station_id", F.trim("equipment_name").alias("sensor"), "measurement_date",
                    F.col("counter_reading").alias("value")))


def tumbling_window_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, min and max per (workstation, sensor) in 1 min, 10 min and 8 h windows."""
    rows = window_readings(distinct_records(raw_records(spark, base)).transform(parse_records))
    tagged = rows.withColumn("_w", F.explode(F.array(*[
        F.struct(F.lit(k).alias("size"), _floor_seconds(F.col("measurement_date"), v).alias("window_start"))
        for k, v in WINDOW_SIZES.items()])))
    return (tagged.groupBy("work_station_id", "sensor", F.col("_w.size").alias("size"),
                           F.col("_w.window_start").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


def session_records(records: DataFrame) -> DataFrame:
    """Records with a workstation and an event time: customer, work_station_id, event_time."""
    return (records.filter("is_object")
            .select(*KEY, "kafka_ts", namespace_customer().alias("customer"),
                    parse_int_text(F.col("m.wsId")).alias("work_station_id"), event_time().alias("event_time"))
            .filter(F.col("work_station_id").isNotNull() & F.col("event_time").isNotNull()))


def session_windows(rows: DataFrame, gap_sec: int = 900) -> DataFrame:
    sess = F.session_window("event_time", f"{gap_sec} seconds")
    return (rows.groupBy("work_station_id", "customer", sess.alias("s"))
            .agg(F.count(F.lit(1)).alias("n_msgs"))
            .select("work_station_id", "customer", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "n_msgs"))


def session_windows_batch(spark: SparkSession, base: str) -> DataFrame:
    """Event-time sessions (gap 900 s) per workstation over all records (batch twin of the stream)."""
    return session_windows(session_records(parsed_distinct(spark, base)))
