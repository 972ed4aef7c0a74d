"""Machine-message records: explicit message schema, JSON parsing and message-level fields.

A record is (topic_partition, topic_offset, msg_key, kafka_ts, msg_value). The value is JSON
with scalars, and lists of objects for output sensors (outVals), input settings (inVars) and
products (prodList). Senders mix numbers and text for the same field, so every scalar is read
as text and converted by explicit rules; a type clash can then never void a whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linepulse.functions.numbers import parse_decimal_text, parse_int_text
from linepulse.functions.text import clean_id, is_null_token, trimmed
from linepulse.functions.times import parse_epoch_or_iso, parse_event_time

S = T.StringType()


def _fields(*names: str, dtype=S) -> list[T.StructField]:
    return [T.StructField(n, dtype) for n in names]


OUT_VAL = T.StructType(_fields("eqId", "eqNo", "eqNm", "cntRead", "measDt", "unqCd", "cust", "anomDetAct",
                               "trendCalcAct", "valCd", "updDt", "year"))
IN_VAR = T.StructType(_fields("varId", "varNo", "varNm", "varCat", "genReadVal", "actVal"))
PRODUCT = T.StructType(_fields("stId", "stNo", "stNm", "joStId", "qty"))
TEXT_MAP = T.MapType(S, S)

MESSAGE_SCHEMA = T.StructType(
    _fields("crDt", "customer", "cust", "plId", "plNm", "wcId", "wcNo", "wcNm", "wsId", "wsNo", "wsNm",
            "joOpId", "joRef", "refNo", "opNo", "opNm", "opTc", "empId", "orgId", "orgNo", "orgNm", "mcSt",
            "prSt", "goodCnt", "shId", "shNm", "shSt", "shFt", "currCycQty", "chngCycQty")
    + [T.StructField("outVals", T.ArrayType(OUT_VAL)), T.StructField("inVars", T.ArrayType(IN_VAR)),
       T.StructField("prodList", T.ArrayType(PRODUCT)), T.StructField("compBats", T.ArrayType(TEXT_MAP)),
       T.StructField("qCList", T.ArrayType(TEXT_MAP)), T.StructField("_corrupt_record", S)]
)

# The same record with every list element as a text map (for the raw archive).
ARCHIVE_SCHEMA = T.StructType(
    _fields("crDt", "customer", "cust", "wsId")
    + [T.StructField(n, T.ArrayType(TEXT_MAP)) for n in ("outVals", "inVars", "prodList", "compBats", "qCList")]
)

RECORD_KEY = ["topic_partition", "topic_offset"]
ARRIVAL_ORDER = ["kafka_ts", "topic_partition", "topic_offset"]

# From where the last match ended: everything up to the next bare number, whole strings included, then
# the number. Possessive, so that long messages are read in one pass.
_BARE_NUMBER = (r'\G((?:[^"\d-]++|-(?!\d)|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,}\]])')

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def numbers_as_text(json: Column) -> Column:
    """JSON text with every bare number written as a string, so that parsing keeps its digits (1.0000)."""
    return F.regexp_replace(json, _BARE_NUMBER, '$1"$2"')


def parse_records(records: DataFrame) -> DataFrame:
    """Add `m` (parsed message), `is_object` (value is a JSON object) and `plid_null`
    (the plId key is present with a JSON null)."""
    parsed = F.from_json(numbers_as_text(F.col("msg_value")), MESSAGE_SCHEMA, _JSON_OPTIONS)
    # The one-element explode keeps the parse in its own plan node: filters on `m` then read the
    # parsed struct instead of having the optimizer copy the JSON parse into every predicate.
    return (
        records.select("*", F.explode(F.array(parsed)).alias("m"))
        .withColumn("is_object", F.col("m").isNotNull() & F.col("m._corrupt_record").isNull()
                    & F.ltrim(F.col("msg_value")).startswith("{"))
        .withColumn("plid_null", F.col("msg_value").rlike(r'"plId"\s*:\s*null'))
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position; redelivered identical rows share (partition, offset)."""
    return records.dropDuplicates(RECORD_KEY)


def parsed_objects(records: DataFrame) -> DataFrame:
    """Distinct records whose value parses as a JSON object."""
    return parse_records(distinct_records(records)).filter("is_object")


def _nonempty(c: Column) -> Column:
    t = trimmed(c)
    return F.when(t != "", t)


def ingest_customer() -> Column:
    """Customer: first non-empty of the record key, customer, cust and outVals[0].cust."""
    return F.coalesce(_nonempty(F.col("msg_key")), _nonempty(F.col("m.customer")), _nonempty(F.col("m.cust")),
                      _nonempty(F.get(F.col("m.outVals"), 0)["cust"]))


def namespace_customer() -> Column:
    """Customer namespace: first of the same fields that is not a placeholder, else UNKNOWN_CUSTOMER."""
    cands = [F.col("msg_key"), F.col("m.customer"), F.col("m.cust"), F.get(F.col("m.outVals"), 0)["cust"]]
    return F.coalesce(*[clean_id(c) for c in cands], F.lit("UNKNOWN_CUSTOMER"))


def first_product() -> Column:
    """First prodList element whose stNo is non-empty after trimming (a struct, or null)."""
    return F.get(F.filter(F.col("m.prodList"), lambda p: F.trim(p["stNo"]) != ""), 0)


def list_size(c: Column) -> Column:
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def has_any_list() -> Column:
    return (F.greatest(list_size(F.col("m.outVals")), F.greatest(list_size(F.col("m.inVars")),
                                                                 list_size(F.col("m.prodList")))) > 0)


def rejection_reason() -> Column:
    """First reason a record cannot become readings, or null when it is accepted."""
    no_date = parse_epoch_or_iso(F.col("m.crDt")).isNull()
    return (
        F.when(~F.col("is_object"), F.lit("unparsable"))
        .when(ingest_customer().isNull(), F.lit("no_customer"))
        .when(~has_any_list(), F.lit("no_lists"))
        .when(F.col("plid_null"), F.lit("null_plant"))
        .when(no_date, F.lit("no_date"))
    )


def is_valid() -> Column:
    """Ingest validity: JSON object, a customer, a non-empty list, plId not null when present."""
    return F.col("is_object") & ingest_customer().isNotNull() & has_any_list() & ~F.col("plid_null")


def event_time() -> Column:
    """Latest parsed outVals measDt, else parsed crDt, else null."""
    out_times = F.transform(F.coalesce(F.col("m.outVals"), F.array().cast(T.ArrayType(OUT_VAL))),
                            lambda o: parse_event_time(o["measDt"]))
    latest = F.array_max(F.filter(out_times, lambda t: t.isNotNull()))
    return F.coalesce(latest, parse_event_time(F.col("m.crDt")))


def event_time_source() -> Column:
    out_times = F.transform(F.coalesce(F.col("m.outVals"), F.array().cast(T.ArrayType(OUT_VAL))),
                            lambda o: parse_event_time(o["measDt"]))
    has_meas = F.exists(out_times, lambda t: t.isNotNull())
    return (F.when(has_meas, F.lit("measDt"))
            .when(parse_event_time(F.col("m.crDt")).isNotNull(), F.lit("crDt"))
            .otherwise(F.lit("none")))


def message_time() -> Column:
    """crDt under the ingest rule (epoch above 1e11 is ms, else seconds, or ISO text)."""
    return parse_epoch_or_iso(F.col("m.crDt"))


def int_field(name: str) -> Column:
    return parse_int_text(F.col(f"m.{name}"))


def ref_field(name: str) -> Column:
    """Job order / production order reference, placeholders as null."""
    return clean_id(F.col(f"m.{name}"))


def is_token(c: Column) -> Column:
    return is_null_token(c)


def value_of(c: Column) -> Column:
    """Reading value from a JSON number or text (decimal comma allowed); NaN and junk are null."""
    return parse_decimal_text(c)
