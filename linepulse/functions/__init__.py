"""Column-level rules shared by the jobs: null tokens, ids, numbers, booleans and times.

Every helper returns a `pyspark.sql.Column` built from built-in functions, so it stays inside
whole-stage code generation.
"""

from linepulse.functions.numbers import finite, parse_decimal_text, parse_int_text, sink_safe
from linepulse.functions.text import (
    ID_NULL_TOKENS,
    PRODUCT_NULL_TOKENS,
    clean_id,
    clean_stock,
    clean_stock_or_none,
    is_null_token,
    safe_token,
    trimmed,
)
from linepulse.functions.times import epoch_ms, parse_epoch_or_iso, parse_event_time

__all__ = [
    "ID_NULL_TOKENS", "PRODUCT_NULL_TOKENS", "clean_id", "clean_stock", "clean_stock_or_none", "is_null_token", "safe_token", "trimmed",
    "finite", "parse_decimal_text", "parse_int_text", "sink_safe",
    "epoch_ms", "parse_epoch_or_iso", "parse_event_time",
]
