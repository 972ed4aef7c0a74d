"""Number rules: decimal-comma parsing, integer parsing of '12.0' and finite guards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite double; null for NaN, +-Infinity and null."""
    x = _col(c).cast("double")
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def parse_decimal_text(c, comma_as_point: bool = True) -> Column:
    """Finite number from text: trimmed, ',' read as '.', else null ('NaN', '', junk, inf)."""
    text = F.trim(_col(c).cast("string"))
    if comma_as_point:
        text = F.regexp_replace(text, ",", ".")
    return finite(text.try_cast("double"))


def parse_int_text(c) -> Column:
    """Integer from text; '12.0' reads as 12, fractions like '12.5' are not integers."""
    text = F.trim(_col(c).cast("string"))
    as_int = text.try_cast("int")
    as_double = text.try_cast("double")
    whole = F.when(finite(as_double).isNotNull() & (as_double == F.floor(as_double)), as_double.cast("int"))
    return F.coalesce(as_int, whole)


def sink_safe(c) -> Column:
    """Value written to result maps: NaN, +-Infinity and null become 0.0."""
    return F.coalesce(finite(c), F.lit(0.0))
