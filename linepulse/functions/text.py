"""Text rules: trimming, placeholder ("null token") detection and file-safe tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "no value" in id and product fields (compared lower-case, trimmed).
ID_NULL_TOKENS = ("", "none", "null", "nan", "0", "n/a", "unknown", "unk")

# Placeholder texts for product numbers (compared lower-case, trimmed).
PRODUCT_NULL_TOKENS = ("", "none", "null", "nan", "0", "n/a", "unknown")

# The shorter set used by the CSV back-load for any field.
CSV_NULL_TOKENS = ("", "none", "null", "nan")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Trimmed text of a column (null stays null)."""
    return F.trim(_col(c).cast("string"))


def is_null_token(c, tokens=ID_NULL_TOKENS, composites: bool = True) -> Column:
    """True when the text is null or a placeholder.

    With `composites`, texts made only of placeholders joined by one or more '|' (for example
    'null||null') count as placeholders too.
    """
    text = F.lower(trimmed(c))
    token_list = F.array(*[F.lit(t) for t in tokens])
    if composites:
        parts = F.split(text, r"\|+")
        test = F.forall(parts, lambda p: F.array_contains(token_list, F.trim(p)))
    else:
        test = F.array_contains(token_list, text)
    return F.when(text.isNull(), F.lit(True)).otherwise(test)


def clean_id(c, tokens=ID_NULL_TOKENS, composites: bool = True) -> Column:
    """Trimmed text, or null when the value is a placeholder. Case is kept."""
    return F.when(is_null_token(c, tokens, composites), F.lit(None).cast("string")).otherwise(trimmed(c))


def clean_stock(c) -> Column:
    """Product number, trimmed, or null when it is a placeholder (composites like 'null||null'
    included, as for every id)."""
    return clean_id(c)


def clean_stock_or_none(c) -> Column:
    """Product number cleaned of placeholders; missing products become 'NONE'."""
    return F.coalesce(clean_stock(c), F.lit("NONE"))


def safe_token(c, default: str = "NA") -> Column:
    """File-safe token: every run of characters outside [A-Za-z0-9_.-] becomes one '_'."""
    return F.coalesce(F.regexp_replace(_col(c).cast("string"), r"[^A-Za-z0-9_.\-]+", "_"), F.lit(default))
