"""Time rules: epoch seconds / milliseconds / ISO text to timestamps (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(text: Column) -> Column:
    """ISO-8601 text ('2026-03-01T01:09:52.354Z', with offset or a space) to a timestamp."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}.*)?$"), text.try_cast("timestamp"))


def parse_epoch_or_iso(c, ms_threshold: float = 1e11) -> Column:
    """Message time: a number above `ms_threshold` is epoch ms, any other number epoch seconds,
    else ISO text; unparsable gives null."""
    text = F.trim(_col(c).cast("string"))
    num = text.try_cast("double")
    from_num = F.when(num > F.lit(ms_threshold), F.timestamp_millis(num.cast("long"))).otherwise(
        F.timestamp_seconds(num))
    return F.when(num.isNotNull() & ~F.isnan(num), from_num).otherwise(_iso(text))


def parse_event_time(c) -> Column:
    """Event-time rule: number above 1e12 is epoch ms, above 1e9 epoch seconds, ISO text is that
    instant, anything else null."""
    text = F.trim(_col(c).cast("string"))
    num = text.try_cast("double")
    from_num = (F.when(num > F.lit(1e12), F.timestamp_millis(num.cast("long")))
                .when(num > F.lit(1e9), F.timestamp_seconds(num)))
    return F.when(num.isNotNull() & ~F.isnan(num), from_num).otherwise(_iso(text))


def epoch_ms(c) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(_col(c))
