"""Running values in arrival order per group, without sorting a whole group in one task.

A running maximum, running sum, last value or previous value over a group's whole history needs
every earlier row of the group. Here the rows are cut into chunks that follow the order (by
default the UTC day of the first order column), and the scan is done in two levels:

1. one aggregation gives a summary per (group, chunk): its maximum, its sum, its last value;
2. a window over those summaries (one row per chunk, small) carries what all earlier chunks hold;
3. the carried value is joined to the rows, and a window inside each (group, chunk) finishes the scan.

The result equals the one-window scan over the whole group; the largest sort is one chunk. The
input is read twice (summaries and rows), so it should be a stored table or a materialized
intermediate, not an expensive lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("max_before", "sum_upto", "last_upto", "first_from", "previous", "previous_any")


@dataclass(frozen=True)
class Scan:
    """One running value: `out` of `kind` over column `value`.

    max_before  largest value of the earlier rows (null for the first row)
    sum_upto    sum of the values up to and including the row (0 while all are null)
    last_upto   newest non-null value up to and including the row
    first_from  oldest non-null value from the row on (the row included)
    previous    value of the row before (the values must be non-null)
    previous_any  value of the row before, null or not
    """

    out: str
    kind: str
    value: str


def _chunk_summary(scan: Scan, order: list[str]) -> Column:
    v = F.col(scan.value)
    if scan.kind == "max_before":
        return F.max(v)
    if scan.kind == "sum_upto":
        return F.sum(v)
    if scan.kind == "previous_any":
        return F.max_by(F.struct(v.alias("v")), F.struct(*order))
    if scan.kind == "first_from":
        return F.min_by(v, F.when(v.isNotNull(), F.struct(*order)))
    return F.max_by(v, F.when(v.isNotNull(), F.struct(*order)))


def _carried(scan: Scan, summary: str, before: Window, prior: Window) -> Column:
    s = F.col(summary)
    if scan.kind == "first_from":
        after = prior.rowsBetween(1, Window.unboundedFollowing)
        return F.first(s, ignorenulls=True).over(after)
    if scan.kind == "max_before":
        return F.max(s).over(before)
    if scan.kind == "sum_upto":
        return F.coalesce(F.sum(s).over(before), F.lit(0))
    if scan.kind == "last_upto":
        return F.last(s, ignorenulls=True).over(before)
    if scan.kind == "previous_any":
        return F.lag(s).over(prior)["v"]
    return F.lag(s).over(prior)


def _finish(scan: Scan, carry: str, local: Window) -> Column:
    v, c = F.col(scan.value), F.col(carry)
    if scan.kind == "max_before":
        return F.greatest(c, F.max(v).over(local.rowsBetween(Window.unboundedPreceding, -1)))
    if scan.kind == "sum_upto":
        return c + F.coalesce(F.sum(v).over(local.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0))
    if scan.kind == "last_upto":
        return F.coalesce(F.last(v, ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, 0)), c)
    if scan.kind == "first_from":
        return F.coalesce(F.first(v, ignorenulls=True).over(local.rowsBetween(0, Window.unboundedFollowing)), c)
    if scan.kind == "previous_any":
        return F.when(F.row_number().over(local) == 1, c).otherwise(F.lag(v).over(local))
    return F.coalesce(F.lag(v).over(local), c)


def running(df: DataFrame, keys: list[str], order: list[str], scans: list[Scan],
            chunk: Column | None = None) -> DataFrame:
    """`df` with one column per scan, computed per `keys` in `order` (which must make rows unique
    within a group). `chunk` must not decrease along `order`."""
    for s in scans:
        if s.kind not in KINDS:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    chunk = chunk if chunk is not None else F.to_date(F.col(order[0]))
    tagged = df.withColumn("_chunk", chunk)
    summaries = tagged.groupBy(*keys, "_chunk").agg(
        *[_chunk_summary(s, order).alias(f"_s{i}") for i, s in enumerate(scans)])
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = Window.partitionBy(*keys).orderBy("_chunk")
    carry = summaries.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                             F.col("_chunk").alias("_kc"),
                             *[_carried(s, f"_s{i}", before, prior).alias(f"_c{i}") for i, s in enumerate(scans)])
    match = tagged["_chunk"].eqNullSafe(F.col("_kc"))
    for i, k in enumerate(keys):
        match = match & tagged[k].eqNullSafe(F.col(f"_k{i}"))
    joined = tagged.join(carry, match).drop(*[f"_k{i}" for i in range(len(keys))], "_kc")
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    for i, s in enumerate(scans):
        joined = joined.withColumn(s.out, _finish(s, f"_c{i}", local))
    return joined.drop("_chunk", *[f"_c{i}" for i in range(len(scans))])
