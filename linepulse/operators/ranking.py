"""Exact average ranks per group that stay distributed when one group is very large.

Ranks are computed from value counts rather than by sorting whole groups in one task:

1. count rows per (group, value) — an aggregation with partial aggregation before the shuffle;
2. groups larger than `chunk_rows` are cut into value ranges at approximate quantiles (ties never
   split, because a value's chunk is the number of bounds strictly below it), small groups form
   one chunk;
3. a running sum of counts inside each (group, chunk) and a running sum of chunk totals per group
   give the number of rows below each value; the average rank of a value with multiplicity c is
   below + (c + 1) / 2 (ties share the mean rank, as in Spearman's rho).

The quantile bounds are computed only for the large groups, whose number is at most
rows / chunk_rows; the join to them is left to adaptive execution, which broadcasts it only when
its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 5_000_000
N_CHUNKS = 256


def value_ranks(df: DataFrame, keys: list[str], value: str, out: str = "avg_rank",
                chunk_rows: int = CHUNK_ROWS, n_chunks: int = N_CHUNKS) -> DataFrame:
    """Distinct (keys, value) with the average rank of `value` within its group (nulls excluded)."""
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    fractions = [i / n_chunks for i in range(1, n_chunks)]
    bounds = (counts.join(sizes.filter(F.col("_n") > chunk_rows), keys, "left_semi")
              .groupBy(*keys).agg(F.percentile_approx(F.col(value), fractions, 10_000).alias("_bounds")))
    chunked = (counts.join(bounds, keys, "left")
               .withColumn("_chunk", F.coalesce(
                   F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(value))), F.lit(0)))
               .drop("_bounds"))
    local = Window.partitionBy(*keys, "_chunk").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    chunked = chunked.withColumn("_below", F.coalesce(F.sum("_c").over(local), F.lit(0)))
    totals = chunked.groupBy(*keys, "_chunk").agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    return (chunked.join(offsets, [*keys, "_chunk"])
            .select(*keys, value,
                    (F.col("_off") + F.col("_below") + (F.col("_c") + F.lit(1)) / F.lit(2.0)).alias(out)))


def with_average_rank(df: DataFrame, keys: list[str], value: str, out: str,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """`df` with the average rank of `value` within `keys` attached to every row."""
    ranks = value_ranks(df, keys, value, out, chunk_rows)
    return df.join(ranks, [*keys, value], "left")


def with_average_rank_window(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Average rank by window functions (one sort per group, no join back)."""
    by_value = Window.partitionBy(*keys).orderBy(value)
    ties = Window.partitionBy(*keys, value)
    rank = F.rank().over(by_value) + (F.count(F.lit(1)).over(ties) - F.lit(1)) / F.lit(2.0)
    return df.withColumn(out, F.when(F.col(value).isNotNull(), rank))
