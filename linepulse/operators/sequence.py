"""Positions in time order per group, computed without sorting a whole group in one task.

Rows are cut into monotone chunks of the order (by default the UTC day of the first order column):
a window numbers rows inside each (group, chunk), and a running sum of chunk sizes per group (one
row per chunk, small) gives each chunk's offset. The position is offset + local number, the same
as a row_number over the whole group, while the largest sort is one chunk of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, keys: list[str], order: list[str], out: str = "pos",
              chunk: Column | None = None, with_size: bool = True) -> DataFrame:
    """`df` with `out` = 1-based position within `keys` by `order` (ascending) and `_n` = group size.

    `order` must make rows unique within a group; `chunk` must not decrease along `order`.
    """
    chunk = chunk if chunk is not None else F.to_date(F.col(order[0]))
    tagged = df.withColumn("_chunk", chunk)
    sizes = tagged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_cn"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cn").over(before), F.lit(0)))
    if with_size:
        offsets = offsets.withColumn("_n", F.sum("_cn").over(whole))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    # Null-safe on the keys: rows whose key is null form their own group, as in a window.
    offsets = offsets.drop("_cn").select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                                         F.col("_chunk").alias("_kc"), *([F.col("_n")] if with_size else []),
                                         "_off")
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    match = numbered["_chunk"].eqNullSafe(F.col("_kc"))
    for i, k in enumerate(keys):
        match = match & numbered[k].eqNullSafe(F.col(f"_key{i}"))
    return (numbered.join(offsets, match)
            .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_chunk", "_local", "_off", "_kc", *[f"_key{i}" for i in range(len(keys))]))
