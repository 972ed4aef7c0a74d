"""Windows over the previous few rows of a series, in blocks of bounded size.

A frame such as "the 50 readings before this one" needs only a short look-back, but a window
partitioned by the series sorts the whole series in one task. Here every row gets its position in
the series (`operators.sequence.positions`, itself computed per day), the series is cut into blocks
of `block_rows` consecutive positions, and the last `halo` rows of each block are also copied into
the next block, marked as halo. A window partitioned by (series, block) then sees the full
look-back of every row it owns; the halo rows are dropped afterwards. The largest sort is one block
plus its halo, and the copies add `halo / block_rows` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.operators.sequence import positions

BLOCK_ROWS = 1_000_000


def halo_blocks(df: DataFrame, keys: list[str], order: list[str], halo: int, block_rows: int = BLOCK_ROWS,
                chunk: Column | None = None) -> DataFrame:
    """`df` with `_block` and `_halo`; partition windows by (*keys, '_block') and keep `~_halo` rows.

    `order` must make rows unique within a series; `halo` is the longest look-back in rows. Series of
    at most `block_rows` rows (one count per series decides) are one block without halo and need no
    positions; only longer series are numbered and cut. A row's 1-based position in its series is
    `block_position(...)` inside the (series, block) window."""
    if halo >= block_rows:
        raise ValueError("the look-back must be shorter than a block")
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    renamed = sizes.select(*[F.col(k).alias(f"_sk{i}") for i, k in enumerate(keys)], "_size")
    match = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(F.col(f"_sk{i}"))
        match = c if match is None else match & c
    sized = (df.join(renamed, match) if match is not None else df.crossJoin(renamed)).drop(
        *[f"_sk{i}" for i in range(len(keys))])
    short = (sized.filter(F.col("_size") <= block_rows)
             .select(*df.columns, F.lit(0).cast("long").alias("_block"), F.lit(False).alias("_halo")))
    long = sized.filter(F.col("_size") > block_rows).drop("_size")
    pos = positions(long, keys, order, out="_pos", chunk=chunk, with_size=False)
    idx = F.col("_pos") - F.lit(1)
    block = F.floor(idx / F.lit(block_rows)).cast("long")
    own = F.struct(block.alias("b"), F.lit(False).alias("h"))
    copy = F.struct((block + F.lit(1)).alias("b"), F.lit(True).alias("h"))
    tail = F.pmod(idx, F.lit(block_rows)) >= F.lit(block_rows - halo)
    entries = F.when(tail, F.array(own, copy)).otherwise(F.array(own))
    cut = (pos.select("*", F.explode(entries).alias("_e"))
           .select(*df.columns, F.col("_e.b").alias("_block"), F.col("_e.h").alias("_halo")))
    return short.unionByName(cut)


def block_position(row_in_block: Column, halo: int, block_rows: int = BLOCK_ROWS) -> Column:
    """1-based position in the series of an own row, from its row number in the (series, block)
    window (halo rows first)."""
    b = F.col("_block")
    return b * F.lit(block_rows) + row_in_block - F.when(b > 0, F.lit(halo)).otherwise(F.lit(0))
