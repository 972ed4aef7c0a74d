"""Mixing of sources to target weights by highest-quotient apportionment of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.storage import stored


#: Blocks that the mix is divided into, and more for each source, so that a block stays small beside
#: every target.
BLOCKS = 10_000
BLOCKS_PER_SOURCE = 100
#: A source with fewer blocks than this is a small one, whose target a whole number of blocks would miss by much.
FEW_BLOCKS = 100
#: Hash ranges that a source's documents are laid out in, so that no source is ordered in one task.
LANES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3) -> DataFrame:
    """Target tokens of each source from (source, source_size): shares by weight of all tokens.

    Sources take the weights in turn, by code point with null last. A target stops at `max_repeats`
    times its source's size; the excess goes to the other sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    table = stored(sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("limit")))
    total = float(table.agg(F.sum("source_size")).first()[0] or 0)
    full, rate = F.lit(False), 0.0
    while True:
        capped, free, n_full = table.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if not free:
            break
        rate = (total - (capped or 0.0)) / free
        full = full | (F.col("weight") * rate > F.col("limit"))
        if table.filter(full).count() == n_full:
            break
    return table.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * rate).alias("target"))


def block_quotas(targets: DataFrame, blocks: int) -> DataFrame:
    """Sainte-Laguë apportionment: give `blocks` blocks to the highest quotients target / (2k + 1).

    Returns (source, quota). Each source offers one quotient more than its proportional share can need;
    ties go to the larger target, then to the source first by code point.
    """
    total = targets.agg(F.sum("target")).first()[0] or 1.0
    offers = F.sequence(F.lit(0), F.ceil(F.col("target") / total * blocks).cast("int") + 1)
    return (
        targets.filter("target > 0").select("source", "target", F.explode(offers).alias("k"))
        .orderBy((F.col("target") / (2 * F.col("k") + 1)).desc(), F.desc("target"), F.col("source").asc_nulls_last())
        .limit(blocks).groupBy("source").agg(F.count(F.lit(1)).alias("quota"))
    )


def mix_sources(docs: DataFrame, size_col: str = "size", id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """How often each document enters a mix whose sources have target weights.

    The whole token count is divided into equal blocks, and sources get integer numbers of blocks by
    `block_quotas`. A source's documents lie one after the other in a seeded random order, up to
    `max_repeats` times over; its quota takes the first blocks of that line, and a document is taken
    whenever its middle lies in a taken block. A source of fewer than FEW_BLOCKS blocks is finished by
    documents instead, so that no small source goes without. So a source misses its target by at most half a block and
    half a document, and no document is taken more than `max_repeats` times.

    Returns (id, source, size, source_size, target, repeats, taken), one row per input row; taken =
    size x repeats. Null sources are one source; null or zero sizes count 0 and are never taken.
    Runs on the same rows agree; rows repeated with one id are laid out separately.
    """
    lane = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(LANES)).alias("lane")
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long").alias("size"), lane))
    lanes = stored(sized.groupBy("source", "lane").agg(F.sum("size").alias("lane_size")))
    sources = lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size"))
    targets = stored(source_targets(sources, weights, max_repeats))
    n_sources, total = targets.agg(F.count(F.lit(1)), F.sum("source_size")).first()
    blocks = max(1, min(int(total or 0), BLOCKS + BLOCKS_PER_SOURCE * n_sources))
    quotas = block_quotas(targets, blocks)
    before = Window.partitionBy("source").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        lanes.withColumn("lane_start", F.coalesce(F.sum("lane_size").over(before), F.lit(0)))
        .join(targets.join(quotas.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
              .withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", "lane", "lane_start", "source_size", "target",
                F.when(F.coalesce("quota", F.lit(0)) < FEW_BLOCKS, F.col("target"))
                .otherwise(F.col("quota") * (F.lit(float(total or 0)) / blocks)).alias("quota_tokens"))
    )
    inside = Window.partitionBy("source", "lane").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    laid = sized.withColumn("in_lane", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    middle = F.col("lane_start") + F.col("in_lane") + F.col("size") / 2
    taken_in = [F.when(middle + n * F.col("source_size") < F.col("quota_tokens"), 1).otherwise(0) for n in range(max_repeats)]
    repeats = F.when(F.col("size") > 0, sum(taken_in[1:], taken_in[0])).otherwise(0)
    return (
        laid.join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.lane") == F.col("p.lane")))
        .select(F.col("id").alias(id_col), F.col("d.source").alias(source_col), "size", "source_size", "target",
                repeats.alias("repeats"), (repeats * F.col("size")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of `docs` as often as the mix takes them; `mix` is the result of `mix_sources`.

    Rows repeated under one id enter as often as the most taken of them.
    """
    times = mix.filter("repeats > 0").groupBy(id_col).agg(F.max("repeats").alias("__repeats"))
    return docs.join(times, id_col).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__repeats")))).select(docs.columns)
