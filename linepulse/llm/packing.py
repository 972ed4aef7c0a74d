"""Packing of token sequences of different length into as few fixed-size sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.storage import stored
from linepulse.llm.tokens import ByteTokenizer

#: Hash ranges in which the pieces of one length are numbered, so that no length is numbered in one task.
LANES = 256
#: Characters encoded at once, so that a task holds the ids of a few texts only.
CHARACTERS = 4_000_000


class Run(NamedTuple):
    """`count` pieces of one length, numbered from `first`, go one each into the sequences from `sequence`
    on, all at the same offset."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def pack_lengths(numbers: dict[int, int], size: int) -> tuple[list[Run], int]:
    """Pack `numbers[length]` pieces of each length into sequences of `size`; also returns how many it took.

    First the reduction by dominance: for the longest piece left, if
    - nothing fits beside it, it stands alone,
    - one other piece fills the rest exactly, or no two others fit beside it, the longest that fits goes
      with it: any packing can be changed to hold that pair without needing more sequences.
    Such sets are fixed and leave the instance. It repeats until the longest piece allows no fixing; then
    only exact pairs are fixed among the others. The rest is packed longest first, each piece into the
    fullest sequence that it fits. Equal lengths are treated together, so the work depends on the number
    of lengths, at most `size`, and not on the number of pieces.
    """
    left = {length: n for length, n in sorted(numbers.items(), reverse=True) if n and length}
    used = dict.fromkeys(left, 0)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, used[length], count, sequence, offset))
        used[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]

    def fix(long: int, partner: int | None) -> None:
        nonlocal sequences
        count = left[long] if partner is None else left[long] // 2 if partner == long else min(left[long], left[partner])
        at, sequences = sequences, sequences + count
        place(long, count, at, 0)
        if partner is not None:
            place(partner, count, at, long)

    while left:
        long = next(iter(left))
        others = [x for x in left if x != long or left[x] > 1]
        fitting = [x for x in others if x <= size - long]
        if not fitting:
            fix(long, None)
            continue
        least = min(left)
        spare = left[least] - (least == long)
        second = least if spare > 1 else min((x for x in left if x != least), default=size)
        if fitting[0] == size - long or least + second > size - long:
            fix(long, fitting[0])
        else:
            break
    for long in list(left):
        rest = size - long
        if long in left and rest in left and (rest != long or left[long] > 1):
            fix(long, rest)

    open_at: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of sequences (first, count)
    for length in list(left):
        while left.get(length):
            room = min((r for r in open_at if r >= length), default=None)
            if room is None:
                each = size // length
                count = -(-left[length] // each)
                first, sequences, room = sequences, sequences + count, size
            else:
                first, count = open_at[room].pop()
                if not open_at[room]:
                    del open_at[room]
            each = min(room // length, left[length])
            full = min(count, left[length] // each)
            for i in range(each):
                place(length, full, first, size - room + i * length)
            open_at.setdefault(room - each * length, []).append((first, full))
            if full < count:
                open_at.setdefault(room, []).append((first + full, count - full))
    return runs, sequences


def token_pieces(docs: DataFrame, vocabulary: str, size: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode whole texts, close each with `end_id`, and cut what is longer than `size` into pieces.

    Only the first piece of a cut document may be shorter than `size`. `vocabulary` is a file for
    `ByteTokenizer`. Returns (id, piece from 0, start in its document, length, ids as little-endian
    unsigned 32-bit integers). A null text counts as empty and has the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(vocabulary)
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // CHARACTERS
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                rows = []
                for i, ids in zip(part.tolist(), tokenizer.encode([texts[i] for i in part])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    edges = [0, *range(len(ids) % size or size, len(ids), size), len(ids)]
                    rows += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]
                if rows:
                    owner, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(pa.array(owner)), *map(pa.array, columns[:-1], [pa.int32(), pa.int64(), pa.int64()]),
                         pa.array(columns[-1], pa.binary())], names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, size: int = 2048, length_col: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add `sequence_id` and `offset`: the place of each piece in sequences of at most `size` tokens.

    `pack_lengths` plans how many pieces of each length share a sequence, from one count for each length;
    then the pieces of a length are numbered and take their places. All columns of `pieces` are kept, rows
    alike in `order` are placed separately, and places have no gaps. An empty table gives an empty result.
    """
    laned = stored(pieces.withColumn("__lane", F.pmod(F.xxhash64(*order), F.lit(LANES))))
    too_long = laned.filter((F.col(length_col) > size) | (F.col(length_col) < 1) | F.col(length_col).isNull())
    if not too_long.isEmpty():
        raise ValueError(f"lengths must lie between 1 and {size}")
    lanes = stored(laned.groupBy(length_col, "__lane").agg(F.count(F.lit(1)).alias("n")))
    numbers = {r[0]: r[1] for r in lanes.groupBy(length_col).agg(F.sum("n")).collect()}  # at most `size` rows
    runs, _ = pack_lengths(numbers, size)
    spark = pieces.sparkSession
    plan = spark.createDataFrame(
        [tuple(map(int, r)) for r in runs], "__length long, __first long, __count long, __sequence long, offset long")
    before = Window.partitionBy(length_col).orderBy("__lane").rowsBetween(Window.unboundedPreceding, -1)
    bases = lanes.select(length_col, "__lane", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__base"))
    inside = Window.partitionBy(length_col, "__lane").orderBy(*order)
    numbered = laned.withColumn("__row", F.row_number().over(inside) - 1).join(bases, [length_col, "__lane"]).withColumn(
        "__number", F.col("__base") + F.col("__row"))
    fits = (F.col(length_col) == F.col("__length")) & (F.col("__number") >= F.col("__first")) & (
        F.col("__number") < F.col("__first") + F.col("__count"))
    return numbered.join(F.broadcast(plan), fits).select(
        *[numbered[c] for c in pieces.columns],
        (F.col("__sequence") + F.col("__number") - F.col("__first")).alias("sequence_id"), "offset")
