"""Exact top-k inner products over quantised vectors with a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.storage import stored


#: Rows of an index block and queries of a query block. A task holds one of each and their scores.
ROWS, QUERIES = 8_192, 512


def bit_slices(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bit slices of an integer matrix (rows x attributes) and the offset that makes values unsigned.

    Slice b holds bit b of every attribute, as a packed bitmap over the rows; highest slice first.
    """
    low = int(values.min(initial=0))
    raised = (values - low).astype(np.uint64)
    n_bits = max(1, int(raised.max(initial=0)).bit_length())
    return np.stack([np.packbits((raised >> np.uint64(b) & np.uint64(1)).astype(bool).T, axis=1)
                     for b in reversed(range(n_bits))]), low


def sliced_scores(slices: np.ndarray, low: int, n_rows: int, queries: np.ndarray) -> np.ndarray:
    """Inner products (queries x rows): each slice adds, weighted by its bit, the attributes it has set."""
    weight = np.abs(queries).sum(axis=1).max(initial=0)
    kind = np.float32 if weight < 1 << 24 else np.float64
    if weight >= 1 << 53:
        raise OverflowError("query values are too large for exact sums")
    scores = np.zeros((len(queries), n_rows), np.int64 if float(weight) * (2.0 ** len(slices) + abs(low)) >= 1 << 31 else np.int32)
    asked = queries.astype(kind)
    for bitmap in slices:
        scores *= 2
        scores += (asked @ np.unpackbits(bitmap, axis=1, count=n_rows).astype(kind)).astype(scores.dtype)
    return scores + (queries.sum(axis=1) * low).astype(scores.dtype)[:, None]


def kth_largest(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th largest score of each row, or the least if there are fewer.

    The answer is built from its highest bit down: a bit is set if k scores at least reach the value
    with it.
    """
    if scores.shape[1] <= k:
        return scores.min(axis=1)
    low = scores.min(axis=1)
    found = np.zeros(len(scores), scores.dtype)
    raised = scores - low[:, None]
    for bit in reversed(range(int(raised.max()).bit_length())):
        tried = found | (1 << bit)
        found = np.where(np.count_nonzero(raised >= tried[:, None], axis=1) >= k, tried, found)
    return found + low


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    row = np.repeat(np.arange(len(vectors)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    width = max(p.shape[1] for p in parts)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])


def _blocks(size: int, sliced: bool):
    """Blocks of `size` rows in id order: ids, and their vectors as bit slices or as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = np.zeros(0, np.int64), []

        def block(n: int) -> pa.RecordBatch:
            nonlocal ids, parts
            all_rows = _joined(parts)
            rows, mine, ids, parts = all_rows[:n], ids[:n], ids[n:], [all_rows[n:]]
            slices, low = bit_slices(rows) if sliced else (rows, 0)
            return pa.RecordBatch.from_pydict({
                "first": [int(mine[0])], "ids": [mine.tobytes()], "width": pa.array([rows.shape[1]], pa.int32()),
                "low": [low], "data": [slices.tobytes()]})

        for batch in batches:
            ids = np.concatenate([ids, batch["id"].to_numpy()])
            parts.append(_matrix(batch["vector"]))
            while len(ids) >= size:
                yield block(size)
        if len(ids):
            yield block(len(ids))
    return run


def _best_of_blocks(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                pair = {name: batch[name][i].as_py() for name in batch.schema.names}
                ids, asked = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["q_ids"], np.int64)
                queries = np.frombuffer(pair["q_data"], np.int64).reshape(len(asked), -1)
                width = pair["width"]
                slices = np.frombuffer(pair["data"], np.uint8).reshape(-1, width, -(-len(ids) // 8))
                fitted = np.zeros((len(asked), width), np.int64)
                fitted[:, :min(width, queries.shape[1])] = queries[:, :width]
                scores = sliced_scores(slices, pair["low"], len(ids), fitted)
                # a query's own rows, side by side as ids are in order, take no place; others at the boundary stay in id order
                spans = zip(np.searchsorted(ids, asked), np.searchsorted(ids, asked, side="right"))
                own = [(q, slice(start, end)) for q, (start, end) in enumerate(spans) if start < end]
                for at in own:
                    scores[at] = scores[at[0]].min()
                bound = kth_largest(scores, k)[:, None]
                above, equal = scores > bound, scores == bound
                for at in own:
                    equal[at] = False
                wanted = k - np.count_nonzero(above, axis=1)
                query, row = np.nonzero(above | equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= wanted[:, None]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[query]), pa.array(ids[row]), pa.array(scores[query, row].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, is_query, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The `k` rows with the largest inner product for each query, after quantising by floor(scale * x).

    `is_query` is a condition on `vectors`; every query meets every row but those with its own id, block
    by block. Within a block, the index adds bit slices into scores, finds the k-th best score from its
    highest bit down, and resolves ties at that score by the smaller id. Returns (query_id, rank from 1,
    vec_id, score); fewer than `k` rows if there are no more. Vectors that are null or hold a null or
    non-finite component, and rows with a null id, take no part; a shorter vector counts as padded with
    zeros; an empty table gives an empty result. Rows that share an id are ranked each for itself, but as a
    query the id asks once, with the least of its vectors.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    quantised = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.filter(F.col(id_col).isNotNull() & sound & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), quantised.alias("vector"), is_query.alias("asks"))
    shape = "first long, ids binary, width int, low long, data binary"
    n_blocks = max(1, -(-vectors.count() // ROWS))

    def blocks(part: DataFrame, size: int, sliced: bool) -> DataFrame:
        ordered = part.select("id", "vector").repartitionByRange(n_blocks, "id").sortWithinPartitions("id")
        return stored(ordered.mapInArrow(_blocks(size, sliced), shape))

    index = blocks(rows, ROWS, True)
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = blocks(queries, QUERIES, False).select(F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))
    # every query block goes to every index block; only their numbers are broadcast, one for ROWS rows
    pairs = asked.crossJoin(F.broadcast(index.select("first").distinct())).join(index, "first")
    best = pairs.select("ids", "width", "low", "data", "q_ids", "q_data").mapInArrow(
        _best_of_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
