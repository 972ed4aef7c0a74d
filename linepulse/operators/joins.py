"""Joins on keys that may be null."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def join_same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal `keys`, where null equals null; the result has the keys of `left` once."""
    other = right.withColumnsRenamed({k: f"_other_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [left[k].eqNullSafe(other[f"_other_{k}"]) for k in keys])
    return left.join(other, same, how).drop(*[f"_other_{k}" for k in keys])
