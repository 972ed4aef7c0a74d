"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.session import scratch_path

#: Ids that are sent to every executor at most (16 MB); longer lists are joined by shuffling.
BROADCAST_IDS = 2_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and go on from the written rows: computed once, and safe if executors are lost."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_ids(ids: DataFrame) -> DataFrame:
    """A stored table of one id column, marked for broadcast if it is short enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
