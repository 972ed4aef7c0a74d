"""Live sessions and batch ids equal the batch rules however the stream is cut."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from linepulse.streaming.sessions import number_sessions

COLUMNS = ["topic_partition", "topic_offset", "work_station_id", "session_no", "session_start", "strategy", "batch_id", "confidence", "phase_id"]


def write_in_parts(records, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Files of records in order of arrival, but each takes every fifth record of the next one's share."""
    order = Window.orderBy("kafka_ts", "topic_partition", "topic_offset")
    part = records.withColumn("part", F.ntile(parts).over(order)).withColumn("n", F.row_number().over(order))
    part = part.withColumn("part", F.when(F.col("n") % 5 == 0, F.greatest(F.lit(1), F.col("part") - 1)).otherwise(F.col("part"))).cache()
    for number in range(first, parts if last is None else last):
        path = os.path.join(folder, f"{number:02}.parquet")
        part.filter(F.col("part") == number + 1).drop("part", "n").toPandas().to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))


def test_sessions_go_on_from_earlier_records():
    times = np.array([0, 900, 1801, 100, 2701, 3602]) * 1_000_000
    numbers, starts = number_sessions(times, None, 0, None, 900_000_000)
    assert numbers.tolist() == [0, 0, 1, 1, 1, 2] and (starts // 1_000_000).tolist() == [0, 0, 1801, 1801, 1801, 3602]
    for cut in range(1, 6):
        head = number_sessions(times[:cut], None, 0, None, 900_000_000)
        tail = number_sessions(times[cut:], int(times[:cut].max()), head[0][-1], head[1][-1], 900_000_000)
        assert [*head[0], *tail[0]] == numbers.tolist() and [*head[1], *tail[1]] == starts.tolist()
