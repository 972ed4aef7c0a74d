"""Live sessions and batch ids: each record is answered at once, and answered anew if an earlier one comes late."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from linepulse.functions.numbers import parse_int_text
from linepulse.functions.text import clean_id
from linepulse.sources.messages import event_time, namespace_customer, parse_records
from linepulse.streaming.queries import batch_writer, deduplicated
from linepulse.streaming.state import with_rocksdb

GAP_SEC = 900
#: Arrival time over which records of a workstation may come out of order and still be put in order.
REORDER_SEC = 6 * 3600
ARRIVAL = ["kafka_us", "topic_partition", "topic_offset"]
#: A record as it is kept while earlier ones may still come: its place, event time, ids and last answer.
KEPT = ("kafka_us long, topic_partition int, topic_offset long, event_us long, strategy string, own_id string, confidence double, "
        "phase_id string, session_no long, start_us long")
SETTLED = "kafka_us long, topic_partition int, topic_offset long, latest_us long, session_no long, start_us long"
ANSWER = ("topic_partition int, topic_offset long, work_station_id int, session_no long, start_us long, strategy string, own_id string, "
          "confidence double, phase_id string")


def number_sessions(event_us: np.ndarray, latest_us: int | None, session_no: int, start_us: int | None,
                    gap_us: int) -> tuple[np.ndarray, np.ndarray]:
    """Session number and start of records in arrival order, after records with these last values.

    A record opens a session if it is more than the gap newer than all before it; the very first opens number 0.
    """
    prior = np.maximum.accumulate(np.concatenate([[event_us[0] if latest_us is None else latest_us], event_us]))[:-1]
    opens = event_us > prior + gap_us
    numbers = session_no + np.cumsum(opens)
    starts = np.concatenate([[event_us[0] if latest_us is None else start_us], event_us[opens]])
    return numbers, starts[np.cumsum(opens)]


class SessionProcessor(StatefulProcessor):
    """Sessions of one workstation.

    `settled` holds the last values of records that no earlier one can precede any more, `recent` the
    records after them. New records are sorted in among the recent ones, these are numbered again, and new
    or changed answers go out. Records older than the settled ones join the session that is current there.
    When the stream's watermark passes a silent workstation, a timer settles it, so that its recent records
    leave the state.
    """

    def __init__(self, gap_sec: int, reorder_sec: int):
        self._gap_us, self._reorder_us = gap_sec * 1_000_000, reorder_sec * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._settled = handle.getValueState("settled", SETTLED)
        self._recent = handle.getListState("recent", KEPT)

    def _settle(self, rows: pd.DataFrame) -> None:
        if len(rows):
            before = self._settled.get()
            last, latest = rows.iloc[-1], int(rows["event_us"].max())
            self._settled.update((*(int(last[c]) for c in ARRIVAL), max(latest, before[3]) if before else latest,
                                  int(last["session_no"]), int(last["start_us"])))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in KEPT.split(", ")]
        new = pd.concat(list(rows)).assign(session_no=-1, start_us=0)[columns]
        settled = self._settled.get() if self._settled.exists() else None
        if settled:
            place = pd.MultiIndex.from_frame(new[ARRIVAL])
            late = np.array([p < tuple(settled[:3]) for p in place], bool)
            yield self._answers(key, new[late].assign(session_no=settled[4], start_us=settled[5]))
            new = new[~late]
        if new.empty:
            return
        kept = pd.DataFrame(list(self._recent.get()), columns=columns) if self._recent.exists() else new.iloc[:0]
        rows_in_order = (pd.concat([kept, new]) if len(kept) else new).sort_values(ARRIVAL, kind="stable", ignore_index=True)
        numbers, starts = number_sessions(rows_in_order["event_us"].to_numpy(np.int64), *(settled[3:] if settled else (None, 0, None)), self._gap_us)
        changed = (rows_in_order["session_no"] != numbers) | (rows_in_order["start_us"] != starts)
        rows_in_order = rows_in_order.assign(session_no=numbers, start_us=starts)
        yield self._answers(key, rows_in_order[changed])

        old = rows_in_order["kafka_us"] < rows_in_order["kafka_us"].iloc[-1] - self._reorder_us
        self._settle(rows_in_order[old])
        self._recent.put([tuple(None if pd.isna(v) else v for v in row) for row in rows_in_order[~old].itertuples(index=False, name=None)])
        for timer in list(self._handle.listTimers()):
            self._handle.deleteTimer(timer)
        self._handle.registerTimer(int(rows_in_order["kafka_us"].iloc[-1]) // 1000 + 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self._recent.exists():
            self._settle(pd.DataFrame(list(self._recent.get()), columns=[c.split()[0] for c in KEPT.split(", ")]))
            self._recent.clear()
        return iter(())

    def _answers(self, key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(work_station_id=key[1])[[c.split()[0] for c in ANSWER.split(", ")]]

    def close(self) -> None:
        pass


def session_input(records: DataFrame) -> DataFrame:
    """Records with a workstation and an event time, and the id that names each one's batch, if it has one."""
    production_order, job_order, operation = (clean_id(F.col(f"m.{name}")) for name in ("refNo", "joRef", "joOpId"))
    rows = parse_records(records).filter("is_object").select(
        namespace_customer().alias("customer"), parse_int_text(F.col("m.wsId")).alias("work_station_id"), F.unix_micros("kafka_ts").alias("kafka_us"),
        "topic_partition", "topic_offset", F.unix_micros(event_time()).alias("event_us"),
        F.when(production_order.isNotNull(), "REFNO").when(job_order.isNotNull(), "JOREF").otherwise("SESSION").alias("strategy"),
        F.coalesce(production_order, job_order).alias("own_id"),
        F.when(production_order.isNotNull(), 0.95).when(job_order.isNotNull(), 0.9).otherwise(0.7).alias("confidence"), operation.alias("phase_id"))
    return rows.filter("work_station_id is not null and event_us is not null")


def start_batch_assignment(records: DataFrame, out_path: str, checkpoint: str, gap_sec: int = GAP_SEC, reorder_sec: int = REORDER_SEC,
                           trigger: dict | None = None) -> StreamingQuery:
    """Write session and batch id of every record; `latest_assignment` reads each record's last answer.

    Results don't depend on how the stream is cut, as long as records come within `reorder_sec` of their
    order of arrival. The records of a workstation in one micro-batch are held in memory, about 150 bytes
    each; limit a micro-batch by the source's options.
    """
    # The watermark serves the timers alone: its column isn't handed on, so no late record is dropped.
    arrived = deduplicated(records).withWatermark("kafka_ts", f"{reorder_sec} seconds")
    answers = session_input(arrived).groupBy("customer", "work_station_id").transformWithStateInPandas(
        SessionProcessor(gap_sec, reorder_sec), ANSWER, "Append", "EventTime")
    batch_id = F.concat("strategy", F.lit(":"), F.coalesce("own_id", F.floor(F.col("start_us") / 1000).cast("string")))
    answers = answers.select("topic_partition", "topic_offset", "work_station_id", "session_no", F.timestamp_micros("start_us").alias("session_start"),
                             "strategy", batch_id.alias("assigned_batch"), "confidence", "phase_id")
    with with_rocksdb(records.sparkSession):
        return (answers.writeStream.outputMode("append").foreachBatch(batch_writer(out_path)).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


def latest_assignment(answers: DataFrame) -> DataFrame:
    """One row per record: its answer of the latest micro-batch. `answers` is the written table."""
    place, columns = ["topic_partition", "topic_offset"], ["work_station_id", "session_no", "session_start", "strategy", "assigned_batch",
                                                          "confidence", "phase_id"]
    last = answers.groupBy(*place).agg(F.max_by(F.struct(*columns), "batch_id").alias("r")).select(*place, "r.*")
    return last.withColumnRenamed("assigned_batch", "batch_id")
