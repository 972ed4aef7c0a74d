"""Structured Streaming forms of the ingest and the live aggregates.

The message topic is read as a stream of records (topic_partition, topic_offset, msg_key,
kafka_ts, msg_value): from Kafka in production (`kafka_records`), or from Parquet files of
records in tests and replays (`file_records`). Every query keeps its progress and state in a
checkpoint folder, so a restart resumes without losing or repeating records.
"""

from linepulse.streaming.queries import (
    RECORD_SCHEMA,
    file_records,
    kafka_records,
    run_available,
    start_production_summary,
    start_session_windows,
    start_tumbling_stats,
)

__all__ = ["RECORD_SCHEMA", "file_records", "kafka_records", "run_available",
           "start_production_summary", "start_session_windows", "start_tumbling_stats"]
