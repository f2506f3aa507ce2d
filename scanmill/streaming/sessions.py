"""Sessionize each vehicle's frames incrementally from the header stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.operators.sessions import (
    SESSION_KEYS,
    build_activity_spans,
    with_session_counts,
    merge_spans,
)
from scanmill.sources.batch_folder import Batch
from scanmill.sources.versioned_table import VersionedTable, day_shard, id_range_shard
from scanmill.streaming.runner import INTERVAL, start_stream

_HEADER_SCHEMA = (
    "vehicle_id bigint, frame_id bigint, captured_at timestamp_ntz, source_file string"
)
_SESSION_SCHEMA = "vehicle_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, frames bigint, file_count bigint"


class DriveSessions:
    """Groups frames into scanning sessions separated by more than ``gap_seconds`` of inactivity.

    A header can arrive days late and merge two existing sessions, which a watermarked session window would no longer
    allow. Instead, each batch merges its activity spans with the existing sessions and recomputes counts only for the
    sessions that changed, using the stored headers for the days they cover.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 30 * 60):
        self.headers = VersionedTable(
            spark, f"{path}/headers", day_shard("captured_at"), _HEADER_SCHEMA
        )
        self.sessions = VersionedTable(
            spark,
            f"{path}/sessions",
            id_range_shard("vehicle_id", bits=6),
            _SESSION_SCHEMA,
        )
        self.gap_seconds = gap_seconds

    def start(
        self, headers: DataFrame, checkpoint: str, interval: str | None = INTERVAL
    ) -> StreamingQuery:
        valid_headers = headers.select(
            "vehicle_id", "frame_id", "captured_at", "source_file"
        ).dropna()
        return start_stream(valid_headers, self._write, checkpoint, interval)

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _write(self, headers: DataFrame, batch: Batch) -> None:
        self.headers.append(headers, batch)
        spans = build_activity_spans(headers, self.gap_seconds).withColumn(
            "is_new", F.lit(True)
        )
        shards = self.sessions.shards_of(headers)
        existing = self.sessions.read(shards=shards)
        merged = merge_spans(
            spans.union(existing.select(*SESSION_KEYS, F.lit(False))), self.gap_seconds
        )
        changed = merged.filter("is_new")
        unchanged = existing.join(
            merged.filter("NOT is_new"), list(SESSION_KEYS), "left_semi"
        )

        affected_days = changed.selectExpr(
            "explode(sequence(date(session_start), date(session_end))) AS captured_at"
        )
        stored_headers = self.headers.read(shards=self.headers.shards_of(affected_days))
        self.sessions.replace(
            with_session_counts(changed, stored_headers, self.gap_seconds).unionByName(
                unchanged
            ),
            shards,
            batch,
        )
