"""Deduplicate an at-least-once point stream so that each point is stored once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from scanmill.operators.skew import repartition_by_row_count
from scanmill.operators.validation import deduplicate_points
from scanmill.sources.batch_folder import Batch
from scanmill.sources.dataset import POINT_SCHEMA
from scanmill.sources.versioned_table import VersionedTable, id_range_shard
from scanmill.streaming.runner import INTERVAL, start_stream


class PointDeduplicator:
    """Appends the points in each batch that are not already in the target table.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every id indefinitely. Each batch
    is anti-joined against the table instead. The table is sharded by id range, so a batch reads only the id column of
    the affected ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, id_range_shard("point_id", bits=24), POINT_SCHEMA
        )

    def start(
        self, points: DataFrame, checkpoint: str, interval: str | None = INTERVAL
    ) -> StreamingQuery:
        return start_stream(points, self._write, checkpoint, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _write(self, points: DataFrame, batch: Batch) -> None:
        shards, range_filter = self.table.locate(points, "point_id")
        existing = self.table.read(shards=shards).filter(range_filter)
        deduplicated = deduplicate_points(
            repartition_by_row_count(
                points, max(points.count(), existing.count()), "point_id"
            )
        )
        new_points = deduplicated.join(existing, "point_id", "left_anti")
        self.table.append(new_points, batch, into=shards)
