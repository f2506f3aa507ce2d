"""Streaming point counts and rejection reasons per vehicle and event-time (sensor time) window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.functions.rules import DEFAULT_RULES, POINT_FIELDS, PointRules
from scanmill.operators.fleet import (
    ERROR_COUNTS,
    count_quality,
    quality_aggregates,
    with_dirty_ratio,
)
from scanmill.sources.batch_folder import Batch
from scanmill.sources.versioned_table import VersionedTable, day_shard
from scanmill.streaming.runner import INTERVAL, start_stream

_GROUP_KEYS = ("vehicle_id", "window_start")
_SCHEMA = f"vehicle_id bigint, window_start timestamp_ntz, points bigint, {' bigint, '.join(ERROR_COUNTS)} bigint"


class FleetQuality:
    """Aggregates each batch's quality counts into a table incrementally.

    No watermark is used: uploads arrive days late and sensor clocks jump, so any watermark would drop valid rows. State
    is kept in the table instead, and a late row updates its window whenever it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        width: str = "10 minutes",
        rules: PointRules = DEFAULT_RULES,
    ):
        self.table = VersionedTable(
            spark, path, day_shard("window_start"), _SCHEMA, fold=_sum_counts
        )
        self.width, self.rules = width, rules

    def start(
        self, points: DataFrame, checkpoint: str, interval: str | None = INTERVAL
    ) -> StreamingQuery:
        window_start = F.window("ts", self.width).start.alias("window_start")
        windowed_points = points.filter(F.col("ts").isNotNull()).select(
            "vehicle_id", window_start, *POINT_FIELDS
        )
        return start_stream(windowed_points, self._write, checkpoint, interval)

    def read(self) -> DataFrame:
        return with_dirty_ratio(self.table.read())

    def _write(self, points: DataFrame, batch: Batch) -> None:
        self.table.append(count_quality(points, *_GROUP_KEYS, rules=self.rules), batch)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(*quality_aggregates())
