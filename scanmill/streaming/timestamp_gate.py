"""Quarantine points with missing or invalid sensor timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.operators.timestamps import with_delay_status
from scanmill.sources.batch_folder import Batch, BatchFolder, append_routed
from scanmill.sources.dataset import POINT_SCHEMA
from scanmill.streaming.runner import INTERVAL, start_stream

_STORED_SCHEMA = f"{POINT_SCHEMA}, delay_us bigint, status string"


class TimestampValidator:
    """Validates sensor timestamps against arrival time rather than processing time, so replays are deterministic."""

    def __init__(self, spark: SparkSession, table_path: str, quarantine_path: str):
        self.table = BatchFolder(spark, table_path)
        self.quarantine = BatchFolder(spark, quarantine_path)

    def start(
        self, points: DataFrame, checkpoint: str, interval: str | None = INTERVAL
    ) -> StreamingQuery:
        return start_stream(
            with_delay_status(points), self._write, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Read both accepted and quarantined rows, distinguished by the ``accepted`` column."""
        accepted = self.table.read(_STORED_SCHEMA)
        quarantined = self.quarantine.read(_STORED_SCHEMA)
        return accepted.withColumn("accepted", F.lit(True)).union(
            quarantined.withColumn("accepted", F.lit(False))
        )

    def _write(self, points: DataFrame, batch: Batch) -> None:
        append_routed(
            points, "accepted", {"true": self.table, "false": self.quarantine}, batch
        )
