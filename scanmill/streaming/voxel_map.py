"""Update a voxel map incrementally from the raw message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.functions.grid import VOXEL_SIZE
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.operators.messages import clean_points
from scanmill.plans.voxel_store import VoxelStore
from scanmill.sources.batch_folder import Batch
from scanmill.streaming.runner import INTERVAL, start_stream


class LiveVoxelMap:
    """Upserts the voxels of each batch's clean points.

    Voxels never expire, so they are stored in a table rather than in streaming state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        size: float = VOXEL_SIZE,
        rules: PointRules = DEFAULT_RULES,
    ):
        self.store = VoxelStore(
            spark, path, size=size, last_received_at="timestamp_ntz"
        )
        self.rules = rules

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = INTERVAL
    ) -> StreamingQuery:
        return start_stream(
            clean_points(messages, self.rules).drop("payload"),
            self._write,
            checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        return self.store.read().select(
            "voxel_id", "points", *self.store.means, "last_received_at"
        )

    def _write(self, points: DataFrame, batch: Batch) -> None:
        self.store.add(points, batch, last_received_at=F.col("received_at"))
