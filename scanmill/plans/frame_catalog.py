"""A persistent catalogue of the latest header for each frame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.sources.batch_folder import Batch
from scanmill.sources.versioned_table import VersionedTable, id_range_shard

_HEADER_FIELDS = (
    "header_id",
    "vehicle_id",
    "source_file",
    "frame_no",
    "captured_at",
    "declared_points",
)
_POSE_FIELDS = {
    "pose_x": "pose.x",
    "pose_y": "pose.y",
    "pose_z": "pose.z",
    "yaw": "pose.yaw",
}


class FrameCatalog:
    """Takes all of a frame's header fields from its highest ``header_id``, so batches can be applied in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, id_range_shard("frame_id", bits=20), fold=_merge_frame_entries
        )

    def add(self, headers: DataFrame, batch: Batch) -> None:
        """Upsert frame headers. Idempotent per batch."""
        entries = headers.select(
            "frame_id",
            *_HEADER_FIELDS,
            *(F.col(source).alias(name) for name, source in _POSE_FIELDS.items()),
            F.lit(1).alias("versions"),
            F.col("received_at").alias("first_received_at"),
        )
        self.table.append(_merge_frame_entries(entries), batch)

    def read(self, version: int | None = None) -> DataFrame:
        return self.table.read(version)


def _merge_frame_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("frame_id")
        .agg(
            F.max_by(F.struct(*_HEADER_FIELDS, *_POSE_FIELDS), "header_id").alias(
                "newest"
            ),
            F.sum("versions").alias("versions"),
            F.min("first_received_at").alias("first_received_at"),
        )
        .select("frame_id", "newest.*", "versions", "first_received_at")
    )
