"""A persistent voxel table that is updated incrementally as points are added or retracted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.grid import (
    VOXEL_COLUMNS,
    VOXEL_SIZE,
    voxel_district,
    voxel_indices,
)
from scanmill.operators import skew
from scanmill.operators.skew import skew_join, broadcast_if_small
from scanmill.operators.voxels import (
    BASIC_MEANS,
    add_sums,
    means_from_sums,
    compute_voxel_sums,
)
from scanmill.sources.batch_folder import Batch
from scanmill.sources.tables import unsorted_writes
from scanmill.sources.versioned_table import VersionedTable
from scanmill.workspace import materialize_table

SHARD_COLUMN = "district"

# Maximum number of small files that one task reads under Spark's default settings.
_FILES_PER_TASK = 32


class VoxelStore:
    """Stores sums and counts rather than means, so batches merge exactly. A batch writes only the voxels it affects.

    ``max_column_types`` gives the types of extra columns aggregated by maximum; see ``compute_voxel_sums``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        means: Mapping[str, str] = BASIC_MEANS,
        size: float = VOXEL_SIZE,
        **max_column_types: str,
    ):
        column_types = (
            dict.fromkeys((*VOXEL_COLUMNS, "points"), "bigint") | max_column_types
        )
        for source in means.values():
            column_types |= {f"sum_{source}": "double", f"count_{source}": "bigint"}
        schema = ", ".join(map(" ".join, column_types.items()))
        self.table = VersionedTable(
            spark, path, voxel_district(), schema, fold=add_sums
        )
        self.means, self.size = means, size

    def add(self, points: DataFrame, batch: Batch, **max_columns: Column) -> None:
        """Upsert the voxels of valid points, once per batch. ``max_columns`` supplies the max-aggregated values."""
        self.table.append(
            compute_voxel_sums(points, self.means, self.size, **max_columns), batch
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``voxel_id``, ``points`` and the means as of ``version``, which defaults to the latest."""
        return means_from_sums(self.table.read(version), self.means)


class PointStore:
    """Stores valid points and their voxel aggregates. Both tables are sharded by the same map districts."""

    def __init__(self, spark: SparkSession, path: str, size: float = VOXEL_SIZE):
        self.points = VersionedTable(spark, f"{path}/points", voxel_district())
        self.voxels = VoxelStore(spark, f"{path}/voxels", size=size)

    def add(self, points: DataFrame, batch: Batch) -> None:
        self.points.append(points.select("*", *voxel_indices(self.voxels.size)), batch)
        self.voxels.add(points, batch)

    def with_district(self, points: DataFrame) -> DataFrame:
        """Add ``SHARD_COLUMN``, the shard in which each valid point is stored."""
        indexed = points.select("*", *voxel_indices(self.voxels.size, "double"))
        return indexed.withColumn(SHARD_COLUMN, voxel_district()).drop(*VOXEL_COLUMNS)

    def retract_frames(self, frames: DataFrame, located: bool = False) -> DataFrame:
        """Delete the points with the given ``frame_id`` values and recompute their voxels.

        Scans the whole store for the frames unless ``located`` is true, in which case ``frames`` must list, in
        ``SHARD_COLUMN``, every shard that contains points of each frame.

        Returns the affected voxels with ``removed_points`` and their updated aggregates. Sums are recomputed from the
        remaining points rather than by subtraction, and the points are deleted last, so a retraction is idempotent
        and safe to retry after an interruption.
        """
        frames = materialize_table(
            frames.select("frame_id", SHARD_COLUMN) if located else self._locate(frames)
        )
        frames = frames.filter(F.col(SHARD_COLUMN).isNotNull())
        row_count, candidate_shards = frames.agg(
            F.count("*"), F.collect_set(SHARD_COLUMN)
        ).first()
        retracted_ids = broadcast_if_small(frames.select("frame_id"), row_count)
        changes = materialize_table(
            self._changes(self.points.read(shards=candidate_shards), retracted_ids)
        )
        shards = self.points.shards_of(changes)
        voxel_table = self.voxels.table
        if shards:
            unchanged = skew_join(
                voxel_table.read(shards=shards),
                changes.select(*VOXEL_COLUMNS),
                VOXEL_COLUMNS,
                "left_anti",
            )
            voxel_table.replace(
                unchanged.unionByName(
                    changes.filter("points > 0").drop("removed_points")
                ),
                shards,
            )
            remaining = skew_join(
                self.points.read(shards=shards),
                retracted_ids,
                ["frame_id"],
                "left_anti",
            )
            # A broadcast join does not shuffle the points, so they stay clustered by shard.
            with unsorted_writes(self.points.spark, _FILES_PER_TASK):
                self.points.replace(
                    remaining, shards, gathered=row_count <= skew.MAX_BROADCAST_ROWS
                )
        return means_from_sums(changes, self.voxels.means)

    def _locate(self, frames: DataFrame) -> DataFrame:
        matched = skew_join(
            self.points.read(),
            materialize_table(frames.select("frame_id")),
            ["frame_id"],
            "left_semi",
        )
        return matched.select(
            "frame_id", voxel_district().alias(SHARD_COLUMN)
        ).distinct()

    def _changes(self, points: DataFrame, frames: DataFrame) -> DataFrame:
        """Return ``removed_points`` and the sums of the remaining points for each voxel affected by ``frames``."""
        flagged = skew_join(
            points,
            frames.distinct().withColumn("removed", F.lit(1)),
            ["frame_id"],
            "left",
        )
        source_columns = self.voxels.means.values()
        masked_columns = {
            f"kept_{name}": F.when(F.col("removed").isNull(), F.col(name))
            for name in source_columns
        }
        sums = compute_voxel_sums(
            flagged.withColumns(masked_columns),
            {name: name for name in ("removed", *masked_columns)},
            self.voxels.size,
        )
        return sums.filter("count_removed > 0").selectExpr(
            *VOXEL_COLUMNS,
            "count_removed AS removed_points",
            "points - count_removed AS points",
            *(
                f"{agg}_kept_{name} AS {agg}_{name}"
                for name in source_columns
                for agg in ("sum", "count")
            ),
        )
