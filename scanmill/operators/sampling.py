"""Point cloud downsampling methods that select a subset of the original points."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, VOXEL_SIZE, voxel_id, voxel_indices
from scanmill.functions.numeric import AXES, length, squared_norm
from scanmill.operators.skew import MAX_GROUP_ROWS, SkewedGroups, skew_join, map_groups
from scanmill.operators.validation import deduplicate_points
from scanmill.workspace import materialize_table

_SAMPLE_SCHEMA = "frame_id bigint, pick_no int, point_id bigint, x double, y double, z double, gap double"


def random_sample(points: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample each point with probability ``fraction``, using a hash of its ID so the result is deterministic."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "point_id"), 11) / 2.0**53
    )
    return deduplicate_points(points.filter(normalized_hash < fraction))


def sample_nearest_to_centre(
    points: DataFrame, voxel_size: float = VOXEL_SIZE
) -> DataFrame:
    """Return the point nearest the centre of each voxel, breaking ties by lowest ``point_id``."""
    squared_distance = squared_norm(
        *(
            F.col(axis) - F.col(index) * voxel_size
            for axis, index in zip(AXES, VOXEL_COLUMNS)
        )
    )
    return (
        points.select("*", *voxel_indices(voxel_size))
        .groupBy(*VOXEL_COLUMNS)
        .agg(
            F.min_by(
                F.struct(*points.columns), F.struct(squared_distance, "point_id")
            ).alias("nearest")
        )
        .select(voxel_id(), "nearest.*")
    )


def sample_farthest_points(
    points: DataFrame, picks: int = 32, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Select evenly spread points from each frame by farthest point sampling, starting from the lowest ID.

    ``gap`` is the distance to the nearest previously sampled point. Frames with more than ``max_rows`` rows use one
    distributed aggregation per sample instead of being loaded into a single task.
    """
    frame_points = points.filter(F.col("frame_id").isNotNull()).select(
        "frame_id", "point_id", *AXES
    )
    frames = SkewedGroups(frame_points, ["frame_id"], max_rows)
    sample_batch = partial(_sample_farthest_local, picks=picks)
    samples = map_groups(
        frames.ordinary,
        ["frame_id", "point_id"],
        sample_batch,
        _SAMPLE_SCHEMA,
        frames.tasks,
    )
    return (
        samples
        if frames.crowded is None
        else samples.unionByName(_sample_farthest_distributed(frames.crowded, picks))
    )


def _sample_farthest_local(
    frames: pa.Table, group_offsets: np.ndarray, picks: int
) -> pa.Table:
    """Run farthest point sampling vectorized across a batch of frames, adding one sample per frame each iteration."""
    xyz = np.array([frames[axis].to_numpy() for axis in AXES])
    row_indices = np.arange(len(frames))
    frame_sizes = np.diff(group_offsets, append=len(row_indices))
    distances = np.full(len(row_indices), np.inf)
    sample_indices = [group_offsets]
    max_distances = [distances[group_offsets]]
    while len(sample_indices) < picks:
        dx, dy, dz = xyz - xyz[:, sample_indices[-1]].repeat(frame_sizes, axis=1)
        distances = np.minimum(distances, np.sqrt(dx * dx + dy * dy + dz * dz))
        max_distances.append(np.maximum.reduceat(distances, group_offsets))
        sample_indices.append(
            np.minimum.reduceat(
                np.where(
                    distances == max_distances[-1].repeat(frame_sizes),
                    row_indices,
                    len(row_indices),
                ),
                group_offsets,
            )
        )
    step_idx, frame_idx = np.nonzero(np.array(max_distances) > 0)
    samples = frames.take(np.array(sample_indices)[step_idx, frame_idx]).add_column(
        1, "pick_no", pa.array(step_idx + 1, pa.int32())
    )
    return samples.append_column(
        "gap",
        pa.array(np.array(max_distances)[step_idx, frame_idx], mask=step_idx == 0),
    )


def _sample_farthest_distributed(points: DataFrame, picks: int) -> DataFrame:
    positions = materialize_table(
        points.groupBy("frame_id", *AXES).agg(F.min("point_id").alias("point_id"))
    )
    sample_struct = F.struct("point_id", *AXES, "gap")
    frame_groups = positions.withColumn("gap", F.lit(None).cast("double")).groupBy(
        "frame_id"
    )
    samples = materialize_table(
        frame_groups.agg(F.array(F.min_by(sample_struct, "point_id")).alias("picks"))
    )
    min_distance = F.array_min(
        F.transform(
            "picks",
            lambda sample: length(*(F.col(axis) - sample[axis] for axis in AXES)),
        )
    )
    for _ in range(picks - 1):
        farthest_points = (
            skew_join(positions, samples, ["frame_id"])
            .withColumn("gap", min_distance)
            .groupBy("frame_id")
            .agg(
                F.min_by(sample_struct, F.struct(-F.col("gap"), "point_id")).alias(
                    "next"
                )
            )
        )
        updated_picks = F.when(
            F.col("next.gap") > 0, F.array_append("picks", F.col("next"))
        ).otherwise(F.col("picks"))
        samples = materialize_table(
            samples.join(farthest_points, "frame_id").select(
                "frame_id", updated_picks.alias("picks")
            )
        )
    return samples.select(
        "frame_id", F.posexplode("picks").alias("step", "pick")
    ).select("frame_id", (F.col("step") + 1).alias("pick_no"), "pick.*")
