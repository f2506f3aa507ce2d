"""Voxel occupancy and free-space mapping by ray casting."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, voxel_id
from scanmill.functions.numeric import AXES, is_finite, length
from scanmill.operators.frames import get_latest_headers
from scanmill.operators.skew import skew_join, partition_count_for_size
from scanmill.operators.validation import deduplicate_points

_RAYS_PER_BATCH = 5_000
# Rays are sorted by origin: first by map strip (_STRIP_VOXELS wide), then by position along the strip.
_PLACE = ("strip", "from_y", "frame_id")
_STRIP_VOXELS = 200
_RAY_COUNTS_SCHEMA = ", ".join(
    f"{name} bigint" for name in (*VOXEL_COLUMNS, "hits", "passes")
)


def trace_free_space(
    points: DataFrame,
    headers: DataFrame,
    voxel_size: float = 0.5,
    max_range: float = 50.0,
) -> DataFrame:
    """Compute each voxel's ``hits`` (rays ending in it), ``passes`` (other rays crossing it) and ``occupancy``.

    A ray runs from the pose in its frame's latest header to a valid point, and crosses a voxel if it intersects its
    interior. Points are deduplicated. No ray is cast for no-return points at the origin, points without a finite
    pose, or points beyond ``max_range``, which indicate a positioning jump.
    """
    poses = get_latest_headers(headers, "pose").filter(
        is_finite("pose.x", "pose.y", "pose.z")
    )
    returns = points.filter("frame_id IS NOT NULL AND (x != 0 OR y != 0 OR z != 0)")
    origin_cols = [f"from_{axis}" for axis in AXES]
    # A shuffle hash join only holds each task's poses in memory, whereas a sort-merge join would sort its returns.
    rays = (
        skew_join(returns, poses.hint("shuffle_hash"), ["frame_id"])
        .filter(
            length(*(F.expr(f"{axis} - pose.{axis}") for axis in AXES)) <= max_range
        )
        .selectExpr(
            "point_id",
            "frame_id",
            *AXES,
            *(f"pose.{axis} AS {name}" for axis, name in zip(AXES, origin_cols)),
        )
        .withColumn("strip", F.floor(F.col("from_x") / (_STRIP_VOXELS * voxel_size)))
    )

    def trace_rays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _RAYS_PER_BATCH):
                starts, ends = np.split(
                    np.array(batch[offset : offset + _RAYS_PER_BATCH].columns)
                    / voxel_size,
                    2,
                )
                yield _count_hits_and_passes(
                    _round_half_away_from_zero(ends), _traverse_voxels(starts, ends)
                )

    # Rays with nearby origins share most voxels, so partitioning by origin lets each task aggregate one small region.
    partitioned_rays = rays.repartitionByRange(
        partition_count_for_size(points.sparkSession, returns.count()),
        *_PLACE,
        "point_id",
    )
    return (
        deduplicate_points(partitioned_rays, within=_PLACE)
        .sortWithinPartitions(*_PLACE)
        .select(*origin_cols, *AXES)
        .mapInArrow(trace_rays, _RAY_COUNTS_SCHEMA)
        .groupBy(*VOXEL_COLUMNS)
        .agg(F.sum("hits").alias("hits"), F.sum("passes").alias("passes"))
        .select(
            voxel_id(), "hits", "passes", F.expr("hits / (hits + passes) AS occupancy")
        )
    )


def _round_half_away_from_zero(coords: np.ndarray) -> np.ndarray:
    """Round half away from zero, matching how voxel indices are computed."""
    rounded = np.rint(coords)
    return np.where(
        np.abs(coords - rounded) == 0.5, coords + np.sign(coords) / 2, rounded
    ).astype(np.int64)


def _next_voxel_index(coords: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the voxel index just past each coordinate in the given direction.

    For a ray that lies in a voxel face, the result is that face's half-integer coordinate.
    """
    rounded = np.rint(coords)
    return np.where(np.abs(coords - rounded) == 0.5, coords + directions / 2, rounded)


def _traverse_voxels(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the voxels whose interior each ray intersects, excluding the voxel it hits.

    Coordinates are in voxel units, with shape (3, rays). Face crossings are sorted by distance along the ray, and each
    advances to the next voxel. Simultaneous crossings, at an edge or a corner, count as a single step.
    """
    directions = np.sign(ends - starts)
    first_voxels, last_voxels = _next_voxel_index(
        starts, directions
    ), _next_voxel_index(ends, -directions)
    is_interior = (first_voxels % 1 == 0).all(axis=0)
    starts, ends, directions, first_voxels, last_voxels = (
        array[:, is_interior]
        for array in (starts, ends, directions, first_voxels, last_voxels)
    )
    ray_count = starts.shape[1]
    crossings = np.abs(last_voxels - first_voxels).astype(np.int64)

    ray_ids = [np.arange(ray_count)]
    axes = [np.full(ray_count, -1)]
    times = [np.full(ray_count, -1.0)]
    for axis, face_counts in enumerate(crossings):
        axis_ray_ids = np.repeat(np.arange(ray_count), face_counts)
        face_indices = np.arange(len(axis_ray_ids)) - np.repeat(
            face_counts.cumsum() - face_counts, face_counts
        )
        face_coords = first_voxels[axis, axis_ray_ids] + directions[
            axis, axis_ray_ids
        ] * (face_indices + 0.5)
        ray_ids.append(axis_ray_ids)
        axes.append(np.full(len(axis_ray_ids), axis))
        times.append(
            (face_coords - starts[axis, axis_ray_ids])
            / (ends - starts)[axis, axis_ray_ids]
        )
    ray_ids, axes, times = map(np.concatenate, (ray_ids, axes, times))
    order = np.lexsort((times, ray_ids.astype(np.uint16)))
    ray_ids = ray_ids[order]
    axes = axes[order]
    times = times[order]

    step_counts = (axes == np.arange(3)[:, None]).cumsum(axis=1) - (
        crossings.cumsum(axis=1) - crossings
    ).take(ray_ids, axis=1)
    voxels = (
        first_voxels.take(ray_ids, axis=1)
        + directions.take(ray_ids, axis=1) * step_counts
    ).astype(np.int64)
    is_step_end = (np.diff(times, append=np.inf) != 0) | (
        np.diff(ray_ids, append=ray_count) != 0
    )
    return voxels.compress(
        is_step_end
        & (voxels != _round_half_away_from_zero(ends).take(ray_ids, axis=1)).any(
            axis=0
        ),
        axis=1,
    )


def _count_hits_and_passes(
    hit_voxels: np.ndarray, traversed_voxels: np.ndarray
) -> pa.RecordBatch:
    is_hit = np.repeat([1, 0], [hit_voxels.shape[1], traversed_voxels.shape[1]])
    visits = pa.table(
        dict(zip(VOXEL_COLUMNS, np.hstack([hit_voxels, traversed_voxels])))
        | {"hits": is_hit, "passes": 1 - is_hit}
    )
    totals = visits.group_by(VOXEL_COLUMNS, use_threads=False).aggregate(
        [("hits", "sum"), ("passes", "sum")]
    )
    return pa.record_batch(
        [column.combine_chunks() for column in totals.columns],
        names=visits.column_names,
    )
