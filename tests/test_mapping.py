"""Compare the free-space map and the object table with exact reference implementations."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from scanmill.operators.free_space import trace_free_space
from scanmill.operators.segmentation import find_oriented_objects
from scanmill.plans.object_table import build_object_table
from scanmill.queries.spatial import free_space_map, recordings_to_object_table
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    make_position_rows,
    make_header_rows,
    make_headers_df,
    make_point_rows,
    make_points_df,
    read_table_rows,
)


def get_traversed_voxels(start: list[float], end: list[float]) -> set[tuple[int, ...]]:
    """Return the voxels whose interior the ray passes through, using exact arithmetic.

    The ray is split at voxel faces. A voxel counts only if a segment's midpoint lies strictly inside it.
    """
    axis_rays = [
        (Fraction(a) * 2, (Fraction(b) - Fraction(a)) * 2) for a, b in zip(start, end)
    ]
    crossings = {
        (face + Fraction(1, 2) - origin) / delta
        for origin, delta in axis_rays
        for face in range(
            math.floor(min(origin, origin + delta)) - 1,
            math.ceil(max(origin, origin + delta)) + 1,
        )
        if delta
    }
    segments = pairwise([0, *sorted(t for t in crossings if 0 < t < 1), 1])
    midpoints = (
        [origin + delta * (t0 + t1) / 2 for origin, delta in axis_rays]
        for t0, t1 in segments
    )
    return {
        tuple(map(round, midpoint))
        for midpoint in midpoints
        if all(coord.denominator != 2 for coord in midpoint)
    }


def free_space(points: list[dict], headers: list[dict]) -> list[dict]:
    poses = {
        row["frame_id"]: row["pose"] or {}
        for row in sorted(headers, key=lambda row: row["header_id"])
    }
    hits, passes = Counter(), Counter()
    for point in brute_force.once(brute_force.valid(points)):
        start, end = (
            [position.get(axis) for axis in "xyz"]
            for position in (poses.get(point["frame_id"], {}), point)
        )
        if any(end) and None not in start and math.dist(start, end) <= 50:
            hits[hit_voxel := brute_force.get_voxel_index(point, 0.5)] += 1
            passes.update(get_traversed_voxels(start, end) - {hit_voxel})
    return [
        {
            "voxel_id": "_".join(map(str, idx)),
            "hits": hits[idx],
            "passes": passes[idx],
            "occupancy": hits[idx] / n_rays,
        }
        for idx, n_rays in (hits + passes).items()
    ]


def compute_bounding_box(points: list[dict]) -> dict:
    xyz = brute_force.to_xyz_array(points)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(xyz[:, :2].T))
    major_x, major_y = eigenvectors[:, 1] if np.ptp(eigenvalues) > 1e-12 else (1, 0)
    yaw = math.atan(major_y / major_x) if abs(major_x) > 1e-9 else math.pi / 2
    rotation = np.array(
        [
            [math.cos(yaw), math.sin(yaw), 0],
            [-math.sin(yaw), math.cos(yaw), 0],
            [0, 0, 1],
        ]
    )
    rotated = xyz @ rotation.T
    box_values = [
        *(rotated.min(axis=0) + rotated.max(axis=0)) / 2 @ rotation,
        *np.ptp(rotated, axis=0),
    ]
    box = dict(
        zip(
            ("centre_x", "centre_y", "centre_z", "length", "width", "height"),
            map(float, box_values),
        )
    )
    return {
        "object_id": min(point["point_id"] for point in points),
        "points": len(points),
        "heading": yaw,
    } | box


def object_table(rows: list[dict]) -> list[dict]:
    rows = brute_force.once(rows)
    total_counts, valid_counts = (
        Counter(row["frame_id"] for row in group)
        for group in (rows, brute_force.valid(rows))
    )
    clean_rows = [
        row
        for row in brute_force.valid(rows)
        if row["ts"]
        and timedelta(0) <= row["received_at"] - row["ts"] <= timedelta(hours=48)
        if row["frame_id"] is None
        or 10 * valid_counts[row["frame_id"]] >= 9 * total_counts[row["frame_id"]]
    ]
    cells = brute_force.group_by(
        clean_rows, lambda row: (math.floor(row["x"]), math.floor(row["y"]))
    ).values()
    above_ground = [
        row
        for cell in cells
        for row in cell
        if row["z"] - min(other["z"] for other in cell) > 0.25
    ]
    labels = brute_force.components(
        brute_force.distances(np.floor(brute_force.to_xyz_array(above_ground) / 0.25))
        < 2
    )
    objects = (
        [above_ground[idx] for idx in np.flatnonzero(labels == label)]
        for label in set(labels)
    )
    return [
        compute_bounding_box(object_points)
        for object_points in objects
        if len(object_points) >= 10
    ]


def test_free_space_map_matches_reference(spark, data_dir):
    expected = free_space(
        read_table_rows(data_dir, "lidar_points"),
        read_table_rows(data_dir, "frame_headers"),
    )
    assert_same_rows(free_space_map(spark, data_dir), expected)


def test_traces_rays_on_voxel_faces_edges_and_corners(spark):
    starts, ends = np.random.default_rng(1).integers(-4, 5, (2, 1500, 3)) / 4
    ends[:20], ends[20], starts[20] = starts[:20], [30, 40, 0], 0
    points = make_point_rows(
        position | {"frame_id": idx}
        for idx, position in enumerate(make_position_rows(ends))
    )
    headers = make_header_rows(
        {"frame_id": idx, "pose": pose}
        for idx, pose in enumerate(make_position_rows(starts))
    )
    free_space_df = trace_free_space(
        make_points_df(spark, points + points[:9]), make_headers_df(spark, headers)
    )
    assert_same_rows(free_space_df, free_space(points, headers))


def test_object_table_matches_reference(spark, data_dir):
    expected = object_table(read_table_rows(data_dir, "lidar_points"))
    assert_same_rows(
        recordings_to_object_table(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "outline, heading",
    [
        ([(0, step / 10) for step in range(12)], math.pi / 2),
        ([(step / 10, -step / 10) for step in range(12)], -math.pi / 4),
        ([(x / 10, y / 10) for x in range(4) for y in range(4)], 0),
        ([(0, 0)] * 10, 0),
    ],
    ids=["along y", "diagonal", "square", "pole"],
)
def test_heading_handles_boundary_angles_and_ties(spark, outline, heading):
    points_df = make_points_df(
        spark, make_position_rows((1234.56 + x, -987.65 + y, 1) for x, y in outline)
    )
    assert [row.heading for row in find_oriented_objects(points_df).collect()] == [
        pytest.approx(heading)
    ]


def test_every_point_is_stored_as_clean_or_quarantined_with_reason(spark, tmp_path):
    rows = make_point_rows(
        [
            {},
            {"ts": NOON + timedelta(seconds=1)},
            {"frame_id": 2},
            {"frame_id": 2, "x": None},
        ]
    )
    spark.range(1).write.parquet(str(tmp_path / "objects"))
    run = build_object_table(make_points_df(spark, rows * 2), str(tmp_path))
    assert run.counts == {
        "distinct": 4,
        "clean": 1,
        "quarantined": 3,
        "above_ground": 0,
        "objects": 0,
    }
    quarantine_df = spark.read.parquet(
        str(tmp_path / "points" / "result=dirty")
    ).select("point_id", "reason")
    assert dict(quarantine_df.collect()) == {
        2: "future_time",
        3: "corrupt_frame",
        4: "parse_error",
    }
