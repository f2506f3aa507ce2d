import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanmill.functions.grid import voxel_indices
from scanmill.operators.alignment import apply_corrections, estimate_corrections
from scanmill.operators.crop import crop_to_polygons
from scanmill.operators.geometry import (
    COVARIANCES,
    NORMAL,
    principal_shape,
    estimate_voxel_normals,
    with_principal_shape,
)
from scanmill.operators.sampling import sample_nearest_to_centre, random_sample
from scanmill.operators.voxels import downsample
from scanmill.queries.shared import load_valid_points
from scanmill.queries.spatial import (
    align_overlapping_scans,
    aligned_voxel_table,
    fit_ground_planes,
)
from scanmill.queries.thinning import farthest_point_downsample, random_downsample
from scanmill.queries.voxels import downsample_valid_points, surface_normals
from scanmill.sources.dataset import SCHEMAS
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_position_rows,
    make_df,
    physical_plan,
    make_points_df,
    collect_rows,
    sample_data_dir,
    read_table_rows,
)


def test_voxel_indices_round_half_away_from_zero(spark):
    cases = {
        -0.25: -3,
        -0.05: -1,
        -0.04: 0,
        0.05: 1,
        0.15: 1,
        0.25: 3,
        0.35: 3,
        0.049999999999999996: 0,
    }
    indexed = make_points_df(spark, ({"x": x} for x in cases)).select(
        "x", voxel_indices()[0]
    )
    assert dict(indexed.collect()) == cases


def test_voxel_indices_match_spark_round(spark):
    values = spark.range(-200_000, 200_000).select((F.col("id") / 1000).alias("x"))
    assert (
        values.select("x", voxel_indices()[0])
        .filter("voxel_x != round(x / 0.1D)")
        .isEmpty()
    )


def test_voxel_ids_of_unvalidated_points(spark):
    points = make_points_df(
        spark,
        [
            *make_position_rows(
                [(0.25, -0.25, 0.15), (-0.01, 0, 1e20), (math.nan, 0, 0)]
            ),
            {"y": None},
        ],
    )
    ids = {row.voxel_id for row in downsample(points, means={"mean_x": "x"}).collect()}
    assert ids == {"3_-3_1", f"0_0_{10**21}"}


def test_downsampling_uses_one_pruned_scan_and_one_shuffle(spark):
    plan = physical_plan(downsample_valid_points(spark, sample_data_dir("sf0.001")))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert (
        "PushedFilters: [IsNotNull(x)" in plan
        and "source_file" not in plan
        and "Python" not in plan
    )


def test_nearest_to_centre_sampling_is_idempotent(spark, datasets):
    sampled = sample_nearest_to_centre(load_valid_points(spark, datasets["awkward"]))
    assert_same_rows(sample_nearest_to_centre(sampled.drop("voxel_id")), sampled)


def test_surface_normals(spark, data_dir):
    voxels = brute_force.group_by_voxel(
        brute_force.valid(read_table_rows(data_dir, "lidar_points")), 0.5
    )
    positions = {
        voxel_id: np.unique(brute_force.to_xyz_array(rows) + 0.0, axis=0)
        for voxel_id, rows in voxels.items()
    }
    rows = collect_rows(surface_normals(spark, data_dir))
    assert {row["voxel_id"]: row["positions"] for row in rows} == {
        key: len(xyz) for key, xyz in positions.items() if len(xyz) >= 5
    }
    for row in rows:
        _, singular_values, axes = np.linalg.svd(
            positions[row["voxel_id"]] - positions[row["voxel_id"]].mean(axis=0)
        )
        a, b, c = singular_values**2
        assert [row["linearity"], row["planarity"], row["scattering"]] == pytest.approx(
            [(a - b) / a, (b - c) / a, c / a], abs=1e-9
        )
        normal = np.array([row[f"normal_{axis}"] for axis in "xyz"])
        assert (
            abs(normal @ axes[2]) == pytest.approx(1)
            and normal.max() >= -normal.min() - 1e-12
        )


def test_collinear_points_have_no_normal_and_sign_ties_use_first_axis(spark):
    line = [(n / 64, n / 64, 0) for n in range(6)]
    diagonal_wall = [(10 + n / 64, n / 64, n * n % 5 / 64) for n in range(8)]
    normals = {
        row.voxel_id: row[-3:]
        for row in estimate_voxel_normals(
            make_points_df(spark, make_position_rows(line + diagonal_wall))
        ).collect()
    }
    assert normals == {
        "0_0_0": (None, None, None),
        "20_0_0": pytest.approx((0.5**0.5, -(0.5**0.5), 0), abs=1e-9),
    }


def test_closed_form_eigendecomposition_matches_principal_shape(spark):
    rng = np.random.default_rng(3)
    rotations = [np.roll(np.eye(3), n, axis=0) for n in range(3)] + list(
        np.linalg.qr(rng.normal(size=(20, 3, 3)))[0]
    )
    variances = [
        (1, 0.5, 0),
        (1, 1, 0.01),
        (1, 0.021, 0.0004),
        (1, 0.6, 0.3),
        (1, 0, 0),
        (1, 1, 1),
        (0, 0, 0),
    ]
    matrices = np.array(
        [
            rotation * values @ rotation.T
            for rotation in rotations
            for values in variances
        ]
    )
    covariance_rows = matrices[:, [0, 1, 2, 0, 0, 1], [0, 1, 2, 1, 2, 2]].tolist()
    shapes = with_principal_shape(
        spark.createDataFrame(covariance_rows, list(COVARIANCES))
    )
    for actual, expected in shapes.select("shape", principal_shape()).collect():
        assert actual[:3] == pytest.approx(expected[:3], abs=1e-7)
        if expected.middle - expected.smallest > 0.01:
            assert [actual[name] for name in NORMAL] == pytest.approx(
                [expected[name] for name in NORMAL], abs=1e-11
            )


def test_ground_planes(spark, data_dir):
    assert_same_rows(
        fit_ground_planes(spark, data_dir),
        brute_force.ground_planes(
            brute_force.valid(read_table_rows(data_dir, "lidar_points"))
        ),
    )


def test_farthest_point_sampling(spark, data_dir):
    expected = brute_force.farthest_points(
        brute_force.valid(read_table_rows(data_dir, "lidar_points"))
    )
    assert_same_rows(farthest_point_downsample(spark, data_dir), expected)


def test_self_intersecting_polygon_includes_edges_and_vertices(spark):
    polygon = [{"x": x, "y": y} for x, y in ((0, 0), (8, 8), (8, 0), (0, 8))]
    regions = make_df(
        spark,
        [{"region_id": 1, "shape": "polygon", "outline": polygon}],
        SCHEMAS["crop_regions"],
    )
    grid = [(x, y) for x in range(-1, 10) for y in range(-1, 10)]
    cropped = (
        crop_to_polygons(make_points_df(spark, make_position_rows(grid)), regions)
        .select("x", "y")
        .collect()
    )
    assert sorted(map(tuple, cropped)) == [
        (x, y) for x, y in grid if abs(y - 4) <= abs(x - 4) <= 4
    ]


def test_random_sample_is_unbiased_and_deterministic(spark):
    data_dir = sample_data_dir("sf0.01")
    points = brute_force.once(
        brute_force.valid(read_table_rows(data_dir, "lidar_points"))
    )
    sample = collect_rows(random_downsample(spark, data_dir))
    sample_ids = {row["point_id"] for row in sample}
    assert_same_rows(
        sample,
        [
            {name: row[name] for name in sample[0]}
            for row in points
            if row["point_id"] in sample_ids
        ],
    )
    for column in ("source_file", "classification", "all"):
        for rows in brute_force.group_by(points, lambda row: row.get(column)).values():
            assert (
                abs(sum(row["point_id"] in sample_ids for row in rows) - len(rows) / 10)
                <= 2 * math.sqrt(len(rows)) + 3
            )
    subset_sample = random_sample(
        load_valid_points(spark, data_dir).filter("point_id < 5000").repartition(7)
    )
    assert {row.point_id for row in subset_sample.collect()} == {
        point_id for point_id in sample_ids if point_id < 5000
    }


def make_corner_scans(pose_errors: dict[str, tuple]) -> tuple[list[dict], np.ndarray]:
    """Simulate one scan of a floor and two walls per (yaw, shift) error. Return the rows and ground-truth positions."""
    rng = np.random.default_rng(2)
    rows = []
    true_positions = []
    surfaces = [
        ([-4, -4, 0], [4, 4, 0]),
        ([4, -4, 0], [4, 4, 3]),
        ([-4, 4, 0], [4, 4, 3]),
    ]
    for name, (yaw, *shift) in pose_errors.items():
        xyz = np.concatenate([rng.uniform(*bounds, (1500, 3)) for bounds in surfaces])
        xyz += rng.normal(0, 0.004, (4500, 3))
        rotation = np.array(
            [
                [math.cos(yaw), math.sin(yaw), 0],
                [-math.sin(yaw), math.cos(yaw), 0],
                [0, 0, 1],
            ]
        )
        rows += make_position_rows(
            xyz @ rotation + shift + [100, -50, 0], source_file=name
        )
        true_positions.append(xyz + [100, -50, 0])
    return rows, np.concatenate(true_positions)


def test_alignment_corrects_known_pose_errors(spark):
    pose_errors = {
        "a": (0.004, 0.03, -0.02, 0.02),
        "b": (-0.001, -0.04, 0.0, -0.03),
        "c": (-0.003, 0.01, 0.02, 0.01),
    }
    rows, true_positions = make_corner_scans(pose_errors | {"alone": (0, 500, 0, 0)})
    points = make_points_df(spark, rows)

    corrections = estimate_corrections(points)
    corrected = brute_force.to_xyz_array(
        collect_rows(apply_corrections(points, corrections).orderBy("point_id"))
    )

    assert np.abs(brute_force.to_xyz_array(rows) - true_positions)[:-4500].max() > 0.04
    assert np.abs(corrected - true_positions)[:-4500].max() < 0.004
    assert corrected[-4500:] == pytest.approx(brute_force.to_xyz_array(rows)[-4500:])


def test_alignment_flags_unmatched_recordings(spark):
    shifts = {"a": 0.02, "b": -0.02, "far off": -3.5, "alone": 500}
    rows, _ = make_corner_scans(
        {name: (0, shift, 0, 0) for name, shift in shifts.items()}
    )
    results = {
        row.source_file: row
        for row in estimate_corrections(make_points_df(spark, rows)).collect()
    }
    assert [
        (results[name].converged, results[name].open_directions) for name in shifts
    ] == [(True, 0), (True, 0), (False, 1), (False, 3)]
    assert (
        results["alone"].matched_share
        == 0
        < results["far off"].matched_share
        < 0.5
        < results["a"].matched_share
    )


def test_alignment_corrects_large_error_and_voxel_centroids_lie_on_surfaces(
    spark, tmp_path
):
    half_error = np.array([math.radians(1), 0.3, 0.1, 0.05]) / 2
    rows, true_positions = make_corner_scans(
        {"a": tuple(half_error), "b": tuple(-half_error)}
    )
    points = make_points_df(spark, rows)
    corrected = collect_rows(
        apply_corrections(points, estimate_corrections(points)).orderBy("point_id")
    )
    assert np.abs(brute_force.to_xyz_array(corrected) - true_positions).max() < 0.005

    points.write.parquet(str(tmp_path / "lidar_points.parquet"))
    median_surface_distance = F.median(
        F.expr("least(abs(mean_z), abs(mean_x - 104), abs(mean_y + 46))")
    )
    assert (
        downsample_valid_points(spark, tmp_path).agg(median_surface_distance).first()[0]
        > 0.025
    )
    assert (
        aligned_voxel_table(spark, tmp_path).agg(median_surface_distance).first()[0]
        < 0.004
    )


def test_alignment_reduces_scattering_of_held_out_points(spark):
    points = load_valid_points(spark, sample_data_dir("sf0.01"))
    is_held_out = F.xxhash64("point_id") < 0
    corrected = apply_corrections(
        points.filter(is_held_out), estimate_corrections(points.filter(~is_held_out))
    )

    def median_scattering(df) -> float:
        return (
            estimate_voxel_normals(df, min_positions=10)
            .filter("scattering < 0.1")
            .agg(F.median("scattering"))
            .first()[0]
        )

    assert median_scattering(corrected) < 0.8 * median_scattering(
        points.filter(is_held_out)
    )


def test_alignment_returns_one_correction_per_recording(spark, data_dir):
    files = {
        row["source_file"]
        for row in brute_force.valid(read_table_rows(data_dir, "lidar_points"))
    }
    assert sorted(
        row.source_file for row in align_overlapping_scans(spark, data_dir).collect()
    ) == sorted(files)


def test_aligned_recordings_occupy_fewer_voxels(spark):
    data_dir = sample_data_dir("sf0.01")
    assert (
        0.9
        < aligned_voxel_table(spark, data_dir).count()
        / downsample_valid_points(spark, data_dir).count()
        < 1
    )
