import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scanmill.models.anomalies import score_frames
from scanmill.models.clustering import cluster_rows
from scanmill.models.principal_components import principal_components
from scanmill.models.scaling import fit_scale
from scanmill.queries import estimates, learning
from tests import brute_force
from tests.brute_force import CHANNELS, group_by, column_mean
from tests.support import (
    assert_same_rows,
    make_points_df,
    collect_rows,
    sample_data_dir,
    read_table_rows,
)


def valid_rows(data_dir: str) -> list[dict]:
    return brute_force.valid(read_table_rows(data_dir, "lidar_points"))


def voxel_vectors(data_dir: str, columns: tuple[str, ...]) -> dict[str, list[float]]:
    vectors = {
        key: [column_mean(rows, col) for col in columns]
        for key, rows in brute_force.group_by_voxel(valid_rows(data_dir)).items()
    }
    return {key: vector for key, vector in vectors.items() if None not in vector}


def is_training_row(row: dict) -> bool:
    return row["classification"] != 0 and row["received_at"] < datetime(2025, 3, 6)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_held_out_accuracy(spark, scale):
    labelled = [
        row
        for row in collect_rows(learning.classify_points(spark, sample_data_dir(scale)))
        if row["classification"]
    ]
    assert (
        np.mean([row["predicted_class"] == row["classification"] for row in labelled])
        > 0.85
    )


def test_classifier_uses_eight_bit_intensity_as_feature(spark, tmp_path):
    rows = [
        {
            "intensity": 40.0 + 150 * (n % 2) + n % 7,
            "classification": 1 + n % 2,
            "received_at": datetime(2025, 3, day),
        }
        for day in (4, 8)
        for n in range(40)
    ]
    make_points_df(spark, rows).write.parquet(str(tmp_path / "lidar_points.parquet"))
    assert (
        learning.classify_points(spark, tmp_path)
        .filter("predicted_class = classification")
        .count()
        == 40
    )


def test_predicts_known_class_for_every_non_training_point(spark, data_dir):
    points = brute_force.once(valid_rows(data_dir))
    predictions = collect_rows(learning.classify_points(spark, data_dir))
    assert sorted(row["point_id"] for row in predictions) == [
        row["point_id"] for row in points if not is_training_row(row)
    ]
    assert {row["predicted_class"] for row in predictions} <= {
        row["classification"] for row in points if is_training_row(row)
    }


def test_predictions_ignore_row_order_and_held_out_labels(spark, datasets, tmp_path):
    rows = [
        row if is_training_row(row) else row | {"classification": 0}
        for row in valid_rows(datasets["sample"])
    ]
    schema = pq.read_schema(f"{datasets['sample']}/lidar_points.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows[::-1], schema), tmp_path / "lidar_points.parquet"
    )
    assert_same_rows(
        *(
            learning.classify_points(spark, path).drop("classification")
            for path in (datasets["sample"], tmp_path)
        )
    )


def test_predictions_are_null_without_training_data(spark, datasets):
    assert {
        row.predicted_class
        for row in learning.classify_points(
            spark, datasets["sample"], "2000-01-01"
        ).collect()
    } == {None}


def test_voxels_are_assigned_to_nearest_of_eight_compact_clusters(spark, datasets):
    vectors = voxel_vectors(datasets["sample"], ("intensity", *CHANNELS))
    rows = collect_rows(learning.cluster_voxel_features(spark, datasets["sample"]))
    assert sorted(row["voxel_id"] for row in rows) == sorted(vectors)
    matrix = np.array([vectors[row["voxel_id"]] for row in rows])
    cluster_ids, centroids = zip(
        *sorted({(row["cluster_no"], tuple(row["centre"])) for row in rows})
    )
    squared_distances = (
        (((matrix - matrix.mean(axis=0)) / matrix.std(axis=0))[:, None] - centroids)
        ** 2
    ).sum(axis=2)
    assert cluster_ids == tuple(range(8))
    assert [row["cluster_no"] for row in rows] == squared_distances.argmin(
        axis=1
    ).tolist()
    assert [row["squared_distance"] for row in rows] == pytest.approx(
        squared_distances.min(axis=1)
    )
    assert squared_distances.min(axis=1).mean() <= 1


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_rows_than_clusters(spark, count):
    points_df = make_points_df(
        spark, ({"x": float(n * n), "y": float(n**3)} for n in range(count))
    )
    rows = cluster_rows(points_df, "point_id", ["x", "y"]).collect()
    assert sorted((row.cluster_no, row.squared_distance) for row in rows) == [
        (n, 0) for n in range(count)
    ]


def test_rare_vectors_form_separate_clusters(spark):
    points_df = make_points_df(
        spark,
        [{"x": 0.0}] * 500
        + [{"x": x} for x in (1e-3, 2e-3, 1.0, 1000.0)]
        + [{"x": None}],
    )
    rows = collect_rows(cluster_rows(points_df, "point_id", ["x", "y"]))
    assert len(rows) == 504 and len({row["cluster_no"] for row in rows}) == 5
    assert max(row["squared_distance"] for row in rows) < 1e-18


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_principal_components(spark, datasets, name):
    correlations = np.corrcoef(
        np.transpose(
            list(
                voxel_vectors(datasets[name], (*"xyz", "intensity", *CHANNELS)).values()
            )
        )
    )
    rows = collect_rows(
        learning.voxel_principal_components(spark, datasets[name]).orderBy("component")
    )
    eigenvalues = np.array([row["eigenvalue"] for row in rows])
    loadings = np.array([row["loadings"] for row in rows])
    assert eigenvalues.tolist() == sorted(eigenvalues, reverse=True)
    assert loadings @ loadings.T == pytest.approx(np.eye(7), abs=1e-9)
    assert loadings.T * eigenvalues @ loadings == pytest.approx(correlations, abs=1e-9)
    assert [row["explained_share"] for row in rows] == pytest.approx(eigenvalues / 7)


@pytest.mark.parametrize("count", [0, 1])
def test_principal_components_with_zero_variance(spark, count):
    rows = principal_components(
        make_points_df(spark, [{}] * count), ["x", "y"]
    ).collect()
    assert [(row.eigenvalue, row.explained_share) for row in rows] == [
        (0, None),
        (0, None),
    ]


def test_scaling_treats_rounding_error_as_zero_variance(spark):
    points_df = make_points_df(
        spark,
        [
            {"x": 0.1, "y": 1.0},
            {"x": (0.1 + 0.1 + 0.1) / 3, "y": 3.0},
            {"x": 0.1, "y": None},
        ],
    )
    assert sorted(
        map(
            tuple,
            points_df.select(
                *fit_scale(points_df, ["x", "y"]).standardized()
            ).collect(),
        )
    ) == [(0, -1), (0, 0), (0, 1)]


def test_frame_anomaly_scores_match_reference(spark, data_dir):
    frame_features = {}
    for frame_id, rows in group_by(
        read_table_rows(data_dir, "lidar_points"), lambda row: row["frame_id"]
    ).items():
        if frame_id is not None and (valid := brute_force.valid(rows)):
            z_std = float(np.std([row["z"] for row in valid]))
            frame_features[frame_id] = [
                math.log(len(rows)),
                1 - len(valid) / len(rows),
                column_mean(valid, "intensity"),
                z_std,
            ]
    expected = []
    for frame_id, features in frame_features.items():
        matrix = np.array(list(frame_features.values()))
        deviation = features - matrix.mean(axis=0)
        score = float(
            deviation @ np.linalg.solve(np.cov(matrix.T, bias=True), deviation)
        )
        expected.append(
            {
                "frame_id": frame_id,
                "features": features,
                "score": score,
                "is_anomaly": score > 18.47,
            }
        )
    assert_same_rows(learning.frame_anomaly_scores(spark, data_dir), expected)


def test_frame_scoring_handles_singular_covariance(spark):
    points_df = make_points_df(
        spark,
        [{"frame_id": 1}, {"frame_id": 2, "z": 1.0}, {"frame_id": 2, "intensity": 7.0}],
    )
    assert [row.score for row in score_frames(points_df).collect()] == pytest.approx(
        [1, 1]
    )


def test_approx_voxel_counts_are_within_tolerance(spark, data_dir):
    rows = valid_rows(data_dir)
    groups = group_by(rows, lambda row: ("vehicle", row["vehicle_id"])) | {
        ("all", None): rows
    }
    actual = {
        (row.level, row.vehicle_id): row
        for row in estimates.approx_occupied_voxels(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, group_rows in groups.items():
        assert actual[key].points == len(group_rows)
        assert actual[key].voxel_estimate == pytest.approx(
            len(brute_force.group_by_voxel(group_rows)), rel=0.05, abs=3
        )


def test_approx_quantiles_are_within_rank_tolerance(spark):
    data_dir = sample_data_dir("sf0.01")
    points_with_distance = (
        row | {"distance": math.sqrt(sum(row[axis] * row[axis] for axis in "xyz"))}
        for row in valid_rows(data_dir)
    )
    points_by_class = group_by(points_with_distance, lambda row: row["classification"])
    rows = estimates.approx_point_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 15 * len(points_by_class)
    for row in rows:
        values = sorted(
            point[row.measure] for point in points_by_class[row.classification]
        )
        rank = len(values) * row.percent / 100
        tolerance = 0.005 * len(values)
        min_rank = max(math.floor(rank - tolerance), 1)
        max_rank = min(math.ceil(rank + tolerance) + 1, len(values))
        assert (
            row.points == len(values)
            and values[min_rank - 1] <= row.estimate <= values[max_rank - 1]
        )
