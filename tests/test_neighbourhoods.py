"""Compare neighbour-based operators with all-pairs references, including task sizes that trigger every fallback."""

import numpy as np
import pytest

from scanmill.operators.block_search import MAX_BLOCK_POINTS, with_search_roles
from scanmill.operators.components import connected_components
from scanmill.operators.lanes import BlockBuckets
from scanmill.operators.noise import flag_radius_outliers, flag_statistical_outliers
from scanmill.operators.segmentation import cluster_by_density, find_objects
from scanmill.operators.spacing import downsample_by_spacing
from scanmill.queries.spatial import density_clusters, extract_objects
from scanmill.queries.thinning import min_spacing_downsample
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_position_rows,
    make_df,
    make_point_rows,
    make_points_df,
    collect_rows,
    session_with,
    read_table_rows,
)

parametrize_max_points = pytest.mark.parametrize(
    "max_points", [MAX_BLOCK_POINTS, 150], ids=["roomy", "cramped"]
)


@pytest.fixture(scope="module")
def cloud() -> list[dict]:
    """Return a skewed point cloud with some duplicate rows.

    It has a dense cluster (a third of the points), coincident points, a long chain, scattered ground and outliers.
    """
    rng = np.random.default_rng(3)
    point_groups = [
        rng.normal(3.1, 0.04, (500, 3)),
        np.zeros((40, 3)),
        np.arange(-100, 100)[:, None] * [0.25, 0, 0] + [0, 9, 3],
        rng.uniform([-4, 2, -0.1], [7, 4, 0.1], (700, 3)),
        rng.uniform(-30, 30, (60, 3)),
    ]
    rows = make_point_rows(
        make_position_rows(
            rng.permutation(np.concatenate(point_groups)), classification=5
        )
    )
    return rows + rows[:50]


def assert_point_spacing(rows: list[dict], points: list[dict]) -> None:
    assert_same_rows(
        *(
            [{col: row[col] for col in ("point_id", *"xyz")} for row in records]
            for records in (rows, points)
        ),
        0
    )
    index_by_id = {row["point_id"]: idx for idx, row in enumerate(rows)}
    distances = brute_force.distances(brute_force.to_xyz_array(rows))
    is_kept = np.array([row["kept"] for row in rows], bool)
    assert (distances[is_kept][:, is_kept] < 0.1).sum() == is_kept.sum()
    for idx, row in enumerate(rows):
        assert (
            is_kept[index_by_id[row["kept_point_id"]]]
            and distances[idx, index_by_id[row["kept_point_id"]]] < 0.1
        )


@parametrize_max_points
def test_radius_outliers(spark, cloud, max_points):
    groups, distances = brute_force.positions(cloud)
    counts = ((distances <= 0.5).sum(axis=1) - 1).tolist()
    expected = [
        {"point_id": p["point_id"], "neighbours": n, "is_noise": n < 3}
        for group, n in zip(groups, counts)
        for p in group
    ]
    assert_same_rows(
        flag_radius_outliers(make_points_df(spark, cloud), max_points=max_points),
        expected,
    )


@parametrize_max_points
def test_statistical_outliers(spark, cloud, max_points):
    groups, distances = brute_force.positions(cloud)
    mean_distances = np.sort(distances.clip(max=1))[:, 1:9].mean(axis=1)
    threshold = float(mean_distances.mean() + 2 * mean_distances.std())
    expected = [
        {
            "point_id": point["point_id"],
            "mean_distance": mean,
            "threshold": threshold,
            "is_noise": mean > threshold,
        }
        for group, mean in zip(groups, mean_distances.tolist())
        for point in group
    ]
    assert_same_rows(
        flag_statistical_outliers(make_points_df(spark, cloud), max_points=max_points),
        expected,
    )


@parametrize_max_points
def test_density_clusters(spark, cloud, max_points):
    assert_same_rows(
        cluster_by_density(make_points_df(spark, cloud), max_points=max_points),
        brute_force.density_clusters(cloud),
    )


@parametrize_max_points
def test_find_objects(spark, cloud, max_points):
    assert_same_rows(
        find_objects(make_points_df(spark, cloud), max_points=max_points),
        brute_force.objects(cloud),
    )


def test_enforces_min_spacing_regardless_of_row_order_and_task_size(spark, cloud):
    rows = collect_rows(downsample_by_spacing(make_points_df(spark, cloud)))
    assert_point_spacing(rows, brute_force.once(cloud))
    assert_same_rows(
        downsample_by_spacing(
            make_points_df(spark, cloud[::-1]).repartition(5), max_points=150
        ),
        rows,
    )


def test_skips_distance_computation_for_buckets_fully_inside_or_outside_radius(spark):
    rng = np.random.default_rng(4)
    xyz = np.concatenate(
        [rng.normal([x, 1.1, 1.1], 0.002, (1013, 3)) for x in (0.1, 0.4, 1.1, 1.4)]
    )
    points_df = make_points_df(spark, make_position_rows(xyz))
    pairs_df = BlockBuckets(
        with_search_roles(points_df.withColumnRenamed("point_id", "id")), 0.5, 100
    ).pairs
    pair_counts = dict(
        pairs_df.selectExpr("enclosed", "query_size * target_size AS work")
        .groupBy("enclosed")
        .sum()
        .collect()
    )
    assert (
        pair_counts.get(False, 0) < 0.15 * len(xyz) ** 2
        and pair_counts[True] > 0.4 * len(xyz) ** 2
    )
    assert {
        row.neighbours
        for row in flag_radius_outliers(points_df, max_points=100).collect()
    } == {2025}


def test_density_clusters_query_matches_reference(spark, data_dir):
    points = [
        row
        for row in brute_force.valid(read_table_rows(data_dir, "lidar_points"))
        if row["classification"] not in (1, 2, 3)
    ]
    assert_same_rows(
        density_clusters(spark, data_dir), brute_force.density_clusters(points)
    )


def test_extract_objects_query_matches_reference(spark, data_dir):
    points = [
        row
        for row in brute_force.valid(read_table_rows(data_dir, "lidar_points"))
        if row["classification"] >= 4
    ]
    assert_same_rows(extract_objects(spark, data_dir), brute_force.objects(points))


def test_downsample_query_enforces_min_spacing(spark, data_dir):
    points = brute_force.once(
        brute_force.valid(read_table_rows(data_dir, "lidar_points"))
    )
    assert_point_spacing(collect_rows(min_spacing_downsample(spark, data_dir)), points)


@pytest.mark.parametrize("coalesce", ["true", "false"], ids=["few tasks", "many tasks"])
def test_connected_components_of_path_star_and_random_graphs(spark, coalesce):
    spark = session_with(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    )
    rng = np.random.default_rng(1)
    path, star, random_nodes = np.split(rng.permutation(400), [150, 250])
    edges = [
        *zip(path, path[1:]),
        *((star[0], leaf) for leaf in star),
        *rng.choice(random_nodes, (110, 2)),
    ]
    adjacency = np.zeros((400, 400), bool)
    adjacency[tuple(np.transpose(edges))] = True
    labels = brute_force.components(adjacency | adjacency.T).tolist()
    edges_df = make_df(
        spark, ({"node": a, "other": b} for a, b in edges), "node bigint, other bigint"
    )
    expected = [
        {"node": node, "component": label}
        for node, label in enumerate(labels)
        if node != label
    ]
    assert_same_rows(connected_components(edges_df), expected)
