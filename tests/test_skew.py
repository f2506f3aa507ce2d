"""Check that operators return the same result when a group is too large for one task, and that joins split hot keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanmill.operators.sampling import sample_farthest_points
from scanmill.operators.skew import skew_join
from scanmill.operators.terrain import estimate_ground_planes, rasterize
from scanmill.queries.frames import FRAME_POINTS_SQL
from scanmill.queries.shared import load_valid_points
from scanmill.queries.spatial import TOP_VIEW_SQL
from scanmill.sources import pcd
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_position_rows,
    physical_plan,
    make_point_rows,
    make_points_df,
    run_sql,
    session_with,
    read_table_rows,
)


def test_skew_join_splits_hot_key_when_lookup_is_grouped_by_join_key(spark):
    session = session_with(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        },
    )
    skewed_df = session.range(90_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 1000).alias("key")
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in physical_plan(joined_df)
    assert joined_df.filter("key IS NULL AND count = 30000").count() == 30_000


def test_medians_are_exact_for_oversized_cells(spark, datasets):
    assert_same_rows(
        rasterize(load_valid_points(spark, datasets["awkward"]), max_rows=20),
        run_sql(TOP_VIEW_SQL, datasets["awkward"]),
    )


def test_farthest_point_sampling_handles_oversized_frames(spark, datasets):
    coincident_points = make_point_rows(
        {"point_id": 10**9 + n, "frame_id": 99, "x": float(n % 2)} for n in range(80)
    )
    points = (
        brute_force.valid(read_table_rows(datasets["awkward"], "lidar_points"))
        + coincident_points
    )
    assert_same_rows(
        sample_farthest_points(make_points_df(spark, points), picks=5, max_rows=60),
        brute_force.farthest_points(points, 5),
    )


def test_groups_are_preserved_across_arrow_batches(spark, datasets):
    session = session_with(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    points = brute_force.valid(read_table_rows(datasets["awkward"], "lidar_points"))
    assert_same_rows(
        sample_farthest_points(make_points_df(session, points)),
        brute_force.farthest_points(points),
    )


def test_ground_plane_estimation_handles_oversized_tiles(spark, datasets):
    collinear_points = make_position_rows(
        np.linspace([100, 100, 0], [109, 109, 0.2], 120)
    )
    points = brute_force.valid(read_table_rows(datasets["sample"], "lidar_points"))
    points += make_point_rows(
        row | {"point_id": -n} for n, row in enumerate(collinear_points)
    )
    assert_same_rows(
        estimate_ground_planes(make_points_df(spark, points), max_rows=100),
        brute_force.ground_planes(points),
    )


@pytest.mark.parametrize(
    "max_rows, range_bytes",
    [(40, 1 << 20), (10**6, 500)],
    ids=["crowded frames", "split files"],
)
def test_large_pcd_frames_round_trip(spark, datasets, tmp_path, max_rows, range_bytes):
    pcd.write_frames(
        load_valid_points(spark, datasets["awkward"]), str(tmp_path), max_rows
    )
    assert_same_rows(
        pcd.read_frames(spark, str(tmp_path), range_bytes),
        run_sql(FRAME_POINTS_SQL, datasets["awkward"]),
        0,
    )
