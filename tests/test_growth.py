"""Scalability tests: task size stays bounded as input grows, and wide rows are not shuffled or sorted unnecessarily."""

import gzip
import json
import re
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, voxel_indices
from scanmill.models.clustering import cluster_rows
from scanmill.operators import skew
from scanmill.operators.alignment import estimate_corrections
from scanmill.operators.districts import SpatialPartitions
from scanmill.operators.features import enrich
from scanmill.operators.free_space import trace_free_space
from scanmill.operators.timestamps import find_timestamp_errors
from scanmill.operators.voxels import majority_class
from scanmill.plans.object_table import build_object_table
from scanmill.plans.quarantine import write_clean_and_quarantine
from scanmill.plans.voxel_store import PointStore
from scanmill.queries.spatial import aligned_voxel_table
from scanmill.sources.batch_folder import Batch
from scanmill.sources.dataset import HEADER_SCHEMA, POINT_SCHEMA
from scanmill.sources.enriched_lines import FEATURE_FIELDS, write_enriched
from scanmill.sources.legends import LEGEND_SCHEMA
from scanmill.sources.topics import FolderBroker
from scanmill.streaming.dedupe import PointDeduplicator
from scanmill.streaming.frame_gate import FrameValidator
from scanmill.streaming.timestamp_gate import TimestampValidator
from tests.support import (
    NOON,
    assert_same_rows,
    make_position_rows,
    make_df,
    make_header_rows,
    make_headers_df,
    physical_plan,
    make_point_rows,
    make_points_df,
    collect_rows,
    session_with,
)
from tests.test_geometry import make_corner_scans
from tests.test_mapping import free_space
from tests.test_streaming import StreamInputFolder


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    return session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 50, raising=False)


@pytest.fixture
def plans_writing(monkeypatch):
    """Return a function that starts capturing, in a list, the physical plan of each write containing a given column."""

    def capture_plans(column: str) -> list[str]:
        plans, original_save = [], DataFrameWriter.save

        def save_spy(writer, *args, **options):
            if column in writer._df.columns:
                plans.append(physical_plan(writer._df))
            original_save(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, "save", save_spy)
        return plans

    return capture_plans


def shuffles(plan: str) -> int:
    """Count the shuffles in a physical plan, excluding those upstream of a cached relation."""
    return len(re.findall(r"\bExchange ", plan.split("InMemoryRelation")[0]))


def test_aligned_voxels_shuffle_patches_once_per_match_and_points_only_by_voxel(
    session, plans_writing, tmp_path
):
    rows, _ = make_corner_scans({"a": (0, 0.01, 0, 0.01), "b": (0, -0.01, 0, -0.01)})
    make_points_df(session, rows).write.parquet(str(tmp_path / "lidar_points.parquet"))
    match_plans = plans_writing("level")
    assert shuffles(physical_plan(aligned_voxel_table(session, str(tmp_path)))) == 1
    assert {len(re.findall(r"\bExchange .*voxel", plan)) for plan in match_plans} == {1}


def test_alignment_iteration_does_not_shuffle_patches(
    session, plans_writing, monkeypatch
):
    rows, _ = make_corner_scans(
        {"a": (0.001, 0.01, 0, 0.01), "b": (0, -0.01, 0, -0.01)}
    )
    monkeypatch.setattr(skew, "TASK_ROWS", 700, raising=False)
    iteration_plans = plans_writing("last_step")
    corrections = collect_rows(
        estimate_corrections(make_points_df(session, rows), sizes=[0.5])
    )
    assert set(map(shuffles, iteration_plans)) == {1}

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    assert_same_rows(
        estimate_corrections(make_points_df(session, rows * 2), sizes=[0.5]),
        corrections,
    )


def test_rematching_does_not_rewrite_or_reshuffle_all_patches(session, plans_writing):
    rows, _ = make_corner_scans(
        {"a": (0.008, 0.3, 0.1, 0), "b": (-0.008, -0.3, -0.1, 0)}
    )
    match_plans = plans_writing("level")
    assert all(
        row.converged
        for row in estimate_corrections(make_points_df(session, rows * 2)).collect()
    )
    assert len(match_plans) == 1
    _, patch_subplan, *_ = match_plans[0].split("InMemoryRelation")
    assert "Window" in patch_subplan and shuffles(patch_subplan) == 0


@pytest.mark.parametrize("shift", [0.0, 0.9, -3.1, 700.0])
def test_spatial_partitions_count_each_position_once_for_any_shift(
    session, small_tasks, shift
):
    rng = np.random.default_rng(5)
    boundary_points = [
        (x, y, 0) for x in (-8, -2, 0, 2, 6, 32) for y in (-16, -1, 0, 14)
    ]
    xyz = [
        *rng.uniform(-60, 60, (500, 3)) * [1, 1, 0.01],
        *rng.uniform(7.9, 8.1, (200, 3)),
        *boundary_points,
    ]
    positions = make_points_df(session, make_position_rows(xyz * 2)).select(
        "x", "y", "z"
    )

    def translate(df):
        shifted = df.withColumns(
            {
                "x": F.col("x") + shift,
                "y": F.col("y") - shift / 2,
                "positions": F.lit(1),
            }
        )
        return shifted.select("*", *voxel_indices(2.0))

    partitions = SpatialPartitions(positions, rim=2.0)
    partitioned = partitions.lay_out()
    assert partitions.without_rims(partitioned).count() == len(xyz)
    assert (
        partitioned.groupBy("district").count().agg(F.max("count")).first()[0]
        <= skew.TASK_ROWS
    )
    assert_same_rows(
        partitions.sum_by_voxel(
            translate(partitioned), 2.0, VOXEL_COLUMNS, ["positions", "z"]
        ).drop("voxel_district"),
        translate(positions.distinct())
        .groupBy(*VOXEL_COLUMNS)
        .agg(F.count("*").alias("positions"), F.sum("z").alias("z")),
    )


def test_rays_are_range_partitioned_by_origin(session, small_tasks):
    poses = ({"x": 9.1 * n, "y": 0.1, "z": 2.1, "yaw": 0.0} for n in range(5))
    headers = make_header_rows(
        {"frame_id": n, "pose": pose} for n, pose in enumerate(poses)
    )
    points = make_point_rows(
        {"frame_id": n % 5, "x": n / 17, "y": 3.3} for n in range(300)
    )
    traced = trace_free_space(
        make_points_df(session, points * 2), make_headers_df(session, headers)
    )
    assert re.search(r"rangepartitioning\(strip.*, 12\)", physical_plan(traced))
    assert_same_rows(traced, free_space(points, headers))


class DropEveryThirdBroker(FolderBroker):
    def send(self, messages, topics, batch):
        super().send(
            messages.filter("int(get_json_object(payload, '$.point_id')) % 3 > 0"),
            topics,
            batch,
        )


def test_retraction_rewrites_full_rows_without_shuffle(
    session, plans_writing, tmp_path
):
    store = PointStore(session, str(tmp_path))
    store.add(
        make_points_df(session, ({"frame_id": n % 2, "x": 50.0 * n} for n in range(8))),
        Batch("points"),
    )
    plans = plans_writing("point_id")
    store.retract_frames(make_points_df(session, [{"frame_id": 1}]))
    assert list(map(shuffles, plans)) == [0]
    assert store.points.read().count() == len(store.points.read().inputFiles()) == 4


def test_timestamp_check_scales_partitions_with_input_size(session, small_tasks):
    rows = (
        {"point_id": n << 14, "ts": NOON - timedelta(seconds=n % 2)} for n in range(600)
    )
    errors = find_timestamp_errors(make_points_df(session, rows))
    assert errors.rdd.getNumPartitions() == 12
    assert sorted(row.point_id >> 14 for row in errors.collect()) == list(
        range(1, 600, 2)
    )


def test_clustering_trains_on_all_rows_in_bounded_tasks(
    session, small_tasks, monkeypatch
):
    fit_calls, original_fit = [], KMeans.fit

    def fit_spy(estimator, training_df):
        fit_calls.append((training_df.count(), training_df.rdd.getNumPartitions()))
        return original_fit(estimator, training_df)

    monkeypatch.setattr(KMeans, "fit", fit_spy)
    df = session.range(600, numPartitions=1).selectExpr("id", "double(id % 2) AS value")
    assert (
        cluster_rows(df, "id", ["value"], clusters=2)
        .filter("squared_distance < 1e-12")
        .count()
        == 600
    )
    assert fit_calls == [(600, 12)]


def test_large_frame_is_split_across_tasks_in_one_shuffle(
    session, small_tasks, plans_writing, monkeypatch, tmp_path
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0, raising=False)
    points = StreamInputFolder(session, tmp_path / "p", POINT_SCHEMA)
    headers = StreamInputFolder(session, tmp_path / "h", HEADER_SCHEMA)
    edge_cases = [
        {"frame_id": 1 << 20},
        {"x": None},
        {"received_at": NOON + timedelta(hours=1)},
        {"frame_id": 2},
    ]
    points.add(make_points_df(session, make_point_rows([{}] * 300 + edge_cases) * 2))
    headers.add(
        make_headers_df(
            session,
            [{"declared_points": 300}, {"frame_id": 1 << 20, "declared_points": 1}],
        )
    )
    validator = FrameValidator(session, str(tmp_path / "gate"))
    plans = plans_writing("point_id")
    validator.start(
        points.stream(), headers.stream(), str(tmp_path / "checkpoint"), interval=None
    ).awaitTermination()
    assert shuffles(plans[-1]) == 1
    assert_same_rows(
        validator.released_points(), make_point_rows([{}] * 300 + edge_cases[:1])
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "gate/released").rglob("*.parquet")
        )
        < 100
    )


def test_large_batch_is_deduplicated_in_bounded_tasks(session, small_tasks, tmp_path):
    source = StreamInputFolder(session, tmp_path / "feed", POINT_SCHEMA)
    job = PointDeduplicator(session, str(tmp_path / "table"))
    source.add(make_points_df(session, make_point_rows([{}] * 600) * 2))
    job.start(
        source.stream(), str(tmp_path / "checkpoint"), interval=None
    ).awaitTermination()
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "table").rglob("*.parquet")
    ]
    assert sum(row_counts) == 600 and max(row_counts) <= 50


def test_majority_class_is_aggregated_in_bounded_tasks(session, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 500, raising=False)
    points = make_points_df(
        session,
        make_point_rows({"classification": (0, 1, 2, 2)[n % 4]} for n in range(3000))
        * 2,
    )
    voxels = majority_class(
        points, make_df(session, [{"class_id": 2, "class_name": "road"}], LEGEND_SCHEMA)
    )
    assert len(re.findall(r"hashpartitioning\(.*, 12\)", physical_plan(voxels))) == 2
    assert voxels.collect() == [("0_0_0", 3000, 2250, 2, "road", 2 / 3)]


def test_object_job_writes_full_rows_only_once(session, plans_writing, tmp_path):
    rows = make_point_rows([{}] * 10 + [{"x": None}])
    plans = plans_writing("intensity")
    result = build_object_table(
        make_points_df(session, rows + rows[-1:] * 5), str(tmp_path)
    )
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]
    assert result.counts == {
        "distinct": 11,
        "clean": 10,
        "quarantined": 1,
        "above_ground": 0,
        "objects": 0,
    }


def test_enriched_lines_are_compressed(spark, tmp_path):
    write_enriched(
        enrich(make_points_df(spark, ({"x": n / 7} for n in range(600)))),
        str(tmp_path / "lines"),
    )
    compressed = b"".join(
        file.read_bytes() for file in (tmp_path / "lines").glob("part-*")
    )
    assert len(compressed) < 600 * 100
    assert [
        tuple(json.loads(line)) for line in gzip.decompress(compressed).splitlines()
    ] == [FEATURE_FIELDS] * 600


@pytest.fixture
def open_files(monkeypatch) -> list[int]:
    """Capture each write's ``maxConcurrentOutputFileWriters``, the limit at which a task falls back to sorting rows."""
    limits, original_save = [], DataFrameWriter.save

    def save_spy(writer, *args, **options):
        limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return limits


def test_timestamp_validator_partitions_output_without_sorting(
    session, open_files, tmp_path
):
    source = StreamInputFolder(session, tmp_path / "feed", POINT_SCHEMA)
    source.add(make_points_df(session, [{}, {"ts": None}] * 20))
    validator = TimestampValidator(
        session, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    validator.start(
        source.stream(), str(tmp_path / "checkpoint"), interval=None
    ).awaitTermination()
    assert open_files[-1] > 2
    assert dict(validator.read().groupBy("accepted").count().collect()) == {
        True: 20,
        False: 20,
    }


def test_validation_partitions_output_without_sorting(session, open_files, tmp_path):
    output_df = write_clean_and_quarantine(
        make_points_df(session, [{}, {"x": None}] * 20), str(tmp_path / "out")
    )
    assert (
        open_files[-1] > 2
        and session.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )
    assert dict(output_df.groupBy("result").count().collect()) == {
        "clean": 20,
        "dirty": 20,
    }
