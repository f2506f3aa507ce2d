"""Test table versioning, idempotent batch writes and recovery from interrupted writes."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scanmill.functions.grid import voxel_id, voxel_indices
from scanmill.operators import skew
from scanmill.operators.features import enrich
from scanmill.operators.frames import find_corrupt_frames
from scanmill.operators.validation import valid_points
from scanmill.operators.voxels import FEATURE_MEANS, downsample
from scanmill.plans.frame_catalog import FrameCatalog
from scanmill.plans.quarantine import write_clean_and_quarantine
from scanmill.plans.tiled_table import TiledTable
from scanmill.plans.voxel_store import SHARD_COLUMN, PointStore, VoxelStore
from scanmill.queries.lake import FRAME_CATALOG_SQL, retract_corrupt_frames
from scanmill.queries.shared import load_valid_points
from scanmill.sources import pcd, storage
from scanmill.sources.batch_folder import Batch, BatchFolder
from scanmill.sources.dataset import load
from scanmill.sources.versioned_table import VersionedTable
from scanmill.workspace import LoopState, shared_folder
from tests.support import (
    Stop,
    assert_same_rows,
    counting_passes,
    make_points_df,
    collect_rows,
    count_rows_on_disk,
    run_sql,
    session_with,
    fail_on_commit,
)


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_earlier_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), F.col("id") % 2)
    assert [table.overwrite(spark.range(size)) for size in (3, 0, 1)] == [1, 2, 3]
    assert [ids(table.read(version)) for version in (1, 2, None)] == [
        [0, 1, 2],
        [],
        [0],
    ]
    with pytest.raises(FileNotFoundError):
        table.read(4)


def test_interrupted_write_does_not_commit_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(1), Batch("job", 0))
    with fail_on_commit("versions/"), pytest.raises(Stop):
        table.append(spark.range(1, 3), Batch("job", 1))
    assert ids(table.read()) == [0]
    for _ in range(2):
        table.append(spark.range(1, 3), Batch("job", 1))
    assert (table.latest_version(), ids(table.read())) == (2, [0, 1, 2])


def test_repeated_appends_compact_shard_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for i in range(20):
        table.append(spark.range(i, i + 1))
    assert ids(table.read()) == list(range(20)) and len(table.read().inputFiles()) < 10


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    folder.append(spark.range(2), Batch("job", 0))
    with fail_on_commit("batch="), pytest.raises(Stop):
        folder.append(spark.range(2, 4), Batch("job", 1))
    assert ids(spark.read.parquet(str(tmp_path))) == [0, 1]
    for _ in range(2):
        folder.append(spark.range(2, 4), Batch("job", 1))
    assert ids(folder.read("id bigint")) == [0, 1, 2, 3]


def test_incremental_merge_matches_full_rebuild_regardless_of_batch_order(
    spark, datasets, tmp_path
):
    points_df = enrich(load_valid_points(spark, datasets["awkward"])).withColumn(
        "part", F.expr("int(pmod(point_id, 3))")
    )
    store = VoxelStore(spark, str(tmp_path), FEATURE_MEANS, last_batch="int")
    for batch_id in (2, 0, 2, 1, 0):
        store.add(
            points_df.filter(F.col("part") == batch_id),
            Batch("points", batch_id),
            last_batch=F.lit(batch_id),
        )
    counts_df = points_df.groupBy(*voxel_indices()).agg(
        F.count("*").alias("points"), F.max("part").alias("last_batch")
    )
    expected_df = downsample(points_df).join(
        counts_df.select(voxel_id(), "points", "last_batch"), "voxel_id"
    )
    assert_same_rows(store.read(), expected_df)


def test_small_upserts_do_not_rewrite_large_shard(spark, tmp_path):
    store = VoxelStore(spark, str(tmp_path))
    base_points = (
        {"x": n % 200 / 10, "y": n // 200 / 10 + n / 1e6} for n in range(20_000)
    )
    store.add(make_points_df(spark, base_points), Batch("map"))
    base_files = set(store.table.read().inputFiles())
    for batch_id in range(9):
        store.add(
            make_points_df(spark, [{"x": 0.0}, {"x": 50.0 + batch_id}]),
            Batch("frames", batch_id),
        )
    assert count_rows_on_disk(tmp_path) == 20_000 + 8 * 2 + 10
    assert (
        base_files < set(store.table.read().inputFiles())
        and len(store.table.superseded_paths(before_version=10)) == 8
    )
    assert tuple(store.read().agg(F.count("*"), F.max("points")).first()) == (
        20_009,
        10,
    )


def test_frame_catalog_is_independent_of_batch_order(spark, datasets, tmp_path):
    headers_df = load(spark, datasets["awkward"], "frame_headers")
    catalog = FrameCatalog(spark, str(tmp_path))
    for batch_id in (2, 0, 2, 1):
        catalog.add(
            headers_df.filter(F.floor(F.col("header_id") / 400) == batch_id),
            Batch("headers", batch_id),
        )
    assert_same_rows(catalog.read(), run_sql(FRAME_CATALOG_SQL, datasets["awkward"]))


def test_retraction_is_resumable_and_idempotent(spark, tmp_path):
    rows = [
        {"frame_id": 1, "x": 0.01},
        {"frame_id": None, "x": 0.03},
        {"frame_id": 1, "x": 500.0},
        {"frame_id": 2, "x": 7.0},
    ]
    store = PointStore(spark, str(tmp_path))
    frames_df = make_points_df(spark, [{"frame_id": 1}])
    store.add(make_points_df(spark, rows), Batch("points"))
    with fail_on_commit("points/versions/"), pytest.raises(Stop):
        store.retract_frames(frames_df)

    changed_voxels = {
        row.voxel_id: (row.removed_points, row.points, row.mean_x)
        for row in store.retract_frames(frames_df).collect()
    }
    assert changed_voxels == {"0_0_0": (1, 1, 0.03), "5000_0_0": (1, 0, None)}
    version = store.points.latest_version()
    assert (
        store.retract_frames(frames_df).isEmpty()
        and store.points.latest_version() == version
    )
    assert ids(store.points.read()) == [2, 4]
    assert {row.voxel_id: row.mean_x for row in store.voxels.read().collect()} == {
        "0_0_0": 0.03,
        "70_0_0": 7.0,
    }


def test_retraction_prunes_unaffected_shards_and_scans_voxels_once(spark, tmp_path):
    rows = [
        {"frame_id": 1},
        {"frame_id": 1, "z": None},
        {"frame_id": 2},
        {"frame_id": 2, "x": 500.0},
    ]
    make_points_df(spark, rows).write.parquet(str(tmp_path / "lidar_points.parquet"))
    with counting_passes() as count_scans:
        assert retract_corrupt_frames(spark, str(tmp_path)).collect() == [
            ("0_0_0", 1, 1, 0.0, 0.0, 0.0, 100.0)
        ]
    assert [
        count_scans(path) for path in ("/points/data/", "/voxels/data/", "_shard=5_0")
    ] == [2, 1, 0]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_retraction_with_precomputed_shards_updates_all_affected_shards(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    session = session_with(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Synthetic invalid data: frame 2 is 10% invalid, which is within the threshold, and frame 3 has no valid rows.
    rows = [
        *(
            {"frame_id": 1, "x": x}
            for x in (99.94, 99.96, -0.06, math.nan, -math.inf, 1e300, None)
        ),
        *[{"frame_id": 1, "point_id": 50}] * 2,
        *[{"frame_id": 2, "point_id": 60, "x": 99.96}] * 9,
        *(
            {"frame_id": frame_id, "x": 700.0, "intensity": -1.0}
            for frame_id in (2, 3, None)
        ),
        {"frame_id": None, "point_id": 70},
    ]
    store = PointStore(session, str(tmp_path))
    points_df = make_points_df(session, rows)
    store.add(valid_points(points_df), Batch("points"))
    frames_df = find_corrupt_frames(
        store.with_district(points_df), places=[SHARD_COLUMN]
    )

    changed_voxels = {
        row[:3] for row in store.retract_frames(frames_df, located=True).collect()
    }
    assert changed_voxels == {
        ("999_0_0", 1, 0),
        ("1000_0_0", 1, 9),
        ("-1_0_0", 1, 0),
        ("0_0_0", 2, 1),
    }
    assert store.retract_frames(frames_df, located=True).isEmpty()
    assert (store.points.latest_version(), store.voxels.table.latest_version()) == (
        2,
        2,
    )
    assert ids(store.points.read()) == [60] * 9 + [70]
    assert {row[:2] for row in store.voxels.read().collect()} == {
        ("1000_0_0", 9),
        ("0_0_0", 1),
    }


def test_retraction_handles_duplicate_null_and_unknown_frame_ids(spark, tmp_path):
    store = PointStore(spark, str(tmp_path))
    store.add(
        make_points_df(spark, ({"frame_id": frame_id} for frame_id in (1, None, 2))),
        Batch("points"),
    )
    changed_df = store.retract_frames(
        make_points_df(spark, ({"frame_id": frame_id} for frame_id in (1, 1, None, 9)))
    )
    assert [row[:3] for row in changed_df.collect()] == [("0_0_0", 2, 1)] and ids(
        store.points.read()
    ) == [3]


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    table = TiledTable(spark, str(tmp_path))
    points_df = make_points_df(spark, [{"x": -0.5}, {"x": 100.0}])
    table.append(points_df.select("x", "y"))
    initial_files = set(table.read().inputFiles())
    table.append(points_df.select("x", "y", "red"))
    assert initial_files < set(table.read().inputFiles())
    assert {(row.x, row.red) for row in table.read_tile(-1, 0).collect()} == {
        (-0.5, None),
        (-0.5, 10),
    }
    assert table.read_tile(5, 5).isEmpty()
    with pytest.raises(ValueError, match="red"):
        table.append(points_df.select("x", "y", F.lit("crimson").alias("red")))


def test_clean_and_quarantine_outputs_preserve_all_columns(spark, tmp_path):
    points_df = make_points_df(spark, [{}, {"intensity": -1.0}])
    write_clean_and_quarantine(points_df, str(tmp_path / "out"))
    (quarantined_row,) = collect_rows(
        spark.read.parquet(str(tmp_path / "out" / "result=dirty"))
    )
    assert quarantined_row == collect_rows(points_df.filter("point_id = 2"))[0] | {
        "reason": "intensity_out_of_range"
    }
    assert ids(spark.read.parquet(str(tmp_path / "out" / "result=clean"))) == [1]


def test_rewriting_frame_overwrites_its_pcd_file(spark, tmp_path):
    pcd.write_frames(
        make_points_df(spark, [{"frame_id": 1}, {"frame_id": 1}, {"frame_id": -2}]),
        str(tmp_path),
    )
    pcd.write_frames(make_points_df(spark, [{"frame_id": 1, "x": 0.1}]), str(tmp_path))
    assert sorted(tmp_path.rglob("*.*")) == [
        tmp_path / "000/000/1.pcd",
        tmp_path / "999/999/-2.pcd",
    ]
    assert sorted(
        (row.frame_id, row.x) for row in pcd.read_frames(spark, str(tmp_path)).collect()
    ) == [(-2, 0.0), (1, 0.1)]


def test_reads_third_party_pcd_files_using_header_schema(spark, tmp_path: Path):
    header = "VERSION .7\nFIELDS z normal _ x\nSIZE 4 4 1 8\nTYPE F F U F\nCOUNT 1 2 1 1\nPOINTS 1\nDATA ascii\n"
    (tmp_path / "7.pcd").write_text(f"{header}1.5 0 0 9 2.25\n")
    (row,) = pcd.read_frames(spark, str(tmp_path)).collect()
    assert tuple(row) == (7, 0, 1, 2.25, None, 1.5, None, None)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.advance(spark.range(3))
    second_df = state.advance(first_df.select(F.col("id") + 1))
    assert ids(second_df) == [1, 2, 3] and not any(
        map(storage.exists, first_df.inputFiles())
    )
