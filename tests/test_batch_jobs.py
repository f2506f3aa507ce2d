from collections import Counter

import pytest

from scanmill.operators.features import enrich
from scanmill.plans.refresh import UploadRefresh
from scanmill.plans.voxelize import check_input_schema, profile_lines, voxelize_lines
from scanmill.queries.features import (
    brightness_histogram,
    distance_range_filter,
    preview_enriched_points,
)
from scanmill.queries.shared import load_valid_points
from scanmill.queries.voxels import downsample_valid_points
from scanmill.sources.enriched_lines import (
    FEATURE_FIELDS,
    FEATURE_TYPES,
    write_enriched,
)
from tests import brute_force, expected_uploads
from tests.awkward import upload_files, write_files
from tests.support import Stop, assert_same_rows, fail_on_commit, read_table_rows


@pytest.fixture
def records(data_dir) -> list[dict]:
    return brute_force.enriched_records(read_table_rows(data_dir, "enriched_lines"))


@pytest.fixture
def lines_path(data_dir, tmp_path) -> str:
    lines = (
        row["json_text"].replace("\n", "\t").replace("\r", "\t")
        for row in read_table_rows(data_dir, "enriched_lines")
    )
    (tmp_path / "points.jsonl").write_text("\n".join(lines), encoding="utf-8")
    return str(tmp_path / "points.jsonl")


def test_voxel_job_overwrites_table_and_reports_stage_counts(
    spark, records, lines_path, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "voxels"))
    result = voxelize_lines(spark, lines_path, str(tmp_path / "voxels"))
    assert_same_rows(result.table, brute_force.voxel_table(records), tolerance=1e-12)
    profile = brute_force.profile(records)
    assert (result.loaded_records, result.processed_records) == (
        profile["loaded_rows"],
        profile["located_rows"],
    )
    assert (result.voxels, len(result.preview)) == (
        profile["unique_voxels"],
        min(20, len(records)),
    )


def test_profile(spark, records, lines_path):
    assert_same_rows(profile_lines(spark, lines_path), [brute_force.profile(records)])


def test_input_schema_is_inferred_from_all_lines(spark, data_dir, lines_path):
    objects = (
        brute_force.parse_json_object(row["json_text"])
        for row in read_table_rows(data_dir, "enriched_lines")
    )
    expected = brute_force.field_report(
        [obj for obj in objects if obj is not None], FEATURE_TYPES
    )
    assert_same_rows(check_input_schema(spark, lines_path), expected)


def test_schema_check_warns_on_renamed_and_mistyped_fields(spark, tmp_path, caplog):
    lines = [
        '{"pos_x": 1, "y": "2", "z": 1e2, "red": "a", "\\u0072ed": 3, "blue": 9223372036854775808}',
        "{}",
        "[1]",
    ]
    (tmp_path / "points.jsonl").write_text("\n".join(lines))
    report = {
        row.field_name: row[1:]
        for row in check_input_schema(spark, str(tmp_path)).collect()
    }
    expected_types = {
        "x": None,
        "pos_x": "bigint",
        "z": "double",
        "red": "bigint",
        "blue": "double",
    }
    assert {name: report[name][0] for name in expected_types} == expected_types
    assert report["y"] == ("string", 1, 0, 1, "mistyped")
    assert all(
        message in caplog.text
        for message in ("'x' is missing", "'pos_x' is unexpected", "'y' is mistyped")
    )


def test_brightness_histogram(spark, data_dir, records):
    assert dict(brightness_histogram(spark, data_dir).collect()) == Counter(
        record["brightness_class"] for record in records
    )


def test_preview(spark, data_dir, records):
    expected = [
        {name: record.get(name) for name in ("line_id", "malformed", *FEATURE_FIELDS)}
        for record in records
    ]
    assert_same_rows(
        preview_enriched_points(spark, data_dir),
        sorted(expected, key=lambda row: row["line_id"])[:20],
    )


def test_distance_ranges(spark, data_dir, records):
    records_with_distance = [
        record for record in records if "distance_from_origin" in record
    ]
    profile = brute_force.profile(records)
    expected = [
        {name: record.get(name) for name in ("line_id", *"xyz", "distance_from_origin")}
        | {"range_name": label, "low": low, "high": high}
        for label, low, high in (
            ("own", profile["min_distance"], profile["max_distance"]),
            ("given", 5.0, 100.0),
        )
        for record in records_with_distance
        if low <= record["distance_from_origin"] <= high
    ]
    assert_same_rows(distance_range_filter(spark, data_dir), expected)


def test_voxel_job_reads_enrichment_output(spark, datasets, tmp_path):
    write_enriched(
        enrich(load_valid_points(spark, datasets["awkward"])), str(tmp_path / "lines")
    )
    result = voxelize_lines(spark, str(tmp_path / "lines"), str(tmp_path / "voxels"))
    assert_same_rows(
        result.table,
        downsample_valid_points(spark, datasets["awkward"]),
        tolerance=1e-12,
    )


def make_cloud_bytes(*vertices: str) -> bytes:
    """Build an ASCII PLY point cloud without intensity or colours. Each vertex has x, y, z and a classification."""
    properties = (f"property float {name}" for name in (*"xyz", "classification"))
    header = [
        "ply",
        "format ascii 1.0",
        f"element vertex {len(vertices)}",
        *properties,
        "end_header",
    ]
    return "\n".join([*header, *vertices, ""]).encode()


@pytest.mark.parametrize("stop_at", ["quarantine/batch=", "features/batch="])
def test_refresh_processes_each_upload_exactly_once(spark, tmp_path, stop_at):
    files = upload_files()
    first_batch = dict(list(files.items())[::2])
    refresh = UploadRefresh(
        spark, write_files(tmp_path / "in", first_batch), str(tmp_path / "lake")
    )
    with fail_on_commit(stop_at), pytest.raises(Stop):
        refresh.run()
    write_files(tmp_path / "in", files)
    assert refresh.run() == 2

    paths_before = sorted((tmp_path / "lake").rglob("*"))
    assert (
        refresh.run() is None and sorted((tmp_path / "lake").rglob("*")) == paths_before
    )
    expected = expected_uploads.file_features(
        files, lambda path: 1 if path in first_batch else 2
    )
    assert_same_rows(refresh.features(), expected)
    assert refresh.points().count() == sum(row["clean_points"] for row in expected)
    assert refresh.quarantine().count() == sum(
        row["vertices"] - row["clean_points"] for row in expected
    )
