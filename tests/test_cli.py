"""End-to-end tests of the CLI commands, chained as a user would run them."""

import pytest

from scanmill.cli import main
from scanmill.sources.versioned_table import VersionedTable
from tests.awkward import make_ply_bytes, write_files
from tests.support import make_headers_df, make_points_df

PROPERTIES = [
    "double x",
    "double y",
    "double z",
    "int intensity",
    "uchar classification",
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_from_uploads_to_voxels(spark, run, tmp_path):
    cloud = make_ply_bytes(
        "ascii",
        {
            "vertex": (
                PROPERTIES,
                [(1, 2, 3, 10, 1), (4, 5, 6, 70_000, 1), (7, 8, 9, 10, 40)],
            )
        },
    )
    write_files(tmp_path / "in", {"a.ply": cloud, "classes.txt": b"Road 1"})
    for command in (
        "convert @in @parquet",
        "catalog @in @catalog",
        "publish @parquet --topics-dir @topics",
        "clean @clean @dirty --topics-dir @topics --checkpoint @cleaner --once",
        "reclean @clean @dirty --intensity 0 131071",
        "compact @clean @archive",
        "enrich @clean @enriched",
        "profile @enriched",
        "run-all @in @all-in-one",
        "voxelize @enriched @voxels --size 0.5",
        "stream-voxels @map --topics-dir @topics --checkpoint @mapper --once --classes 40",
    ):
        assert run(command) == 0, command
    assert sorted(
        row.voxel_id for row in spark.read.parquet(f"{tmp_path}/voxels").collect()
    ) == ["2_4_6", "8_10_12"]
    assert spark.read.parquet(f"{tmp_path}/archive").count() == 2
    assert [
        row.voxel_x for row in VersionedTable(spark, f"{tmp_path}/map").read().collect()
    ] == [70]


def test_corrupt_cloud_fails_conversion(run, tmp_path):
    write_files(tmp_path / "in", {"a.ply": b"ply"})
    assert run("convert @in @parquet") == run("run-all @in @voxels") == 1


def test_missing_field_fails_schema_check(run, tmp_path):
    write_files(tmp_path / "in", {"points.jsonl": b'{"x": 1}'})
    assert run("check-schema @in") == 1


@pytest.mark.parametrize(
    "command, table",
    [
        ("stream-quality @points @out", "out"),
        ("stream-dedupe @points @out", "out"),
        ("stream-frames @points @headers @out", "out/released"),
        ("stream-sessions @headers @out", "out/sessions"),
    ],
)
def test_streaming_commands_read_plain_parquet_directories(
    spark, run, tmp_path, command, table
):
    make_points_df(spark, [{}]).write.parquet(f"{tmp_path}/points")
    make_headers_df(spark, [{"declared_points": 1}]).write.parquet(
        f"{tmp_path}/headers"
    )
    assert run(f"{command} --checkpoint @checkpoint --once") == 0
    assert VersionedTable(spark, f"{tmp_path}/{table}").read().count() == 1


def test_runs_query_by_name(spark, run, datasets, tmp_path):
    assert (
        run(f"query {datasets['sample']} first_rejected_points --output-dir @out") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
