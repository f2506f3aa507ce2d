import math
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scanmill.plans import convert
from scanmill.plans.remap import remap_clouds
from scanmill.sources import cloud_layout
from scanmill.sources.file_tables import FileTableWriter
from scanmill.sources.files import RANGE_BYTES, list_files
from scanmill.sources.ply import catalog_clouds, parse_header, stage_clouds
from scanmill.workspace import materialize
from tests import expected_uploads
from tests.awkward import make_ply_bytes, upload_files, write_files
from tests.brute_force import ply_vertices
from tests.support import assert_same_rows, collect_rows

FILES = upload_files()


@pytest.fixture(scope="module")
def upload_dir(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("uploads"), FILES)


@pytest.fixture(
    scope="module",
    params=[RANGE_BYTES, 701, 97],
    ids=["whole files", "split files", "tiny splits"],
)
def conversion(request, spark, upload_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tables")
    return (
        convert.convert_folder(
            spark, upload_dir, str(output_dir), range_bytes=request.param
        ),
        output_dir,
    )


def cloud(*x_values: float) -> bytes:
    return make_ply_bytes(
        "binary_little_endian",
        {"vertex": (["double x"], [(value,) for value in x_values])},
    )


def read_x_values(spark, table_path: Path) -> list[float]:
    return sorted(row.x for row in spark.read.parquet(str(table_path)).collect())


def test_report(conversion):
    assert_same_rows(
        convert.conversion_report(conversion[0]), expected_uploads.report(FILES)
    )


def test_vertices(conversion):
    assert_same_rows(
        convert.read_vertices(conversion[0]),
        expected_uploads.vertices(FILES),
        tolerance=0,
    )


def test_legends(conversion):
    assert_same_rows(
        convert.read_legends(conversion[0]), expected_uploads.legends(FILES)
    )


def test_color_scales(conversion):
    assert_same_rows(
        convert.read_color_scales(conversion[0]), expected_uploads.color_scales(FILES)
    )


@pytest.mark.parametrize("encoding", ["ascii", "binary_big_endian"])
def test_table_preserves_all_properties_and_types(conversion, encoding):
    part_files = sorted((conversion[1] / encoding / "mesh.parquet").iterdir())
    table = pa.concat_tables(map(pq.read_table, part_files))
    assert_same_rows(table, ply_vertices(FILES[f"{encoding}/mesh.ply"]), tolerance=0)
    assert [str(table[name].type) for name in ("x", "y", "pulse", "tilt")] == [
        "float",
        "double",
        "uint32",
        "int8",
    ]
    assert (
        pq.read_metadata(max(part_files, key=lambda file: file.stat().st_size))
        .row_group(0)
        .column(0)
        .compression
        == "SNAPPY"
    )


def test_corrupt_file_leaves_no_partial_output(conversion):
    for table in (
        "words.parquet",
        "ascii/cut.parquet",
        "cut_colorscale.parquet",
        "words_metadata.parquet",
    ):
        assert not list((conversion[1] / table).glob("*"))


def test_decodes_handwritten_binary_ply(spark, tmp_path):
    header = b"ply\nformat binary_big_endian 1.0\nelement vertex 2\nproperty float32 x\nproperty uint8 red\nend_header\n"
    input_dir = write_files(
        tmp_path / "in",
        {"a.ply": header + b"\x3f\xc0\x00\x00\xff" + b"\xff\x80\x00\x00\x0a"},
    )
    rows = (
        convert.read_points(
            convert.convert_folder(spark, input_dir, str(tmp_path / "out"))
        )
        .orderBy("vertex_no")
        .collect()
    )
    assert [(row.x, row.red, row.y) for row in rows] == [
        (1.5, 255, None),
        (-math.inf, 10, None),
    ]


def test_output_path_collision_writes_separate_tables(spark, tmp_path, caplog):
    for values in ([1, 2], [3]):
        input_dir = write_files(
            tmp_path / "in", {"a_metadata.ply": cloud(*values), "a.txt": b"Road 1"}
        )
        convert.convert_folder(spark, input_dir, str(tmp_path / "out"))
        assert read_x_values(spark, tmp_path / "out/a_metadata.parquet") == values
        assert spark.read.parquet(
            str(tmp_path / "out/a.txt/a_metadata.parquet")
        ).collect() == [(1, "Road")]
    assert "a.txt/a_metadata.parquet" in caplog.text


@pytest.mark.parametrize("quads, walks", [((), 0), ((3000,), 1)])
def test_faces_are_scanned_sequentially_only_where_record_length_changes(quads, walks):
    faces = (
        ["list uchar int corners"],
        [([1, 2, 3, 4] if n in quads else [1, 2, 3],) for n in range(20_000)],
    )
    source = pa.BufferReader(
        make_ply_bytes(
            "binary_big_endian", {"face": faces, "vertex": (["double x"], [(7,)])}
        )
    )
    with mock.patch.object(
        cloud_layout, "_walk_records", wraps=cloud_layout._walk_records
    ) as walk_spy:
        splits = list(cloud_layout.cut(source, parse_header(source), 0, source.size()))
    assert (splits, walk_spy.call_count) == (
        [(source.size() - 8, source.size(), 1)],
        walks,
    )


def test_parses_arbitrarily_long_header():
    data = make_ply_bytes(
        "ascii",
        {"vertex": (["int x"], [])},
        note="\ncomment ".join(["x" * 100_000] * 400),
    )
    assert parse_header(pa.BufferReader(data)).body_start == len(data)


def test_task_retries_are_idempotent(spark, tmp_path):
    files = list_files(
        spark, write_files(tmp_path / "in", {"a.ply": cloud(*range(100))})
    )
    writer = FileTableWriter(f"file://{tmp_path}/out", convert.CLOUD)
    staging_df = stage_clouds(files, writer, range_bytes=200)
    staging_df.collect()
    commit_df = writer.commit(materialize(staging_df))
    assert commit_df.collect() == commit_df.collect()
    staging_df.collect()
    assert read_x_values(spark, tmp_path / "out" / "a.parquet") == list(range(100))


def test_rerun_overwrites_only_tables_for_its_input_files(spark, tmp_path):
    output_dir = tmp_path / "out"
    large_ply = cloud(*range(100))
    first_dir = write_files(
        tmp_path / "first",
        {"shrinks.ply": large_ply, "breaks.ply": large_ply, "stays.ply": cloud(7)},
    )
    convert.convert_folder(spark, first_dir, str(output_dir), range_bytes=200)
    assert len(list((output_dir / "shrinks.parquet").iterdir())) > 1

    second_dir = write_files(
        tmp_path / "second", {"shrinks.ply": cloud(1, 2), "breaks.ply": large_ply[:-1]}
    )
    convert.convert_folder(spark, second_dir, str(output_dir), range_bytes=200)
    assert read_x_values(spark, output_dir / "shrinks.parquet") == [1, 2]
    assert read_x_values(spark, output_dir / "breaks.parquet") == []
    assert read_x_values(spark, output_dir / "stays.parquet") == [7]


@pytest.mark.parametrize(
    "files, flag",
    [({"a.ply": cloud(1), "b.txt": b"a b"}, True), ({"b.txt": b"a 1"}, False)],
)
def test_success_flag_depends_only_on_point_clouds(spark, tmp_path, files, flag):
    results = convert.convert_folder(
        spark, write_files(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert {
        row["all_clouds_converted"]
        for row in collect_rows(convert.conversion_report(results))
    } == {flag}


@pytest.mark.parametrize("entries_per_walk", [1, 10_000])
def test_listing_finds_all_files_regardless_of_batch_size(
    spark, upload_dir, entries_per_walk
):
    listing = collect_rows(
        list_files(spark, upload_dir, entries_per_walk=entries_per_walk)
    )
    assert sorted((row["file_path"], row["size_bytes"]) for row in listing) == sorted(
        (path, len(data)) for path, data in FILES.items()
    )


def test_listing_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_files(spark, str(tmp_path / "missing"))


def test_catalog(spark, upload_dir):
    assert_same_rows(
        catalog_clouds(convert.CLOUD.select(list_files(spark, upload_dir))),
        expected_uploads.catalog(FILES),
    )


def test_remapping(spark, upload_dir, tmp_path):
    report = remap_clouds(spark, upload_dir, str(tmp_path / "clean"))
    assert_same_rows(report, expected_uploads.remapped_points(FILES))
    output_rows = (
        spark.read.parquet(str(tmp_path / "clean"))
        .filter("file_path = 'national.ply'")
        .orderBy("vertex_no")
        .collect()
    )
    assert [(row.x, row.y, row.z, row.intensity) for row in output_rows] == [
        (n, 0, 1, n * 9000) for n in range(8)
    ]
