"""Read and write frames as PCD files (Point Cloud Data, version 0.7), one file per frame."""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.skew import (
    MAX_GROUP_ROWS,
    SkewedGroups,
    group_starts,
    map_groups,
)
from scanmill.sources import storage
from scanmill.sources.cloud_layout import (
    ASCII,
    LITTLE_ENDIAN,
    VERTEX,
    Element,
    Header,
    Property,
    iter_header_lines,
)
from scanmill.sources.cloud_scan import plan_splits, read_split, standard_columns
from scanmill.sources.files import RANGE_BYTES, arrow_schema, list_files, scan_files
from scanmill.workspace import materialize, new_work_folder

# Output file header and its matching record layout. Doubles avoid any loss of precision.
_HEADER_TEMPLATE = """\
# .PCD v0.7 - Point Cloud Data file format
VERSION 0.7
FIELDS x y z intensity classification
SIZE 8 8 8 8 4
TYPE F F F F I
COUNT 1 1 1 1 1
WIDTH {points}
HEIGHT 1
VIEWPOINT 0 0 0 1 0 0 0
POINTS {points}
DATA binary
"""
_RECORD_DTYPE = np.dtype(
    [
        ("x", "<f8"),
        ("y", "<f8"),
        ("z", "<f8"),
        ("intensity", "<f8"),
        ("classification", "<i4"),
    ]
)

_ENCODINGS = {"ascii": ASCII, "binary": LITTLE_ENDIAN}
_REQUIRED_ENTRIES = {"FIELDS", "SIZE", "TYPE", "POINTS"}
_FIELD_TYPES = {"I1", "I2", "I4", "I8", "U1", "U2", "U4", "U8", "F4", "F8"}
_CHUNK_SCHEMA = "frame_id bigint, first_id bigint, points bigint, location string"


def frame_path(frame_id: int) -> str:
    """Return a frame's relative path, such as ``012/345/12345678.pcd``.

    Sharding limits each folder to a thousand entries for up to a billion frames.
    """
    return (
        f"{frame_id // 10**6 % 1000:03d}/{frame_id // 1000 % 1000:03d}/{frame_id}.pcd"
    )


def write_frames(
    points: DataFrame, folder: str, max_rows: int = MAX_GROUP_ROWS
) -> None:
    """Write each frame to its :func:`frame_path` in ``point_id`` order, overwriting any existing file.

    Point fields must not be null. Rows with a null ``frame_id`` are skipped. Frames with more than ``max_rows`` rows
    are sorted and encoded in parallel, and only the encoded bytes are streamed into each frame's file.
    """
    root = storage.qualify_path(points.sparkSession, folder)

    def write_batch(frames: pa.Table, start_offsets: np.ndarray) -> pa.Table:
        records = _encode_points(frames)
        frame_ids = frames.select(["frame_id"]).take(start_offsets)
        for frame_id, frame in zip(
            frame_ids["frame_id"].to_pylist(), np.split(records, start_offsets[1:])
        ):
            _write_file(root, frame_id, len(frame), [frame.tobytes()])
        return frame_ids

    frame_points = points.filter(F.col("frame_id").isNotNull()).select(
        "frame_id", "point_id", *POINT_FIELDS
    )
    frames = SkewedGroups(frame_points, ["frame_id"], max_rows)
    files = map_groups(
        frames.ordinary,
        ["frame_id", "point_id"],
        write_batch,
        "frame_id bigint",
        frames.tasks,
    )
    if frames.crowded is not None:
        files = files.union(_write_in_chunks(frames.crowded, root))
    storage.create_folder(root)
    files.write.format("noop").save(mode="append")


def _write_in_chunks(points: DataFrame, root: str) -> DataFrame:
    temp_folder = new_work_folder(points.sparkSession, "pcd-pieces")
    chunk_schema = arrow_schema(_CHUNK_SCHEMA)

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[a:b]
            for batch in batches
            for a, b in pairwise([*group_starts(batch["frame_id"]), len(batch)])
        )
        for frame_id, frame_runs in groupby(
            runs, lambda run: run["frame_id"][0].as_py()
        ):
            first_run = next(frame_runs)
            first_id = first_run["point_id"][0].as_py()
            chunk = {
                "frame_id": frame_id,
                "first_id": first_id,
                "location": f"{temp_folder}/{frame_id}_{first_id}",
            }
            with storage.replacing(chunk["location"]) as sink:
                size_bytes = sum(
                    sink.write(_encode_points(run).tobytes())
                    for run in chain([first_run], frame_runs)
                )
            yield pa.RecordBatch.from_pylist(
                [chunk | {"points": size_bytes // _RECORD_DTYPE.itemsize}], chunk_schema
            )

    def stream_chunks(locations: list[str]) -> Iterator[bytes]:
        for location in locations:
            with storage.open_file(location) as source:
                while chunk := source.read(RANGE_BYTES):
                    yield chunk

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        manifest = chunks.sort_by("first_id").to_pydict()
        _write_file(
            root,
            manifest["frame_id"][0],
            sum(manifest["points"]),
            stream_chunks(manifest["location"]),
        )
        return chunks.select(["frame_id"])[:1]

    chunks = materialize(
        points.orderBy("frame_id", "point_id").mapInArrow(write_chunks, _CHUNK_SCHEMA)
    )
    return chunks.groupBy("frame_id").applyInArrow(merge_chunks, "frame_id bigint")


def _encode_points(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [points[name].to_numpy() for name in _RECORD_DTYPE.names],
            dtype=_RECORD_DTYPE,
        )
    )


def _write_file(
    root: str, frame_id: int, point_count: int, body: Iterable[bytes]
) -> None:
    with storage.replacing(f"{root}/{frame_path(frame_id)}") as sink:
        sink.write(_HEADER_TEMPLATE.format(points=point_count).encode())
        for chunk in body:
            sink.write(chunk)


def parse_header(source: pa.NativeFile) -> Header:
    """Parse the header of an ASCII or binary PCD file. Raises ``ValueError`` if it is invalid or unsupported."""
    entries = {}
    for tokens, offset in iter_header_lines(source):
        match tokens:
            case ["DATA", encoding] if (
                encoding in _ENCODINGS and entries.keys() >= _REQUIRED_ENTRIES
            ):
                vertex_element = Element(
                    VERTEX, int(entries["POINTS"][0]), _parse_fields(entries)
                )
                return Header(_ENCODINGS[encoding], [vertex_element], offset)
            case ["DATA", *_]:
                break
            case [keyword, _, *_]:
                entries[keyword] = tokens[1:]
    raise ValueError("not an ASCII or binary PCD header")


def _parse_fields(entries: dict[str, list[str]]) -> list[Property]:
    """Return one property per value, generating unique names for padding and a multi-valued field's extra values."""
    names, properties = entries["FIELDS"], []
    counts = entries.get("COUNT", ["1"] * len(names))
    for name, type_code, size, count in zip(
        names, entries["TYPE"], entries["SIZE"], counts, strict=True
    ):
        if type_code + size not in _FIELD_TYPES:
            raise ValueError(f"unknown type of field {name!r}")
        for index in range(int(count)):
            unique_name = f"{name} {len(properties)}" if index or name == "_" else name
            properties.append(Property(unique_name, type_code.lower() + size))
    return properties


def read_frames(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Scan the ``<frame_id>.pcd`` files under a folder using each file's own header. A corrupt file fails the scan."""

    def read_points(split: dict) -> Iterator[dict]:
        table, first_point_no, header = read_split(split, parse_header)
        position_cols = {
            "file_path": split["file_path"],
            "point_no": first_point_no + np.arange(len(table)),
        }
        yield position_cols | {
            "header_points": header.vertex.records
        } | standard_columns(table, POINT_FIELDS)

    frame_id = F.regexp_extract("file_path", r"(?:^|/)(-?[0-9]+)\.pcd$", 1).try_cast(
        "bigint"
    )
    splits = plan_splits(
        list_files(spark, folder).filter(frame_id.isNotNull()),
        parse_header,
        range_bytes,
    )
    fields_ddl = ", ".join(f"{name} double" for name in POINT_FIELDS)
    points = scan_files(
        splits,
        read_points,
        f"file_path string, point_no bigint, header_points bigint, {fields_ddl}",
    )
    return points.select(
        frame_id.alias("frame_id"), "point_no", "header_points", *POINT_FIELDS
    ).withColumn("classification", F.col("classification").try_cast("int"))
