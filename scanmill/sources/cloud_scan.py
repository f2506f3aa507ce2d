"""Scan point-cloud files in parallel, splitting large files across tasks and grouping small files into one task."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.color import CHANNELS
from scanmill.functions.rules import POINT_FIELDS
from scanmill.sources import cloud_layout, storage
from scanmill.sources.cloud_layout import Header, Span
from scanmill.sources.files import (
    RANGE_BYTES,
    split_into_byte_ranges,
    map_files,
    estimate_task_count,
)

HeaderParser = Callable[[pa.NativeFile], Header]

STANDARD_FIELDS = (*POINT_FIELDS, *CHANNELS)
STANDARD_SCHEMA = ", ".join(f"{name} double" for name in STANDARD_FIELDS)
OTHER_SCHEMA = "other_names array<string>, other_values array<double>"

_SPLIT_SCHEMA = "file_path string, location string, start bigint, stop bigint, records bigint, error string"


class Vertices(NamedTuple):
    """A split's decoded vertices, the index of its first vertex within the file, and the file header."""

    table: pa.Table
    first_no: int
    header: Header


def plan_splits(
    files: DataFrame, parse_header: HeaderParser, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per independently decodable input split, numbered by ``part_no`` within each file."""
    ranges = split_into_byte_ranges(files, range_bytes)
    num_ranges, total_bytes, max_file_bytes = ranges.agg(
        F.count("*"), F.sum(F.col("stop") - F.col("start")), F.max("size_bytes")
    ).first()
    num_tasks = estimate_task_count(files.sparkSession, num_ranges, total_bytes or 0)
    is_small = F.col("size_bytes") <= range_bytes
    splits = ranges.filter(is_small).select(
        "file_path", "location", "start", "stop", F.lit(0).alias("part_no")
    )
    if num_ranges and max_file_bytes > range_bytes:
        large_file_splits = _split_large_files(
            ranges.filter(~is_small).repartition(num_tasks), parse_header
        )
        splits = splits.unionByName(large_file_splits, allowMissingColumns=True)
    return splits.repartition(num_tasks)


def _split_large_files(ranges: DataFrame, parse_header: HeaderParser) -> DataFrame:
    """Count the records in each byte range in parallel, then derive each split's record offset from a running sum."""

    def split_range(byte_range: dict) -> Iterator[dict]:
        try:
            with storage.open_file(byte_range["location"]) as source:
                spans = list(
                    cloud_layout.cut(
                        source,
                        parse_header(source),
                        byte_range["start"],
                        byte_range["stop"],
                    )
                )
        except ValueError as error:
            yield byte_range | {"error": str(error)}
        else:
            yield from (byte_range | span._asdict() for span in spans)

    file_window = Window.partitionBy("file_path").orderBy("start", "stop")
    return map_files(ranges, split_range, _SPLIT_SCHEMA).withColumns(
        {
            "part_no": F.row_number().over(file_window) - 1,
            "records_before": F.sum("records").over(file_window) - F.col("records"),
        }
    )


def read_split(split: dict, parse_header: HeaderParser) -> Vertices:
    """Decode one split produced by :func:`plan_splits`.

    Malformed files raise ``ValueError``. Storage errors raise ``OSError``, which should propagate so Spark retries.
    """
    if split.get("error"):
        raise ValueError(split["error"])
    with storage.open_file(split["location"]) as input_file:
        if split.get("records") is None:
            source = pa.BufferReader(input_file.read_buffer())
            header = parse_header(source)
            (span,) = cloud_layout.cut(source, header, 0, source.size())
        else:
            source, header = input_file, parse_header(input_file)
            span = Span(split["start"], split["stop"], split["records"])
        first_index, table = cloud_layout.decode(
            source, header, span, split.get("records_before") or 0
        )
    return Vertices(table, first_index, header)


def standard_columns(
    table: pa.Table,
    fields: Sequence[str] = STANDARD_FIELDS,
    stand_ins: Mapping[str, str] | None = None,
) -> dict:
    """Return the standard fields as doubles, with nulls for any that the point cloud does not declare as scalars.

    ``stand_ins`` maps a standard field to the fallback property to use when that field is missing.
    """
    scalars, columns = _scalar_names(table), {}
    for name in fields:
        source = name if name in scalars else (stand_ins or {}).get(name)
        columns[name] = (
            _column_as_float64(table, source)
            if source in scalars
            else pa.nulls(len(table), pa.float64())
        )
    return columns


def extract_other_columns(table: pa.Table) -> dict:
    """Return the names of the non-standard scalar properties in header order, and their values as doubles."""
    names = [name for name in _scalar_names(table) if name not in STANDARD_FIELDS]
    values = np.array(
        [_column_as_float64(table, name) for name in names], np.float64
    ).T.ravel()
    return {
        "other_names": pa.array([names], pa.list_(pa.string())).take(
            np.zeros(len(table), np.int8)
        ),
        "other_values": pa.ListArray.from_arrays(
            np.arange(len(table) + 1) * len(names), values
        ),
    }


def _scalar_names(table: pa.Table) -> list[str]:
    return [field.name for field in table.schema if not pa.types.is_list(field.type)]


def _column_as_float64(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.float64, copy=False)
