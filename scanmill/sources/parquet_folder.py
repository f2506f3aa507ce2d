"""Read a folder of Parquet tables with unrelated schemas, serializing each row as JSON.

Each table keeps exactly its own columns. Schema merging would turn missing keys into nulls, which validation treats
differently, and one scan per schema would not scale to thousands of schemas. Instead, row groups are distributed
across tasks, and each is encoded column by column using its own schema.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmill.functions.numeric import null_to_false
from scanmill.sources import storage
from scanmill.sources.arrow_json import encode_json_objects
from scanmill.sources.files import (
    list_files,
    map_files,
    scan_files,
    repartition_by_size,
)
from scanmill.workspace import materialize

# Sentinel position for file-level errors. It sorts before every row.
WHOLE_FILE_POSITION = -(2**63)

_ROW_GROUP_SCHEMA = "file_name string, location string, row_group int, rows bigint, size_bytes bigint, error string"
_ROW_SCHEMA = "file_name string, position bigint, payload string, error string"


class _UnreadableFileError(Exception):
    """Raised when a file cannot be read and retrying would not help."""


class _ErrorTrackingFile:
    """File wrapper that records storage errors, which Arrow reports with the same ``OSError`` as a corrupt page."""

    def __init__(self, source: pa.NativeFile):
        self._source, self.fault = source, None

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._source.read(size)
        except OSError as error:
            self.fault = error
            raise

    def seek(self, position: int, whence: int = 0) -> int:
        return self._source.seek(position, whence)

    def tell(self) -> int:
        return self._source.tell()

    @property
    def closed(self) -> bool:
        return self._source.closed


@contextmanager
def _open_parquet_file(location: str) -> Iterator[pq.ParquetFile]:
    """Open a Parquet file, raising ``_UnreadableFileError`` if it is missing, inaccessible or corrupt.

    Transient storage errors propagate as ``OSError`` so that Spark retries the task.
    """
    try:
        source = storage.open_file(location)
    except (FileNotFoundError, PermissionError) as error:
        raise _UnreadableFileError(error) from error
    with source:
        tracked_file = _ErrorTrackingFile(source)
        try:
            yield pq.ParquetFile(pa.PythonFile(tracked_file, "r"))
        except (pa.ArrowException, OSError) as error:
            if tracked_file.fault or isinstance(error, MemoryError):
                raise
            raise _UnreadableFileError(error) from error


def list_row_groups(
    spark: SparkSession, folder: str, recursive: bool = False
) -> DataFrame:
    """List the row groups of each ``*.parquet`` table in a folder, with their table row offsets as ``rows_before``.

    A table is a single file or a folder of part files. An unreadable footer produces a row with an ``error``.
    """
    files = list_files(spark, folder, max_depth=None if recursive else 1)
    parts = files.withColumn(
        "file_name", _extract_table_name(F.col("file_path"))
    ).dropna()
    if not recursive:
        parts = parts.filter(~F.col("file_name").contains("/"))
    table_window = Window.partitionBy("file_name").orderBy("location", "row_group")
    row_groups = map_files(
        repartition_by_size(parts, size_bytes="0"),
        _read_row_group_metadata,
        _ROW_GROUP_SCHEMA,
    )
    return materialize(
        row_groups.withColumn(
            "rows_before", F.sum("rows").over(table_window) - F.col("rows")
        )
    )


def _extract_table_name(path: Column) -> Column:
    """Return the name of the table a file belongs to, or null for unrelated files and markers such as ``_SUCCESS``."""
    parent = F.regexp_extract(path, r"(?s)^(.*)/", 1)
    name = F.substring_index(path, "/", -1)
    parent_table = F.when(~name.rlike("^[_.]"), parent)
    return F.when(parent.endswith(".parquet"), parent_table).when(
        path.endswith(".parquet"), path
    )


def _read_row_group_metadata(part: dict) -> Iterator[dict]:
    try:
        with _open_parquet_file(part["location"]) as file:
            footer = file.metadata
    except _UnreadableFileError as error:
        yield part | {"rows": 0, "error": str(error)}
        return
    if not footer.num_row_groups:
        yield part | {"rows": 0}
    for index in range(footer.num_row_groups):
        row_group = footer.row_group(index)
        yield part | {
            "row_group": index,
            "rows": row_group.num_rows,
            "size_bytes": row_group.total_byte_size,
        }


def read_as_json(row_groups: DataFrame) -> DataFrame:
    """Read the first ``rows`` rows of each row group as ``file_name``, one-based ``position`` and JSON ``payload``.

    A row that is not JSON serializable has an ``error`` instead. An unreadable file produces an error row at
    ``WHOLE_FILE_POSITION``.
    """
    rows = scan_files(
        repartition_by_size(row_groups.filter("rows > 0 OR error IS NOT NULL")),
        _read_row_group,
        _ROW_SCHEMA,
    )
    serialization_error = F.when(
        ~null_to_false(F.is_valid_utf8("payload")), "a value has no JSON form"
    )
    return rows.withColumn("error", F.coalesce("error", serialization_error))


def _read_row_group(row_group: dict) -> Iterator[dict]:
    read_error = row_group["error"]
    try:
        if read_error is None:
            yield from _encode_row_group(row_group)
    except _UnreadableFileError as error:
        read_error = str(error)
    if read_error is not None:
        yield {
            "file_name": row_group["file_name"],
            "position": [WHOLE_FILE_POSITION],
            "payload": None,
            "error": read_error,
        }


def _encode_row_group(row_group: dict) -> Iterator[dict]:
    offset = row_group["rows_before"]
    end_offset = row_group["rows_before"] + row_group["rows"]
    with _open_parquet_file(row_group["location"]) as file:
        for batch in file.iter_batches(
            row_groups=[row_group["row_group"]], use_threads=False
        ):
            payloads = encode_json_objects(
                batch.schema.names, batch[: end_offset - offset].columns
            )
            positions = offset + 1 + np.arange(len(payloads))
            yield {
                "file_name": row_group["file_name"],
                "position": positions,
                "payload": payloads,
                "error": None,
            }
            offset += len(payloads)
            if offset == end_offset:
                break
