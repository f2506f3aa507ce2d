"""Write one Parquet table per input file.

A Spark write has a single schema and destination, but here each of potentially millions of files has its own. Tasks
therefore stage part files under hidden names, and a commit step publishes them once all parts of a file have succeeded.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.sources import storage
from scanmill.sources.files import map_files, scan_files, repartition_by_size

PART_SCHEMA = "file_path string, part_no int, rows bigint, bytes bigint, error string"

_OUTCOME_SCHEMA = (
    "file_path string, output_path string, table_path string, rows_written bigint, error string, "
    "parts array<struct<location string, first_row bigint, bytes bigint>>"
)


@dataclass(frozen=True)
class FileKind:
    """An input file type, with the suffix that identifies it and the replacement suffix for its output table."""

    name: str
    ending: str
    table_ending: str

    def select(self, files: DataFrame) -> DataFrame:
        return files.filter(F.col("file_path").endswith(self.ending))


@dataclass(frozen=True)
class FileTableWriter:
    """Writes the tables for one run and file kind under the fully qualified folder ``root``."""

    root: str
    kind: FileKind
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def stage(
        self, file_path: str, part_no: int, schema: pa.Schema, chunks: Iterable
    ) -> dict:
        """Write Arrow tables or batches to a staged part file and return a ``PART_SCHEMA`` row. Runs on executors."""
        row_count = size_bytes = 0
        with storage.replacing(self._staged(file_path, part_no)) as sink:
            with pq.ParquetWriter(sink, schema, compression="snappy") as writer:
                for chunk in chunks:
                    writer.write(chunk)
                    row_count, size_bytes = (
                        row_count + len(chunk),
                        size_bytes + chunk.nbytes,
                    )
        return {
            "file_path": file_path,
            "part_no": part_no,
            "rows": row_count,
            "bytes": size_bytes,
        }

    def commit(self, parts: DataFrame) -> DataFrame:
        """Publish the staged parts of every error-free file. Returns one row per input file and is idempotent.

        A table is written to its ``output_path`` unless a file of another kind already uses it (for example, ``a.txt``
        collides with ``a_metadata.ply``). Its ``table_path`` is then nested in a folder named after the input file.
        """
        part_metadata = F.struct("part_no", "rows", "bytes")
        parts_by_file = parts.repartition(
            parts.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
        files = parts_by_file.groupBy("file_path").agg(
            F.min("error").alias("error"),
            F.sort_array(
                F.collect_list(F.when(F.col("rows").isNotNull(), part_metadata))
            ).alias("parts"),
        )
        return map_files(files, self._commit_file, _OUTCOME_SCHEMA)

    def _commit_file(self, file: dict) -> Iterator[dict]:
        file_path = file["file_path"]
        table_path = output_path = self._output_path(file_path)
        existing_files = self._listing(output_path)
        if any(
            _parse_part_kind(location) not in (None, self.kind.name)
            for location in existing_files
        ):
            table_path = f"{file_path}/{posixpath.basename(output_path)}"
            existing_files |= self._listing(table_path)
        parts, row_count = [], 0
        for part in file["parts"]:
            staged_path = self._staged(file_path, part["part_no"])
            if file["error"] is None:
                location = f"{self.root}/{table_path}/{self.kind.name}-{part['part_no']:08d}.parquet"
                if staged_path in existing_files:
                    storage.move(staged_path, location)
                parts.append(
                    {
                        "location": location,
                        "first_row": row_count,
                        "bytes": part["bytes"],
                    }
                )
                row_count += part["rows"]
            elif staged_path in existing_files:
                filesystem, path = storage.locate(staged_path)
                filesystem.delete_file(path)
        for location in existing_files - {part["location"] for part in parts}:
            if _parse_part_kind(location) == self.kind.name:
                _truncate_stale_part(location)
        yield file | {
            "output_path": output_path,
            "table_path": table_path,
            "rows_written": row_count,
            "parts": parts,
        }

    def _listing(self, table_path: str) -> set[str]:
        return {
            f"{self.root}/{table_path}/{name}"
            for name in storage.names(f"{self.root}/{table_path}")
        }

    def _output_path(self, file_path: str) -> str:
        return file_path.removesuffix(self.kind.ending) + self.kind.table_ending

    def _staged(self, file_path: str, part_no: int) -> str:
        return (
            f"{self.root}/{self._output_path(file_path)}/.staged-{self.run}-{part_no}"
        )


def _parse_part_kind(location: str) -> str | None:
    match = re.fullmatch(r"([a-z]+)-[0-9]{8}\.parquet", posixpath.basename(location))
    return match and match[1]


def _truncate_stale_part(location: str) -> None:
    """Overwrite a stale part file from an earlier conversion with an empty one that has the same schema."""
    with storage.open_file(location) as source:
        schema = pq.read_schema(source)
    with storage.replacing(location) as sink:
        pq.write_table(schema.empty_table(), sink)


def scan_tables(
    commit_results: DataFrame, projection: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Read committed tables as ``file_path``, a zero-based ``row_no`` and the columns returned by ``projection``."""

    def read_part(part: dict) -> Iterator[dict]:
        with storage.open_file(part["location"]) as source:
            parquet_file, first_row = pq.ParquetFile(source), part["first_row"]
            for row_group in range(parquet_file.num_row_groups):
                table = parquet_file.read_row_group(row_group, use_threads=False)
                yield {
                    "file_path": part["file_path"],
                    "row_no": first_row + np.arange(len(table)),
                } | projection(table)
                first_row += len(table)

    parts = repartition_by_size(
        commit_results.select("file_path", F.inline("parts")), size_bytes="bytes"
    )
    return scan_files(parts, read_part, f"file_path string, row_no bigint, {schema}")
