"""Distributed file listing and per-file processing.

Spark's file sources skip names starting with ``_`` or ``.``, treat brackets as glob patterns, and hold the full listing
on the driver. Uploads can have arbitrary names and number in the millions, so they are listed and opened on executors.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scanmill.sources import storage
from scanmill.workspace import materialize_table

RANGE_BYTES = 32 << 20

_ENTRIES_PER_WALK = 20_000
_FOLDERS_PER_TASK = 100
_BYTES_PER_TASK = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_ROWS_PER_BATCH = 1_000
_SCANNED_ROWS_PER_BATCH = 20_000


def list_files(
    spark: SparkSession,
    folder: str,
    max_depth: int | None = None,
    entries_per_walk: int = _ENTRIES_PER_WALK,
) -> DataFrame:
    """Return one row per file under ``folder``, with its relative ``file_path``, ``location`` and ``size_bytes``.

    Each task walks a folder until it has seen ``entries_per_walk`` entries, then returns the unvisited subfolders.
    These are redistributed across tasks in the next pass, so a small tree needs one task while a large or skewed
    one uses the whole cluster.
    """
    root = storage.qualify_path(spark, folder)
    if not storage.exists(root):
        raise FileNotFoundError(f"No such folder: {folder}")

    def walk_folder(start_folder: dict) -> Iterator[dict]:
        queue = deque([start_folder["file_path"]])
        entry_count = 0
        while queue and entry_count < entries_per_walk:
            prefix = queue.popleft()
            for entry in storage.list_entries(f"{root}/{prefix}"):
                entry_count += 1
                if entry.is_file:
                    yield {
                        "file_path": prefix + entry.base_name,
                        "size_bytes": entry.size,
                    }
                elif entry.type == FileType.Directory and (
                    max_depth is None or prefix.count("/") < max_depth
                ):
                    queue.append(f"{prefix}{entry.base_name}/")
        yield from ({"file_path": prefix} for prefix in queue)

    is_folder = F.col("size_bytes").isNull()
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("file_path"))
    file_dfs = []
    while True:
        # A checkpoint would inherit the single seed row's size estimate, causing joins to broadcast the listing.
        listing = materialize_table(
            map_files(folders, walk_folder, "file_path string, size_bytes bigint")
        )
        file_dfs.append(listing.where(~is_folder))
        unvisited_count = listing.where(is_folder).count()
        if not unvisited_count:
            break
        task_count = max(
            spark.sparkContext.defaultParallelism, unvisited_count // _FOLDERS_PER_TASK
        )
        folders = listing.where(is_folder).repartition(task_count, "file_path")
    return reduce(DataFrame.union, file_dfs).withColumn(
        "location", F.concat(F.lit(f"{root}/"), "file_path")
    )


def split_into_byte_ranges(
    files: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split each file into byte ranges from ``start`` to ``stop``. An empty file produces one empty range."""
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(range_bytes)
    )
    return files.withColumn("start", F.explode(start_offsets)).withColumn(
        "stop", F.least(F.col("start") + range_bytes, "size_bytes")
    )


def estimate_task_count(spark: SparkSession, split_count: int, size_bytes: int) -> int:
    """Estimate the number of tasks needed for ``split_count`` files or file splits with a total of ``size_bytes``."""
    tasks_by_size = (size_bytes + split_count * _OPEN_COST_BYTES) // _BYTES_PER_TASK
    return max(
        1, min(split_count, max(spark.sparkContext.defaultParallelism, tasks_by_size))
    )


def repartition_by_size(
    listing: DataFrame, size_bytes: str = "size_bytes"
) -> DataFrame:
    """Repartition a listing by the size of the data it references. Spark would use the size of the listing itself."""
    split_count, total_bytes = listing.agg(
        F.count("*"), F.sum(F.expr(size_bytes))
    ).first()
    return listing.repartition(
        estimate_task_count(listing.sparkSession, split_count, total_bytes or 0)
    )


def map_files(
    listing: DataFrame,
    handle: Callable[[dict], Iterable[dict]],
    schema: str,
    rows_per_batch: int = _ROWS_PER_BATCH,
) -> DataFrame:
    """Apply ``handle`` to each listing row on executors. It yields rows as dicts; omitted fields become null."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in handle(row)
        )
        while chunk := list(islice(results, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(chunk, output_schema)

    return listing.mapInArrow(map_partition, schema)


def scan_files(
    listing: DataFrame, reader: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``reader`` to each listing row on executors. It yields dicts of column arrays or scalar constants."""
    output_schema = arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            columns
            for batch in batches
            for row in batch.to_pylist()
            for columns in reader(row)
        )
        yield from _rebatch_tables(
            _to_arrow_table(columns, output_schema) for columns in results
        )

    return listing.mapInArrow(scan_partition, schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(columns: dict, schema: pa.Schema) -> pa.Table:
    scalars = {
        name: value
        for name, value in columns.items()
        if isinstance(value, str | int | None)
    }
    row_count = next(
        len(value) for name, value in columns.items() if name not in scalars
    )
    arrays = {
        name: pa.repeat(pa.scalar(value, schema.field(name).type), row_count)
        for name, value in scalars.items()
    }
    return pa.table(columns | arrays, schema=schema)


def _rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables and split large ones, since each batch sent to the JVM has a fixed overhead."""
    buffer, row_count = [], 0
    for table in tables:
        buffer.append(table)
        row_count += len(table)
        if row_count >= _SCANNED_ROWS_PER_BATCH:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches(
                2 * _SCANNED_ROWS_PER_BATCH
            )
            buffer, row_count = [], 0
    if row_count:
        yield from pa.concat_tables(buffer).combine_chunks().to_batches()
