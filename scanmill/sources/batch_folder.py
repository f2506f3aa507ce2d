"""Append-only folders with exactly-once batch writes.

Each batch is written to a hidden staging folder and committed by renaming it to ``batch=<name>``. Readers never see
a partial batch, and a committed batch that is replayed after a restart is skipped because its path already exists.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from scanmill.sources import storage
from scanmill.sources.tables import parquet_writer, unsorted_writes

# Maximum bytes read per streaming micro-batch. Remaining input is deferred to later micro-batches, not dropped.
BYTES_PER_BATCH = 4 << 30

_PREFIX = "batch="


class Batch(NamedTuple):
    """Idempotency key for a write. Each writer, such as a streaming query, assigns increasing batch numbers."""

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:010d}"

    @classmethod
    def parse(cls, name: str) -> "Batch":
        writer, _, number = name.rpartition("-")
        return cls(writer, int(number))


class BatchFolder:
    """A folder of Parquet or text files that standard Spark readers can load."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.file_format = file_format

    def batch_path(self, name: str) -> str:
        return f"{self.path}/{_PREFIX}{name}"

    def batch_names(self) -> list[str]:
        return [
            name.removeprefix(_PREFIX)
            for name in storage.names(self.path)
            if name.startswith(_PREFIX)
        ]

    def has(self, batch: Batch) -> bool:
        return storage.exists(self.batch_path(batch.name))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            parquet_writer(df)
            if self.file_format == "parquet"
            else df.write.format(self.file_format)
        )

    def append(self, df: DataFrame, batch: Batch) -> None:
        if not self.has(batch):
            with storage.draft_folder(self.path) as staging_dir:
                self.writer(df).save(f"{staging_dir}/rows")
                storage.move(f"{staging_dir}/rows", self.batch_path(batch.name))

    def read(
        self, schema: StructType | str, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the named batches, or all batches by default. Missing paths are treated as empty."""
        requested_paths = (
            [self.path] if batch_names is None else map(self.batch_path, batch_names)
        )
        paths = list(filter(storage.exists, requested_paths))
        return (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .load(paths, recursiveFileLookup=True)
        )

    def read_parts(
        self, schema: StructType | str, column: str, values: Sequence
    ) -> DataFrame:
        """Read the partitions of a ``split_by`` column that match ``values``, without opening any other files."""
        pattern = self.batch_path(f"*/{column}={{{','.join(map(str, values))}}}")
        try:
            return (
                self.spark.read.format(self.file_format)
                .schema(schema)
                .load(pattern, recursiveFileLookup=True)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.read(schema, [])

    def read_stream(
        self,
        schema: StructType | str,
        files_per_batch: int | None = None,
        bytes_per_batch: int = BYTES_PER_BATCH,
    ) -> DataFrame:
        """Stream existing and new rows, limiting each micro-batch by file count if given, otherwise by bytes."""
        storage.create_folder(self.path)
        limits = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": bytes_per_batch}
        )
        reader = self.spark.readStream.format(self.file_format).schema(schema)
        return reader.load(self.path, recursiveFileLookup=True, **limits)


def append_routed(
    df: DataFrame,
    route_col: str,
    folders: Mapping[str, BatchFolder],
    batch: Batch,
    split_by: Sequence[str] = (),
) -> None:
    """Append each row to the folder named by its ``route_col`` value, in a single pass over the data.

    The folders must share a format and a file system. Each batch is partitioned by the ``split_by`` columns.
    """
    pending = {
        name: folder for name, folder in folders.items() if not folder.has(batch)
    }
    if not pending:
        return
    first_folder = next(iter(pending.values()))
    with storage.draft_folder(first_folder.path) as staging_dir, unsorted_writes(
        df.sparkSession, len(folders)
    ):
        first_folder.writer(df).partitionBy(route_col, *split_by).save(
            f"{staging_dir}/rows"
        )
        for name, folder in pending.items():
            if storage.exists(f"{staging_dir}/rows/{route_col}={name}"):
                storage.move(
                    f"{staging_dir}/rows/{route_col}={name}",
                    folder.batch_path(batch.name),
                )
