"""Helpers for writing plain Parquet tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_HIGH_CARDINALITY_COLUMNS = ("point_id", "message_id", "voxel_id", "payload")
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips dictionary encoding for high-cardinality measurements and ids, for faster writes."""
    plain_cols = (
        name
        for name, dtype in rows.dtypes
        if dtype == "double" or name in _HIGH_CARDINALITY_COLUMNS
    )
    writer = rows.write.format("parquet").options(
        **{f"parquet.enable.dictionary#{name}": "false" for name in plain_cols}
    )
    # Payloads are mostly decimal digits, which Snappy does not compress.
    return writer.option("compression", "zstd") if "payload" in rows.columns else writer


@contextmanager
def unsorted_writes(spark: SparkSession, outputs: int) -> Iterator[None]:
    """Temporarily let each task write to up to ``outputs`` partitions concurrently instead of sorting rows first."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    # Add one because Spark falls back to sorting as soon as the number of open files reaches the limit.
    spark.conf.set(_OPEN_FILES_SETTING, max(outputs + 1, int(previous_limit)))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "error",
    **options: str,
) -> DataFrame:
    """Write ``rows`` as Parquet and read the table back, preserving column order."""
    parquet_writer(rows).save(
        path, mode=mode, partitionBy=list(partition_by), **options
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df
