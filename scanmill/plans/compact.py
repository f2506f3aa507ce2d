"""Compact the cleaner's many small JSON-lines files into a typed Parquet table, partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.json_editing import with_members
from scanmill.functions.rules import POINT_FIELDS
from scanmill.functions.times import received_on
from scanmill.operators.messages import VALIDATION_KEYS, decode_points
from scanmill.sources.batch_folder import BatchFolder
from scanmill.sources.record_folders import read_days, read_records
from scanmill.sources.tables import parquet_writer


def compact_clean(
    spark: SparkSession,
    clean_dir: str,
    table_path: str,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Write the clean records for ``days`` (all days by default) to the table and return the full table.

    Only the files for those days are read, and only partitions that receive data are overwritten. Point fields become
    typed columns. The remaining fields, except the validation keys, are kept as JSON in ``other_keys``.
    """
    folder = BatchFolder(spark, clean_dir, "text")
    records = read_records(folder) if days is None else read_days(folder, days)
    typed = decode_points(
        records.select("message_id", received_on(), "payload")
    ).select(
        "message_id",
        "received_on",
        *POINT_FIELDS[:-1],
        F.col("classification").try_cast("int").alias("classification"),
        with_members("payload", dropped=(*POINT_FIELDS, *VALIDATION_KEYS)).alias(
            "other_keys"
        ),
    )
    # Rebalancing avoids small files while still splitting a skewed day across many tasks.
    writer = parquet_writer(typed.hint("rebalance", "received_on")).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.save(table_path, mode="overwrite", partitionBy="received_on")
    return spark.read.schema(typed.schema).parquet(table_path).select(*typed.columns)
