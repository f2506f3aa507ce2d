"""Convert an upload folder of PLY clouds, class legends and colour scales to Parquet."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.sources import storage
from scanmill.sources.cloud_scan import (
    OTHER_SCHEMA,
    STANDARD_SCHEMA,
    extract_other_columns,
    standard_columns,
)
from scanmill.sources.color_scales import SCALE_SCHEMA, stage_color_scales
from scanmill.sources.file_tables import FileKind, FileTableWriter, scan_tables
from scanmill.sources.files import RANGE_BYTES, list_files
from scanmill.sources.legends import LEGEND_SCHEMA, stage_legends
from scanmill.sources.ply import stage_clouds
from scanmill.workspace import materialize

log = logging.getLogger(__name__)

# Supported upload kinds, each with its input file extension and output table suffix.
CLOUD = FileKind("cloud", ".ply", ".parquet")
LEGEND = FileKind("legend", ".txt", "_metadata.parquet")
SCALE = FileKind("scale", ".xml", "_colorscale.parquet")

ALL_KINDS = (CLOUD, LEGEND, SCALE)


def convert_folder(
    spark: SparkSession,
    upload_dir: str,
    output_dir: str,
    kinds: Sequence[FileKind] = ALL_KINDS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Recursively convert every file of the given kinds under ``upload_dir``. See :func:`convert_files`."""
    return convert_files(list_files(spark, upload_dir), output_dir, kinds, range_bytes)


def convert_files(
    files: DataFrame,
    output_dir: str,
    kinds: Sequence[FileKind] = ALL_KINDS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Write one Snappy Parquet table per listed file, at the same relative path under ``output_dir``.

    A malformed file produces no rows and does not fail the job. Reconverting a file overwrites only its own table.
    Returns one row per file with its ``kind``, ``output_path``, ``size_bytes``, ``rows_written`` and any ``error``.
    Files that collide on ``output_path`` get separate tables, and a warning reports the fallback ``table_path``.
    """
    root = storage.qualify_path(files.sparkSession, output_dir)
    stagers = {
        CLOUD: partial(stage_clouds, range_bytes=range_bytes),
        LEGEND: partial(stage_legends, range_bytes=range_bytes),
        SCALE: stage_color_scales,
    }

    def convert(kind: FileKind) -> DataFrame:
        writer = FileTableWriter(root, kind)
        return writer.commit(stagers[kind](kind.select(files), writer)).withColumn(
            "kind", F.lit(kind.name)
        )

    storage.create_folder(root)
    # Convert the kinds sequentially so that each can detect output paths already in use.
    results = reduce(
        DataFrame.unionByName, [materialize(convert(kind)) for kind in kinds]
    )
    path_collisions = results.filter("table_path != output_path").select(
        "file_path", "output_path", "table_path"
    )
    for row in path_collisions.hint("rebalance").toLocalIterator():
        log.warning(
            "%s shares the output path %s with another file, so its table is at %s",
            *row,
        )
    return results.join(files.select("file_path", "size_bytes"), "file_path")


def conversion_report(results: DataFrame) -> DataFrame:
    """Report each file's status, with an overall flag that is true if clouds were found and all were converted."""
    is_converted = F.col("error").isNull()
    converted_count, cloud_count = (
        results.filter(F.col("kind") == CLOUD.name)
        .agg(F.count_if(is_converted), F.count("*"))
        .first()
    )
    log.info("Converted %d of %d clouds", converted_count, cloud_count)
    return results.select(
        "file_path",
        "kind",
        "output_path",
        "size_bytes",
        is_converted.alias("converted"),
        "rows_written",
        F.lit(0 < converted_count == cloud_count).alias("all_clouds_converted"),
    )


def read_vertices(results: DataFrame) -> DataFrame:
    """Read the vertices of converted clouds, with standard fields as doubles and all other scalars as two arrays."""

    def extract_columns(table: pa.Table) -> dict:
        return standard_columns(table) | extract_other_columns(table)

    vertices = scan_tables(
        _filter_by_kind(results, CLOUD),
        extract_columns,
        f"{STANDARD_SCHEMA}, {OTHER_SCHEMA}",
    )
    return vertices.withColumnRenamed("row_no", "vertex_no")


def read_points(
    results: DataFrame, stand_ins: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the standard fields of converted clouds. ``stand_ins`` names fallback properties for undeclared fields."""
    points = scan_tables(
        _filter_by_kind(results, CLOUD),
        partial(standard_columns, stand_ins=stand_ins),
        STANDARD_SCHEMA,
    )
    return points.withColumnRenamed("row_no", "vertex_no")


def read_legends(results: DataFrame) -> DataFrame:
    """Read the classes of converted legends."""
    return _read_converted_tables(results, LEGEND, LEGEND_SCHEMA).drop("row_no")


def read_color_scales(results: DataFrame) -> DataFrame:
    """Read the steps of converted colour scales, numbered from 0 in document order."""
    return _read_converted_tables(results, SCALE, SCALE_SCHEMA).withColumnRenamed(
        "row_no", "step_no"
    )


def _read_converted_tables(
    results: DataFrame, kind: FileKind, schema: str
) -> DataFrame:
    rows = scan_tables(
        _filter_by_kind(results, kind),
        lambda table: dict(zip(table.column_names, table.columns)),
        schema,
    )
    stem = F.left("file_path", F.length("file_path") - len(kind.ending))
    return rows.withColumn("output_path", F.concat(stem, F.lit(kind.table_ending)))


def _filter_by_kind(results: DataFrame, kind: FileKind) -> DataFrame:
    return results.filter(F.col("kind") == kind.name)
