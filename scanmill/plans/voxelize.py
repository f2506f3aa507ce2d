"""Convert clean records to enriched JSON lines, and aggregate those into a voxel table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.color import CHANNELS
from scanmill.functions.grid import VOXEL_SIZE
from scanmill.functions.json_parsing import LENIENT_NUMBER, with_json_fields
from scanmill.functions.numeric import AXES
from scanmill.operators.features import enrich, with_brightness
from scanmill.operators.profiling import PROFILED_FIELDS, profile_enriched
from scanmill.operators.schema_check import compare_schema
from scanmill.operators.voxels import FEATURE_MEANS, compute_group_means
from scanmill.sources.batch_folder import BatchFolder
from scanmill.sources.enriched_lines import (
    FEATURE_FIELDS,
    FEATURE_TYPES,
    read_enriched,
    write_enriched,
)
from scanmill.sources.record_folders import read_records
from scanmill.sources.tables import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VoxelizationResult:
    """The output table as read back from storage, a preview of the input, and the row counts at each stage."""

    table: DataFrame
    preview: list[Row]
    loaded_records: int
    processed_records: int
    voxels: int


def enrich_clean_records(spark: SparkSession, clean_dir: str, output_path: str) -> None:
    """Derive feature fields from the cleaner's valid records, and write them as input for :func:`voxelize_lines`."""
    records = read_records(BatchFolder(spark, clean_dir, "text")).select("payload")
    points = with_json_fields(
        records,
        "payload",
        dict.fromkeys((*AXES, "intensity", *CHANNELS), LENIENT_NUMBER),
    )
    write_enriched(enrich(points), output_path)


def check_input_schema(spark: SparkSession, input_path: str) -> DataFrame:
    """Infer the schema of all JSON lines at ``input_path``, and warn of missing, mistyped and unexpected fields."""
    fields = compare_schema(spark.read.text(input_path), "value", FEATURE_TYPES)
    for field in fields.toLocalIterator():
        level = (
            logging.INFO if field.status in ("ok", "incomplete") else logging.WARNING
        )
        log.log(
            level,
            "Input field %r is %s; inferred type: %s",
            field.field_name,
            field.status,
            field.inferred_type,
        )
    return fields


def voxelize_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    voxel_size: float = VOXEL_SIZE,
    preview_rows: int = 20,
) -> VoxelizationResult:
    """Overwrite the voxel table at ``output_path`` with the means of the enriched points at ``input_path``.

    Counts are collected as observed metrics in a single pass over the input. Records without a position are skipped.
    A renamed or retyped field reads as null, so run :func:`check_input_schema` first on lines from another tool.
    """
    preview = read_enriched(spark, input_path).drop("malformed").take(preview_rows)
    log.info("First records:\n%s", "\n".join(map(str, preview)))

    records = read_enriched(
        spark,
        input_path,
        [name for name in FEATURE_MEANS.values() if name in FEATURE_FIELDS],
    )
    groups = compute_group_means(with_brightness(records), voxel_size, FEATURE_MEANS)
    observation = Observation()
    # Observe the metrics in the write stage, where a retried task is counted only once.
    count_exprs = [
        F.expr("sum(points) AS loaded"),
        F.expr("sum(if(is_located, points, 0)) AS processed"),
    ]
    voxels = (
        groups.observe(observation, *count_exprs)
        .filter("is_located")
        .select("voxel_id", *FEATURE_MEANS)
    )
    table = store(voxels, output_path, mode="overwrite")
    voxel_count = table.count()
    # Adaptive query execution eliminates an empty stage along with its observed metrics, so recompute them in that case.
    metrics = observation.get if voxel_count else groups.agg(*count_exprs).first()
    result = VoxelizationResult(
        table, preview, metrics["loaded"] or 0, metrics["processed"] or 0, voxel_count
    )
    log.info(
        "Loaded %d records, processed %d, stored %d voxels",
        result.loaded_records,
        result.processed_records,
        result.voxels,
    )
    log.info("Table schema: %s", table.schema.simpleString())
    return result


def profile_lines(
    spark: SparkSession, input_path: str, voxel_size: float = VOXEL_SIZE
) -> DataFrame:
    """Return one row of counts and statistics for the enriched JSON lines at ``input_path``."""
    return profile_enriched(
        read_enriched(spark, input_path, PROFILED_FIELDS), voxel_size
    )
