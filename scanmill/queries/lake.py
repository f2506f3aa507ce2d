"""Queries on data lake tables: schema evolution, versioning, upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.color import brightness
from scanmill.functions.grid import TILE_COLUMNS
from scanmill.functions.numeric import AXES
from scanmill.functions.times import timestamp_literal
from scanmill.operators.features import enrich
from scanmill.operators.frames import find_corrupt_frames
from scanmill.operators.voxels import diff_voxels, means_from_sums, compute_voxel_sums
from scanmill.plans.frame_catalog import FrameCatalog
from scanmill.plans.tiled_table import TiledTable
from scanmill.plans.voxel_store import SHARD_COLUMN, PointStore
from scanmill.queries.shared import (
    CUTOFF,
    ROWS_WITH_VALIDATION,
    VALID_ROWS,
    load_points,
    load_valid_points,
    voxel_id_sql,
)
from scanmill.sources.batch_folder import Batch
from scanmill.sources.dataset import load
from scanmill.sources.versioned_table import VersionedTable
from scanmill.workspace import new_work_folder


def tiled_feature_table(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Write point features to a tile-partitioned table. Rows received at or after ``cutoff`` add two columns."""
    points = enrich(load_valid_points(spark, data_dir)).withColumn(
        "brightness_avg", brightness()
    )
    base_columns = (*AXES, "intensity", "distance_from_origin")
    added_columns = ("classification", "brightness_avg")
    is_before_cutoff = F.col("received_at") < timestamp_literal(cutoff)
    table = TiledTable(spark, new_work_folder(spark, "tiled-features"))
    table.append(points.filter(is_before_cutoff).select("point_id", *base_columns))
    table.append(
        points.filter(~is_before_cutoff).select(
            "point_id", *base_columns, *added_columns
        )
    )
    return table.read().select("point_id", *TILE_COLUMNS, *base_columns, *added_columns)


TILED_FEATURES_SQL = f"""
SELECT point_id, floor(x / 100)::INT AS tile_x, floor(y / 100)::INT AS tile_y, x, y, z, intensity,
       sqrt(x * x + y * y + z * z) AS distance_from_origin, if(is_early, NULL, classification) AS classification,
       if(is_early, NULL, (red::DOUBLE + green + blue) / 765) AS brightness_avg
FROM (SELECT *, received_at < TIMESTAMP '{CUTOFF}' AS is_early FROM {VALID_ROWS})
"""


def voxel_version_diff(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Diff the voxel table as of ``cutoff`` against a later version built from labelled points only."""
    points = load_valid_points(spark, data_dir)
    means = {"mean_intensity": "intensity"}
    table = VersionedTable(spark, new_work_folder(spark, "voxel-versions"))
    old_version = table.overwrite(
        means_from_sums(
            compute_voxel_sums(
                points.filter(F.col("received_at") < timestamp_literal(cutoff)), means
            ),
            means,
        )
    )
    table.overwrite(
        means_from_sums(
            compute_voxel_sums(points.filter(F.col("classification") != 0), means),
            means,
        )
    )
    return diff_voxels(table.read(old_version), table.read())


VOXEL_CHANGES_SQL = f"""
WITH both_versions AS (
    SELECT {voxel_id_sql(0.1)} AS voxel_id,
           nullif(count(*) FILTER (is_early), 0) AS old_points, avg(intensity) FILTER (is_early) AS old_intensity,
           nullif(count(*) FILTER (classification > 0), 0) AS new_points,
           avg(intensity) FILTER (classification > 0) AS new_intensity
    FROM (SELECT *, received_at < TIMESTAMP '{CUTOFF}' AS is_early FROM {VALID_ROWS}) GROUP BY voxel_id)
SELECT voxel_id, CASE WHEN old_points IS NULL THEN 'added' WHEN new_points IS NULL THEN 'removed' ELSE 'updated' END
           AS change, old_points, new_points, old_intensity, new_intensity
FROM both_versions WHERE old_points IS DISTINCT FROM new_points OR abs(old_intensity - new_intensity) > 1e-6
"""


def upsert_frame_catalog(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2025-03-05", "2025-03-08"),
) -> DataFrame:
    """Upsert each frame's latest header into the catalogue, in one batch per cutoff plus a final batch."""
    catalog = FrameCatalog(spark, new_work_folder(spark, "frame-catalog"))
    pending = load(spark, data_dir, "frame_headers")
    for batch_id, cutoff in enumerate(cutoffs):
        is_before_cutoff = F.col("received_at") < timestamp_literal(cutoff)
        catalog.add(pending.filter(is_before_cutoff), Batch("headers", batch_id))
        pending = pending.filter(~is_before_cutoff)
    catalog.add(pending, Batch("headers", len(cutoffs)))
    return catalog.read()


FRAME_CATALOG_SQL = """
SELECT frame_id, header_id, vehicle_id, source_file, frame_no, captured_at, declared_points,
       pose.x AS pose_x, pose.y AS pose_y, pose.z AS pose_z, pose.yaw AS yaw,
       count(*) OVER frame AS versions, min(received_at) OVER frame AS first_received_at
FROM frame_headers WINDOW frame AS (PARTITION BY frame_id) QUALIFY header_id = max(header_id) OVER frame
"""


def retract_corrupt_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all valid points and their voxels, delete the corrupt frames, and return the corrected voxels."""
    point_store = PointStore(spark, new_work_folder(spark, "point-store"))
    point_store.add(load_valid_points(spark, data_dir), Batch("points"))
    corrupt_frames = find_corrupt_frames(
        point_store.with_district(load_points(spark, data_dir)), places=[SHARD_COLUMN]
    )
    return point_store.retract_frames(corrupt_frames, located=True)


CORRECTED_VOXELS_SQL = f"""
WITH stored AS (SELECT *, frame_id IS NULL OR 10 * count(*) FILTER (NOT ok) OVER frame <= count(*) OVER frame AS stays
                FROM {ROWS_WITH_VALIDATION} WINDOW frame AS (PARTITION BY frame_id) QUALIFY ok)
SELECT {voxel_id_sql(0.1)} AS voxel_id,
       count(*) FILTER (NOT stays) AS removed_points, count(*) FILTER (stays) AS points,
       avg(x) FILTER (stays) AS mean_x, avg(y) FILTER (stays) AS mean_y, avg(z) FILTER (stays) AS mean_z,
       avg(intensity) FILTER (stays) AS mean_intensity
FROM stored GROUP BY voxel_id HAVING removed_points > 0
"""
