"""Queries that aggregate valid points into voxels."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.functions.times import timestamp_literal
from scanmill.operators.features import enrich
from scanmill.operators.geometry import estimate_voxel_normals, compute_voxel_geometry
from scanmill.operators.voxels import (
    downsample,
    majority_class,
    pyramid,
    find_scene_changes,
)
from scanmill.queries.shared import (
    BASIC_MEANS,
    CUTOFF,
    FEATURE_MEANS,
    VALID_POINTS,
    VALID_ROWS,
    load_valid_points,
    voxel_id_sql,
)
from scanmill.sources.dataset import load
from scanmill.sources.tables import store
from scanmill.workspace import new_work_folder


def downsample_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, enrich and average the points into 0.1 m voxels, with one scan and one shuffle."""
    return downsample(enrich(load_valid_points(spark, data_dir)))


VOXEL_MEANS_SQL = f"SELECT {voxel_id_sql(0.1)} AS voxel_id, {FEATURE_MEANS} FROM {VALID_ROWS} GROUP BY voxel_id"


def voxel_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a five-level voxel pyramid, partitioned by level so a viewer can load a single resolution."""
    return store(
        pyramid(load_valid_points(spark, data_dir)),
        new_work_folder(spark, "pyramid"),
        ["level"],
    )


VOXEL_PYRAMID_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT 0 AS level, round(x / 0.1) AS i, round(y / 0.1) AS j, round(z / 0.1) AS k, NULL::BIGINT[] AS child,
           x, y, z, intensity
    FROM {VALID_ROWS}
    UNION ALL
    SELECT level + 1, round(i / 3), round(j / 3), round(k / 3), [i, j, k]::BIGINT[], x, y, z, intensity
    FROM placed WHERE level < 4)
SELECT level, concat_ws('_', i::BIGINT, j::BIGINT, k::BIGINT) AS voxel_id, count(*) AS points,
       count(DISTINCT child) AS child_voxels, {BASIC_MEANS}
FROM placed GROUP BY level, voxel_id
"""


def voxel_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent class among each voxel's labelled points, with its name and agreement ratio."""
    return majority_class(
        load_valid_points(spark, data_dir), load(spark, data_dir, "class_legend")
    )


MAJORITY_CLASS_SQL = f"""
WITH votes AS (SELECT {voxel_id_sql(0.1)} AS voxel_id, classification, count(*) AS n FROM {VALID_POINTS} GROUP BY ALL),
voxels AS (SELECT voxel_id, sum(n)::BIGINT AS points,
                  coalesce(sum(n) FILTER (classification > 0), 0)::BIGINT AS labelled_points,
                  first(classification ORDER BY classification = 0, n DESC, classification)::BIGINT AS class_id,
                  max(n) FILTER (classification > 0) / labelled_points AS agreement
           FROM votes GROUP BY voxel_id)
SELECT voxel_id, points, labelled_points, class_id, class_name, agreement
FROM voxels LEFT JOIN class_legend USING (class_id)
"""


def voxel_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, density, extent and covariance of the points in each 0.5 m voxel."""
    return compute_voxel_geometry(load_valid_points(spark, data_dir))


VOXEL_GEOMETRY_SQL = f"""
SELECT {voxel_id_sql(0.5)} AS voxel_id, count(*) AS points, points / 0.125 AS density,
       max(x) - min(x) AS extent_x, max(y) - min(y) AS extent_y, max(z) - min(z) AS extent_z,
       var_pop(x) AS var_x, var_pop(y) AS var_y, var_pop(z) AS var_z,
       covar_pop(x, y) AS cov_xy, covar_pop(x, z) AS cov_xz, covar_pop(y, z) AS cov_yz
FROM {VALID_ROWS} GROUP BY voxel_id
"""


def surface_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the surface normal, linearity, planarity and scattering of each 0.5 m voxel."""
    return estimate_voxel_normals(load_valid_points(spark, data_dir))


def scene_change_detection(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Find voxels that appeared or vanished between the scans before and after ``cutoff``."""
    return find_scene_changes(
        load_valid_points(spark, data_dir), timestamp_literal(cutoff)
    )


SCENE_CHANGES_SQL = f"""
WITH scanned AS (SELECT {voxel_id_sql(0.5)} AS voxel_id, classification, ts >= TIMESTAMP '{CUTOFF}' AS later
                 FROM {VALID_POINTS} WHERE ts IS NOT NULL
                 QUALIFY count(DISTINCT later) OVER (PARTITION BY round(x / 0.5)::BIGINT, round(y / 0.5)::BIGINT) = 2),
votes AS (SELECT voxel_id, classification, later, count(*) AS n FROM scanned GROUP BY ALL)
SELECT voxel_id, if(bool_or(later), 'appeared', 'vanished') AS change, sum(n)::BIGINT AS points,
       first(classification ORDER BY n DESC, classification) AS main_class
FROM votes GROUP BY voxel_id HAVING count(DISTINCT later) = 1 AND points >= 5
"""
