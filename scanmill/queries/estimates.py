"""Approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.operators.sketches import (
    find_densest_voxels,
    estimate_occupied_voxels,
    estimate_quantiles,
)
from scanmill.queries.shared import VALID_ROWS, load_valid_points, voxel_id_sql


def approx_occupied_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct voxels mapped by each vehicle and by the whole fleet."""
    return estimate_occupied_voxels(load_valid_points(spark, data_dir))


def approx_point_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of height, intensity and distance per class, for choosing filter thresholds."""
    return estimate_quantiles(load_valid_points(spark, data_dir))


def approx_densest_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 1 m voxels that contain at least 0.05% of all valid lidar returns."""
    return find_densest_voxels(load_valid_points(spark, data_dir))


DENSEST_VOXELS_SQL = f"""
SELECT {voxel_id_sql(1)} AS voxel_id, count(*) AS point_estimate, (sum(point_estimate) OVER ())::BIGINT AS total_points
FROM {VALID_ROWS} GROUP BY voxel_id QUALIFY point_estimate * 2000 >= total_points
"""
