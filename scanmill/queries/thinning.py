"""Downsampling queries that select a subset of the original points."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.functions.color import CHANNELS
from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.sampling import (
    sample_farthest_points,
    sample_nearest_to_centre,
    random_sample,
)
from scanmill.operators.spacing import downsample_by_spacing
from scanmill.queries.shared import VALID_ROWS, load_valid_points, voxel_id_sql


def nearest_point_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the point nearest to each voxel centre, preserving its label and colour."""
    return sample_nearest_to_centre(
        load_valid_points(spark, data_dir).select("point_id", *POINT_FIELDS, *CHANNELS)
    )


NEAREST_POINTS_SQL = f"""
SELECT {voxel_id_sql(0.1)} AS voxel_id, point_id, x, y, z, intensity, classification, red, green, blue
FROM (SELECT *, x - round(x / 0.1) * 0.1 AS dx, y - round(y / 0.1) * 0.1 AS dy, z - round(z / 0.1) * 0.1 AS dz
      FROM {VALID_ROWS})
QUALIFY row_number() OVER (PARTITION BY voxel_id ORDER BY dx * dx + dy * dy + dz * dz, point_id) = 1
"""


def farthest_point_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 32 points per frame by farthest point sampling, which preserves the frame's shape."""
    return sample_farthest_points(load_valid_points(spark, data_dir))


def min_spacing_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to a minimum spacing of 0.1 m, mapping each dropped point to its retained representative."""
    return downsample_by_spacing(load_valid_points(spark, data_dir))


def random_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% random sample of the valid points for previews."""
    return random_sample(
        load_valid_points(spark, data_dir).select(
            "point_id", "source_file", *POINT_FIELDS
        )
    )
