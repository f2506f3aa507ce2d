"""Spatial queries: cropping, terrain, segmentation, free space and alignment."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES
from scanmill.functions.rules import GROUND_CLASSES, OBJECT_CLASSES
from scanmill.operators.alignment import apply_corrections, estimate_corrections
from scanmill.operators.crop import crop_to_polygons, crop_to_solids
from scanmill.operators.features import enrich
from scanmill.operators.free_space import trace_free_space
from scanmill.operators.segmentation import cluster_by_density, find_objects
from scanmill.operators.skew import broadcast_if_small
from scanmill.operators.terrain import (
    estimate_ground_levels,
    estimate_ground_planes,
    rasterize,
    with_height,
)
from scanmill.operators.validation import deduplicate_points
from scanmill.operators.voxels import downsample
from scanmill.plans.object_table import build_object_table
from scanmill.queries.shared import (
    VALID_POINTS,
    VALID_ROWS,
    load_points,
    load_valid_points,
)
from scanmill.sources.dataset import load
from scanmill.sources.tables import store
from scanmill.workspace import materialize_table, new_work_folder

log = logging.getLogger(__name__)


def crop_boxes_and_spheres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid points inside each box or sphere crop region."""
    return crop_to_solids(
        load_points(spark, data_dir), load(spark, data_dir, "crop_regions")
    )


POINTS_IN_SOLIDS_SQL = f"""
SELECT region_id, point_id, x, y, z FROM {VALID_POINTS} JOIN crop_regions
  ON x BETWEEN box_min.x AND box_max.x AND y BETWEEN box_min.y AND box_max.y AND z BETWEEN box_min.z AND box_max.z
WHERE shape = 'box' AND isfinite(box_min.x) AND isfinite(box_min.y) AND isfinite(box_min.z)
  AND isfinite(box_max.x) AND isfinite(box_max.y) AND isfinite(box_max.z)
UNION ALL
SELECT region_id, point_id, x, y, z FROM {VALID_POINTS} JOIN crop_regions
  ON (x - centre.x) ** 2 + (y - centre.y) ** 2 + (z - centre.z) ** 2 <= radius ** 2
WHERE shape = 'sphere' AND radius >= 0 AND isfinite(radius)
  AND isfinite(centre.x) AND isfinite(centre.y) AND isfinite(centre.z)
"""


def crop_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid points inside each polygon crop region, ignoring height."""
    return crop_to_polygons(
        load_points(spark, data_dir), load(spark, data_dir, "crop_regions")
    )


POINTS_IN_POLYGONS_SQL = f"""
WITH corners AS (SELECT region_id, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
                 FROM crop_regions WHERE shape = 'polygon' AND len(outline) >= 3),
edges AS (FROM corners
          QUALIFY bool_and(coalesce(isfinite(a.x) AND isfinite(a.y), false)) OVER (PARTITION BY region_id)),
met AS (SELECT *, (b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x) AS side
        FROM {VALID_POINTS} JOIN edges ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
SELECT region_id, point_id, x, y, z FROM met GROUP BY region_id, point_id, x, y, z
HAVING bool_or(side = 0 AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
    OR count(*) FILTER ((a.y > y) <> (b.y > y) AND (side > 0) = (b.y > a.y)) % 2 = 1
"""


def height_above_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid point's height above the local ground level, which is estimated without class labels."""
    points = load_valid_points(spark, data_dir)
    return with_height(
        deduplicate_points(points, *AXES), estimate_ground_levels(points)
    ).drop(*AXES)


POINT_HEIGHTS_SQL = f"""
WITH bases AS (SELECT floor(x) AS cx, floor(y) AS cy, min(z) AS base FROM {VALID_ROWS} GROUP BY ALL),
levels AS (SELECT cx + i AS gx, cy + j AS gy, median(base) AS ground_z
           FROM bases, range(-1, 2) a(i), range(-1, 2) b(j) GROUP BY ALL)
SELECT point_id, ground_z, z - ground_z AS height, abs(height) <= 0.25 AS is_ground
FROM {VALID_POINTS} JOIN levels ON floor(x) = gx AND floor(y) = gy
"""


def top_view_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rasterize the point cloud into a top-down 0.5 m grid of height, density and intensity."""
    return rasterize(load_valid_points(spark, data_dir))


TOP_VIEW_SQL = f"""
SELECT floor(x / 0.5)::BIGINT AS cell_x, floor(y / 0.5)::BIGINT AS cell_y, count(*) AS points,
       min(z) AS min_z, median(z) AS median_z, max(z) AS max_z, avg(intensity) AS mean_intensity,
       first(classification ORDER BY z DESC, point_id) AS top_class
FROM {VALID_ROWS} GROUP BY ALL
"""


def fit_ground_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ground plane to each 10 m tile without using class labels."""
    return estimate_ground_planes(load_valid_points(spark, data_dir))


def extract_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract trees, masts, vehicles and other objects as connected components of same-class voxels."""
    return find_objects(
        load_valid_points(spark, data_dir).filter(
            F.col("classification").isin(*OBJECT_CLASSES)
        )
    )


def recordings_to_object_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of above-ground objects with oriented bounding boxes.

    Corrupt frames, invalid points and points with bad timestamps are filtered out first.
    """
    return build_object_table(
        load_points(spark, data_dir), new_work_folder(spark, "objects")
    ).table


def free_space_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store ray hit and pass-through counts for each 0.5 m voxel."""
    ray_counts = trace_free_space(
        load_valid_points(spark, data_dir), load(spark, data_dir, "frame_headers")
    )
    return store(ray_counts, new_work_folder(spark, "free-space"))


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all points not labelled as ground into density-based clusters and noise, regardless of class."""
    return cluster_by_density(
        load_valid_points(spark, data_dir).filter(
            ~F.col("classification").isin(*GROUND_CLASSES)
        )
    )


def align_overlapping_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the small yaw and translation corrections that align each recording with overlapping recordings."""
    return estimate_corrections(load_valid_points(spark, data_dir))


def aligned_voxel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the recordings with each other, then downsample their valid points into a voxel table."""
    points = load_valid_points(spark, data_dir)
    corrections = materialize_table(estimate_corrections(points))
    if unconverged_count := corrections.filter("NOT converged").count():
        log.warning(
            "%d recordings are aligned only in part or not at all; see align_overlapping_scans",
            unconverged_count,
        )
    return downsample(
        enrich(
            apply_corrections(
                points, broadcast_if_small(corrections, corrections.count())
            )
        )
    )
