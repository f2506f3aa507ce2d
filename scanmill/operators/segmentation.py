"""Object segmentation and density-based clustering of point clouds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, voxel_indices
from scanmill.functions.numeric import AXES, null_to_false
from scanmill.operators.block_search import MAX_BLOCK_POINTS
from scanmill.operators.neighbours import (
    DistinctPositions,
    link_neighbours,
    nearest_distances,
    find_nearest_target,
)
from scanmill.operators.skew import skew_join
from scanmill.operators.validation import deduplicate_points
from scanmill.workspace import materialize, materialize_table

# In voxel units: includes diagonal neighbours at sqrt(3), but excludes voxels two steps away along an axis.
_ADJACENCY_RADIUS = 1.75
# Differences below this fraction of the total variance are treated as rounding error.
_EPSILON = 1e-10


def find_objects(
    points: DataFrame,
    voxel_size: float = 0.25,
    min_points: int = 10,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Group adjacent voxels of the same class into objects, each with its bounding box, centroid and size.

    Each object's ID is its lowest ``point_id``. Objects with fewer than ``min_points`` points are dropped.
    """
    mean_cols = (*AXES, "intensity")
    voxels = materialize(
        deduplicate_points(points, *mean_cols, "classification")
        .groupBy("classification", *voxel_indices(voxel_size, "double"))
        .agg(
            F.min("point_id").alias("id"),
            F.count("*").alias("points"),
            *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
            *(F.max(axis).alias(f"max_{axis}") for axis in AXES),
            *(F.sum(name).alias(f"sum_{name}") for name in mean_cols),
        )
    )
    grid_positions = voxels.withColumnsRenamed(dict(zip(VOXEL_COLUMNS, AXES)))
    return (
        voxels.join(
            link_neighbours(
                grid_positions, _ADJACENCY_RADIUS, ["classification"], max_points
            ),
            "id",
        )
        .groupBy(F.col("component").alias("object_id"), "classification")
        .agg(
            F.sum("points").alias("points"),
            F.count("*").alias("voxels"),
            *(F.min(f"min_{axis}").alias(f"min_{axis}") for axis in AXES),
            *(F.max(f"max_{axis}").alias(f"max_{axis}") for axis in AXES),
            *(
                (F.sum(f"sum_{name}") / F.sum("points")).alias(f"mean_{name}")
                for name in mean_cols
            ),
        )
        .filter(F.col("points") >= min_points)
    )


def find_oriented_objects(
    points: DataFrame,
    voxel_size: float = 0.25,
    min_points: int = 10,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Group distinct points in adjacent voxels, regardless of class, into objects with upright oriented bounding boxes.

    ``heading``, in (-pi/2, pi/2], is the direction of greatest horizontal variance, or 0 if the variance is isotropic.
    The box is the tightest fit with its ``length`` along the heading. Each object's ID is its lowest ``point_id``.
    """
    voxelized = points.select(
        "point_id",
        *AXES,
        *(F.floor(F.col(a) / voxel_size).alias(i) for a, i in zip(AXES, VOXEL_COLUMNS)),
    )
    voxels = materialize_table(
        voxelized.groupBy(*VOXEL_COLUMNS).agg(F.min("point_id").alias("id"))
    )
    grid_positions = voxels.select(
        "id",
        *(
            F.col(index).cast("double").alias(axis)
            for index, axis in zip(VOXEL_COLUMNS, AXES)
        ),
    )
    components = voxels.join(
        link_neighbours(grid_positions, _ADJACENCY_RADIUS, max_points=max_points), "id"
    )
    object_points = materialize_table(
        skew_join(voxelized, components, VOXEL_COLUMNS).selectExpr(
            "component AS object_id", *AXES
        )
    )

    def zero_if_negligible(expr: str) -> str:
        return f"if(abs({expr}) <= {_EPSILON}D * (var_pop(x) + var_pop(y)), 0, {expr})"

    heading_expr = f"atan2({zero_if_negligible('2 * covar_pop(x, y)')}, {zero_if_negligible('var_pop(x) - var_pop(y)')}) / 2 AS heading"
    headings = object_points.groupBy("object_id").agg(
        F.expr("count(*) AS points"), F.expr(heading_expr)
    )
    projections = {
        "length": "x * cos(heading) + y * sin(heading)",
        "width": "y * cos(heading) - x * sin(heading)",
        "height": "z",
    }
    return (
        skew_join(
            object_points, headings.filter(F.col("points") >= min_points), ["object_id"]
        )
        .groupBy("object_id", "points", "heading")
        .agg(
            *(
                F.expr(f"max({expr}) - min({expr}) AS {dimension}")
                for dimension, expr in projections.items()
            ),
            *(
                F.expr(f"(max({expr}) + min({expr})) / 2 AS mid_{dimension}")
                for dimension, expr in projections.items()
            ),
        )
        .selectExpr(
            "object_id",
            "points",
            "heading",
            "mid_length * cos(heading) - mid_width * sin(heading) AS centre_x",
            "mid_length * sin(heading) + mid_width * cos(heading) AS centre_y",
            "mid_height AS centre_z",
            *projections,
        )
    )


def cluster_by_density(
    points: DataFrame,
    radius: float = 0.25,
    min_positions: int = 5,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Assign each point a ``role`` (core, border or noise) and ``cluster_id`` by exact DBSCAN over distinct positions.

    Each cluster's ID is the lowest ID among its core positions, and a border position takes the cluster of its
    nearest core, so the result is independent of row order.
    """
    positions = DistinctPositions(points)
    # A k-nearest-neighbour search stays cheap in dense regions, unlike counting all neighbours within the radius.
    knn_distances = nearest_distances(
        positions.rows, min_positions - 1, radius, max_points
    )
    is_core = ~null_to_false(F.array_max("distances") > radius)
    is_isolated = F.array_min("distances") > radius
    classified = materialize(
        knn_distances.select(
            "id", *AXES, is_core.alias("is_core"), is_isolated.alias("is_alone")
        )
    )
    core_positions = classified.filter("is_core")
    non_core_positions = classified.filter("NOT is_core")

    nearest_cores = find_nearest_target(
        non_core_positions.filter("NOT is_alone"), core_positions, radius, max_points
    )
    # Noise uses its own ID as the join key, which matches no cluster; null keys would all shuffle to one task.
    roles = core_positions.select(
        "id", F.lit("core").alias("role"), F.col("id").alias("anchor")
    ).unionByName(
        non_core_positions.join(nearest_cores, "id", "left").select(
            "id",
            F.when(F.col("target").isNull(), "noise").otherwise("border").alias("role"),
            F.coalesce("target", "id").alias("anchor"),
        )
    )
    clusters = link_neighbours(core_positions, radius, max_points=max_points).toDF(
        "anchor", "cluster_id"
    )
    return positions.to_points(
        materialize(roles.join(clusters, "anchor", "left").drop("anchor"))
    )
