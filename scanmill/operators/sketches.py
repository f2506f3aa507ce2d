"""Approximate aggregations using fixed-size sketches, for when an exact result would shuffle every point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_SIZE, voxel_id, voxel_indices
from scanmill.functions.numeric import AXES, length
from scanmill.workspace import materialize


def build_voxel_sketches(
    points: DataFrame, *group_cols: str, size: float = VOXEL_SIZE, precision: int = 14
) -> DataFrame:
    """Return each group's point count and a HyperLogLog ``sketch`` of its voxels. Sketches can be stored and merged.

    The standard error is about ``1.04 / sqrt(2**precision)``, which is 0.8% by default.
    """
    voxel_hash = F.xxhash64(*voxel_indices(size))
    sketch = F.hll_sketch_agg(voxel_hash, precision).alias("sketch")
    return (
        _limit_partitions(points)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("points"), sketch)
    )


def estimate_occupied_voxels(points: DataFrame, size: float = VOXEL_SIZE) -> DataFrame:
    """Estimate the distinct voxel count per vehicle, and for the whole fleet by merging the vehicle sketches."""
    vehicle_sketches = materialize(
        build_voxel_sketches(points, "vehicle_id", size=size)
    )
    fleet_sketch = vehicle_sketches.selectExpr(
        "'all' AS level", "NULL", "zeroifnull(sum(points))", "hll_union_agg(sketch)"
    )
    sketches = vehicle_sketches.selectExpr(
        "'vehicle' AS level", "vehicle_id", "points", "sketch"
    ).union(fleet_sketch)
    return sketches.withColumn("voxel_estimate", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate height, intensity and distance percentiles per class, within ``1 / accuracy`` relative rank error."""
    measures = {
        "z": F.col("z"),
        "intensity": F.col("intensity"),
        "distance": length(*AXES),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    class_quantiles = (
        _limit_partitions(points)
        .groupBy("classification")
        .agg(
            F.count("*").alias("points"),
            *(
                F.percentile_approx(value, probabilities, accuracy).alias(name)
                for name, value in measures.items()
            ),
        )
    )
    return (
        class_quantiles.unpivot(
            ["classification", "points"], list(measures), "measure", "estimates"
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("classification", "measure", "percent", "points", "estimate")
    )


def find_densest_voxels(
    points: DataFrame, min_fraction: float = 0.0005, size: float = 1.0
) -> DataFrame:
    """Return voxels containing at least ``min_fraction`` of all points, such as stuck or no-return positions.

    Scans have spatial locality, so map-side aggregation already reduces the shuffle to about one row per coarse
    voxel. A sketch would save little, so the counts are computed exactly.
    """
    voxel_counts = materialize(
        points.groupBy(*voxel_indices(size)).agg(F.count("*").alias("point_estimate"))
    )
    return (
        voxel_counts.withColumn(
            "total_points", voxel_counts.agg(F.sum("point_estimate")).scalar()
        )
        .filter(F.col("point_estimate") / F.col("total_points") >= min_fraction)
        .select(voxel_id(), "point_estimate", "total_points")
    )


def _limit_partitions(points: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, since every task sends its sketch for a group to the same reducer."""
    return points.coalesce(4 * points.sparkSession.sparkContext.defaultParallelism)
