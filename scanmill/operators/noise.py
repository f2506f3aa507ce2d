"""Sensor noise detection for valid points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import total
from scanmill.operators.block_search import MAX_BLOCK_POINTS
from scanmill.operators.frames import with_sensor_range
from scanmill.operators.neighbours import (
    DistinctPositions,
    count_neighbours,
    nearest_distances,
)
from scanmill.workspace import materialize


def flag_radius_outliers(
    points: DataFrame,
    radius: float = 0.5,
    min_neighbours: int = 3,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Flag points with too few other positions within ``radius``. Coincident points do not count as neighbours."""
    positions = DistinctPositions(points)
    neighbour_counts = materialize(
        count_neighbours(positions.rows, radius, max_points).select("id", "neighbours")
    )
    return positions.to_points(neighbour_counts).withColumn(
        "is_noise", F.col("neighbours") < min_neighbours
    )


def flag_statistical_outliers(
    points: DataFrame,
    k: int = 8,
    radius: float = 1.0,
    num_stddevs: float = 2.0,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Flag points whose mean distance to their ``k`` nearest positions is unusually large for the map.

    The threshold is ``num_stddevs`` standard deviations above the map-wide mean. The distance to a neighbour that is
    missing or beyond ``radius`` is clamped to ``radius``.
    """
    positions = DistinctPositions(points)
    mean_expr = (
        total(F.least(F.get("distances", i), F.lit(float(radius))) for i in range(k))
        / k
    )
    knn_distances = nearest_distances(positions.rows, k, radius, max_points)
    mean_distances = materialize(
        knn_distances.select("id", mean_expr.alias("mean_distance"))
    )
    threshold = mean_distances.agg(
        F.avg("mean_distance") + num_stddevs * F.stddev_pop("mean_distance")
    ).first()[0]
    return (
        positions.to_points(mean_distances)
        .withColumn("threshold", F.lit(threshold).cast("double"))
        .withColumn("is_noise", F.col("mean_distance") > F.col("threshold"))
    )


def check_sensor_range(
    points: DataFrame, headers: DataFrame, vehicles: DataFrame, min_range: float = 1.0
) -> DataFrame:
    """Add ``sensor_range`` and a ``status`` that flags returns from the vehicle itself or beyond the rated range."""
    distance = F.col("sensor_range")
    rated_range = F.col("max_range")
    status = (
        F.when(distance.isNull(), "unknown")
        .when(distance < min_range, "too_near")
        .when(rated_range.isNull() | F.isnan(rated_range), "unknown")
        .when(distance > rated_range, "too_far")
        .otherwise("in_range")
    )
    points_with_range = with_sensor_range(points, headers).join(
        vehicles.select("vehicle_id", "max_range"), "vehicle_id", "left"
    )
    return points_with_range.select(
        *points.columns, "sensor_range", status.alias("status")
    )
