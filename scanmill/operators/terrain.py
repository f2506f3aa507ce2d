"""Terrain modelling: rasterization, ground level estimation and plane fitting. None of these rely on class labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import TILE_COLUMNS, tile_indices
from scanmill.functions.numeric import AXES, null_to_false, median_of_sorted
from scanmill.operators.geometry import covariances
from scanmill.operators.ordering import values_at_ranks
from scanmill.operators.skew import MAX_GROUP_ROWS, SkewedGroups, skew_join
from scanmill.operators.validation import deduplicate_points
from scanmill.sources.files import arrow_schema
from scanmill.workspace import materialize_table

CELL_KEYS = ("cell_x", "cell_y")
PLANE_COEFFICIENTS = ("centre_z", "slope_x", "slope_y")
INLIER_THRESHOLDS = (0.5, 0.4, 0.3, 0.2, 0.1)

_PLANE_SCHEMA = "tile_x bigint, tile_y bigint, points bigint, centre_z double, slope_x double, slope_y double, inliers bigint"
_MIN_FIT_POINTS = 10
_MIN_DETERMINANT = 1e-6


def rasterize(
    points: DataFrame, cell_size: float = 0.5, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each occupied cell's point count, min, median and max ``z``, mean intensity, and highest point's class.

    The median is exact. Cells with more than ``max_rows`` rows compute it by distributed ranking.
    """
    agg_exprs = [
        F.count("*").alias("points"),
        F.min("z").alias("min_z"),
        F.max("z").alias("max_z"),
        F.avg("intensity").alias("mean_intensity"),
        F.min_by("classification", F.struct(-F.col("z"), "point_id")).alias(
            "top_class"
        ),
    ]
    cell_points = points.select(
        *tile_indices(cell_size, CELL_KEYS),
        "point_id",
        "z",
        "intensity",
        "classification",
    )
    groups = SkewedGroups(cell_points, CELL_KEYS, max_rows)
    cells = groups.ordinary.groupBy(*CELL_KEYS).agg(
        *agg_exprs,
        median_of_sorted(F.sort_array(F.collect_list("z"))).alias("median_z"),
    )
    if (skewed_points := groups.crowded) is not None:
        median_ranks = {
            "lower": lambda size: F.shiftright(size + 1, 1),
            "upper": lambda size: F.shiftright(size, 1) + 1,
        }
        medians = values_at_ranks(skewed_points, CELL_KEYS, "z", median_ranks).select(
            *CELL_KEYS, F.expr("(lower + upper) / 2").alias("median_z")
        )
        cells = cells.unionByName(
            skewed_points.groupBy(*CELL_KEYS)
            .agg(*agg_exprs)
            .join(medians, list(CELL_KEYS))
        )
    return cells.select(
        *CELL_KEYS,
        "points",
        "min_z",
        "median_z",
        "max_z",
        "mean_intensity",
        "top_class",
    )


def estimate_ground_levels(points: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Estimate each occupied cell's ``ground_z`` as the median of the per-cell minimum ``z`` in its 3x3 neighbourhood.

    The median is robust to outliers, such as a return below street level or a cell containing only a car roof.
    """
    cell_minima = points.groupBy(*tile_indices(cell_size, CELL_KEYS)).agg(
        F.min("z").alias("base")
    )
    neighbours = cell_minima.withColumn("dx", F.explode(F.lit([-1, 0, 1]))).withColumn(
        "dy", F.explode(F.lit([-1, 0, 1]))
    )
    return (
        neighbours.groupBy(
            (F.col("cell_x") + F.col("dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("dy")).alias("cell_y"),
        )
        .agg(
            F.sort_array(F.collect_list("base")).alias("bases"),
            F.bool_or(F.expr("dx = 0 AND dy = 0")).alias("occupied"),
        )
        .filter("occupied")
        .select(*CELL_KEYS, median_of_sorted(F.col("bases")).alias("ground_z"))
    )


def remove_ground(
    points: DataFrame, clearance: float = 0.25, cell_size: float = 1.0
) -> DataFrame:
    """Return the points more than ``clearance`` above the lowest point in their cell."""
    cell_points = points.select("*", *tile_indices(cell_size, CELL_KEYS))
    cell_minima = cell_points.groupBy(*CELL_KEYS).agg(F.min("z").alias("lowest_z"))
    return (
        skew_join(cell_points, cell_minima, CELL_KEYS)
        .filter(F.col("z") - F.col("lowest_z") > clearance)
        .select(*points.columns)
    )


def with_height(
    points: DataFrame,
    ground_levels: DataFrame,
    cell_size: float = 1.0,
    tolerance: float = 0.25,
) -> DataFrame:
    """Add ``ground_z`` from :func:`estimate_ground_levels`, the ``height`` above it, and ``is_ground``."""
    height = F.col("z") - F.col("ground_z")
    joined = skew_join(
        points.select("*", *tile_indices(cell_size, CELL_KEYS)),
        ground_levels,
        CELL_KEYS,
    ).drop(*CELL_KEYS)
    return joined.withColumns(
        {"height": height, "is_ground": F.abs(height) <= tolerance}
    )


def estimate_ground_planes(
    points: DataFrame,
    tile_size: float = 10.0,
    min_points: int = 50,
    thresholds: Sequence[float] = INLIER_THRESHOLDS,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Fit the ground plane ``z = centre_z + slope_x * dx + slope_y * dy`` for each tile, relative to its centre.

    The plane starts horizontal at the lower quartile of ``z`` and is refitted to the inliers at each of ``thresholds``
    in turn, which rejects walls, vehicles and noise. ``inliers`` counts the points within the last threshold of the
    final plane. Tiles with more than ``max_rows`` rows are fitted by distributed aggregations rather than in one task.
    """
    output_schema = arrow_schema(_PLANE_SCHEMA)

    def fit_tile(key: tuple, tile: pa.Table) -> pa.Table:
        _, unique_indices = np.unique(tile["point_id"].to_numpy(), return_index=True)
        xyz = np.array([tile[axis].to_numpy()[unique_indices] for axis in AXES])
        plane_row = dict(
            zip(TILE_COLUMNS, (index.as_py() for index in key))
        ) | _fit_plane_local(xyz, thresholds)
        return pa.Table.from_pylist([plane_row], output_schema)

    centred_coords = {
        axis: F.col(axis) - (F.col(index) + 0.5) * tile_size
        for axis, index in zip(AXES, TILE_COLUMNS)
    }
    tile_points = points.select(
        "point_id", *AXES, *tile_indices(tile_size)
    ).withColumns(centred_coords)
    tiles = SkewedGroups(tile_points, TILE_COLUMNS, max_rows)
    planes = tiles.apply(fit_tile, _PLANE_SCHEMA)
    if tiles.crowded is not None:
        planes = planes.unionByName(_fit_planes_distributed(tiles.crowded, thresholds))
    return planes.filter(F.col("points") >= min_points)


def _residual(x, y, z, plane):
    """Return the vertical residual from ``plane``. Like the next two helpers, accepts NumPy values or Spark columns."""
    return z - (plane[0] + plane[1] * x + plane[2] * y)


def _determinant(moments):
    return moments["var_x"] * moments["var_y"] - moments["cov_xy"] * moments["cov_xy"]


def _least_squares(moments):
    slope_x = (
        moments["cov_xz"] * moments["var_y"] - moments["cov_yz"] * moments["cov_xy"]
    ) / _determinant(moments)
    slope_y = (
        moments["cov_yz"] * moments["var_x"] - moments["cov_xz"] * moments["cov_xy"]
    ) / _determinant(moments)
    return (
        moments["z"] - slope_x * moments["x"] - slope_y * moments["y"],
        slope_x,
        slope_y,
    )


def _fit_plane_local(xyz: np.ndarray, thresholds: Sequence[float]) -> dict:
    quartile_index = (xyz.shape[1] - 1) // 4
    plane = (np.partition(xyz[2], quartile_index)[quartile_index], 0.0, 0.0)
    for threshold in thresholds:
        inliers = xyz[:, np.abs(_residual(*xyz, plane)) <= threshold]
        if inliers.shape[1] >= _MIN_FIT_POINTS:
            (var_x, cov_xy, cov_xz), (_, var_y, cov_yz), _ = np.cov(inliers, bias=True)
            moments = dict(
                zip(AXES, inliers.mean(axis=1)),
                var_x=var_x,
                var_y=var_y,
                cov_xy=cov_xy,
                cov_xz=cov_xz,
                cov_yz=cov_yz,
            )
            if _determinant(moments) >= _MIN_DETERMINANT:
                plane = _least_squares(moments)
    inlier_count = np.count_nonzero(np.abs(_residual(*xyz, plane)) <= thresholds[-1])
    return dict(
        zip(PLANE_COEFFICIENTS, plane), points=xyz.shape[1], inliers=inlier_count
    )


def _fit_planes_distributed(
    tile_points: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    points = materialize_table(deduplicate_points(tile_points, *AXES, *TILE_COLUMNS))
    lower_quartiles = values_at_ranks(
        points, TILE_COLUMNS, "z", {"centre_z": lambda size: F.shiftright(size + 3, 2)}
    )
    planes = materialize_table(
        lower_quartiles.withColumns({"slope_x": F.lit(0.0), "slope_y": F.lit(0.0)})
    )

    def is_inlier(threshold: float) -> Column:
        return (
            F.abs(
                _residual(
                    *map(F.col, AXES), [F.col(name) for name in PLANE_COEFFICIENTS]
                )
            )
            <= threshold
        )

    moments = F.col("moments")
    can_refit = null_to_false(
        (moments["points"] >= _MIN_FIT_POINTS)
        & (_determinant(moments) >= _MIN_DETERMINANT)
    )
    updated_coeffs = [
        F.when(can_refit, coeff).otherwise(F.col(name)).alias(name)
        for name, coeff in zip(PLANE_COEFFICIENTS, _least_squares(moments))
    ]
    moments_agg = F.struct(
        F.count("*").alias("points"),
        *(F.avg(axis).alias(axis) for axis in AXES),
        *covariances(),
    )
    for threshold in thresholds:
        inlier_moments = (
            skew_join(points, planes, TILE_COLUMNS)
            .filter(is_inlier(threshold))
            .groupBy(*TILE_COLUMNS)
            .agg(moments_agg.alias("moments"))
        )
        planes = materialize_table(
            planes.join(inlier_moments, list(TILE_COLUMNS), "left").select(
                *TILE_COLUMNS, *updated_coeffs
            )
        )
    return (
        skew_join(points, planes, TILE_COLUMNS)
        .groupBy(*TILE_COLUMNS, *PLANE_COEFFICIENTS)
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_inlier(thresholds[-1])).alias("inliers"),
        )
    )
