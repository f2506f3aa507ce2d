"""Voxel aggregations: means, mergeable sums, resolution pyramids, majority labels and change detection.

Every aggregation groups on integer indices with a map-side combine, so a dense voxel shuffles one row per task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, VOXEL_SIZE, voxel_id, voxel_indices
from scanmill.functions.numeric import AXES, is_finite, most_frequent
from scanmill.functions.rules import UNLABELLED
from scanmill.operators.skew import repartition_by_row_count
from scanmill.operators.validation import deduplicate_points
from scanmill.workspace import materialize

# Maps each voxel table column to the point column it averages.
BASIC_MEANS = {
    "mean_x": "x",
    "mean_y": "y",
    "mean_z": "z",
    "mean_intensity": "intensity",
}
FEATURE_MEANS = BASIC_MEANS | {
    "mean_red_norm": "red_normalized",
    "mean_green_norm": "green_normalized",
    "mean_blue_norm": "blue_normalized",
    "mean_brightness": "brightness_avg",
}

_CHUNK_ROWS = 2_000


def downsample(
    points: DataFrame,
    size: float = VOXEL_SIZE,
    means: Mapping[str, str] = FEATURE_MEANS,
) -> DataFrame:
    """Return the ``voxel_id`` and means of each occupied voxel, excluding points without finite coordinates."""
    return (
        compute_group_means(points, size, means)
        .filter("is_located")
        .select("voxel_id", *means)
    )


def compute_group_means(
    points: DataFrame, size: float, means: Mapping[str, str]
) -> DataFrame:
    """Like :func:`downsample`, but add a ``points`` count and keep non-finite groups, with ``is_located`` false."""
    averages = (F.expr(f"avg({source}) AS {name}") for name, source in means.items())
    grouped = points.groupBy(*voxel_indices(size, "double")).agg(
        F.expr("count(*) AS points"), *averages
    )
    return grouped.select(
        voxel_id(), is_finite(*VOXEL_COLUMNS).alias("is_located"), "points", *means
    )


def compute_voxel_sums(
    points: DataFrame,
    means: Mapping[str, str],
    size: float = VOXEL_SIZE,
    **max_columns: Column,
) -> DataFrame:
    """Compute each voxel's ``points`` count and the sum and count for each mean. Unlike means, these are mergeable.

    ``max_columns`` adds columns aggregated with ``max``; their names must start with ``last_``.
    """
    totals = [
        f"{agg_func}({source}) AS {agg_func}_{source}"
        for source in means.values()
        for agg_func in ("sum", "count")
    ]
    maxima = (F.max(value).alias(name) for name, value in max_columns.items())
    return points.groupBy(*voxel_indices(size)).agg(
        F.expr("count(*) AS points"), *maxima, *map(F.expr, totals)
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`compute_voxel_sums` into one row per voxel."""
    agg_funcs = {
        name: "max" if name.startswith("last_") else "sum"
        for name in sums.columns
        if name not in VOXEL_COLUMNS
    }
    return sums.groupBy(*VOXEL_COLUMNS).agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in agg_funcs.items()
        )
    )


def means_from_sums(sums: DataFrame, means: Mapping[str, str]) -> DataFrame:
    """Derive ``voxel_id`` and means from the output of :func:`compute_voxel_sums`, keeping the other columns."""
    passthrough_columns = [
        name
        for name in sums.columns
        if name not in VOXEL_COLUMNS and not name.startswith(("sum_", "count_"))
    ]
    averages = (
        F.expr(f"try_divide(sum_{source}, count_{source}) AS {name}")
        for name, source in means.items()
    )
    return sums.select(voxel_id(), *passthrough_columns, *averages)


def pyramid(points: DataFrame, levels: int = 5, size: float = VOXEL_SIZE) -> DataFrame:
    """Compute voxel means at nested resolutions, each three times coarser than the previous one.

    Each level is rolled up from the level below, so the points are scanned and shuffled once. Voxels are centred on
    the grid, so the scale factor must be odd for each voxel to be fully contained in one parent.
    """
    sums = compute_voxel_sums(points, BASIC_MEANS, size).withColumn(
        "child_voxels", F.lit(0).cast("bigint")
    )
    layers = []
    rollup_columns = {
        index: F.expr(f"floor(({index} + 1) / 3)") for index in VOXEL_COLUMNS
    } | {"child_voxels": F.lit(1)}
    for level in range(levels):
        sums = materialize(
            add_sums(sums.withColumns(rollup_columns)) if level else sums
        )
        layers.append(
            means_from_sums(sums, BASIC_MEANS).selectExpr(f"{level} AS level", "*")
        )
    return reduce(DataFrame.unionByName, layers)


def majority_class(
    points: DataFrame, legend: DataFrame, size: float = VOXEL_SIZE
) -> DataFrame:
    """Return the most frequent class among each voxel's labelled points, with its legend name and vote share."""
    label = F.nullif("classification", F.lit(UNLABELLED))
    # Duplicates hash to the same bucket. Buckets are aggregated locally, so a dense voxel shuffles few rows per bucket.
    row_count = points.count()
    bucket = F.pmod(F.xxhash64("point_id"), F.lit(row_count // _CHUNK_ROWS + 1)).alias(
        "lot"
    )
    partial_votes = (
        deduplicate_points(
            repartition_by_row_count(
                points.select(bucket, "point_id", *AXES, "classification"),
                row_count,
                "lot",
            ),
            within=["lot"],
        )
        .groupBy("lot", *voxel_indices(size), label.alias("label"))
        .agg(F.count("*").alias("votes"))
    )
    votes = (
        repartition_by_row_count(partial_votes, row_count, *VOXEL_COLUMNS)
        .groupBy(*VOXEL_COLUMNS, "label")
        .agg(F.sum("votes").alias("votes"))
    )
    labelled_votes = F.when(F.col("label").isNotNull(), F.col("votes"))
    voxels = votes.groupBy(*VOXEL_COLUMNS).agg(
        F.sum("votes").alias("points"),
        F.zeroifnull(F.sum(labelled_votes)).alias("labelled_points"),
        F.coalesce(most_frequent("label", "votes"), F.lit(UNLABELLED))
        .cast("bigint")
        .alias("class_id"),
        (F.max(labelled_votes) / F.sum(labelled_votes)).alias("agreement"),
    )
    return voxels.join(legend, "class_id", "left").select(
        voxel_id(), "points", "labelled_points", "class_id", "class_name", "agreement"
    )


def diff_voxels(old: DataFrame, new: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Find voxels added, removed or updated between two tables of ``voxel_id``, ``points`` and ``mean_intensity``."""

    def prefix_metrics(voxels: DataFrame, prefix: str) -> DataFrame:
        return voxels.select(
            "voxel_id",
            F.col("points").alias(f"{prefix}_points"),
            F.col("mean_intensity").alias(f"{prefix}_intensity"),
        )

    intensity_changed = (
        F.abs(F.col("new_intensity") - F.col("old_intensity")) > tolerance
    )
    change = (
        F.when(F.col("old_points").isNull(), "added")
        .when(F.col("new_points").isNull(), "removed")
        .when(
            (F.col("old_points") != F.col("new_points")) | intensity_changed, "updated"
        )
    )
    return (
        prefix_metrics(old, "old")
        .join(prefix_metrics(new, "new"), "voxel_id", "full")
        .select(
            "voxel_id",
            change.alias("change"),
            "old_points",
            "new_points",
            "old_intensity",
            "new_intensity",
        )
        .filter(F.col("change").isNotNull())
    )


def find_scene_changes(
    points: DataFrame, split_at: Column, size: float = 0.5, min_points: int = 5
) -> DataFrame:
    """Find voxels occupied in only one of two scans, split by sensor time, where both scans cover the (x, y) cell."""
    is_earlier = F.col("ts") < split_at
    class_counts = (
        deduplicate_points(
            points.filter(F.col("ts").isNotNull()), *AXES, "classification", "ts"
        )
        .groupBy(*voxel_indices(size), "classification")
        .agg(
            F.count_if(is_earlier).alias("earlier"),
            F.count_if(~is_earlier).alias("later"),
        )
    )
    total_points = F.col("earlier") + F.col("later")
    # The height limits bound the number of voxels per (x, y) cell, so the aggregation and window can share one shuffle.
    voxels = (
        class_counts.repartition("voxel_x", "voxel_y")
        .groupBy(*VOXEL_COLUMNS)
        .agg(
            F.sum("earlier").alias("earlier"),
            F.sum("later").alias("later"),
            most_frequent("classification", total_points).alias("main_class"),
        )
    )

    def is_occupied_only_in(scan: str, other_scan: str) -> Column:
        is_covered = (
            F.max(other_scan).over(Window.partitionBy("voxel_x", "voxel_y")) > 0
        )
        return (F.col(scan) >= min_points) & (F.col(other_scan) == 0) & is_covered

    change = F.when(is_occupied_only_in("later", "earlier"), "appeared").when(
        is_occupied_only_in("earlier", "later"), "vanished"
    )
    return voxels.select(
        voxel_id(), change.alias("change"), total_points.alias("points"), "main_class"
    ).filter(F.col("change").isNotNull())
