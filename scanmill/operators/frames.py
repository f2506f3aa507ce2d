"""Operations on frames (single scanner sweeps) and their headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES, null_to_false, is_finite, length
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.operators.ordering import (
    ID_BLOCKS,
    LAST_NON_NULL,
    with_running_aggregates,
    with_id_blocks,
)
from scanmill.operators.skew import skew_join
from scanmill.operators.validation import deduplicate_points

MAX_DIRTY_RATIO = 0.1


def get_latest_headers(headers: DataFrame, *columns: str) -> DataFrame:
    """Return ``frame_id`` and ``columns`` from the latest header (highest ``header_id``) of each frame."""
    latest_header = F.max_by(F.struct(*columns), "header_id")
    return (
        headers.groupBy("frame_id")
        .agg(latest_header.alias("newest"))
        .select("frame_id", "newest.*")
    )


def with_sensor_range(points: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``sensor_range``, the distance from the scanner. It is null if the frame has no usable pose."""
    pose = F.col("pose")
    poses = get_latest_headers(headers, "pose").filter(
        is_finite("pose.x", "pose.y", "pose.z")
    )
    distance = length(*(F.col(axis) - pose[axis] for axis in AXES))
    return (
        skew_join(points, poses, ["frame_id"], "left")
        .withColumn("sensor_range", distance)
        .drop("pose")
    )


def compute_dirty_ratios(
    points: DataFrame,
    rules: PointRules = DEFAULT_RULES,
    once: bool = False,
    places: Sequence[str] = (),
) -> DataFrame:
    """Compute ``frame_dirty_share``, the ratio of invalid rows in each frame. Set ``once`` to deduplicate first.

    ``places`` names extra grouping columns. The result has one row per frame and combination of their values, each
    with the ratio for the whole frame. Invalid rows are grouped under null in those columns.
    """
    flagged = points.filter(F.col("frame_id").isNotNull()).withColumn(
        "is_dirty", ~null_to_false(rules.accepts())
    )
    rows_to_count = (
        deduplicate_points(flagged, "frame_id", "is_dirty", *places)
        if once
        else flagged
    )
    dirty_count, row_count = F.count_if("is_dirty"), F.count("*")
    if places:
        dirty_count, row_count = (
            F.sum(count).over(Window.partitionBy("frame_id"))
            for count in (dirty_count, row_count)
        )
    location_keys = (
        F.when(~F.col("is_dirty"), F.col(name)).alias(name) for name in places
    )
    return rows_to_count.groupBy("frame_id", *location_keys).agg(
        (dirty_count / row_count).alias("frame_dirty_share")
    )


def find_corrupt_frames(
    points: DataFrame,
    max_dirty_ratio: float = MAX_DIRTY_RATIO,
    rules: PointRules = DEFAULT_RULES,
    once: bool = False,
    places: Sequence[str] = (),
) -> DataFrame:
    """Return ``frame_id`` and any ``places`` columns for frames whose dirty ratio exceeds ``max_dirty_ratio``."""
    dirty_ratios = compute_dirty_ratios(points, rules, once, places)
    return dirty_ratios.filter(F.col("frame_dirty_share") > max_dirty_ratio).select(
        "frame_id", *places
    )


def sound_points(
    points: DataFrame,
    max_dirty_ratio: float = MAX_DIRTY_RATIO,
    rules: PointRules = DEFAULT_RULES,
) -> DataFrame:
    """Drop invalid rows and corrupt frames, and add ``frame_dirty_share``. Valid rows without a frame are kept."""
    valid_points = skew_join(
        points.filter(rules.accepts()),
        compute_dirty_ratios(points, rules),
        ["frame_id"],
        "left",
    )
    return valid_points.filter(
        ~null_to_false(F.col("frame_dirty_share") > max_dirty_ratio)
    )


def check_completeness(points: DataFrame, headers: DataFrame) -> DataFrame:
    """Compare each frame's declared point count with the number of distinct points received."""
    received_counts = (
        points.filter(F.col("frame_id").isNotNull())
        .groupBy("frame_id")
        .agg(F.count_distinct("point_id").alias("points"), F.count("*").alias("rows"))
    )
    declared_counts = get_latest_headers(headers, "header_id", "declared_points")
    received = F.col("points")
    declared = F.col("declared_points")
    status = (
        F.when(F.col("header_id").isNull(), "no_header")
        .when(received.isNull(), "no_points")
        .when(declared.isNull(), "undeclared")
        .when(received < declared, "short")
        .when(received > declared, "excess")
        .otherwise("complete")
    )
    return declared_counts.join(received_counts, "frame_id", "full").select(
        "frame_id",
        declared,
        F.zeroifnull(received).alias("received_points"),
        F.zeroifnull(F.col("rows") - received).alias("repeated_rows"),
        status.alias("status"),
    )


def find_missing_ranges(headers: DataFrame) -> DataFrame:
    """Find gaps in each recording's frame numbers and return them as inclusive ranges."""
    frame_numbers = (
        get_latest_headers(headers, "source_file", "frame_no")
        .dropna(subset="frame_no")
        .drop("frame_id")
        .distinct()
    )
    with_previous_frame = with_running_aggregates(
        with_id_blocks(frame_numbers, "frame_no"),
        ["source_file"],
        ID_BLOCKS,
        "frame_no",
        {"frame_no": LAST_NON_NULL},
    )
    gap_start = F.col("frame_no_before") + 1
    gap_end = F.col("frame_no") - 1
    return with_previous_frame.filter(gap_start < F.col("frame_no")).select(
        "source_file",
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_frames"),
    )
