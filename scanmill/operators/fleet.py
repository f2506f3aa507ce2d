"""Reports on the vehicles of a fleet: data quality, sensor health, coverage and distance driven.

Points are always pre-aggregated to one row per vehicle and day, or per tile, before any join or window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.grid import TILE_COLUMNS, tile_indices
from scanmill.functions.numeric import (
    AXES,
    null_to_false,
    is_finite,
    length,
    most_frequent,
    total,
)
from scanmill.functions.rules import (
    COORD_OUT_OF_BOUNDS,
    DEFAULT_RULES,
    INTENSITY_OUT_OF_RANGE,
    INVALID_CLASS,
    PARSE_ERROR,
    PointRules,
)
from scanmill.functions.times import received_on
from scanmill.operators.frames import get_latest_headers
from scanmill.operators.ordering import (
    LAST_NON_NULL,
    RANGE_BLOCK,
    with_running_aggregates,
    with_range_block,
)
from scanmill.operators.skew import skew_join
from scanmill.operators.validation import deduplicate_points
from scanmill.workspace import materialize

ERROR_COUNTS = {
    "parse_errors": PARSE_ERROR,
    "coord_errors": COORD_OUT_OF_BOUNDS,
    "intensity_errors": INTENSITY_OUT_OF_RANGE,
    "class_errors": INVALID_CLASS,
}


def count_quality(
    points: DataFrame, *group_cols: Column | str, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Count the total ``points`` and the rejections by reason for each group."""
    error_counts = (
        F.count_if(F.col("reason") == reason).alias(name)
        for name, reason in ERROR_COUNTS.items()
    )
    return (
        points.withColumn("reason", rules.reason())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("points"), *error_counts)
    )


def quality_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the counts from :func:`count_quality`."""
    return [F.sum(name).alias(name) for name in ("points", *ERROR_COUNTS)]


def with_dirty_ratio(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "dirty_share", total(map(F.col, ERROR_COUNTS)) / F.col("points")
    )


def roll_up_quality(
    points: DataFrame, vehicles: DataFrame, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Roll up rejections by reason per fleet, vehicle and day. ``level`` distinguishes subtotals from null keys."""
    group_cols = ("fleet", "vehicle_id", "received_on")
    level = F.get(
        F.lit(["day", "vehicle", "fleet", "all"]), F.bit_count(F.grouping_id())
    )
    daily_counts = count_quality(points, "vehicle_id", received_on(), rules=rules)
    rollup = (
        daily_counts.join(vehicles.select("vehicle_id", "fleet"), "vehicle_id", "left")
        .rollup(*group_cols)
        .agg(level.alias("level"), *quality_aggregates())
    )
    return with_dirty_ratio(
        rollup.select("level", *group_cols, "points", *ERROR_COUNTS)
    )


def degradation_alerts(
    points: DataFrame,
    lookback_days: int = 7,
    factor: float = 2.0,
    rules: PointRules = DEFAULT_RULES,
) -> DataFrame:
    """Flag days when a vehicle's dirty ratio exceeds ``factor`` times its baseline over the prior ``lookback_days``."""
    daily_counts = (
        points.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id", received_on())
        .agg(
            F.count("*").alias("points"),
            F.count_if(~null_to_false(rules.accepts())).alias("dirty"),
        )
    )
    baseline_window = (
        Window.partitionBy("vehicle_id")
        .orderBy(F.unix_date("received_on"))
        .rangeBetween(-lookback_days, -1)
    )
    return daily_counts.select(
        "vehicle_id",
        "received_on",
        "points",
        (F.col("dirty") / F.col("points")).alias("dirty_share"),
        (
            F.sum("dirty").over(baseline_window) / F.sum("points").over(baseline_window)
        ).alias("baseline_share"),
    ).withColumn(
        "alert", null_to_false(F.col("dirty_share") > factor * F.col("baseline_share"))
    )


def measure_drift(
    points: DataFrame,
    vehicles: DataFrame,
    num_bins: int = 16,
    bin_width: float = 4096.0,
) -> DataFrame:
    """Compare each vehicle's daily intensity distribution with the baseline across all scanners of the same model.

    ``drift`` is the total variation distance between the two histograms, and ``mean_shift`` the difference in means.
    """
    bin_cols = [f"bin_{bin_index}" for bin_index in range(num_bins)]
    daily_histograms = points.groupBy("vehicle_id", received_on()).agg(
        F.count("*").alias("points"),
        F.sum("intensity").alias("intensity"),
        *(
            F.count_if(F.floor(F.col("intensity") / bin_width) == bin_index).alias(name)
            for bin_index, name in enumerate(bin_cols)
        ),
    )
    daily_histograms = materialize(
        daily_histograms.join(
            vehicles.select("vehicle_id", "sensor_model").dropna(), "vehicle_id"
        )
    )
    baselines = daily_histograms.groupBy("sensor_model").agg(
        *(
            (F.sum(name) / F.sum("points")).alias(f"usual_{name}")
            for name in ("intensity", *bin_cols)
        )
    )

    def diff_from_baseline(name: str) -> Column:
        return F.col(name) / F.col("points") - F.col(f"usual_{name}")

    return skew_join(daily_histograms, baselines, ["sensor_model"]).select(
        "vehicle_id",
        "received_on",
        "sensor_model",
        "points",
        (total(F.abs(diff_from_baseline(name)) for name in bin_cols) / 2).alias(
            "drift"
        ),
        diff_from_baseline("intensity").alias("mean_shift"),
    )


def map_coverage(points: DataFrame, tile_size: int = 10) -> DataFrame:
    """Summarize each map tile: its coverage ratio, scan counts, latest receive time and top vehicle by point count."""
    cell_cols = ("cell_x", "cell_y")
    cell_visits = materialize(
        deduplicate_points(points, "x", "y", "vehicle_id", "source_file", "received_at")
        .groupBy(
            *tile_indices(tile_size),
            *tile_indices(1, cell_cols),
            "vehicle_id",
            "source_file",
            received_on(),
        )
        .agg(
            F.count("*").alias("points"), F.max("received_at").alias("last_received_at")
        )
    )
    tile_stats = cell_visits.groupBy(*TILE_COLUMNS).agg(
        F.sum("points").alias("points"),
        F.count_distinct("vehicle_id").alias("vehicle_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_distinct("received_on").alias("day_count"),
        (F.count_distinct(*cell_cols) / tile_size**2).alias("covered_share"),
        F.max("last_received_at").alias("last_received_at"),
    )
    main_vehicles = (
        cell_visits.groupBy(*TILE_COLUMNS, "vehicle_id")
        .agg(F.sum("points").alias("points"))
        .groupBy(*TILE_COLUMNS)
        .agg(most_frequent("vehicle_id", "points").alias("main_vehicle_id"))
    )
    return tile_stats.join(main_vehicles, list(TILE_COLUMNS))


def compute_daily_distance(headers: DataFrame, max_step: float = 50.0) -> DataFrame:
    """Sum the distance between consecutive frames of each recording, per vehicle and day.

    Steps longer than ``max_step`` are counted as positioning jumps and excluded from the distance.
    """
    frames = (
        get_latest_headers(
            headers, "vehicle_id", "source_file", "frame_no", "received_at", "pose"
        )
        .dropna(subset=["vehicle_id", "frame_no"])
        .filter(is_finite("pose.x", "pose.y"))
        .select(
            "vehicle_id",
            "source_file",
            F.struct("frame_no", "frame_id").alias("place"),
            received_on(),
            "pose",
        )
    )
    partition_cols = ["vehicle_id", "source_file"]
    with_previous_pose = with_running_aggregates(
        with_range_block(frames, *partition_cols, "place"),
        partition_cols,
        [RANGE_BLOCK],
        "place",
        {"pose": LAST_NON_NULL},
    )
    step_distance = length(
        *(F.col("pose")[axis] - F.col("pose_before")[axis] for axis in AXES[:2])
    )
    return with_previous_pose.groupBy("vehicle_id", "received_on").agg(
        F.count("*").alias("frames"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_if(step_distance > max_step).alias("jumps"),
        F.sum(F.when(step_distance <= max_step, step_distance).otherwise(0.0)).alias(
            "distance"
        ),
    )
