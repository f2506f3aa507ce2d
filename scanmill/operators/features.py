"""Per-point features: distances, colour and brightness."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.color import CHANNELS, brightness_class, normalize_channel
from scanmill.functions.numeric import AXES, is_finite, length, total
from scanmill.functions.rules import DEFAULT_RULES
from scanmill.operators.skew import skew_join

_SCALE_BUCKETS = 256


def enrich(points: DataFrame) -> DataFrame:
    """Add distances from the origin, normalised colours and brightness. Existing columns are preserved."""
    derived = {
        "distance_from_origin": length(*AXES),
        "distance_2d_horizontal": length("x", "y"),
        "brightness_class": brightness_class(),
        **{f"{channel}_normalized": normalize_channel(channel) for channel in CHANNELS},
    }
    return with_brightness(
        points.withColumns(
            {
                name: value
                for name, value in derived.items()
                if name not in points.columns
            }
        )
    )


def with_brightness(points: DataFrame) -> DataFrame:
    """Add ``brightness_avg``, the mean of the three normalised channels."""
    return points.withColumn(
        "brightness_avg",
        total(F.col(f"{channel}_normalized") for channel in CHANNELS) / 3,
    )


def filter_by_distance(
    points: DataFrame, bounds: tuple[float, float] | None = None
) -> DataFrame:
    """Filter ``distance_from_origin`` to ``bounds`` (default: the data's range) and add them as ``low`` and ``high``."""
    distance = F.col("distance_from_origin")
    if bounds is None:
        data_range = points.agg(
            F.struct(F.min(distance).alias("low"), F.max(distance).alias("high"))
        ).scalar()
        return (
            points.filter(distance.isNotNull())
            .withColumn("_own", data_range)
            .select(*points.columns, "_own.*")
        )
    low, high = map(float, bounds)
    return points.filter(distance.between(low, high)).withColumns(
        {"low": F.lit(low), "high": F.lit(high)}
    )


def colorize(
    points: DataFrame,
    color_stops: DataFrame,
    max_intensity: float = DEFAULT_RULES.intensity[1],
) -> DataFrame:
    """Map intensity onto a colour scale, adding ``scale_position``, ``r``, ``g`` and ``b``.

    Colours are interpolated between stops and clamped beyond the first and last. Each interval between two stops is
    exploded into the buckets it overlaps, which turns the range lookup into an equi-join.
    """
    position = F.col("scale_position")
    bucketed_points = points.withColumn(
        "scale_position", F.col("intensity") / max_intensity
    ).withColumn("bucket", _bucket(position))
    intervals = _color_intervals(color_stops).withColumn(
        "bucket", F.explode(F.sequence(_bucket(F.col("low")), _bucket(F.col("high"))))
    )
    matched = skew_join(bucketed_points, intervals, ["bucket"]).filter(
        (position >= F.col("low")) & (position < F.col("high"))
    )

    def interpolate_channel(channel: str) -> Column:
        below = F.col("below")[channel]
        above = F.col("above")[channel]
        interpolated = below + (above - below) * (position - F.col("low")) / (
            F.col("high") - F.col("low")
        )
        return F.coalesce(interpolated, below, above).alias(channel)

    return matched.select(
        *points.columns, "scale_position", *map(interpolate_channel, "rgb")
    )


def _color_intervals(color_stops: DataFrame) -> DataFrame:
    """Return the intervals between adjacent stops, with their endpoint colours. The first and last are unbounded."""
    unique_stops = (
        color_stops.filter(is_finite("position"))
        .groupBy(F.col("position").alias("high"))
        .agg(
            F.struct(*(F.avg(channel).alias(channel) for channel in "rgb")).alias(
                "above"
            )
        )
    )
    upper_sentinel = color_stops.sparkSession.range(1, numPartitions=1).select(
        F.lit(math.inf).alias("high")
    )
    # A colour scale is a short, hand-written list that does not grow with the data, so an unpartitioned window is safe.
    position_window = Window.orderBy("high")
    return unique_stops.unionByName(
        upper_sentinel, allowMissingColumns=True
    ).withColumns(
        {
            "low": F.lag("high", default=-math.inf).over(position_window),
            "below": F.lag("above").over(position_window),
        }
    )


def _bucket(position: Column) -> Column:
    return F.floor(
        F.greatest(F.least(position, F.lit(1.0)), F.lit(0.0)) * _SCALE_BUCKETS
    )
