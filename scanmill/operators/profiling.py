"""Summaries that show what a table of points holds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.color import CHANNELS
from scanmill.functions.grid import VOXEL_COLUMNS, VOXEL_SIZE, voxel_indices
from scanmill.functions.numeric import all_of, finite_or_null
from scanmill.functions.rules import DEFAULT_RULES, POINT_FIELDS, PointRules
from scanmill.functions.times import received_on
from scanmill.workspace import materialize

PROFILED_FIELDS = ("x", "y", "z", "intensity", "distance_from_origin")
MEASURED_FIELDS = (*POINT_FIELDS, *CHANNELS)


def profile_enriched(records: DataFrame, voxel_size: float = VOXEL_SIZE) -> DataFrame:
    """One row with record counts, distance and intensity statistics, and the exact number of occupied voxels.

    Everything is first gathered per voxel, so the distinct count needs no second pass over the input.
    """
    measures = {"distance": "distance_from_origin", "intensity": "intensity"}
    per_voxel = records.groupBy(*voxel_indices(voxel_size, "double")).agg(
        F.count("*").alias("records"),
        F.count_if("malformed").alias("malformed"),
        *(
            statistic(column).alias(f"{statistic.__name__}_{name}")
            for name, column in measures.items()
            for statistic in (F.min, F.max, F.sum, F.count)
        ),
    )

    def tally(count: Column | str) -> Column:
        return F.zeroifnull(F.sum(count))

    def spread(name: str) -> list[Column]:
        return [
            F.min(f"min_{name}").alias(f"min_{name}"),
            F.max(f"max_{name}").alias(f"max_{name}"),
            F.try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"avg_{name}"
            ),
        ]

    located = all_of(F.col(index).isNotNull() for index in VOXEL_COLUMNS)
    return per_voxel.agg(
        tally("records").alias("loaded_rows"),
        tally("malformed").alias("malformed_rows"),
        tally(F.when(located, F.col("records"))).alias("located_rows"),
        *spread("distance"),
        tally("count_distance").alias("distance_count"),
        *spread("intensity"),
        F.count_if(located).alias("unique_voxels"),
    )


def count_by_brightness(records: DataFrame) -> DataFrame:
    """Records per ``brightness_class`` as given. Null is a class too."""
    return records.groupBy("brightness_class").agg(F.count("*").alias("points"))


def summarize_classes(
    points: DataFrame, legend: DataFrame, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Counts and ranges per class, including labels that the legend lacks and classes that never occur."""
    valid = rules.accepts()
    seen = materialize(
        points.groupBy(F.col("classification").cast("bigint").alias("class_id")).agg(
            F.count("*").alias("points"),
            F.count_if(valid).alias("valid_points"),
            F.avg(F.when(valid, F.col("intensity"))).alias("mean_intensity"),
            F.min(F.when(valid, F.col("z"))).alias("min_z"),
            F.max(F.when(valid, F.col("z"))).alias("max_z"),
        )
    )
    return seen.join(legend, "class_id", "full").select(
        "class_id",
        "class_name",
        F.zeroifnull("points").alias("points"),
        F.zeroifnull("valid_points").alias("valid_points"),
        F.try_divide(
            F.zeroifnull("valid_points"), seen.agg(F.sum("valid_points")).scalar()
        ).alias("valid_share"),
        "mean_intensity",
        "min_z",
        "max_z",
    )


def profile_daily_features(points: DataFrame) -> DataFrame:
    """Completeness and spread of each measured column per day of arrival. Columns become rows after aggregation."""

    def describe(name: str) -> Column:
        value = F.col(name).cast("double")
        finite = finite_or_null(name)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            (F.count(value) - F.count(finite)).alias("non_finite_count"),
            F.count_if(value == 0).alias("zero_count"),
            F.min(finite).alias("min_value"),
            F.max(finite).alias("max_value"),
            F.avg(finite).alias("mean_value"),
            F.stddev_pop(finite).alias("stddev_value"),
        )

    daily = points.groupBy(received_on()).agg(
        F.array(*map(describe, MEASURED_FIELDS)).alias("features")
    )
    return daily.select("received_on", F.inline("features"))
