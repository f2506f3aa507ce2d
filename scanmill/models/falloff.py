"""Regression model of return intensity falloff with sensor range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.frames import with_sensor_range
from scanmill.operators.validation import deduplicate_points


def fit_falloff(
    points: DataFrame,
    headers: DataFrame,
    vehicles: DataFrame,
    range_bounds: tuple[float, float] = (1.0, 100.0),
    min_points: int = 10,
) -> DataFrame:
    """Fit ``ln(intensity) = intercept + slope * ln(range)`` by least squares for each sensor model and class."""
    deduped = deduplicate_points(
        points.filter(F.col("intensity") > 0), "frame_id", "vehicle_id", *POINT_FIELDS
    )
    regression_cols = (F.log("intensity"), F.log("sensor_range"))
    return (
        with_sensor_range(deduped, headers)
        .filter(F.col("sensor_range").between(*range_bounds))
        .join(vehicles.select("vehicle_id", "sensor_model").dropna(), "vehicle_id")
        .groupBy("sensor_model", "classification")
        .agg(
            F.count("*").alias("points"),
            F.regr_intercept(*regression_cols).alias("intercept"),
            F.regr_slope(*regression_cols).alias("slope"),
            F.when(
                F.min("intensity") < F.max("intensity"), F.regr_r2(*regression_cols)
            ).alias("r_squared"),
            (F.min("sensor_range") < F.max("sensor_range")).alias("has_spread"),
        )
        .filter((F.col("points") >= min_points) & F.col("has_spread"))
        .drop("has_spread")
    )
