"""Validation of typed point tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.rules import DEFAULT_RULES, VALID, PointRules, verdict


def valid_points(points: DataFrame, rules: PointRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass every validation rule."""
    return points.filter(rules.accepts())


def with_validation_result(
    points: DataFrame, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Add the validation ``result`` (clean or dirty) and its ``reason``, leaving point values unchanged."""
    return points.withColumn("reason", rules.reason()).withColumn(
        "result", verdict(F.col("reason"))
    )


def deduplicate_points(
    points: DataFrame, *columns: str, within: Sequence[str] = ()
) -> DataFrame:
    """Drop duplicate points and return ``point_id`` plus ``columns``, or all columns if none are given.

    Input that is already partitioned by ``point_id`` or the ``within`` columns is not shuffled again.
    """
    selected = points.select("point_id", *columns) if columns else points
    # Duplicates match in every column. Adding string columns to the key keeps this a hash aggregate, avoiding a sort.
    string_columns = [name for name, dtype in selected.dtypes if dtype == "string"]
    return selected.dropDuplicates(["point_id", *within, *string_columns])


def get_first_rejected(
    points: DataFrame, limit: int = 5, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Return the first ``limit`` rejected rows by file and ``point_id``, each with the total rejected count."""
    rejected = points.select(
        "source_file", "point_id", rules.reason().alias("reason")
    ).filter(F.col("reason") != VALID)
    first_rejected = rejected.orderBy("source_file", "point_id").limit(limit)
    return (
        first_rejected.agg(
            F.sort_array(F.collect_list(F.struct(*first_rejected.columns))).alias(
                "errors"
            )
        )
        .select(F.posexplode("errors").alias("place", "error"))
        .select(
            (F.col("place") + 1).alias("error_no"),
            "error.*",
            rejected.agg(F.count("*")).scalar().alias("total_rejected"),
        )
    )
