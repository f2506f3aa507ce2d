"""Split a stored point table into a clean table and a quarantine table."""

from pyspark.sql import DataFrame

from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.operators.validation import with_validation_result
from scanmill.sources.tables import store, unsorted_writes


def write_clean_and_quarantine(
    points: DataFrame, path: str, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Write the clean table to ``<path>/result=clean`` and the quarantine to ``<path>/result=dirty``.

    Both get all columns and the ``reason``, in one pass without a shuffle or a sort. Returns the two read back.
    """
    with unsorted_writes(points.sparkSession, outputs=2):
        return store(with_validation_result(points, rules), path, ["result"])
