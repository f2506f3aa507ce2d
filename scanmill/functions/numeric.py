"""Numeric column helpers for data that may contain nulls, NaN and infinities."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [value.alias(name) for name, value in columns.items()]


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. The result is null if any term is null."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(*columns: str) -> Column:
    """Check that no column is null, NaN or infinite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.expr(
        " AND ".join(f"(abs({column}) < double('inf')) IS TRUE" for column in columns)
    )


def finite_or_null(column: str) -> Column:
    return F.expr(f"if(abs(double({column})) < double('inf'), double({column}), NULL)")


def squared_norm(*components: Column | str) -> Column:
    return total(component * component for component in map(as_column, components))


def length(*components: Column | str) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(squared_norm(*components))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the two middle values if its size is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate (integer value, count) rows to their mode, ignoring null values and breaking ties by lowest value."""
    value = as_column(value)
    return F.min(
        F.when(value.isNotNull(), F.struct(-as_column(count), value.alias("value")))
    )["value"]
