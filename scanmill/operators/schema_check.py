"""Schema inference for JSON lines and validation against an expected schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.json_parsing import explode_members
from scanmill.workspace import materialize_table

_JSON_TYPES = ("number", "string", "boolean", "array", "object")


def compare_schema(
    lines: DataFrame, json_col: str, expected_types: Mapping[str, str]
) -> DataFrame:
    """Compare the inferred and expected schemas, returning one row per top-level field found in either.

    ``expected_types`` maps field names to JSON types such as ``number``. Every line that is exactly one JSON object
    is counted. ``inferred_type`` is the narrowest type that holds all non-null values, or ``string`` for mixed types.
    ``status`` is the first match among ``unexpected``, ``missing`` (no non-null values), ``mistyped``,
    ``incomplete`` (sometimes absent or null) and ``ok``.
    """
    count_exprs = [
        f"count_if(type = '{json_type}') AS {json_type}s"
        for json_type in (*_JSON_TYPES, "null")
    ]
    count_exprs += ["count_if(is_integer) AS integers", "count(*) AS lines"]
    field_stats = materialize_table(
        explode_members(lines.select(json_col), json_col)
        .groupBy("key")
        .agg(*map(F.expr, count_exprs))
    )
    object_count = (
        field_stats.filter("key IS NULL").agg(F.zeroifnull(F.sum("lines"))).scalar()
    )
    type_map = F.map_from_arrays(
        F.lit(list(expected_types)), F.lit(list(expected_types.values()))
    )
    expected_fields = lines.sparkSession.range(1).select(
        F.explode(type_map).alias("key", "wanted")
    )

    decode_args = ", ".join(f"'{json_type}', {json_type}s" for json_type in _JSON_TYPES)
    inferred_type_expr = """CASE valued WHEN 0 THEN NULL WHEN integers THEN 'bigint' WHEN numbers THEN 'double'
        WHEN booleans THEN 'boolean' WHEN arrays THEN 'array' WHEN objects THEN 'object' ELSE 'string' END"""
    status_expr = """CASE WHEN wanted IS NULL THEN 'unexpected' WHEN valued = 0 THEN 'missing'
        WHEN mistyped_lines > 0 THEN 'mistyped' WHEN absent_lines + nulls > 0 THEN 'incomplete' ELSE 'ok' END"""
    return (
        field_stats.filter("key IS NOT NULL")
        .join(expected_fields, "key", "full")
        .fillna(0)
        .withColumns(
            {
                "valued": F.expr("lines - nulls"),
                "absent_lines": object_count - F.col("lines"),
            }
        )
        .withColumn(
            "mistyped_lines", F.expr(f"valued - decode(wanted, {decode_args}, valued)")
        )
        .selectExpr(
            "key AS field_name",
            f"{inferred_type_expr} AS inferred_type",
            "absent_lines",
            "nulls AS null_lines",
            "mistyped_lines",
            f"{status_expr} AS status",
        )
    )
