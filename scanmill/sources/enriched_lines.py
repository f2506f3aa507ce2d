"""Read and write enriched points as JSON Lines, the input format of the voxel job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.json_parsing import NUMBER, STRING, with_json_fields
from scanmill.functions.numeric import finite_or_null

# The fields of an enriched point. All are numeric except the brightness class.
FEATURE_FIELDS = (
    "x",
    "y",
    "z",
    "intensity",
    "red",
    "green",
    "blue",
    "distance_from_origin",
    "distance_2d_horizontal",
    "brightness_class",
    "red_normalized",
    "green_normalized",
    "blue_normalized",
)
_TEXT_FIELD = "brightness_class"
FEATURE_TYPES = dict.fromkeys(FEATURE_FIELDS, "number") | {_TEXT_FIELD: "string"}

# Gzip files are not splittable and are read by a single task, so limit each to tens of megabytes.
_LINES_PER_FILE = 500_000


def drop_blank_lines(lines: DataFrame, text_col: str = "json_text") -> DataFrame:
    return lines.filter(F.col(text_col).rlike(r"\S"))


def parse_enriched(
    lines: DataFrame,
    text_col: str = "json_text",
    fields: Sequence[str] = FEATURE_FIELDS,
) -> DataFrame:
    """Replace the JSON column ``text_col`` with typed ``fields`` and a ``malformed`` flag, dropping blank lines.

    Missing, mistyped and non-finite values become null, as does every field of a malformed line. Request only the
    fields you need, since the parser skips the rest.
    """
    types = {name: STRING if name == _TEXT_FIELD else NUMBER for name in fields}
    parsed = with_json_fields(drop_blank_lines(lines, text_col), text_col, types)
    finite_cols = {name: finite_or_null(name) for name in fields if name != _TEXT_FIELD}
    return parsed.withColumns(finite_cols | {"malformed": ~F.col("is_object")}).drop(
        text_col, "is_object"
    )


def read_enriched(
    spark: SparkSession, path: str, fields: Sequence[str] = FEATURE_FIELDS
) -> DataFrame:
    """Read a JSON Lines file or folder with a fixed schema, avoiding a schema inference pass."""
    return parse_enriched(spark.read.text(path), "value", fields)


def write_enriched(points: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the feature fields of ``points`` to a new folder as JSON Lines. Pass ``"none"`` to disable compression."""
    options = {
        "maxRecordsPerFile": _LINES_PER_FILE,
        "zlib.compress.level": "BEST_SPEED",
    }
    points.select(*FEATURE_FIELDS).write.options(**options).json(
        path, compression=compression, ignoreNullFields=False
    )
