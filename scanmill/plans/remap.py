"""Recover point clouds that fail validation because they use nonstandard property names or national grid coordinates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES
from scanmill.functions.rules import DEFAULT_RULES, VALID, PointRules
from scanmill.operators.skew import skew_join
from scanmill.plans.convert import CLOUD, convert_files, read_points
from scanmill.sources.files import list_files
from scanmill.sources.ply import read_headers
from scanmill.sources.tables import store
from scanmill.workspace import materialize_table, new_work_folder

# Maps a standard field to the alternative property name that some scanners use.
FALLBACK_PROPERTIES = {"intensity": "reflectance", "classification": "label"}


def remap_clouds(
    spark: SparkSession,
    upload_dir: str,
    output_path: str,
    stand_ins: Mapping[str, str] = FALLBACK_PROPERTIES,
    rules: PointRules = DEFAULT_RULES,
) -> DataFrame:
    """Remap properties, re-centre coordinates and write the points that then pass validation.

    A cloud is re-centred by subtracting the offsets in its ``comment origin X Y Z`` header line.
    Returns one row per readable cloud with its valid point counts before and after remapping.
    """
    files = CLOUD.select(list_files(spark, upload_dir))
    conversions = convert_files(
        files, new_work_folder(spark, "clouds"), [CLOUD]
    ).filter(F.col("error").isNull())
    origins = materialize_table(
        read_headers(files).select("file_path", "origin").dropna()
    )
    is_valid = rules.loose_reason() == VALID

    centred_columns = {
        axis: F.col(axis) - F.zeroifnull(F.get("origin", index))
        for index, axis in enumerate(AXES)
    }
    remapped = (
        skew_join(read_points(conversions, stand_ins), origins, ["file_path"], "left")
        .withColumns(centred_columns)
        .drop("origin")
    )
    points_by_metric = {
        "clean_as_is": read_points(conversions).filter(is_valid),
        "clean_remapped": store(remapped.filter(is_valid), output_path),
    }

    report = conversions.join(origins, "file_path", "left").select(
        "file_path",
        F.col("origin").isNotNull().alias("has_origin"),
        F.col("rows_written").alias("vertices"),
    )
    for metric, points in points_by_metric.items():
        report = report.join(
            points.groupBy("file_path").agg(F.count("*").alias(metric)),
            "file_path",
            "left",
        )
    return report.fillna(0, list(points_by_metric))
