"""Queries that derive and profile per-point features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES
from scanmill.operators.features import colorize, enrich, filter_by_distance
from scanmill.operators.profiling import (
    count_by_brightness,
    profile_daily_features,
    summarize_classes,
)
from scanmill.queries.shared import (
    ROWS_WITH_VALIDATION,
    VALID_ROWS,
    load_points,
    load_valid_points,
)
from scanmill.sources.dataset import load
from scanmill.sources.enriched_lines import (
    FEATURE_FIELDS,
    drop_blank_lines,
    parse_enriched,
    write_enriched,
)
from scanmill.workspace import materialize, new_work_folder


def enrich_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive distances, colours and brightness for valid points, and write them as input for the voxel job."""
    enriched = enrich(load_valid_points(spark, data_dir)).select(
        "point_id", *FEATURE_FIELDS, "brightness_avg"
    )
    write_enriched(enriched, new_work_folder(spark, "enriched"))
    return enriched


ENRICHED_POINTS_SQL = f"""
SELECT point_id, x, y, z, intensity, red, green, blue,
       sqrt(x * x + y * y + z * z) AS distance_from_origin, sqrt(x * x + y * y) AS distance_2d_horizontal,
       CASE WHEN light < 255 THEN 'dark' WHEN light < 510 THEN 'medium' WHEN light >= 510 THEN 'bright' END
           AS brightness_class,
       red / 255 AS red_normalized, green / 255 AS green_normalized, blue / 255 AS blue_normalized,
       (red_normalized + green_normalized + blue_normalized) / 3 AS brightness_avg
FROM (SELECT *, red::BIGINT + green + blue AS light FROM {VALID_ROWS})
"""


def preview_enriched_points(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return the first ``num_rows`` enriched records as the voxel job reads them, parsing only those lines."""
    return parse_enriched(
        drop_blank_lines(load(spark, data_dir, "enriched_lines"))
        .orderBy("line_id")
        .limit(num_rows)
    )


def brightness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enriched records in each brightness class."""
    return count_by_brightness(
        parse_enriched(
            load(spark, data_dir, "enriched_lines"), fields=["brightness_class"]
        )
    )


def distance_range_filter(
    spark: SparkSession, data_dir: str, bounds: tuple[float, float] = (5, 100)
) -> DataFrame:
    """Filter enriched records by the data-derived distance range (labelled ``own``) and by ``bounds`` (``given``)."""
    lines = load(spark, data_dir, "enriched_lines")
    records = materialize(
        parse_enriched(lines, fields=[*AXES, "distance_from_origin"]).drop("malformed")
    )
    in_data_range = filter_by_distance(records)
    in_bounds = filter_by_distance(records, bounds)
    return in_data_range.select(F.lit("own").alias("range_name"), "*").union(
        in_bounds.select(F.lit("given"), "*")
    )


def colorize_by_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid point a display colour by interpolating the colour scale at its intensity."""
    colored = colorize(
        load_valid_points(spark, data_dir).select("point_id", "intensity"),
        load(spark, data_dir, "color_steps"),
    )
    return colored.drop("intensity")


INTENSITY_COLORS_SQL = f"""
WITH steps AS (SELECT position, avg(r) AS r, avg(g) AS g, avg(b) AS b FROM color_steps
               WHERE isfinite(position) GROUP BY position),
flanked AS (SELECT p.*, lo, hi, (scale_position - lo.position) / (hi.position - lo.position) AS along
            FROM (SELECT point_id, intensity / 65535 AS scale_position FROM {VALID_ROWS}) p
            ASOF LEFT JOIN steps lo ON scale_position >= lo.position
            ASOF LEFT JOIN steps hi ON scale_position < hi.position)
SELECT point_id, scale_position, coalesce(lo.r + (hi.r - lo.r) * along, lo.r, hi.r) AS r,
       coalesce(lo.g + (hi.g - lo.g) * along, lo.g, hi.g) AS g, coalesce(lo.b + (hi.b - lo.b) * along, lo.b, hi.b) AS b
FROM flanked
"""


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise points by class with legend names, including classes that have no legend entry or no points."""
    return summarize_classes(
        load_points(spark, data_dir), load(spark, data_dir, "class_legend")
    )


CLASS_SUMMARY_SQL = f"""
SELECT class_id, class_name, count(point_id) AS points, count(*) FILTER (ok) AS valid_points,
       valid_points / nullif(sum(valid_points) OVER (), 0) AS valid_share,
       avg(intensity) FILTER (ok) AS mean_intensity, min(z) FILTER (ok) AS min_z, max(z) FILTER (ok) AS max_z
FROM (SELECT *, classification::BIGINT AS class_id FROM {ROWS_WITH_VALIDATION}) FULL JOIN class_legend USING (class_id)
GROUP BY class_id, class_name
"""


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily completeness and distribution statistics for each measurement column."""
    return profile_daily_features(load_points(spark, data_dir))


FEATURE_QUALITY_SQL = """
WITH readings AS (
    SELECT received_at::DATE AS received_on,
           unnest(['x', 'y', 'z', 'intensity', 'classification', 'red', 'green', 'blue']) AS feature,
           unnest([x, y, z, intensity, classification, red, green, blue]) AS reading
    FROM lidar_points)
SELECT received_on, feature, count(*) AS row_count, count(*) FILTER (reading IS NULL) AS null_count,
       count(*) FILTER (NOT isfinite(reading)) AS non_finite_count, count(*) FILTER (reading = 0) AS zero_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
FROM (SELECT *, if(isfinite(reading), reading, NULL) AS finite FROM readings) GROUP BY ALL
"""
