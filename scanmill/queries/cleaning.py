"""Queries for point and message validation and noise detection."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.messages import profile_keys
from scanmill.operators.noise import (
    check_sensor_range,
    flag_radius_outliers,
    flag_statistical_outliers,
)
from scanmill.operators.timestamps import find_timestamp_errors
from scanmill.operators.validation import get_first_rejected
from scanmill.plans.quarantine import write_clean_and_quarantine
from scanmill.queries.shared import (
    ROWS_WITH_VALIDATION,
    LATEST_HEADERS,
    VALID_POINTS,
    VALID_ROWS,
    load_points,
    load_valid_points,
)
from scanmill.sources.dataset import load
from scanmill.workspace import new_work_folder


def validate_point_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the points into clean and quarantine tables, and read both back with each row's validation reason."""
    stored = write_clean_and_quarantine(
        load_points(spark, data_dir), new_work_folder(spark, "validated")
    )
    return stored.select("point_id", *POINT_FIELDS, "result", "reason")


POINT_VALIDATION_SQL = f"""
SELECT point_id, x, y, z, intensity, classification, if(ok, 'clean', 'dirty') AS result, reason FROM {ROWS_WITH_VALIDATION}
"""


def first_rejected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rejected points with their rejection reasons and the total rejected count."""
    return get_first_rejected(load_points(spark, data_dir))


FIRST_REJECTED_SQL = f"""
SELECT (row_number() OVER (ORDER BY source_file, point_id))::INT AS error_no, source_file, point_id, reason,
       count(*) OVER () AS total_rejected
FROM {ROWS_WITH_VALIDATION} WHERE NOT ok QUALIFY error_no <= 5
"""


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and types in the raw messages, with their frequency and first occurrence."""
    return profile_keys(load(spark, data_dir, "raw_messages"))


def check_point_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points whose sensor timestamp is missing or earlier than the previous one in their recording."""
    return find_timestamp_errors(load_points(spark, data_dir))


TIMESTAMP_ERRORS_SQL = """
SELECT point_id, source_file, if(ts IS NULL, 'missing', 'backwards') AS problem, ts,
       lag(ts IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY point_id) AS previous_ts,
       epoch_us(previous_ts) - epoch_us(ts) AS back_by_us
FROM (SELECT DISTINCT point_id, source_file, ts FROM lidar_points)
QUALIFY ts IS NULL OR ts < previous_ts
"""


def radius_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid points as noise if fewer than three other distinct positions lie within 0.5 m."""
    return flag_radius_outliers(load_valid_points(spark, data_dir))


# Distances from each position to every position in the same or an adjacent 1 m grid cell, including itself.
_NEARBY_CTES = f"""
positions AS (SELECT DISTINCT x, y, z FROM {VALID_ROWS}),
probes AS (SELECT x, y, z, floor(x) + i AS cx, floor(y) + j AS cy, floor(z) + k AS cz
           FROM positions, range(-1, 2) a(i), range(-1, 2) b(j), range(-1, 2) c(k)),
nearby AS (SELECT p.x, p.y, p.z, sqrt((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2) AS distance
           FROM probes p JOIN positions q ON cx = floor(q.x) AND cy = floor(q.y) AND cz = floor(q.z))"""

RADIUS_OUTLIERS_SQL = f"""
WITH {_NEARBY_CTES}, counted AS (SELECT x, y, z, count(*) - 1 AS neighbours FROM nearby WHERE distance <= 0.5 GROUP BY ALL)
SELECT point_id, neighbours, neighbours < 3 AS is_noise FROM {VALID_POINTS} JOIN counted USING (x, y, z)
"""


def statistical_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid points as noise if the mean distance to their eight nearest positions is unusually high."""
    return flag_statistical_outliers(load_valid_points(spark, data_dir))


STATISTICAL_OUTLIERS_SQL = f"""
WITH {_NEARBY_CTES},
closest AS (SELECT x, y, z, min(distance, 9) AS distances FROM nearby WHERE distance <= 1 GROUP BY ALL),
means AS (SELECT x, y, z, (list_sum(distances) + (9 - len(distances))) / 8 AS mean_distance FROM closest),
judged AS (SELECT *, avg(mean_distance) OVER () + 2 * stddev_pop(mean_distance) OVER () AS threshold FROM means)
SELECT point_id, mean_distance, threshold, mean_distance > threshold AS is_noise
FROM {VALID_POINTS} JOIN judged USING (x, y, z)
"""


def sensor_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid point's distance from its sensor and classify it as too near, too far, in range or unknown."""
    headers = load(spark, data_dir, "frame_headers")
    vehicles = load(spark, data_dir, "vehicles")
    return check_sensor_range(
        load_valid_points(spark, data_dir), headers, vehicles
    ).select("point_id", "sensor_range", "status")


SENSOR_RANGES_SQL = f"""
SELECT point_id,
       if(isfinite(h.pose.x) AND isfinite(h.pose.y) AND isfinite(h.pose.z),
          sqrt((p.x - h.pose.x) ** 2 + (p.y - h.pose.y) ** 2 + (p.z - h.pose.z) ** 2), NULL) AS sensor_range,
       CASE WHEN sensor_range IS NULL THEN 'unknown' WHEN sensor_range < 1 THEN 'too_near'
            WHEN max_range IS NULL OR isnan(max_range) THEN 'unknown'
            WHEN sensor_range > max_range THEN 'too_far' ELSE 'in_range' END AS status
FROM {VALID_ROWS} p LEFT JOIN {LATEST_HEADERS} h USING (frame_id) LEFT JOIN vehicles v ON p.vehicle_id = v.vehicle_id
"""
