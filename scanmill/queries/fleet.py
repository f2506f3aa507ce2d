"""Fleet reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.operators.fleet import (
    compute_daily_distance,
    degradation_alerts,
    map_coverage,
    measure_drift,
    roll_up_quality,
)
from scanmill.queries.shared import (
    ROWS_WITH_VALIDATION,
    LATEST_HEADERS,
    QUALITY_COUNTS,
    VALID_POINTS,
    VALID_ROWS,
    load_points,
    load_valid_points,
)
from scanmill.sources.dataset import load


def fleet_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report point quality by rejection reason per vehicle and day, with vehicle, fleet and grand totals."""
    return roll_up_quality(
        load_points(spark, data_dir), load(spark, data_dir, "vehicles")
    )


QUALITY_ROLLUP_SQL = f"""
SELECT CASE grouping(fleet, vehicle_id, received_on)
           WHEN 0 THEN 'day' WHEN 1 THEN 'vehicle' WHEN 3 THEN 'fleet' ELSE 'all' END AS level,
       fleet, vehicle_id, received_on, {QUALITY_COUNTS}
FROM (SELECT *, received_at::DATE AS received_on FROM {ROWS_WITH_VALIDATION} LEFT JOIN vehicles USING (vehicle_id))
GROUP BY ROLLUP (fleet, vehicle_id, received_on) HAVING points > 0
"""


def sensor_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily invalid point rate, and alert when it exceeds twice that of the previous 7 days."""
    return degradation_alerts(load_points(spark, data_dir))


DEGRADATION_ALERTS_SQL = f"""
WITH daily AS (SELECT vehicle_id, received_at::DATE AS received_on, count(*) AS points,
                      count(*) FILTER (NOT ok) AS dirty
               FROM {ROWS_WITH_VALIDATION} WHERE vehicle_id IS NOT NULL GROUP BY ALL)
SELECT vehicle_id, received_on, points, dirty / points AS dirty_share,
       sum(dirty) OVER week / sum(points) OVER week AS baseline_share,
       coalesce(dirty_share > 2 * baseline_share, false) AS alert
FROM daily WINDOW week AS (PARTITION BY vehicle_id ORDER BY received_on
                           RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""


def fleet_coverage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scan coverage, frequency, recency and vehicle count for each 10 m tile."""
    return map_coverage(load_valid_points(spark, data_dir))


TILE_COVERAGE_SQL = f"""
WITH tiled AS (SELECT *, floor(x / 10)::BIGINT AS tile_x, floor(y / 10)::BIGINT AS tile_y,
                      count(vehicle_id) OVER (PARTITION BY tile_x, tile_y, vehicle_id) AS vehicle_points
               FROM {VALID_POINTS})
SELECT tile_x, tile_y, count(*) AS points, count(DISTINCT vehicle_id) AS vehicle_count,
       count(DISTINCT source_file) AS file_count, count(DISTINCT received_at::DATE) AS day_count,
       count(DISTINCT (floor(x), floor(y))) / 100 AS covered_share, max(received_at) AS last_received_at,
       first(vehicle_id ORDER BY vehicle_points DESC, vehicle_id) AS main_vehicle_id
FROM tiled GROUP BY tile_x, tile_y
"""


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distance each vehicle drove while scanning, excluding positioning jumps."""
    return compute_daily_distance(load(spark, data_dir, "frame_headers"))


DAILY_DISTANCE_SQL = f"""
WITH steps AS (SELECT *, sqrt((pose.x - lag(pose.x) OVER drive) ** 2 + (pose.y - lag(pose.y) OVER drive) ** 2) AS step
               FROM {LATEST_HEADERS}
               WHERE vehicle_id IS NOT NULL AND frame_no IS NOT NULL AND isfinite(pose.x) AND isfinite(pose.y)
               WINDOW drive AS (PARTITION BY vehicle_id, source_file ORDER BY frame_no, frame_id))
SELECT vehicle_id, received_at::DATE AS received_on, count(*) AS frames, count(DISTINCT source_file) AS file_count,
       count(*) FILTER (step > 50) AS jumps, coalesce(sum(step) FILTER (step <= 50), 0) AS distance
FROM steps GROUP BY ALL
"""


def intensity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vehicle's daily intensity drift from its sensor model's baseline, to find sensors to calibrate."""
    return measure_drift(
        load_valid_points(spark, data_dir), load(spark, data_dir, "vehicles")
    )


INTENSITY_DRIFT_SQL = f"""
WITH used AS (SELECT vehicle_id, received_at::DATE AS received_on, sensor_model, intensity,
                     floor(intensity / 4096) AS bin,
                     count(*) OVER (PARTITION BY vehicle_id, received_on, bin)
                         / count(*) OVER (PARTITION BY vehicle_id, received_on) AS own_share,
                     count(*) OVER (PARTITION BY sensor_model, bin) / count(*) OVER model AS usual_share,
                     avg(intensity) OVER model AS usual_intensity
              FROM {VALID_ROWS} JOIN vehicles USING (vehicle_id) WHERE sensor_model IS NOT NULL
              WINDOW model AS (PARTITION BY sensor_model))
SELECT vehicle_id, received_on, sensor_model, count(*) AS points,
       avg(greatest(own_share - usual_share, 0) / own_share) AS drift, avg(intensity - usual_intensity) AS mean_shift
FROM used GROUP BY ALL
"""
