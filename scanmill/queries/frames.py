"""Queries that validate, repair and store frames."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.frames import (
    check_completeness,
    find_missing_ranges,
    get_latest_headers,
    sound_points,
)
from scanmill.operators.timestamps import repair_frame_times
from scanmill.queries.shared import (
    ROWS_WITH_VALIDATION,
    LATEST_HEADERS,
    VALID_ROWS,
    load_points,
    load_valid_points,
)
from scanmill.sources import pcd
from scanmill.sources.dataset import load
from scanmill.sources.tables import store
from scanmill.workspace import new_work_folder


def drop_corrupt_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid points, excluding frames in which more than 10% of the rows are invalid."""
    stored = store(
        sound_points(load_points(spark, data_dir)),
        new_work_folder(spark, "sound-points"),
    )
    return stored.select("point_id", "frame_id", *POINT_FIELDS, "frame_dirty_share")


USABLE_POINTS_SQL = f"""
SELECT point_id, frame_id, x, y, z, intensity, classification,
       if(frame_id IS NULL, NULL, count(*) FILTER (NOT ok) OVER frame / count(*) OVER frame) AS frame_dirty_share
FROM {ROWS_WITH_VALIDATION} WINDOW frame AS (PARTITION BY frame_id)
QUALIFY ok AND (frame_id IS NULL OR frame_dirty_share <= 0.1)
"""


def repair_frame_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or implausible frame timestamps by interpolating between the nearest trusted frames."""
    headers = load(spark, data_dir, "frame_headers")
    return repair_frame_times(
        get_latest_headers(
            headers, "source_file", "frame_no", "captured_at", "received_at"
        )
    )


REPAIRED_TIMES_SQL = f"""
WITH frames AS (SELECT *, captured_at BETWEEN received_at - INTERVAL 48 HOURS AND received_at AS is_trusted
                FROM {LATEST_HEADERS}),
anchors AS (SELECT source_file, frame_no, arg_min(epoch_us(captured_at), frame_id)::HUGEINT AS micros
            FROM frames WHERE is_trusted AND frame_no IS NOT NULL GROUP BY ALL),
flanked AS (SELECT f.*, a.micros, (b.micros - a.micros) * (f.frame_no - a.frame_no) AS scaled,
                   b.frame_no - a.frame_no AS span
            FROM frames f
            ASOF LEFT JOIN anchors a ON f.source_file = a.source_file AND f.frame_no > a.frame_no
            ASOF LEFT JOIN anchors b ON f.source_file = b.source_file AND f.frame_no < b.frame_no)
SELECT frame_id, source_file, frame_no,
       CASE WHEN is_trusted THEN 'trusted' WHEN span IS NOT NULL THEN 'interpolated' ELSE 'unknown' END AS status,
       if(is_trusted, captured_at,
          make_timestamp((micros + scaled // span - (scaled % span < 0)::INT)::BIGINT)) AS frame_time
FROM flanked
"""


def frame_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each frame's declared and received point counts to detect data loss during ingestion."""
    return check_completeness(
        load_points(spark, data_dir), load(spark, data_dir, "frame_headers")
    )


FRAME_COMPLETENESS_SQL = f"""
WITH arrived AS (SELECT frame_id, count(DISTINCT point_id) AS points, count(*) - points AS repeats
                 FROM lidar_points WHERE frame_id IS NOT NULL GROUP BY frame_id)
SELECT frame_id, declared_points, coalesce(points, 0) AS received_points, coalesce(repeats, 0) AS repeated_rows,
       CASE WHEN header_id IS NULL THEN 'no_header' WHEN points IS NULL THEN 'no_points'
            WHEN declared_points IS NULL THEN 'undeclared' WHEN points < declared_points THEN 'short'
            WHEN points > declared_points THEN 'excess' ELSE 'complete' END AS status
FROM {LATEST_HEADERS} FULL JOIN arrived USING (frame_id)
"""


def missing_frame_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing frame numbers in each recording."""
    return find_missing_ranges(load(spark, data_dir, "frame_headers"))


MISSING_RANGES_SQL = f"""
SELECT source_file, lag(frame_no) OVER (PARTITION BY source_file ORDER BY frame_no) + 1 AS first_missing,
       frame_no - 1 AS last_missing, frame_no - first_missing AS missing_frames
FROM {LATEST_HEADERS} WHERE frame_no IS NOT NULL QUALIFY missing_frames > 0
"""


def store_frames_as_pcd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each frame's valid points to one PCD file, and read the files back as a DataFrame."""
    output_dir = new_work_folder(spark, "pcd")
    pcd.write_frames(load_valid_points(spark, data_dir), output_dir)
    return pcd.read_frames(spark, output_dir)


FRAME_POINTS_SQL = f"""
SELECT frame_id, row_number() OVER (PARTITION BY frame_id ORDER BY point_id) - 1 AS point_no,
       count(*) OVER (PARTITION BY frame_id) AS header_points, x, y, z, intensity, classification
FROM {VALID_ROWS} WHERE frame_id IS NOT NULL
"""
