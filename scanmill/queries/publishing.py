"""Queries that publish the point table, one recording at a time."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.functions.numeric import AXES, is_finite
from scanmill.functions.rules import POINT_FIELDS
from scanmill.operators.file_order import (
    TRIAL_ROW_CAP,
    cap_rows,
    compute_progress_markers,
)
from scanmill.plans.publish import PublishPolicy, publish_points
from scanmill.queries.shared import load_points
from scanmill.sources.cloud_scan import STANDARD_FIELDS
from scanmill.sources.topics import FolderBroker
from scanmill.workspace import new_work_folder

_NUMBERED_ROWS = """(
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY point_id) AS row_no,
           contains(source_file, 'metadata') OR contains(source_file, 'colorscale') AS is_metadata,
           NOT coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false) AS fails
    FROM lidar_points)"""


def publish_delivery_report(
    spark: SparkSession, data_dir: str, row_cap: int = TRIAL_ROW_CAP
) -> DataFrame:
    """Run a trial publish and return per-file and overall delivery counts.

    Rows with null or non-finite coordinates fail and count against the error budget.
    """
    points = load_points(spark, data_dir).select(
        "source_file", "point_id", *STANDARD_FIELDS
    )
    broker = FolderBroker(new_work_folder(spark, "topics"))
    delivery = publish_points(points, broker, ~is_finite(*AXES), PublishPolicy(row_cap))
    if delivery.refused or sum(delivery.arrived.values()) != delivery.delivered:
        raise RuntimeError(
            f"Sent {delivery.delivered + delivery.refused} messages but found {delivery.arrived}"
        )
    return delivery.report().drop("file_rows", "cut_rows", "refused")


DELIVERY_REPORT_SQL = f"""
WITH offered AS (SELECT *, sum(fails::INT) OVER (PARTITION BY source_file ORDER BY row_no) AS failures
                 FROM {_NUMBERED_ROWS} WHERE is_metadata OR row_no <= 500000),
files AS (SELECT source_file || '.parquet' AS file_name, if(is_metadata, 'lidar-metadata', 'lidar-stream') AS topic,
                 row_number() OVER (ORDER BY is_metadata, file_name) AS send_order, count(*) AS total_rows,
                 count(*) FILTER (NOT fails AND failures <= 10) AS delivered,
                 least(max(failures), 11)::BIGINT AS failed, failed = 11 AS abandoned, failed = 0 AS success
          FROM offered GROUP BY source_file, is_metadata)
FROM files UNION ALL
SELECT NULL, NULL, NULL, coalesce(sum(total_rows), 0)::BIGINT, coalesce(sum(delivered), 0)::BIGINT,
       coalesce(sum(failed), 0)::BIGINT, coalesce(bool_or(abandoned), false), coalesce(bool_and(success), true)
FROM files
"""


def publish_progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a publish run's cumulative delivered and failed counts at every 10,000th and the last row of each file."""
    return compute_progress_markers(
        load_points(spark, data_dir), fails=~is_finite(*AXES)
    )


PROGRESS_MARKERS_SQL = f"""
SELECT source_file, row_no, count(*) OVER (PARTITION BY source_file) AS file_rows,
       count(*) FILTER (NOT fails) OVER run AS delivered, count(*) FILTER (fails) OVER run AS failed
FROM {_NUMBERED_ROWS} WINDOW run AS (ORDER BY source_file, row_no)
QUALIFY row_no % 10000 = 0 OR row_no = file_rows
"""


def cap_points_per_file(
    spark: SparkSession, data_dir: str, cap: int = 250
) -> DataFrame:
    """Return the first ``cap`` rows of each point file, as in a trial run. Metadata files are not truncated."""
    return cap_rows(
        load_points(spark, data_dir).select("source_file", "point_id", *POINT_FIELDS),
        cap,
    )


CAPPED_POINTS_SQL = f"""
SELECT source_file, row_no, point_id, x, y, z, intensity, classification
FROM {_NUMBERED_ROWS} WHERE is_metadata OR row_no <= 250
"""
