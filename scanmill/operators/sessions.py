"""Sessionization of each vehicle's frames by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.numeric import null_to_false
from scanmill.functions.times import interval_seconds, time_bucket
from scanmill.operators.skew import skew_join

SESSION_KEYS = ("vehicle_id", "session_start", "session_end")


def build_activity_spans(headers: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate headers into one span per vehicle and ``gap_seconds`` bucket. No span can cross a session boundary."""
    return (
        headers.groupBy("vehicle_id", time_bucket("captured_at", gap_seconds))
        .agg(
            F.min("captured_at").alias("session_start"),
            F.max("captured_at").alias("session_end"),
        )
        .select(*SESSION_KEYS)
    )


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a vehicle's spans that are at most ``gap_seconds`` apart. A session ``is_new`` if any of its spans is.

    The window partitions stay small: a vehicle has a few dozen spans per day, regardless of its frame count.
    """
    vehicle_window = Window.partitionBy("vehicle_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens",
            ~null_to_false(
                F.col("session_start")
                <= max_previous_end + interval_seconds(gap_seconds)
            ),
        )
        .withColumn("session_no", F.count_if("opens").over(vehicle_window))
        .groupBy("vehicle_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.bool_or("is_new").alias("is_new"),
        )
        .drop("session_no")
    )


def with_session_counts(
    sessions: DataFrame, headers: DataFrame, gap_seconds: int
) -> DataFrame:
    """Add each session's distinct ``frames`` and ``file_count`` by joining headers on vehicle and time bucket."""
    bucket_range = F.sequence(
        time_bucket("session_start", gap_seconds),
        time_bucket("session_end", gap_seconds),
    )
    session_buckets = sessions.select(
        *SESSION_KEYS, F.explode(bucket_range).alias("slot")
    )
    return (
        skew_join(
            headers.withColumn("slot", time_bucket("captured_at", gap_seconds)),
            session_buckets,
            ["vehicle_id", "slot"],
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count_distinct("frame_id").alias("frames"),
            F.count_distinct("source_file").alias("file_count"),
        )
    )
