"""Schemas and loader for a dataset: a folder with one ``<name>.parquet`` table per type of fleet data."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.sources.color_scales import SCALE_SCHEMA
from scanmill.sources.legends import LEGEND_SCHEMA
from scanmill.sources.topics import MESSAGE_SCHEMA

_POSITION_TYPE = "struct<x double, y double, z double>"

POINT_SCHEMA = (
    "point_id bigint, source_file string, frame_id bigint, vehicle_id bigint, ts timestamp_ntz, "
    "received_at timestamp_ntz, x double, y double, z double, intensity double, classification int, "
    "red int, green int, blue int"
)
HEADER_SCHEMA = (
    "header_id bigint, frame_id bigint, vehicle_id bigint, source_file string, frame_no bigint, "
    "captured_at timestamp_ntz, received_at timestamp_ntz, declared_points bigint, "
    "pose struct<x double, y double, z double, yaw double>"
)
SCHEMAS = {
    "lidar_points": POINT_SCHEMA,
    "frame_headers": HEADER_SCHEMA,
    "raw_messages": MESSAGE_SCHEMA,
    "enriched_lines": "line_id bigint, json_text string",
    "upload_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "crop_regions": (
        f"region_id bigint, shape string, box_min {_POSITION_TYPE}, box_max {_POSITION_TYPE}, centre {_POSITION_TYPE}, "
        "radius double, outline array<struct<x double, y double>>"
    ),
    "vehicles": "vehicle_id bigint, fleet string, sensor_model string, max_range double",
    "class_legend": LEGEND_SCHEMA,
    "color_steps": SCALE_SCHEMA,
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
