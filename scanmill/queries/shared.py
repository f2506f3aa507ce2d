"""DataFrame loaders and SQL fragments shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from scanmill.operators.validation import valid_points
from scanmill.sources.dataset import load

# Default cutoff timestamp for queries that compare earlier and later data.
CUTOFF = "2025-03-06 00:00:00"


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "lidar_points")


def load_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_points(load_points(spark, data_dir))


REASON_SQL = """CASE
    WHEN x IS NULL OR y IS NULL OR z IS NULL OR intensity IS NULL OR classification IS NULL THEN 'parse_error'
    WHEN NOT (abs(x) <= 2000 AND abs(y) <= 2000 AND z BETWEEN -200 AND 500) THEN 'coord_out_of_bounds'
    WHEN intensity NOT BETWEEN 0 AND 65535 THEN 'intensity_out_of_range'
    WHEN classification NOT BETWEEN 0 AND 9 THEN 'invalid_class'
    ELSE 'valid' END"""
ROWS_WITH_VALIDATION = (
    f"(SELECT *, {REASON_SQL} AS reason, reason = 'valid' AS ok FROM lidar_points)"
)
VALID_ROWS = f"(SELECT * FROM lidar_points WHERE {REASON_SQL} = 'valid')"
VALID_POINTS = f"(SELECT DISTINCT * FROM {VALID_ROWS})"
LATEST_HEADERS = "(SELECT * FROM frame_headers QUALIFY header_id = max(header_id) OVER (PARTITION BY frame_id))"
BASIC_MEANS = "avg(x) AS mean_x, avg(y) AS mean_y, avg(z) AS mean_z, avg(intensity) AS mean_intensity"
FEATURE_MEANS = f"""{BASIC_MEANS}, avg(red / 255) AS mean_red_norm, avg(green / 255) AS mean_green_norm,
    avg(blue / 255) AS mean_blue_norm, avg((red::DOUBLE + green + blue) / 765) AS mean_brightness"""
QUALITY_COUNTS = """count(*) AS points,
    count(*) FILTER (reason = 'parse_error') AS parse_errors,
    count(*) FILTER (reason = 'coord_out_of_bounds') AS coord_errors,
    count(*) FILTER (reason = 'intensity_out_of_range') AS intensity_errors,
    count(*) FILTER (reason = 'invalid_class') AS class_errors,
    count(*) FILTER (NOT ok) / count(*) AS dirty_share"""


def voxel_id_sql(size: float) -> str:
    return f"concat_ws('_', {', '.join(f'round({axis} / {size}::DOUBLE)::BIGINT' for axis in 'xyz')})"
