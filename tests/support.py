"""Test helpers for building small DataFrames and comparing results."""

import io
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from scanmill.session import build_session
from scanmill.sources import storage
from scanmill.sources.dataset import HEADER_SCHEMA, POINT_SCHEMA, SCHEMAS
from scanmill.sources.files import arrow_schema
from scanmill.sources.topics import MESSAGE_SCHEMA

NOON = datetime(2025, 3, 4, 12)

_DEFAULT_POINT = {
    "source_file": "run",
    "frame_id": 1,
    "vehicle_id": 1,
    "ts": NOON,
    "received_at": NOON,
    "x": 0.0,
    "y": 0.0,
    "z": 0.0,
    "intensity": 100.0,
    "classification": 1,
    "red": 10,
    "green": 20,
    "blue": 30,
}
_DEFAULT_HEADER = {
    "frame_id": 1,
    "vehicle_id": 1,
    "source_file": "run",
    "captured_at": NOON,
    "received_at": NOON,
}


def local_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Limit JIT compilation: thousands of tiny jobs spend more time compiling code than running it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a separate session with the given settings so they do not leak into other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


class Stop(Exception):
    """Raised to simulate a killed process."""


def fail_on_commit(path_fragment: str):
    """Return a context manager that raises ``Stop`` at the rename committing a path containing ``path_fragment``."""
    original_move = storage.move

    def move_or_fail(source: str, target: str) -> None:
        if path_fragment in target:
            raise Stop(target)
        original_move(source, target)

    return mock.patch.object(storage, "move", move_or_fail)


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet files under a folder, including stale files."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema(schema)), schema
    ).repartition(3)


def make_point_rows(overrides: Iterable[dict]) -> list[dict]:
    """Build one point per override dict from valid defaults, with IDs starting at 1."""
    return [
        _DEFAULT_POINT | {"point_id": point_id} | fields
        for point_id, fields in enumerate(overrides, start=1)
    ]


def make_points_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return make_df(spark, make_point_rows(overrides), POINT_SCHEMA)


def make_header_rows(overrides: Iterable[dict]) -> list[dict]:
    return [
        _DEFAULT_HEADER | {"header_id": header_id} | fields
        for header_id, fields in enumerate(overrides, start=1)
    ]


def make_headers_df(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    return make_df(spark, make_header_rows(overrides), HEADER_SCHEMA)


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable[str | None],
    first_id: int = 0,
    at: datetime = NOON,
) -> DataFrame:
    rows = (
        {"message_id": msg_id, "received_at": at, "payload": text}
        for msg_id, text in enumerate(payloads, first_id)
    )
    return make_df(spark, rows, MESSAGE_SCHEMA)


def make_position_rows(positions: Iterable, **common_fields) -> list[dict]:
    return [
        dict(zip("xyz", map(float, position))) | common_fields for position in positions
    ]


def collect_rows(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("\n+- == Initial Plan ==")[0]


@contextmanager
def counting_passes() -> Iterator[Callable[[str], int]]:
    """Yield a function that counts the Spark actions in the block that scanned a file path matching a regex."""
    actions = {
        ClassicDataFrame: ("collect", "count", "checkpoint"),
        DataFrameWriter: ("save", "json"),
    }
    scanned_paths = []

    def track_input_files(action: Callable) -> Callable:
        def wrapper(target, *args, **options):
            scanned_paths.append(
                (
                    target._df if isinstance(target, DataFrameWriter) else target
                ).inputFiles()
            )
            return action(target, *args, **options)

        return wrapper

    with ExitStack() as patches:
        for cls, method_names in actions.items():
            for name in method_names:
                patches.enter_context(
                    mock.patch.object(cls, name, track_input_files(getattr(cls, name)))
                )
        yield lambda pattern: sum(
            any(re.search(pattern, path) for path in paths) for paths in scanned_paths
        )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            # Materialize the table so that Parquet statistics, which ignore NaN, cannot affect the comparison.
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows and columns match, ignoring order. NaN equals NaN, and floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: dict) -> list:
    values = [row[name] for name in sorted(row)]
    exact_keys = [
        repr(value) for value in values if not isinstance(value, float | list)
    ]
    return exact_keys + [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _close(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
