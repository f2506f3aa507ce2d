import io
import json
import math
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanmill.operators.file_order import cap_rows, compute_progress_markers
from scanmill.sources.arrow_json import encode_json_objects
from scanmill.sources.batch_folder import Batch
from scanmill.sources.tables import store
from scanmill.sources.topics import (
    FolderBroker,
    FolderConsumer,
    KafkaBroker,
    from_kafka_records,
    get_kafka_receipts,
    to_kafka_records,
)
from tests.support import make_messages_df, make_points_df, collect_rows


@pytest.fixture
def broker(tmp_path) -> FolderBroker:
    return FolderBroker(str(tmp_path / "topics"))


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "tables").mkdir()
    return tmp_path / "tables"


def read_payloads(spark, broker, topic: str) -> list[dict]:
    return sorted(
        (json.loads(row.payload) for row in broker.read(spark, topic).collect()),
        key=json.dumps,
    )


def counts(delivery) -> dict:
    return {
        row.file_name: (row.total_rows, row.delivered, row.failed, row.abandoned)
        for row in delivery.report().collect()
    }


def test_assigns_unique_row_numbers_to_duplicates_when_uncapped(spark):
    duplicates_df = spark.range(150_000).select(
        F.lit("run").alias("source_file"),
        (F.col("id") < 5).cast("bigint").alias("point_id"),
    )
    row_number_stats_df = (
        cap_rows(duplicates_df, cap=0)
        .groupBy("point_id")
        .agg(F.min("row_no"), F.max("row_no"), F.count_distinct("row_no"))
    )
    assert sorted(map(tuple, row_number_stats_df.collect())) == [
        (0, 1, 149_995, 149_995),
        (1, 149_996, 150_000, 5),
    ]


def test_progress_markers_handle_duplicate_point_ids(spark):
    ids = [-(2**45), *[3] * 9, 70_000, *[70_001] * 3, 2**41]
    rows = [
        {"source_file": name, "point_id": n}
        for name, count in (("a", 15), ("b", 2), ("c", 8))
        for n in ids[:count]
    ]
    expected, failed_count = [], 0
    for processed_count, row in enumerate(rows, start=1):
        failed_count += row["point_id"] % 2
        files = [other["source_file"] for other in rows]
        row_no = files[:processed_count].count(row["source_file"])
        file_row_count = files.count(row["source_file"])
        if row_no % 4 == 0 or row_no == file_row_count:
            expected.append(
                (
                    row["source_file"],
                    row_no,
                    file_row_count,
                    processed_count - failed_count,
                    failed_count,
                )
            )
    markers_df = compute_progress_markers(
        make_points_df(spark, rows), F.col("point_id") % 2 == 1, every=4
    )
    assert sorted(map(tuple, markers_df.collect())) == expected


def test_messages_round_trip_through_kafka_schema(spark):
    def make_consumed_records(payload: str, batch: Batch):
        records_df = to_kafka_records(
            make_messages_df(spark, [payload]).withColumn("topic", F.lit("t")), batch
        )
        assert records_df.columns == ["topic", "value", "headers"]
        metadata_cols = {
            "partition": F.lit(2),
            "offset": F.lit(5),
            "timestamp": F.timestamp_seconds(F.lit(86_400)),
        }
        return records_df.withColumns(
            metadata_cols | {"value": F.col("value").cast("binary")}
        )

    records_df = make_consumed_records("é", Batch("run", 1)).union(
        make_consumed_records("other", Batch("run", 2))
    )
    expected = {
        "message_id": 2 * 2**48 + 5,
        "received_at": datetime(1970, 1, 2),
        "payload": "é",
    }
    assert collect_rows(from_kafka_records(records_df)) == [
        expected,
        expected | {"payload": "other"},
    ]
    assert get_kafka_receipts(records_df, Batch("run", 1)).collect() == [("t", 0)]


def test_kafka_limits_batch_size_and_reads_receipts_from_send_time(spark):
    session = mock.Mock()
    kafka = KafkaBroker("made-up-host:9092")
    kafka.read_stream(session, "raw")
    kafka.receipts(session, "raw", Batch("run"), since=1000.0)
    stream_options = session.readStream.load.call_args.kwargs
    assert (
        stream_options["groupIdPrefix"],
        stream_options["maxOffsetsPerTrigger"],
    ) == ("raw-cleaner", "50000000")
    assert session.read.load.call_args.kwargs["startingTimestamp"] == "700000"


@dataclass(frozen=True)
class EvenOnlyBroker(FolderBroker):
    """Test broker that delivers only messages with an even `n`, then raises if `crashes` is set."""

    crashes: bool = False

    def send(self, messages, topics, batch):
        super().send(
            messages.filter("int(get_json_object(payload, '$.n')) % 2 = 0"),
            topics,
            batch,
        )
        if self.crashes:
            raise OSError("made-up outage")


def test_consumer_reads_each_message_once(spark, broker):
    consumer, batch_dfs = FolderConsumer(broker), []
    for writer, payloads in {"z": ["a", "a"], "y": [], "x": [None]}.items():
        broker.send(
            make_messages_df(spark, payloads).withColumn("topic", F.lit("t")),
            ["t"],
            Batch(writer),
        )
        batch_dfs.append(consumer.read(spark, "t"))
    assert [[row.payload for row in df.collect()] for df in batch_dfs] == [
        ["a", "a"],
        [],
        [None],
    ]
    assert consumer.read(spark, "unused").isEmpty()


@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.lists(st.none() | st.text())),
        min_size=2,
    )
)
def test_strings_and_lists_round_trip_through_columnar_json_encoding(rows):
    columns = [
        pa.array(values, dtype)[1:]
        for values, dtype in zip(zip(*rows), (pa.string(), pa.list_(pa.string())))
    ]
    assert [
        tuple(json.loads(text).values())
        for text in encode_json_objects("ab", columns).to_pylist()
    ] == rows[1:]


def test_encodes_nested_and_uncommon_arrow_types():
    columns = {
        "pose": pa.array([{"x": 1.5, "on": [date(2025, 3, 4)]}, None]),
        "tags": pa.array([[("k", 1)], None], pa.map_(pa.string(), pa.int8())),
        "unit": pa.array(["m", None]).dictionary_encode(),
        "gain": pa.array([Decimal("1.00"), None]),
        "none": pa.nulls(2),
    }
    assert list(
        map(
            json.loads,
            encode_json_objects(list(columns), list(columns.values())).to_pylist(),
        )
    ) == [
        {"pose": {"x": 1.5, "on": ["2025-03-04"]}, "tags": [{"key": "k", "value": 1}]}
        | {"unit": "m", "gain": "1.00", "none": None},
        dict.fromkeys(columns),
    ]
