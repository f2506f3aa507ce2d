"""Test that streaming results match batch results regardless of arrival order or mid-batch failures."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scanmill.functions.rules import PointRules
from scanmill.operators.messages import annotate_messages
from scanmill.plans.compact import compact_clean
from scanmill.plans.reclean import reclean_dirty
from scanmill.plans.voxelize import enrich_clean_records
from scanmill.sources.batch_folder import Batch, BatchFolder
from scanmill.sources.dataset import HEADER_SCHEMA, POINT_SCHEMA
from scanmill.sources.record_folders import read_days
from scanmill.sources.topics import (
    CLEAN_TOPIC,
    DIRTY_TOPIC,
    MESSAGE_SCHEMA,
    POINT_TOPIC,
    FolderBroker,
)
from scanmill.streaming.cleaner import METRICS, Cleaner
from scanmill.streaming.dedupe import PointDeduplicator
from scanmill.streaming.fleet_quality import FleetQuality
from scanmill.streaming.frame_gate import FrameValidator
from scanmill.streaming.sessions import DriveSessions
from scanmill.streaming.timestamp_gate import TimestampValidator
from scanmill.streaming.voxel_map import LiveVoxelMap
from tests.awkward import MESSAGES_BY_REASON, make_message, write_files
from tests.support import (
    NOON,
    Stop,
    assert_same_rows,
    make_headers_df,
    make_messages_df,
    make_point_rows,
    make_points_df,
    count_rows_on_disk,
    fail_on_commit,
)

PAYLOADS = [payload for group in MESSAGES_BY_REASON.values() for payload in group]


class StreamInputFolder:
    """A streaming source folder that tests append rows to between runs."""

    def __init__(self, spark, path, schema: str):
        self.folder = BatchFolder(spark, str(path))
        self.schema = schema

    def add(self, df) -> None:
        self.folder.append(df, Batch("feed", len(self.folder.batch_names())))

    def stream(self):
        return self.folder.read_stream(self.schema)


@pytest.fixture
def points(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "point-feed", POINT_SCHEMA)


@pytest.fixture
def headers(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "header-feed", HEADER_SCHEMA)


@pytest.fixture
def raw(spark, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, tmp_path / "topics" / POINT_TOPIC, MESSAGE_SCHEMA)


@pytest.fixture
def cleaner(spark, tmp_path) -> Cleaner:
    return Cleaner(
        spark,
        FolderBroker(str(tmp_path / "topics")),
        str(tmp_path / "clean"),
        str(tmp_path / "dirty"),
    )


@pytest.fixture
def run(tmp_path):
    """Run a job on all available input. With ``stop_at``, fail just before committing that path, then restart."""

    def run_job(job, *sources: StreamInputFolder, stop_at: str | None = None):
        if stop_at:
            with fail_on_commit(stop_at), pytest.raises(
                StreamingQueryException, match="Stop"
            ):
                run_job(job, *sources)
        query = job.start(
            *(source.stream() for source in sources),
            str(tmp_path / "checkpoint"),
            interval=None,
        )
        query.awaitTermination()
        return query

    return run_job


def after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


@pytest.mark.parametrize("stop_at", ["/dirty/batch=", f"{DIRTY_TOPIC}/batch="])
def test_cleaner_writes_to_topics_and_folders_exactly_once(
    spark, raw, cleaner, run, stop_at
):
    first_df = make_messages_df(spark, PAYLOADS[::2])
    second_df = make_messages_df(
        spark, PAYLOADS[1::2], 1000, after_noon(microseconds=5)
    )
    raw.add(first_df)
    run(cleaner)
    raw.add(second_df)
    run(cleaner, stop_at=stop_at)
    assert not any(progress.numInputRows for progress in run(cleaner).recentProgress)

    expected_df = annotate_messages(first_df.union(second_df)).drop("payload")
    assert_same_rows(cleaner.read(), expected_df)
    for topic, result in ((CLEAN_TOPIC, "clean"), (DIRTY_TOPIC, "dirty")):
        expected_topic_df = expected_df.filter(F.col("result") == result).select(
            "message_id", "received_at", F.col("record").alias("payload")
        )
        assert_same_rows(cleaner.broker.read(spark, topic), expected_topic_df)


def test_cleaner_reports_metrics_and_writes_json_lines(spark, raw, cleaner, run):
    raw.add(make_messages_df(spark, [make_message(x=5), make_message(x=6), "?"]))
    (progress,) = run(cleaner).recentProgress
    assert progress.observedMetrics[METRICS].asDict() == {"clean": 2, "dirty": 1}
    assert sorted(
        (row.x, row._clean_result)
        for row in spark.read.json(cleaner.folders.clean.path).collect()
    ) == [(5, "clean"), (6, "clean")]


def test_cleaner_processes_full_backlog_across_micro_batches(spark, raw, run, tmp_path):
    raw.add(make_messages_df(spark, [make_message()] * 30))
    broker = FolderBroker(str(tmp_path / "topics"), bytes_per_batch=100)
    cleaner = Cleaner(spark, broker, str(tmp_path / "clean"), str(tmp_path / "dirty"))
    batch_sizes = [progress.numInputRows for progress in run(cleaner).recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == cleaner.read().count() == 30


def test_message_keys_do_not_collide_with_folder_metadata_key(spark, cleaner):
    annotated_df = annotate_messages(
        make_messages_df(spark, [make_message(_message=1, _message_={"id": 2})])
    )
    cleaner.folders.append(annotated_df, Batch("run"))
    (line,) = spark.read.text(cleaner.folders.clean.path).select("value").first()
    keys = [key for key, _ in json.loads(line, object_pairs_hook=list)]
    assert len(keys) == len(set(keys))
    assert_same_rows(cleaner.read(), annotated_df.drop("payload"))


def test_enrich_and_compact_preserve_values_of_external_clean_records(spark, tmp_path):
    folder = write_files(
        tmp_path / "clean",
        {"plain.json": f"{make_message(x=5, unit={'name': 'm'}, red=7)}\n\n".encode()},
    )
    enrich_clean_records(spark, folder, str(tmp_path / "enriched"))
    assert spark.read.json(str(tmp_path / "enriched")).select("x", "red").collect() == [
        (5, 7)
    ]
    assert compact_clean(spark, folder, str(tmp_path / "table")).select(
        "message_id", "x"
    ).collect() == [(None, 5)]


def test_new_checkpoint_is_not_treated_as_batch_replay(spark, raw, cleaner, tmp_path):
    raw.add(make_messages_df(spark, [make_message()]))
    for checkpoint in ("first", "second"):
        cleaner.start(str(tmp_path / checkpoint), interval=None).awaitTermination()
    assert cleaner.read().count() == 2


@pytest.mark.parametrize("stop_at", ["/dirty/batch=reclean", "_recleaned/1/"])
def test_reclean_moves_recovered_records_exactly_once(spark, cleaner, stop_at):
    payloads = [
        make_message(),
        make_message(intensity=70_000, _clean_result="old"),
        make_message(classification=32),
        make_message()[:-1],
    ]
    for batch_id in (0, 1):
        cleaner.folders.append(
            annotate_messages(make_messages_df(spark, payloads, batch_id * 4)),
            Batch("first", batch_id),
        )
    relaxed_rules = PointRules(intensity=(0.0, 131071.0), classes=tuple(range(32)))
    with fail_on_commit(stop_at), pytest.raises(Stop):
        reclean_dirty(cleaner.folders, relaxed_rules)
    for _ in range(2):
        reclean_dirty(cleaner.folders, relaxed_rules)
        rows = cleaner.read().orderBy("message_id").collect()
        assert [row.reason for row in rows] == [
            "valid",
            "valid",
            "invalid_class",
            "json_parse_error",
        ] * 2
        assert [
            (row.result, row.record.count("_clean_result")) for row in rows[:3]
        ] == [("clean", 1), ("clean", 1), ("dirty", 1)]


def test_reclean_recovers_external_dirty_records(spark, cleaner, tmp_path):
    write_files(
        tmp_path / "dirty/batch=imported",
        {"plain.json": make_message(classification=12).encode()},
    )
    reclean_dirty(cleaner.folders, PointRules(classes=(12,)))
    assert cleaner.read().select("message_id", "result").collect() == [(None, "clean")]


def test_recompaction_overwrites_only_requested_date_partition(
    spark, cleaner, tmp_path
):
    def append_batch(batch_id: int, day: int) -> None:
        payloads = [
            make_message(
                without="intensity", x="2.5", classification=9.9, unit={"x": [1]}
            ),
            make_message(red=7),
        ]
        cleaner.folders.append(
            annotate_messages(
                make_messages_df(spark, payloads, batch_id * 2, datetime(2025, 3, day))
            ),
            Batch("run", batch_id),
        )

    append_batch(0, day=4)
    append_batch(1, day=5)
    compact_clean(spark, cleaner.folders.clean.path, str(tmp_path / "table"))
    append_batch(2, day=4)
    append_batch(3, day=5)
    compacted_df = compact_clean(
        spark, cleaner.folders.clean.path, str(tmp_path / "table"), [date(2025, 3, 5)]
    )

    rows = compacted_df.orderBy("message_id").collect()
    assert [row.message_id for row in rows] == [0, 1, 2, 3, 6, 7] and len(
        compacted_df.inputFiles()
    ) == 2
    assert tuple(rows[0])[:-1] == (0, date(2025, 3, 4), 2.5, 2, 3, None, 9)
    assert [json.loads(row.other_keys) for row in rows[:2]] == [
        {"unit": {"x": [1]}},
        {"red": 7},
    ]
    input_files = read_days(
        cleaner.folders.clean, [date(2025, 3, 5), date(2025, 3, 6)]
    ).inputFiles()
    assert input_files and all("2025-03-05" in path for path in input_files)
    assert read_days(cleaner.folders.clean, [date(2025, 3, 6)]).isEmpty()


def test_late_rows_update_previously_written_windows(spark, points, run, tmp_path):
    job = FleetQuality(spark, str(tmp_path / "quality"))
    points.add(make_points_df(spark, [{}, {"ts": after_noon(days=30)}, {"ts": None}]))
    run(job, points)
    points.add(
        make_points_df(
            spark,
            [
                {"ts": after_noon(minutes=9), "x": None},
                {"ts": after_noon(minutes=10), "vehicle_id": None},
            ],
        )
    )
    run(job, points, stop_at="quality/versions/")
    assert {
        (row.vehicle_id, row.window_start): (row.points, row.dirty_share)
        for row in job.read().collect()
    } == {
        (1, NOON): (2, 0.5),
        (1, after_noon(days=30)): (1, 0),
        (None, after_noon(minutes=10)): (1, 0),
    }


def test_deduplicates_points_across_restarts(spark, points, run, tmp_path):
    job = PointDeduplicator(spark, str(tmp_path / "stored"))
    rows = make_point_rows(
        [{"x": float("nan")}, {"ts": None}, {"point_id": -(2**60)}, {}]
    )
    for batch, stop_at in (
        (rows[:2] * 2, None),
        (rows[2:], "stored/versions/"),
        (rows, None),
    ):
        points.add(make_points_df(spark, batch))
        run(job, points, stop_at=stop_at)
    assert_same_rows(job.read(), rows)


def test_timestamp_validator_writes_table_and_quarantine_exactly_once(
    spark, points, run, tmp_path
):
    validator = TimestampValidator(
        spark, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    timestamps = [
        None,
        after_noon(microseconds=1),
        after_noon(seconds=-60),
        after_noon(hours=-48),
        after_noon(hours=-48, microseconds=-1),
    ]
    points.add(make_points_df(spark, ({"ts": ts} for ts in timestamps)))
    run(validator, points, stop_at="quarantine/batch=")
    results = [
        (row.status, row.accepted)
        for row in validator.read().orderBy("point_id").collect()
    ]
    assert results == [
        ("missing", False),
        ("future", False),
        ("on_time", True),
        ("late", True),
        ("stale", False),
    ]


def test_voxel_map_counts_each_message_exactly_once(spark, raw, run, tmp_path):
    job = LiveVoxelMap(spark, str(tmp_path / "map"))
    raw.add(
        make_messages_df(
            spark,
            [make_message(without="intensity"), make_message(x=9999)],
            at=after_noon(hours=1),
        )
    )
    run(job, raw)
    assert [tuple(row) for row in job.read().collect()] == [
        ("10_20_30", 1, 1, 2, 3, None, after_noon(hours=1))
    ]
    raw.add(make_messages_df(spark, [make_message(x="1.03125")], 2))
    run(job, raw, stop_at="map/versions/")
    assert [tuple(row) for row in job.read().collect()] == [
        ("10_20_30", 2, 1.015625, 2, 3, 10, after_noon(hours=1))
    ]


def test_frame_status_updates_with_rows_from_later_batches(
    spark, points, headers, run, tmp_path
):
    validator = FrameValidator(spark, str(tmp_path / "gate"))

    def collect_state() -> tuple[dict, list]:
        frames = {
            row.frame_id: (row.status, row.points, row.late_points)
            for row in validator.verdicts().collect()
        }
        return frames, sorted(
            row.point_id for row in validator.released_points().collect()
        )

    points.add(
        make_points_df(spark, [{}, {"point_id": 1}, {"point_id": 9, "frame_id": 2}])
    )
    headers.add(
        make_headers_df(
            spark,
            [
                {"declared_points": 2},
                {"declared_points": 1, "received_at": after_noon(seconds=61)},
            ],
        )
    )
    run(validator, points, headers)
    assert collect_state() == ({1: ("incomplete", 1, 0), 2: ("undeclared", 1, 0)}, [])

    points.add(
        make_points_df(
            spark,
            [
                {"point_id": 2, "received_at": after_noon(seconds=60)},
                {"point_id": 3, "received_at": after_noon(seconds=61)},
            ],
        )
    )
    headers.add(
        make_headers_df(spark, [{"header_id": 3, "frame_id": 2, "declared_points": 1}])
    )
    run(validator, points, headers, stop_at="released/versions/")
    assert collect_state() == (
        {1: ("released", 2, 1), 2: ("released", 1, 0)},
        [1, 2, 9],
    )

    points.add(
        make_points_df(
            spark, [{"point_id": 4, "received_at": after_noon(seconds=-1), "x": None}]
        )
    )
    run(validator, points, headers)
    assert collect_state() == ({1: ("corrupt", 2, 2), 2: ("released", 1, 0)}, [9])


def test_new_frame_is_written_incrementally(spark, points, headers, run, tmp_path):
    validator = FrameValidator(spark, str(tmp_path / "gate"))
    row_counts = []
    for frame_ids in (range(100), [100]):
        points.add(
            make_points_df(
                spark,
                (
                    {"frame_id": frame_id, "point_id": 10 * frame_id + i}
                    for frame_id in frame_ids
                    for i in range(10)
                ),
            )
        )
        headers.add(
            make_headers_df(
                spark,
                (
                    {"frame_id": frame_id, "header_id": frame_id, "declared_points": 10}
                    for frame_id in frame_ids
                ),
            )
        )
        run(validator, points, headers)
        row_counts.append(count_rows_on_disk(tmp_path / "gate"))
    assert (
        row_counts == [100 * 22, 101 * 22]
        and validator.released_points().count() == 1010
    )


def test_late_header_merges_two_sessions(spark, headers, run, tmp_path):
    job = DriveSessions(spark, str(tmp_path / "drives"))

    def append_headers(*minute_offsets: float, vehicle_id: int = 1) -> None:
        rows = (
            {
                "frame_id": int(offset),
                "vehicle_id": vehicle_id,
                "captured_at": after_noon(minutes=offset),
            }
            for offset in minute_offsets
        )
        headers.add(make_headers_df(spark, rows))

    def collect_sessions() -> list[tuple]:
        minute = timedelta(minutes=1)
        rows = job.read().collect()
        return sorted(
            (
                row.vehicle_id,
                (row.session_start - NOON) / minute,
                (row.session_end - NOON) / minute,
                row.frames,
            )
            for row in rows
        )

    append_headers(0, 30, 30, 60.5, 700, 760)
    append_headers(730, vehicle_id=2)
    run(job, headers)
    assert collect_sessions() == [
        (1, 0, 30, 2),
        (1, 60.5, 60.5, 1),
        (1, 700, 700, 1),
        (1, 760, 760, 1),
        (2, 730, 730, 1),
    ]
    append_headers(730, 700, 10)
    run(job, headers, stop_at="sessions/versions/")
    assert collect_sessions() == [
        (1, 0, 30, 3),
        (1, 60.5, 60.5, 1),
        (1, 700, 760, 3),
        (2, 730, 730, 1),
    ]
