"""A durable outbox: messages are encoded once, persisted, and retried until all are delivered to the broker.

A run sends messages in batches called *waves*. After each wave it reads the delivery receipts, saves undelivered
messages for retry, and checkpoints its counts. All state is in the outbox folder, so any process can resume an
interrupted run.
"""

import json
import logging
import time
import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanmill.operators.ordering import (
    RANGE_BLOCK,
    SUM,
    with_running_aggregates,
    with_range_block,
)
from scanmill.operators.skew import skew_join, broadcast_if_small
from scanmill.sources import storage
from scanmill.sources.batch_folder import Batch, BatchFolder
from scanmill.sources.parquet_folder import WHOLE_FILE_POSITION
from scanmill.sources.tables import store, unsorted_writes
from scanmill.sources.topics import Broker
from scanmill.workspace import cached, materialize

log = logging.getLogger(__name__)

PROGRESS_INTERVAL_ROWS = 10_000

_MAX_ERRORS_SHOWN = 5
_TASKS_PER_CORE = 16
_BROKER_ERRORS = (OSError, Py4JJavaError, PySparkException)
_FILES_SCHEMA = "file_name string, is_metadata boolean, topic string, file_rows bigint, total_rows bigint"
_MESSAGES_SCHEMA = "file_name string, is_metadata boolean, topic string, position bigint, payload string, error string"
_FAILURES_SCHEMA = "file_name string, is_metadata boolean, position bigint, error string, is_fatal boolean"
_PROGRESS_SCHEMA = (
    "file_name string, through_row bigint, delivered bigint, refused bigint"
)
_THROUGH_ROW_EXPR = f"((position - 1) div {PROGRESS_INTERVAL_ROWS} + 1) * {PROGRESS_INTERVAL_ROWS} AS through_row"
_COUNT_COLUMNS = (
    "file_rows",
    "cut_rows",
    "total_rows",
    "delivered",
    "refused",
    "failed",
)
_TOTAL_EXPRS = (
    *(f"zeroifnull(sum({name})) AS {name}" for name in _COUNT_COLUMNS),
    "count_if(abandoned) > 0 AS abandoned",
)
_DELIVERED_POINTS_EXPR = (
    "zeroifnull(sum(delivered) FILTER (WHERE NOT is_metadata)) AS points"
)


@dataclass(frozen=True)
class DeliveryReport:
    """Delivery metrics for one run: totals, per-file counts in ``files``, and ``progress`` markers.

    A row cap may drop ``cut_rows`` from a file's ``file_rows``, leaving ``total_rows``. ``failed`` rows are permanent
    failures; ``refused`` rows are retried in the next run. ``arrived`` counts receipts by topic, only for the waves
    sent by this call. ``delivered_points`` excludes legend and colour scale rows.
    """

    run_no: int
    files: DataFrame
    progress: DataFrame
    cut_rows: int
    delivered: int
    refused: int
    failed: int
    arrived: dict[str, int]
    first_errors: list[str]
    delivered_points: int

    @property
    def success(self) -> bool:
        return not self.failed and not self.refused

    def report(self) -> DataFrame:
        """Return per-file counts with their ``send_order`` (point files first, then by name), plus a total row."""
        sort_key = F.struct("is_metadata", "file_name")
        blocked = with_range_block(
            self.files.withColumns({"place": sort_key, "files": F.lit(1)}), "place"
        )
        per_file = with_running_aggregates(
            blocked, [], [RANGE_BLOCK], "place", {"files": SUM}
        ).selectExpr(
            "file_name",
            "topic",
            "files_before + 1 AS send_order",
            *_COUNT_COLUMNS,
            "abandoned",
        )
        with_total = per_file.unionByName(
            blocked.selectExpr(*_TOTAL_EXPRS), allowMissingColumns=True
        )
        return with_total.withColumn("success", F.col("failed") + F.col("refused") == 0)


class Outbox:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(spark, path)

    def is_filled(self) -> bool:
        return storage.exists(f"{self.path}/contents.json")

    def fill(
        self,
        files: DataFrame,
        messages: DataFrame,
        topics: Sequence[str],
        error_budget: int,
        tasks_per_wave: int | None,
    ) -> Self:
        """Write the messages in one pass, then use only the error rows to find where each file is abandoned.

        A wave is the output of ``tasks_per_wave`` tasks. The default gives each core several tasks to keep it busy.
        """
        folder = uuid.uuid4().hex
        tasks_per_wave = (
            tasks_per_wave
            or _TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        with_wave = messages.withColumn(
            "wave", F.expr(f"spark_partition_id() div {tasks_per_wave}")
        )
        error_no = F.row_number().over(
            Window.partitionBy("file_name").orderBy("position")
        )
        with unsorted_writes(messages.sparkSession, outputs=1):
            stored = store(with_wave, f"{self.path}/{folder}/messages", ["wave"])
        failures = (
            stored.filter("error IS NOT NULL")
            .select(
                "file_name",
                "is_metadata",
                "position",
                "error",
                error_no.alias("error_no"),
            )
            .filter(F.col("error_no") <= error_budget + 1)
            .withColumn(
                "is_fatal",
                (F.col("error_no") > error_budget)
                | (F.col("position") == WHOLE_FILE_POSITION),
            )
        )
        errors = _first_errors(store(failures, f"{self.path}/{folder}/failures"))
        store(files, f"{self.path}/{folder}/files")
        names = storage.names(f"{self.path}/{folder}/messages")
        waves = sorted(
            int(name.removeprefix("wave="))
            for name in names
            if name.startswith("wave=")
        )
        manifest = {
            "folder": folder,
            "topics": sorted(set(topics)),
            "waves": waves,
            "errors": errors,
        }
        storage.write_text(f"{self.path}/contents.json", json.dumps(manifest))
        return self

    def deliver(self, broker: Broker) -> DeliveryReport:
        """Resume an interrupted run, or start a new one that sends only the undelivered messages."""
        return _DeliveryRun(
            self, broker, **json.loads(storage.read_text(f"{self.path}/contents.json"))
        ).finish()


class _DeliveryRun:
    def __init__(
        self,
        outbox: Outbox,
        broker: Broker,
        folder: str,
        topics: list,
        waves: list,
        errors: list,
    ):
        self._spark = outbox.spark
        self._root = f"{outbox.path}/{folder}"
        self._broker = broker
        self._topics = topics
        self._waves = waves
        self._errors = errors
        self._number = (
            sum(map(str.isdigit, storage.names(f"{self._root}/finished"))) + 1
        )
        self._writer, self._earlier_writer = (
            f"{folder}.{run_no}" for run_no in (self._number, self._number - 1)
        )
        self._refused = BatchFolder(self._spark, f"{self._root}/refused")
        self._progress = BatchFolder(
            self._spark, f"{outbox.path}/progress/run={self._number}"
        )

    def finish(self) -> DeliveryReport:
        receipt_counts = Counter(dict.fromkeys(self._topics, 0))
        batches = [
            Batch(self._writer, wave) for wave in self._waves if self._is_open(wave)
        ]
        for index, batch in enumerate(batches, 1):
            if not self._progress.has(batch):
                wave_counts, refused_count = self._offer(
                    self._waiting(batch.number), batch
                )
                receipt_counts.update(wave_counts)
                log.info(
                    "Wave %d of %d: %d arrived, %d refused",
                    index,
                    len(batches),
                    sum(wave_counts.values()),
                    refused_count,
                )
        progress = self._progress.read(_PROGRESS_SCHEMA)
        files = self._file_counts(progress)
        totals = files.selectExpr(*_TOTAL_EXPRS, _DELIVERED_POINTS_EXPR).first()
        errors = self._errors
        if totals.refused:
            errors = errors + _first_errors(
                self._refused.read(_MESSAGES_SCHEMA, [batch.name for batch in batches])
            )
        for file in (
            files.filter("cut_rows > 0").toLocalIterator() if totals.cut_rows else ()
        ):
            log.warning(
                "The row cap cuts %s from %d rows to %d",
                file.file_name,
                file.file_rows,
                file.total_rows,
            )
        counts = totals.cut_rows, totals.delivered, totals.refused, totals.failed
        log.info(
            "Run %d: %d rows cut, %d delivered, %d refused, %d failed",
            self._number,
            *counts,
        )
        storage.write_text(f"{self._root}/finished/{self._number}", "")
        return DeliveryReport(
            self._number,
            files,
            progress,
            *counts,
            dict(receipt_counts),
            errors[:_MAX_ERRORS_SHOWN],
            totals.points,
        )

    def _is_open(self, wave: int) -> bool:
        return self._number == 1 or self._refused.has(Batch(self._earlier_writer, wave))

    def _waiting(self, wave: int) -> DataFrame:
        if self._number > 1:
            return self._refused.read(
                _MESSAGES_SCHEMA, [Batch(self._earlier_writer, wave).name]
            )
        valid_messages = self._table(f"messages/wave={wave}", _MESSAGES_SCHEMA).filter(
            "error IS NULL"
        )
        with_cutoff = skew_join(
            valid_messages, self._troubled_files().dropna(), ["file_name"], "left"
        )
        return with_cutoff.filter("(position >= given_up_at) IS NOT TRUE").select(
            valid_messages.columns
        )

    def _offer(self, messages: DataFrame, batch: Batch) -> tuple[dict[str, int], int]:
        """Send one wave and record its result. Return the receipt counts by topic and the refused message count."""
        outgoing = messages.withColumn(
            "message_id", F.xxhash64("file_name", "position")
        )
        reason, receipt_totals, undelivered = "refused by the broker", {}, outgoing
        started_at = time.time()
        try:
            # Recorded refusals are retried by the next run, even if this run was interrupted right after writing them.
            if not self._refused.has(batch):
                self._broker.send(
                    outgoing.withColumn("received_at", F.localtimestamp()),
                    self._topics,
                    batch,
                )
        except _BROKER_ERRORS as error:
            reason = f"the broker failed: {str(error).strip().partition('\n')[0]}"
            log.exception("Sending %s failed", batch.name)
        try:
            topic_receipts = (
                self._broker.receipts(self._spark, topic, batch, started_at)
                for topic in self._topics
            )
            receipts = reduce(DataFrame.unionByName, topic_receipts)
            receipt_stats = receipts.selectExpr(
                "topic", "1 AS messages", "message_id AS checksum"
            )
            receipt_totals, undelivered = _totals_by_topic(
                receipt_stats
            ), outgoing.join(receipts, ["topic", "message_id"], "left_anti")
        except _BROKER_ERRORS:
            log.exception(
                "What arrived of %s is unknown, so all of it counts as refused",
                batch.name,
            )

        chunk_stats = materialize(_summarize_chunks(outgoing))
        if receipt_totals != _totals_by_topic(chunk_stats):
            self._keep_for_next_run(
                messages.withColumn("error", F.lit(reason)), undelivered, batch
            )
        self._progress.append(
            _build_progress_markers(
                chunk_stats, self._refused.read(_MESSAGES_SCHEMA, [batch.name])
            ),
            batch,
        )
        receipt_counts = {topic: count for topic, (count, _) in receipt_totals.items()}
        if not self._refused.has(batch):
            return receipt_counts, 0
        return (
            receipt_counts,
            self._progress.read(_PROGRESS_SCHEMA, [batch.name])
            .selectExpr("zeroifnull(sum(refused))")
            .first()[0],
        )

    def _keep_for_next_run(
        self, messages: DataFrame, undelivered: DataFrame, batch: Batch
    ) -> None:
        """Save the ``undelivered`` messages for retry, selecting them with bitmasks to avoid shuffling payloads."""
        word_index = F.shiftright("position", 6).alias("word")
        bit = F.expr("shiftleft(1L, int(position & 63))")
        with cached(
            undelivered.groupBy("file_name", word_index).agg(
                F.bit_or(bit).alias("mask")
            )
        ) as masks:
            with_mask = skew_join(
                messages.select("*", word_index),
                broadcast_if_small(masks, masks.count()),
                ["file_name", "word"],
            )
            self._refused.append(
                with_mask.filter(bit.bitwiseAND(F.col("mask")) != 0).select(
                    messages.columns
                ),
                batch,
            )

    def _troubled_files(self) -> DataFrame:
        failures = self._table("failures", _FAILURES_SCHEMA)
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return (
            (failures if self._errors else failures.limit(0))
            .groupBy("file_name")
            .agg(
                F.count("*").alias("failed"),
                F.min(F.when(F.col("is_fatal"), F.col("position"))).alias(
                    "given_up_at"
                ),
            )
        )

    def _file_counts(self, progress: DataFrame) -> DataFrame:
        delivery_counts = progress.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in ("delivered", "refused"))
        )
        return (
            self._table("files", _FILES_SCHEMA)
            .join(delivery_counts, "file_name", "left")
            .join(self._troubled_files(), "file_name", "left")
            .fillna(0, ["delivered", "refused", "failed"])
            .selectExpr(
                "*",
                "file_rows - total_rows AS cut_rows",
                "given_up_at IS NOT NULL AS abandoned",
            )
            .drop("given_up_at")
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._root}/{name}")


def _summarize_chunks(messages: DataFrame) -> DataFrame:
    """Compute the ``messages`` count and ID ``checksum`` for each chunk of ``PROGRESS_INTERVAL_ROWS`` rows per file."""
    return messages.groupBy("file_name", "topic", F.expr(_THROUGH_ROW_EXPR)).agg(
        F.count("*").alias("messages"), F.bit_xor("message_id").alias("checksum")
    )


def _totals_by_topic(stats: DataFrame) -> dict[str, tuple[int, int]]:
    """Return the count and checksum per topic. If sent and received totals match, the ID comparison can be skipped."""
    rows = (
        stats.groupBy("topic").agg(F.sum("messages"), F.bit_xor("checksum")).collect()
    )
    return {topic: (count, checksum) for topic, count, checksum in rows}


def _build_progress_markers(chunk_stats: DataFrame, refused: DataFrame) -> DataFrame:
    """Count the delivered and refused messages for each chunk from :func:`_summarize_chunks`."""
    sent_counts = chunk_stats.selectExpr(
        "file_name", "through_row", "messages AS delivered", "0 AS refused"
    )
    return (
        sent_counts.union(refused.selectExpr("file_name", _THROUGH_ROW_EXPR, "-1", "1"))
        .groupBy("file_name", "through_row")
        .agg(F.sum("delivered").alias("delivered"), F.sum("refused").alias("refused"))
    )


def _first_errors(messages: DataFrame) -> list[str]:
    sorted_errors = messages.orderBy("is_metadata", "file_name", "position").select(
        "file_name", "position", "error"
    )
    return [
        (
            f"{file_name}: {error}"
            if position == WHOLE_FILE_POSITION
            else f"{file_name} at {position}: {error}"
        )
        for file_name, position, error in sorted_errors.take(_MAX_ERRORS_SHOWN)
    ]
