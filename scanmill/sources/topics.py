"""Message topics backed by Kafka or by folders.

In both cases a message is a row of ``message_id``, ``received_at`` and ``payload`` (the raw message text).
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.times import add_micros, timestamp_literal
from scanmill.sources.batch_folder import (
    BYTES_PER_BATCH,
    Batch,
    BatchFolder,
    append_routed,
)

# Default topic names.
POINT_TOPIC = "lidar-stream"
METADATA_TOPIC = "lidar-metadata"
CLEAN_TOPIC = "lidar-clean"
DIRTY_TOPIC = "lidar-dirty"

MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, payload string"

_BATCH_HEADER, _ID_HEADER = "batch", "message_id"
_OFFSET_BITS = 48
# Maximum tolerated clock lag on the executors and the broker.
_CLOCK_SKEW_SECONDS = 300


class Broker(Protocol):
    max_message_bytes: int | None

    def send(self, messages: DataFrame, topics: Sequence[str], batch: Batch) -> None:
        """Publish unkeyed messages, routing each to one of ``topics`` by its ``topic`` column."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""

    def receipts(
        self, spark: SparkSession, topic: str, batch: Batch, since: float
    ) -> DataFrame:
        """Return ``topic`` and producer ``message_id`` for the delivered messages of a batch sent after ``since``."""

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        """Stream a topic from its earliest message, splitting any backlog into bounded micro-batches."""


@dataclass(frozen=True)
class FolderBroker:
    """Stores topics as Parquet folders under ``root``. Sending a batch is idempotent."""

    root: str
    bytes_per_batch: int = BYTES_PER_BATCH
    max_message_bytes: int | None = None

    def send(self, messages: DataFrame, topics: Sequence[str], batch: Batch) -> None:
        folders = {
            topic: self._folder(messages.sparkSession, topic) for topic in topics
        }
        append_routed(
            messages.select("topic", "message_id", "received_at", "payload"),
            "topic",
            folders,
            batch,
        )

    def read(
        self, spark: SparkSession, topic: str, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        return self._folder(spark, topic).read(MESSAGE_SCHEMA, batch_names)

    def batch_names(self, spark: SparkSession, topic: str) -> list[str]:
        return self._folder(spark, topic).batch_names()

    def receipts(
        self, spark: SparkSession, topic: str, batch: Batch, since: float
    ) -> DataFrame:
        return (
            self._folder(spark, topic)
            .read("message_id bigint", [batch.name])
            .withColumn("topic", F.lit(topic))
        )

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        return self._folder(spark, topic).read_stream(
            MESSAGE_SCHEMA, bytes_per_batch=self.bytes_per_batch
        )

    def _folder(self, spark: SparkSession, topic: str) -> BatchFolder:
        return BatchFolder(spark, f"{self.root}/{topic}")


class FolderConsumer:
    """Reads folder-backed topics incrementally. Committed batches are immutable, so each is read only once."""

    def __init__(self, broker: FolderBroker):
        self._broker = broker
        self._seen: dict[str, set[str]] = {}

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the messages added to a topic since the previous call."""
        seen = self._seen.setdefault(topic, set())
        new_batch_names = [
            name for name in self._broker.batch_names(spark, topic) if name not in seen
        ]
        seen.update(new_batch_names)
        return self._broker.read(spark, topic, new_batch_names)


@dataclass(frozen=True)
class KafkaBroker:
    """Reads and writes Kafka topics through the ``spark-sql-kafka`` connector, with at-least-once delivery.

    ``options`` are passed to the connector, for example ``kafka.security.protocol``.
    """

    servers: str
    options: dict[str, str] = field(default_factory=dict)
    messages_per_batch: int = 50_000_000
    max_message_bytes: int | None = 1_000_000

    def send(self, messages: DataFrame, topics: Sequence[str], batch: Batch) -> None:
        records = to_kafka_records(messages.filter(F.col("topic").isin(*topics)), batch)
        records.write.format("kafka").options(**self._options()).save()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self._options(subscribe=topic))
        )

    def receipts(
        self, spark: SparkSession, topic: str, batch: Batch, since: float
    ) -> DataFrame:
        options = self._options(
            subscribe=topic,
            includeHeaders="true",
            startingTimestamp=str(int(1000 * (since - _CLOCK_SKEW_SECONDS))),
            startingOffsetsByTimestampStrategy="latest",
        )
        return get_kafka_receipts(spark.read.load(format="kafka", **options), batch)

    def read_stream(self, spark: SparkSession, topic: str) -> DataFrame:
        options = self._options(
            subscribe=topic,
            startingOffsets="earliest",
            groupIdPrefix=f"{topic}-cleaner",
            maxOffsetsPerTrigger=str(self.messages_per_batch),
        )
        return from_kafka_records(spark.readStream.load(format="kafka", **options))

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options


def read_decoded(
    spark: SparkSession,
    broker: Broker | FolderConsumer,
    topics: Sequence[str],
    schema: str,
) -> DataFrame:
    """Read and parse JSON messages into ``topic``, sorted ``message_keys`` and the fields of ``schema``."""
    messages = reduce(
        DataFrame.union,
        (
            broker.read(spark, topic).withColumn("topic", F.lit(topic))
            for topic in topics
        ),
    )
    keys = F.array_join(F.sort_array(F.json_object_keys("payload")), ",")
    return messages.select(
        "topic",
        keys.alias("message_keys"),
        F.inline(F.array(F.from_json("payload", schema))),
    )


def to_kafka_records(messages: DataFrame, batch: Batch) -> DataFrame:
    """Convert messages to the Kafka sink schema, with batch name and message id headers for delivery tracking."""
    headers = F.array(
        _build_kafka_header(_BATCH_HEADER, F.lit(batch.name)),
        _build_kafka_header(_ID_HEADER, F.col("message_id")),
    )
    return messages.select(
        "topic", F.col("payload").alias("value"), headers.alias("headers")
    )


def get_kafka_receipts(records: DataFrame, batch: Batch) -> DataFrame:
    """Return the ``topic`` and original ``message_id`` of the Kafka records that belong to ``batch``."""
    original_id = F.filter("headers", lambda header: header["key"] == _ID_HEADER)[0][
        "value"
    ]
    return records.filter(
        F.array_contains(
            "headers", _build_kafka_header(_BATCH_HEADER, F.lit(batch.name))
        )
    ).select("topic", original_id.cast("string").cast("bigint").alias("message_id"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving ``message_id`` from the partition and offset."""
    return records.select(
        (
            F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
            + F.col("offset")
        ).alias("message_id"),
        add_micros(timestamp_literal("1970-01-01"), F.unix_micros("timestamp")).alias(
            "received_at"
        ),
        F.col("value").cast("string").alias("payload"),
    )


def _build_kafka_header(key: str, value: Column) -> Column:
    return F.struct(
        F.lit(key).alias("key"), value.cast("string").cast("binary").alias("value")
    )
