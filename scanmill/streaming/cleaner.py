"""Validate streaming JSON point messages and route them to the clean or dirty sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanmill.functions.rules import CLEAN, DEFAULT_RULES, DIRTY, PointRules
from scanmill.operators.messages import annotate_messages, extract_reason
from scanmill.sources.batch_folder import Batch
from scanmill.sources.record_folders import RecordFolders
from scanmill.sources.topics import CLEAN_TOPIC, DIRTY_TOPIC, POINT_TOPIC, Broker
from scanmill.streaming.runner import INTERVAL, start_stream
from scanmill.workspace import cached

METRICS = "verdicts"


class Cleaner:
    """Parses each message once and routes it to one topic and one folder. The job is stateless and needs no shuffle.

    Delivery is exactly-once for folders and folder-backed topics, and at-least-once for Kafka topics.
    """

    def __init__(
        self,
        spark: SparkSession,
        broker: Broker,
        clean_dir: str,
        dirty_dir: str,
        raw_topic: str = POINT_TOPIC,
        clean_topic: str = CLEAN_TOPIC,
        dirty_topic: str = DIRTY_TOPIC,
        rules: PointRules = DEFAULT_RULES,
    ):
        self.spark = spark
        self.broker = broker
        self.rules = rules
        self.raw_topic = raw_topic
        self.clean_topic = clean_topic
        self.dirty_topic = dirty_topic
        self.folders = RecordFolders(spark, clean_dir, dirty_dir)

    def start(self, checkpoint: str, interval: str | None = INTERVAL) -> StreamingQuery:
        """Start or resume the query. Progress reports include clean and dirty counts in the ``verdicts`` metrics."""
        annotated = annotate_messages(
            self.broker.read_stream(self.spark, self.raw_topic), self.rules
        )
        counts = (
            F.count_if(F.col("result") == result).alias(result)
            for result in (CLEAN, DIRTY)
        )
        records = annotated.select(
            "message_id", "received_at", "result", "record"
        ).observe(METRICS, *counts)
        return start_stream(records, self._write, checkpoint, interval)

    def read(self) -> DataFrame:
        """Read all records written so far, with their ``result`` (derived from the folder) and ``reason``."""
        clean, dirty = (
            self.folders.read(result).withColumn("result", F.lit(result))
            for result in (CLEAN, DIRTY)
        )
        record = F.col("payload")
        return clean.union(dirty).select(
            "message_id",
            "received_at",
            "result",
            extract_reason(record).alias("reason"),
            record.alias("record"),
        )

    def _write(self, records: DataFrame, batch: Batch) -> None:
        topic = F.when(F.col("result") == CLEAN, self.clean_topic).otherwise(
            self.dirty_topic
        )
        with cached(records):
            self.folders.append(records, batch)
            messages = records.withColumns({"topic": topic, "payload": F.col("record")})
            self.broker.send(messages, [self.clean_topic, self.dirty_topic], batch)
