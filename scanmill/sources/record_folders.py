"""Read and write validated records as JSON Lines in the clean and dirty folders.

Each line is the record with a prepended envelope key, ``_message``, holding the id and arrival time of its source
message. Any JSON reader can load the lines; :meth:`RecordFolders.read` separates the envelope from the record. If the
record already has that key, underscores are appended to the envelope key to avoid a collision. Each batch is
partitioned by arrival date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.functions.rules import CLEAN, DIRTY
from scanmill.functions.times import received_on
from scanmill.sources.batch_folder import Batch, BatchFolder, append_routed

_DAY_COLUMN = "received_on"
_KEY_PREFIX = '"_message'
_ID_PREFIX = '":{"id":'
_TIME_PREFIX = ',"received_at":"'
_RECORD_PREFIX = '"},'
_ENVELOPE_PATTERN = rf"^\{{{_KEY_PREFIX}_*\Q{_ID_PREFIX}\E-?\d+{_TIME_PREFIX}[-+\d :.]+\Q{_RECORD_PREFIX}\E"


class RecordFolders:
    """The clean and dirty output folders. Both must be on the same file system."""

    def __init__(self, spark: SparkSession, clean_path: str, dirty_path: str):
        self.clean = BatchFolder(spark, clean_path, "text")
        self.dirty = BatchFolder(spark, dirty_path, "text")

    def append(self, validated_df: DataFrame, batch: Batch) -> None:
        """Append each ``record`` to the folder for its ``result``, omitting the envelope if the id or time is null."""
        longest_suffix = F.array_max(
            F.regexp_extract_all("record", F.lit(f"{_KEY_PREFIX}(_*)"))
        )
        line = F.concat(
            F.lit("{" + _KEY_PREFIX),
            F.when(
                F.col("record").contains(_KEY_PREFIX),
                F.concat(longest_suffix, F.lit("_")),
            ).otherwise(""),
            F.lit(_ID_PREFIX),
            F.col("message_id").cast("string"),
            F.lit(_TIME_PREFIX),
            F.col("received_at").cast("string"),
            F.lit(_RECORD_PREFIX),
            F.substr("record", F.lit(2)),
        )
        lines = validated_df.select(
            "result",
            received_on().alias(_DAY_COLUMN),
            F.coalesce(line, "record").alias("value"),
        )
        append_routed(
            lines,
            "result",
            {CLEAN: self.clean, DIRTY: self.dirty},
            batch,
            split_by=[_DAY_COLUMN],
        )

    def read(self, result: str, batch_names: Sequence[str] | None = None) -> DataFrame:
        """Read records from the ``clean`` or ``dirty`` folder."""
        return read_records({CLEAN: self.clean, DIRTY: self.dirty}[result], batch_names)


def read_records(
    folder: BatchFolder, batch_names: Sequence[str] | None = None
) -> DataFrame:
    """Read records as messages (``message_id``, ``received_at``, ``payload``) with the ``batch`` that wrote them.

    Lines written by other tools without an envelope are returned unchanged as the payload, with null id and time.
    """
    return _parse_message_lines(folder.read("value string", batch_names))


def read_days(folder: BatchFolder, days: Sequence[date]) -> DataFrame:
    """Read records like :func:`read_records`, scanning only the partitions for ``days``."""
    return _parse_message_lines(folder.read_parts("value string", _DAY_COLUMN, days))


def _parse_message_lines(lines: DataFrame) -> DataFrame:
    envelope = F.when(
        F.col("value").rlike(_ENVELOPE_PATTERN),
        F.substring_index("value", _RECORD_PREFIX, 1),
    )
    message_id = F.substring_index(
        F.substring_index(envelope, _TIME_PREFIX, 1), _ID_PREFIX, -1
    )
    record = F.concat(
        F.lit("{"), F.substr("value", F.length(envelope) + len(_RECORD_PREFIX) + 1)
    )
    return lines.filter(F.trim("value") != "").select(
        message_id.try_cast("bigint").alias("message_id"),
        F.substring_index(envelope, _TIME_PREFIX, -1)
        .try_cast("timestamp_ntz")
        .alias("received_at"),
        F.coalesce(record, "value").alias("payload"),
        F.substring_index(
            F.substring_index("_metadata.file_path", "/batch=", -1), "/", 1
        ).alias("batch"),
    )
