"""Start streaming queries that write micro-batches to idempotent sinks."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scanmill.sources import storage
from scanmill.sources.batch_folder import Batch

log = logging.getLogger(__name__)

# Default trigger interval: how often a query processes new rows and checkpoints its progress.
INTERVAL = "60 seconds"


def start_stream(
    stream: DataFrame,
    write: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    interval: str | None = INTERVAL,
) -> StreamingQuery:
    """Call ``write`` for each micro-batch. Without an ``interval``, the query processes the available data and stops.

    On restart, Spark replays the uncommitted batch with the same rows and batch id. Batch names include the query id
    stored in the checkpoint, so batches from a new checkpoint are never mistaken for replays.
    """
    checkpoint = storage.qualify_path(stream.sparkSession, checkpoint)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            json.loads(storage.read_text(f"{checkpoint}/metadata"))["id"], batch_id
        )
        write(batch_df, batch)
        log.info("Stored batch %s", batch.name)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
