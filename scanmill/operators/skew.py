"""Join, grouping and partitioning helpers for data with skewed keys."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.workspace import materialize_table

GroupHandler = Callable[[pa.Table, np.ndarray], pa.Table]

# Maximum rows of a single group to load into one task.
MAX_GROUP_ROWS = 250_000
# Approximate row limit for a task that sorts its input or builds a hash table from it.
TASK_ROWS = 250_000
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = 1_000_000

_MIN_TASK_ROWS = 10_000
_TARGET_TASK_ROWS = 100_000
_MAX_TASK_ROWS = 2_000_000
# Running several tasks per core balances the load when group sizes vary.
_TASK_WAVES = 4


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` so that adaptive query execution (AQE) can split hot keys. The join is null-safe.

    Spark does not split a skewed join when one side is already partitioned by the join key, as a lookup produced by
    ``groupBy`` is. Wrapping the keys in a struct forces a shuffle on both sides that AQE can split. A lookup below
    Spark's broadcast threshold is still broadcast.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return rows.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def broadcast_if_small(lookup: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow ``lookup`` if ``rows``, an upper bound on its row count, is within the limit."""
    return F.broadcast(lookup) if rows <= MAX_BROADCAST_ROWS else lookup


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count``, an upper bound on the input size.

    AQE only coalesces the session's shuffle partitions and never adds more. Aggregations, windows and joins on these
    keys need no further shuffle.
    """
    return rows.repartition(
        *(
            [partition_count_for_size(rows.sparkSession, row_count)]
            if row_count > TASK_ROWS
            else []
        ),
        *keys,
    )


def partition_count_for_size(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps all cores busy, with at most ``TASK_ROWS`` rows per partition."""
    cores = min(spark.sparkContext.defaultParallelism, rows // _MIN_TASK_ROWS + 1)
    return cores * max(math.ceil(rows / (cores * TASK_ROWS)), 1)


class SkewedGroups:
    """Rows grouped by ``keys``, counted once to find the groups that are too large for one task.

    ``ordinary`` holds the rows of groups with at most ``max_rows`` rows. ``crowded`` holds the remaining rows with a
    ``group_rows`` column, or is None in the usual case where no group exceeds the limit.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
    ):
        group_sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
        total_rows, largest_group_size = group_sizes.selectExpr(
            "zeroifnull(sum(group_rows))", "zeroifnull(max(group_rows))"
        ).first()
        self.keys = keys
        self.ordinary = rows
        self.crowded = None
        if largest_group_size > max_rows:
            hot_keys = materialize_table(
                group_sizes.filter(F.col("group_rows") > max_rows)
            )
            self.ordinary = skew_join(rows, hot_keys, keys, "left_anti")
            self.crowded = skew_join(rows, hot_keys, keys)
        self.tasks = partition_count_for_compute(rows.sparkSession, total_rows)

    def apply(self, handle: Callable, schema: str) -> DataFrame:
        """Apply ``handle`` to each group in ``ordinary`` using ``applyInArrow``."""
        return (
            self.ordinary.repartition(self.tasks, *self.keys)
            .groupBy(*self.keys)
            .applyInArrow(handle, schema)
        )


def map_groups(
    rows: DataFrame, order: Sequence[str], handle: GroupHandler, schema: str, tasks: int
) -> DataFrame:
    """Call ``handle`` on batches of complete groups, passing the start offset of each group.

    This avoids the per-group overhead of ``applyInArrow`` on millions of small groups. The first column of ``order``
    is the grouping key and must be numeric and non-null; any others sort rows within a group. Each group must fit in
    one task.
    """
    group_key = order[0]

    def process_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        return (
            handle(table, group_starts(table[group_key])).combine_chunks().to_batches()
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            last_group_offset = group_starts(batch[group_key])[-1]
            if last_group_offset or (
                buffer and buffer[0][group_key][0] != batch[group_key][0]
            ):
                yield from process_batches([*buffer, batch[:last_group_offset]])
                buffer = []
            buffer.append(batch[last_group_offset:])
        if buffer:
            yield from process_batches(buffer)

    return (
        rows.repartition(tasks, group_key)
        .sortWithinPartitions(*order)
        .mapInArrow(process_partition, schema)
    )


def partition_count_for_compute(spark: SparkSession, rows: int) -> int:
    """Return a partition count for compute-heavy work, where Spark's byte-based sizing would choose too few."""
    cores = spark.sparkContext.defaultParallelism
    waves = min(rows // (cores * _TARGET_TASK_ROWS) + 1, _TASK_WAVES)
    return max(min(rows // _MIN_TASK_ROWS + 1, cores * waves), rows // _MAX_TASK_ROWS)


def group_starts(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the start offset of each run of equal keys."""
    values = keys.to_numpy()
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
