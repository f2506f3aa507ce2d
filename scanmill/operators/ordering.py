"""Running aggregates over ordered groups of any size.

A window over a whole recording would run in a single task. Instead, the sort order is split into blocks: a window
runs within each block, and the contribution of preceding blocks comes from a much smaller table of block aggregates.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanmill.operators.skew import skew_join
from scanmill.workspace import materialize

ID_BLOCKS = ("_high_block", "_low_block")
RANGE_BLOCK = "_range_block"


class RunningAggregate(NamedTuple):
    """Functions to aggregate an unordered block, aggregate an ordered window, and merge consecutive partial results."""

    of_block: Callable[[Column, Column], Column]
    of_window: Callable[[Column], Column]
    chain: Callable[[Column, Column], Column]


SUM = RunningAggregate(
    of_block=lambda value, order: F.sum(value),
    of_window=F.sum,
    chain=lambda acc, value: F.zeroifnull(acc) + F.zeroifnull(value),
)
LAST_NON_NULL = RunningAggregate(
    of_block=lambda value, order: F.max_by(value, F.when(value.isNotNull(), order)),
    of_window=lambda value: F.last(value, ignorenulls=True),
    chain=lambda acc, value: F.coalesce(value, acc),
)


def with_id_blocks(df: DataFrame, id_col: str) -> DataFrame:
    """Add ``ID_BLOCKS`` for a 64-bit integer column: 2**16 values per low block, 2**24 low blocks per high block."""
    return df.withColumns(
        dict(zip(ID_BLOCKS, (F.shiftright(id_col, 40), F.shiftright(id_col, 16))))
    )


def with_range_block(df: DataFrame, *order: str) -> DataFrame:
    """Add ``RANGE_BLOCK`` for any sort order. Range boundaries are sampled, so a checkpoint keeps them stable."""
    return materialize(
        df.repartitionByRange(*order).withColumn(RANGE_BLOCK, F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order: str,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add ``<column>_before`` for each column in ``aggs``: its aggregate over the preceding rows with the same keys.

    Keys must be non-null and ``order`` must be unique within each group. ``block_cols`` are listed coarsest first
    and must be non-decreasing with ``order``.
    """
    if block_cols:
        df = df.join(
            aggregate_blocks(df, keys, block_cols, order, aggs).drop(*aggs),
            [*keys, *block_cols],
        )
    else:
        df = df.withColumns(
            {
                f"{name}_before": F.lit(None).cast(df.schema[name].dataType)
                for name in aggs
            }
        )
    return accumulate_within_block(df, [*keys, *block_cols], order, aggs)


def aggregate_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order: str,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per block, with each column's block aggregate and ``<column>_before`` over preceding blocks."""
    totals = df.groupBy(*keys, *block_cols).agg(
        *(
            agg.of_block(F.col(name), F.col(order)).alias(name)
            for name, agg in aggs.items()
        )
    )
    # Another block level reads the totals twice, so materialize them to avoid rescanning the input.
    return with_running_aggregates(
        materialize(totals) if block_cols[1:] else totals,
        keys,
        block_cols[:-1],
        block_cols[-1],
        aggs,
    )


def accumulate_within_block(
    df: DataFrame,
    block_keys: Sequence[str],
    order: str,
    aggs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Merge each block-level ``<column>_before`` with the aggregate of the preceding rows in the same block."""
    preceding_window = (
        Window.partitionBy(*block_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            f"{name}_before": agg.chain(
                F.col(f"{name}_before"),
                agg.of_window(F.col(name)).over(preceding_window),
            )
            for name, agg in aggs.items()
        }
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics for groups too large for one task.

    ``ranks`` maps each output column to a function that takes the group size and returns a 1-based rank.
    """
    value_counts = with_range_block(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies")), *keys, value_col
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = skew_join(
        with_running_aggregates(
            value_counts, keys, [RANGE_BLOCK], value_col, {"copies": SUM}
        ),
        group_sizes,
        keys,
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.max(
                F.when(
                    F.col("copies_before") < rank_fn(F.col("size")), F.col(value_col)
                )
            ).alias(name)
            for name, rank_fn in ranks.items()
        )
    )
