"""Row numbering within each source file, ordered by ``point_id``. Each duplicate row gets its own number.

No step shuffles a whole file into one partition: row numbers are derived from per-block row counts, and duplicates
are counted rather than sorted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import null_to_false
from scanmill.operators.ordering import (
    ID_BLOCKS,
    RANGE_BLOCK,
    SUM,
    aggregate_blocks,
    with_running_aggregates,
    accumulate_within_block,
    with_id_blocks,
    with_range_block,
)
from scanmill.operators.skew import (
    skew_join,
    broadcast_if_small,
    repartition_by_row_count,
)
from scanmill.workspace import materialize, materialize_table

# Default row cap for a trial run. Capping is opt-in.
TRIAL_ROW_CAP = 500_000

# A file whose name contains one of these holds a legend or a colour scale rather than points.
METADATA_MARKERS = ("metadata", "colorscale")

_BLOCK_KEYS = ["source_file", *ID_BLOCKS]
_COPIES_PER_ARRAY = 65_536


def is_metadata(file_name: Column) -> Column:
    return F.array_contains(
        F.array(*(file_name.contains(marker) for marker in METADATA_MARKERS)), True
    )


def block_sizes(points: DataFrame) -> DataFrame:
    """Count the ``rows`` per file and id block."""
    return materialize(
        with_id_blocks(points, "point_id")
        .groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("rows"))
    )


def cap_rows(
    points: DataFrame, cap: int = TRIAL_ROW_CAP, sizes: DataFrame | None = None
) -> DataFrame:
    """Return the first ``cap`` rows of each point file, with a 1-based ``row_no``.

    Metadata files are never truncated, and a ``cap`` of zero or less disables the limit. Blocks entirely past the
    cap are pruned before sorting. Pass precomputed :func:`block_sizes` as ``sizes`` to avoid recounting the points.
    """
    limit = F.when(F.lit(cap > 0) & ~is_metadata(F.col("source_file")), cap).otherwise(
        2**62
    )
    value_cols = [
        name for name in points.columns if name not in ("source_file", "point_id")
    ]
    block_rows = with_id_blocks(points, "point_id")
    is_below_limit = F.col("copies_before") < limit
    blocks = (block_sizes(points) if sizes is None else sizes).withColumnRenamed(
        "rows", "copies"
    )
    blocks = with_running_aggregates(
        blocks, ["source_file"], ID_BLOCKS[:-1], ID_BLOCKS[-1], {"copies": SUM}
    )
    blocks = materialize_table(blocks.filter(is_below_limit))
    block_count, row_count = blocks.selectExpr(
        "count(*)", "zeroifnull(sum(copies))"
    ).first()
    point_counts = (
        repartition_by_row_count(
            skew_join(
                block_rows,
                broadcast_if_small(blocks.drop("copies"), block_count),
                _BLOCK_KEYS,
            ),
            row_count,
            *_BLOCK_KEYS,
        )
        .groupBy(*_BLOCK_KEYS, "copies_before", "point_id")
        .agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in value_cols),
        )
    )
    last_row_no = F.least(F.col("copies_before") + F.col("copies"), limit)
    return (
        accumulate_within_block(point_counts, _BLOCK_KEYS, "point_id", {"copies": SUM})
        .filter(is_below_limit)
        .withColumn(
            "first",
            F.explode(
                F.sequence(
                    F.col("copies_before") + 1, last_row_no, F.lit(_COPIES_PER_ARRAY)
                )
            ),
        )
        .withColumn(
            "row_no",
            F.explode(
                F.sequence(
                    "first",
                    F.least(F.col("first") + _COPIES_PER_ARRAY - 1, last_row_no),
                )
            ),
        )
        .select("source_file", "row_no", "point_id", *value_cols)
    )


def compute_progress_markers(
    points: DataFrame, fails: Column, every: int = 10_000
) -> DataFrame:
    """Return running totals of delivered and failed rows, at intervals of ``every`` rows per file and at its last row.

    Files are ordered by name, and the totals accumulate across files.
    """
    aggregates = {"rows": SUM, "failed": SUM}
    flagged = points.select(
        "source_file",
        "point_id",
        F.lit(1).alias("rows"),
        null_to_false(fails).cast("int").alias("failed"),
    )
    block_rows = with_id_blocks(flagged, "point_id")
    blocks = materialize_table(
        aggregate_blocks(block_rows, ["source_file"], ID_BLOCKS, "point_id", aggregates)
    )
    sum_exprs = [F.sum(name).alias(name) for name in aggregates]

    rows_before = F.col("rows_before")
    cumulative_rows = F.col("rows_before") + F.col("rows")
    next_marker = rows_before - rows_before % every + every
    point_counts = (
        skew_join(
            block_rows,
            blocks.filter(next_marker <= cumulative_rows).drop(*aggregates),
            _BLOCK_KEYS,
        )
        .groupBy(*_BLOCK_KEYS, "rows_before", "failed_before", "point_id")
        .agg(*sum_exprs)
    )
    interval_markers = (
        accumulate_within_block(point_counts, _BLOCK_KEYS, "point_id", aggregates)
        .filter(next_marker <= cumulative_rows)
        .withColumn(
            "row_no", F.explode(F.sequence(next_marker, cumulative_rows, F.lit(every)))
        )
        .select(
            "source_file",
            "row_no",
            (
                F.col("failed_before")
                + F.least("failed", F.col("row_no") - rows_before)
            ).alias("so_far"),
        )
    )

    file_totals = with_range_block(
        blocks.groupBy("source_file").agg(*sum_exprs), "source_file"
    )
    end_markers = file_totals.filter(F.col("rows") % every != 0).select(
        "source_file", "rows", "failed"
    )
    cumulative_failed = F.col("failed_before") + F.col("so_far")
    return (
        interval_markers.union(end_markers)
        .join(
            with_running_aggregates(
                file_totals, [], [RANGE_BLOCK], "source_file", aggregates
            ),
            "source_file",
        )
        .select(
            "source_file",
            "row_no",
            F.col("rows").alias("file_rows"),
            (rows_before + F.col("row_no") - cumulative_failed).alias("delivered"),
            cumulative_failed.alias("failed"),
        )
    )
