"""Build training batches that minimise padding for a given number of length buckets."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.llm.arrays import sizes_to_offsets
from scanmill.operators.ordering import SUM, with_running_aggregates
from scanmill.workspace import materialize_table

# Rank each bucket's rows in 2**12 independent sub-partitions (lanes) to avoid task skew on common lengths.
_LANE_BITS = 12


@dataclass(frozen=True)
class BatchShape:
    """Batch size limits: ``max_length`` tokens per sequence and ``token_budget`` per batch, including padding."""

    max_length: int = 4096
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self):
        if self.buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "Packing needs a bucket, and a token budget that holds the longest sequence"
            )


def plan_batches(lengths_df: DataFrame, shape: BatchShape = BatchShape()) -> DataFrame:
    """Assign all tokens of the documents (``doc_id``, ``n_tokens``) to batches and return one row per sequence.

    Documents longer than ``shape.max_length`` are split into multiple sequences, each described by ``piece``,
    ``first_token`` and ``n_tokens``. Each sequence is assigned to the smallest ``bucket`` that fits it and padded with
    ``n_padding`` tokens to ``bucket_length``. Within a bucket, sequences fill batches (``batch_id``, ``slot``) in a
    pseudo-random order that is independent of partitioning; only the last batch of a bucket can be partial.

    Null, zero or negative lengths produce no sequences. Rows with a null or duplicate ``doc_id`` are batched normally.
    """
    sequences_df = materialize_table(_cut(lengths_df, shape.max_length))
    # Safe to collect: at most one row per length up to max_length.
    histogram = sorted(sequences_df.groupBy("n_tokens").count().collect())
    lengths, counts = np.array(histogram or [(shape.max_length, 0)], np.int64).T
    boundaries = optimal_bucket_boundaries(lengths, counts, shape.buckets)
    batch_sizes = shape.token_budget // boundaries
    bucket_counts = np.diff(
        sizes_to_offsets(counts)[np.searchsorted(lengths, boundaries, side="right")],
        prepend=0,
    )
    batch_offsets = sizes_to_offsets(-(-bucket_counts // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[F.col("bucket")].cast("bigint")

    sort_key = F.xxhash64(*sequences_df.columns)
    bucketed_df = sequences_df.withColumns(
        {
            "bucket": F.size(
                F.filter(
                    F.lit(boundaries.tolist()),
                    lambda boundary: boundary < F.col("n_tokens"),
                )
            ),
            "order": sort_key,
            "lane": F.shiftright(sort_key, 64 - _LANE_BITS),
            "sequences": F.lit(1).cast("bigint"),
        }
    )
    ranked_df = with_running_aggregates(
        bucketed_df, ["bucket"], ["lane"], "order", {"sequences": SUM}
    )
    return ranked_df.withColumn("capacity", lookup_by_bucket(batch_sizes)).select(
        *sequences_df.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("bucket_length"),
        (lookup_by_bucket(boundaries) - F.col("n_tokens")).alias("n_padding"),
        (
            lookup_by_bucket(batch_offsets) + F.expr("sequences_before div capacity")
        ).alias("batch_id"),
        (F.col("sequences_before") % F.col("capacity")).alias("slot"),
    )


def build_batches(plan_df: DataFrame, docs: DataFrame, pad_id: int) -> DataFrame:
    """Apply a batch plan to documents (unique ``doc_id``, ``token_ids``) and return one row per training batch.

    ``input_ids`` holds one padded sequence per slot, and ``lengths`` holds their unpadded lengths.
    """
    sequence_tokens = F.slice(
        "token_ids",
        (F.col("first_token") + 1).cast("int"),
        F.col("n_tokens").cast("int"),
    )
    padded_tokens = F.concat(
        sequence_tokens, F.array_repeat(F.lit(pad_id), F.col("n_padding").cast("int"))
    )
    return (
        plan_df.join(docs.select("doc_id", "token_ids"), "doc_id")
        .groupBy("batch_id", "bucket_length")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("slot", "n_tokens", padded_tokens.alias("ids")))
            ).alias("slots")
        )
        .selectExpr(
            "batch_id",
            "bucket_length",
            "slots.n_tokens AS lengths",
            "slots.ids AS input_ids",
        )
    )


def optimal_bucket_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to ``n_buckets`` bucket lengths that minimise padding, given a histogram with ascending ``lengths``.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, for the ``j`` shortest
    lengths in ``k`` buckets. Ties are broken in favour of smaller boundaries.
    """
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = sizes_to_offsets(counts)
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    backpointers = np.zeros(cost.shape, np.intp)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end] = candidate_costs.argmin(axis=1)
        cost[1:, end] = candidate_costs[np.arange(n_buckets), backpointers[1:, end]]
    bucket_ends = [len(lengths)]
    for k in range(n_buckets, 1, -1):
        bucket_ends.append(backpointers[k, bucket_ends[-1]])
    return lengths[np.array(bucket_ends[::-1]) - 1]


def _cut(lengths_df: DataFrame, max_length: int) -> DataFrame:
    nonempty_df = lengths_df.select(
        "doc_id", F.col("n_tokens").cast("bigint").alias("total")
    ).filter("total > 0")
    start_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(max_length).cast("bigint")
    )
    return nonempty_df.select(
        "*", F.posexplode(start_offsets).alias("piece", "first_token")
    ).select(
        "doc_id",
        "piece",
        "first_token",
        F.least(F.col("total") - F.col("first_token"), F.lit(max_length)).alias(
            "n_tokens"
        ),
    )
