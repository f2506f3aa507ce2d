"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index.

The top level of the index is a set of shards distributed by Spark, each keyed by a bit mask and the masked
fingerprint value. With ``d + 1`` disjoint masks, two fingerprints within Hamming distance ``d`` match under at least
one, so every such pair shares a shard. Oversized shards are split recursively on their remaining bits. Within a
shard, a task builds and searches the ``gray_index`` trees.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.llm.annotation import annotate
from scanmill.llm.gray_index import GrayIndex
from scanmill.operators.block_math import merge_labels
from scanmill.operators.components import connected_components
from scanmill.operators.skew import skew_join, map_groups, partition_count_for_compute
from scanmill.workspace import materialize_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_SHARD_SIZE = 1 << 16
SEED = 42

_SHINGLE_BATCH_SIZE = 60_000
# Initial masks are wide enough to give shards of about 2**10 fingerprints and to spread work across many tasks.
_DEFAULT_SHARD_BITS = 10
_MIN_MASK_BITS = 8


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint``: the bits set in more than half the XXH64 hashes of the full text's shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Duplicate shingles count once per occurrence. Text
    shorter than a shingle is treated as a single shingle; null or blank text gets 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        bit_vectors = [
            _majority_bits(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.packbits(bit_vectors).view(np.int64)]

    return annotate(docs, "text", lambda: fingerprint_batch, "fingerprint bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per input document (``doc_id``, ``text``) with its ``fingerprint`` and ``component_id``.

    See ``cluster_fingerprints``. Texts without words all have fingerprint 0, so they form a single group.
    """
    return cluster_fingerprints(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate group, preserving all columns.

    Rows are also deduplicated by ``doc_id``, keeping the one whose ``text`` sorts first.
    Rows with a null ``doc_id`` cannot represent a group and are dropped.
    """
    canonical_ids = (
        group_near_duplicates(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    canonical_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST)"
    )
    return (
        canonical_df.withColumn("place", row_number).filter("place = 1").select("row.*")
    )


def cluster_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_shard_size: int = MAX_SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, its connected component's lowest ``doc_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The search is exact for any
    ``max_shard_size``, which only bounds task memory. Identical fingerprints are indexed once, and each shard emits
    one edge per fingerprint rather than all pairs. Rows sharing a ``doc_id`` are all kept and form one node. A row
    with a null ``doc_id`` or fingerprint has no edges and a null ``component_id``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    df = materialize_table(df.select(F.col("doc_id").cast("bigint"), "fingerprint"))
    distinct_df = materialize_table(
        df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    sharded_df, n_rows = _assign_shards(distinct_df, max_distance + 1, max_shard_size)

    def find_edges(shards: pa.Table, starts: np.ndarray) -> pa.Table:
        nodes = shards["node"].to_numpy()
        labels = np.arange(len(shards))
        index = GrayIndex(
            shards["fingerprint"].to_numpy().view(np.uint64),
            np.diff(starts, append=len(shards)),
        )
        for left, right in index.close_pairs(max_distance):
            labels = merge_labels(labels, left, right)
        non_roots = np.flatnonzero(nodes != nodes[labels])
        return pa.table({"node": nodes[non_roots], "other": nodes[labels[non_roots]]})

    edges = map_groups(
        sharded_df,
        ["shard"],
        find_edges,
        "node bigint, other bigint",
        partition_count_for_compute(df.sparkSession, n_rows),
    )
    groups = distinct_df.join(connected_components(edges), "node", "left")
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node")
    ).alias("component_id")
    return skew_join(df, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component_id
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    bit_counts = np.zeros(64, np.int64)
    length = min(shingle_words, len(words))
    n_shingles = len(words) - length + 1 if words else 0
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + k : start + k + _SHINGLE_BATCH_SIZE]
                    for k in range(length)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return 2 * bit_counts > n_shingles


def _assign_shards(
    distinct_df: DataFrame, fanout: int, max_shard_size: int
) -> tuple[DataFrame, int]:
    """Return one row per fingerprint and ``shard`` it belongs to, along with the approximate row count."""
    n_rows = distinct_df.count()
    width = min(
        max(n_rows.bit_length() - _DEFAULT_SHARD_BITS, _MIN_MASK_BITS), 64 // fanout
    )
    df = distinct_df.withColumn("mask", F.lit(0).cast("bigint"))
    masks = [0]
    free_bits = 64
    leaf_dfs = []
    total_rows = 0
    while True:
        df = _replicate_by_mask(df, masks, fanout, width)
        total_rows = total_rows + fanout * n_rows
        free_bits = free_bits - width
        width = free_bits // fanout
        shard_sizes = df.groupBy("mask", "shard").agg(F.count("*").alias("size"))
        oversized_shards = shard_sizes.filter(F.col("size") > max_shard_size)
        # Collects one row per active mask; the mask count grows by at most a factor of ``fanout`` per level.
        oversized_counts = dict(
            oversized_shards.groupBy("mask").agg(F.sum("size")).collect()
        )
        if not oversized_counts or not width:
            return reduce(DataFrame.unionByName, leaf_dfs, df).drop("mask"), total_rows
        oversized_shards = materialize_table(oversized_shards.select("shard"))
        leaf_dfs.append(skew_join(df, oversized_shards, ["shard"], "left_anti"))
        df = materialize_table(skew_join(df, oversized_shards, ["shard"], "left_semi"))
        masks = list(oversized_counts)
        n_rows = sum(oversized_counts.values())


def _replicate_by_mask(
    df: DataFrame, masks: list[int], fanout: int, width: int
) -> DataFrame:
    """Replicate each row across ``fanout`` child masks, each adding a disjoint set of ``width`` bits."""
    entries = (
        f"{mask}L, array({', '.join(f'{m}L' for m in _extend_mask(mask, fanout, width))})"
        for mask in masks
    )
    child_mask = F.explode(F.expr(f"map({', '.join(entries)})[mask]"))
    shard = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return df.select("fingerprint", "node", child_mask.alias("mask")).withColumn(
        "shard", shard
    )


def _extend_mask(mask: int, fanout: int, width: int) -> list[int]:
    bits = np.int64(1) << np.arange(64)
    free_bits = bits[bits & mask == 0][: fanout * width]
    return (
        mask | np.bitwise_or.reduce(free_bits.reshape(width, fanout), axis=0)
    ).tolist()
