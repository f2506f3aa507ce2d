"""Exact substring deduplication across a corpus, with a count-min sketch as a prefilter.

A sketch (Cormode and Muthukrishnan, 2005) must grow with the corpus to distinguish unique windows from duplicates,
so it is never collected in one place. It is sharded by hash, and documents are partitioned into blocks that exchange
small packets with the shards. The text is shuffled once, into blocks, and then read in three passes:

1. Each block sends its local sketch in sparse form. Each shard merges the sketches and flags the entries with an
   estimated count of 2 or more. The sketch never underestimates, so no duplicate is missed.
2. Each block sends the distinct 128-bit digests of only those candidate windows. Each shard groups the digests and
   returns the start positions of the duplicates.
3. Each block removes the duplicate windows from its texts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanmill.llm.annotation import iter_slices
from scanmill.llm.arrays import from_binary, sizes_to_offsets, to_binary
from scanmill.llm.words import KarpRabin, Words
from scanmill.sources.files import arrow_schema
from scanmill.workspace import materialize_table

WINDOW_WORDS = 35
MIN_BLOCK_BYTES = 4 << 20
MAX_BLOCK_BYTES = 64 << 20

# One odd multiplier per sketch row, used to hash a 32-bit slot to a counter in that row.
_ROW_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_COUNTERS_PER_ENTRY = 4
_BLOCKS_PER_SHARD = 2
# Target bytes of text whose windows share a packet, to amortize the per-row overhead.
_TEXT_BYTES_PER_PACKET = 128
# Estimated row size excluding text, which bounds the number of empty texts in a block.
_ROW_BYTES = 64
_DIGEST = np.dtype([("high", np.uint64), ("low", np.uint64)])

_SKETCH_SCHEMA = "shard int, block int, slots binary, counts binary"
_ESTIMATE_SCHEMA = "shard int, block int, repeated binary"
_CANDIDATE_SCHEMA = (
    "shard int, block int, digests binary, windows binary, settled binary"
)
_DUPLICATE_SCHEMA = "block int, windows binary, settled binary"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, n_words: bigint>>, kept_text string"


def remove_repeated_windows(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int | None = None
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Adds ``n_words``, ``n_removed``, the ``removed`` spans and ``kept_text``. Words are split on ASCII whitespace and
    compared verbatim. All occurrences are removed, including the first, along with their trailing whitespace; all
    other text is preserved. Null text stays null and has zero words. Texts shorter than the window are unchanged.
    Duplicate rows count as separate occurrences. ``doc_id`` is only used to assign rows to blocks and may be null.

    Windows are compared by 128-bit digest. ``block_bytes`` sets how much text a task holds in memory at once
    (see ``choose_block_size`` for the default) and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)

    # Rename input columns by position so they cannot collide with internal column names.
    df = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"c{i}"
            for i, name in enumerate(docs.columns)
        )
    )
    doc_id_col = df.columns[[name.lower() for name in docs.columns].index("doc_id")]
    df = df.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    assigned_df, n_blocks = assign_blocks(df, doc_id_col, block_bytes)
    blocks = assigned_df.groupBy("block")
    n_shards = -(-n_blocks // _BLOCKS_PER_SHARD)

    sketches_df = blocks.applyInArrow(
        lambda block: _sketch_block(window, n_shards, block), _SKETCH_SCHEMA
    )
    estimates_df = sketches_df.groupBy("shard").applyInArrow(
        _merge_sketches, _ESTIMATE_SCHEMA
    )
    candidates_df = blocks.cogroup(estimates_df.groupBy("block")).applyInArrow(
        lambda block, estimates: _hash_candidates(window, n_shards, block, estimates),
        _CANDIDATE_SCHEMA,
    )
    duplicates_df = candidates_df.groupBy("shard").applyInArrow(
        _confirm_duplicates, _DUPLICATE_SCHEMA
    )
    result_fields = arrow_schema(_RESULT_SCHEMA)
    deduped_df = blocks.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        lambda block, duplicates: _remove_block_duplicates(
            window, result_fields, block, duplicates
        ),
        StructType([*df.schema, *result_schema]),
    )
    return deduped_df.toDF(*docs.columns, *result_schema.names)


def choose_block_size(corpus_bytes: int) -> int:
    """Return the target bytes of text per block. A task needs about 13 times as much memory.

    Every block writes to every shard, so block size must grow with the square root of corpus size to keep packets full.
    """
    target_bytes = math.isqrt(
        corpus_bytes * _TEXT_BYTES_PER_PACKET // _BLOCKS_PER_SHARD
    )
    return min(max(target_bytes, MIN_BLOCK_BYTES), MAX_BLOCK_BYTES)


def assign_blocks(
    df: DataFrame, key: str, block_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` column that is stable across recomputation, and the number of blocks.

    Rows are hash-partitioned by ``key`` and ``text``. If rows sharing both would overflow a block, all rows are
    partitioned by position instead and materialized, since a retried task may see them in a different order.
    """
    row_hash = F.xxhash64(key, "text")
    row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
    group_sizes = df.groupBy(row_hash).agg(
        F.sum(row_bytes).alias("together"), F.max(row_bytes).alias("alone")
    )
    total_bytes, max_duplicate_bytes = group_sizes.selectExpr(
        "zeroifnull(sum(together))", "zeroifnull(max(together - alone))"
    ).first()
    block_bytes = block_bytes or choose_block_size(total_bytes)
    n_blocks = max(
        -(-total_bytes // block_bytes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    is_skewed = max_duplicate_bytes > block_bytes
    partition_key = (
        F.xxhash64(F.monotonically_increasing_id()) if is_skewed else row_hash
    )
    assigned_df = df.withColumn(
        "block", F.pmod(partition_key, F.lit(n_blocks)).cast("int")
    )
    return materialize_table(assigned_df) if is_skewed else assigned_df, n_blocks


def count_min_estimates(slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Merge sparse sketches into one count-min sketch and return the minimum counter for each entry."""
    width_bits = min((_COUNTERS_PER_ENTRY * max(len(slots), 1)).bit_length(), 32)
    counts = counts.astype(np.uint32)
    estimates = np.full(len(slots), np.iinfo(np.uint32).max, np.uint32)
    counters = np.empty(1 << width_bits, np.uint32)
    for multiplier in _ROW_MULTIPLIERS:
        buckets = (slots * multiplier >> (32 - width_bits)).astype(np.intp)
        counters.fill(0)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by text. Window ids are positions within the block, so every pass needs the same order."""
    return block.sort_by("text")


def _iter_word_slices(block: pa.Table) -> Iterator[tuple[list[bytes], Words]]:
    for text_slice in iter_slices(
        block["text"].cast(pa.large_binary()).combine_chunks().fill_null(b"")
    ):
        texts = text_slice.to_pylist()
        yield texts, Words.verbatim(texts)


def _sketch_keys(word_slices: list[Words], window: int, n_shards: int) -> np.ndarray:
    """Return one key per window, with the shard in the high 32 bits and the slot in the low 32."""
    hasher, hashes = KarpRabin(), []
    for words in word_slices:
        window_starts = words.windows(window)
        hashes.append(
            hasher(
                words.units,
                words.starts[window_starts],
                words.starts[window_starts + window],
            )
        )
    return np.concatenate(hashes) % np.uint64(n_shards << 32)


def _locate_window_starts(
    word_slices: list[Words], window: int, window_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the start word indices of the given windows in each slice. ``window_ids`` must be sorted ascending."""
    offset = 0
    for words in word_slices:
        window_starts = words.windows(window)
        low, high = np.searchsorted(window_ids, [offset, offset + len(window_starts)])
        yield window_starts[window_ids[low:high] - offset]
        offset += len(window_starts)


def _build_shard_packets(
    block: pa.Table, shard_ids: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack the entries of ``columns`` into one row per destination shard. ``shard_ids`` must be sorted."""
    starts = np.flatnonzero(np.diff(shard_ids.astype(np.int64), prepend=-1))
    payload = {
        name: to_binary(values, np.append(starts, len(shard_ids)))
        for name, values in columns.items()
    }
    routing_keys = {
        "shard": shard_ids[starts].astype(np.int32),
        "block": pa.repeat(block["block"][0], len(starts)),
    }
    return pa.table(routing_keys | payload)


def _sketch_block(window: int, n_shards: int, block: pa.Table) -> pa.Table:
    word_slices = [words for _, words in _iter_word_slices(_sort_block(block))]
    keys, counts = np.unique(
        _sketch_keys(word_slices, window, n_shards), return_counts=True
    )
    # Cap counts at 2, which is enough to distinguish unique windows from duplicates.
    return _build_shard_packets(
        block,
        keys >> 32,
        slots=keys.astype(np.uint32),
        counts=np.minimum(counts, 2).astype(np.uint8),
    )


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    slots, offsets = from_binary(sketches["slots"], np.uint32)
    estimates = count_min_estimates(slots, from_binary(sketches["counts"], np.uint8)[0])
    return sketches.select(["shard", "block"]).append_column(
        "repeated", to_binary(estimates > 1, offsets)
    )


def _hash_candidates(
    window: int, n_shards: int, block: pa.Table, estimates: pa.Table
) -> pa.Table:
    word_slices = [words for _, words in _iter_word_slices(_sort_block(block))]
    key_indices = np.unique(
        _sketch_keys(word_slices, window, n_shards), return_inverse=True
    )[1]
    window_ids = np.flatnonzero(
        from_binary(estimates.sort_by("shard")["repeated"], bool)[0][key_indices]
    ).astype(np.uint32)
    digests = bytearray()
    for words, window_starts in zip(
        word_slices, _locate_window_starts(word_slices, window, window_ids)
    ):
        spans = map(
            slice,
            words.starts[window_starts].tolist(),
            words.starts[window_starts + window].tolist(),
        )
        digests += b"".join(
            map(xxhash.xxh3_128_digest, map(words.units.tobytes().__getitem__, spans))
        )
    digests = np.frombuffer(digests, _DIGEST)

    order, is_first, is_duplicate = _sort_digests(digests)
    distinct_indices = order[is_first]
    shard_ids = (digests["high"][distinct_indices] >> 32) * n_shards >> 32
    packets = _build_shard_packets(
        block,
        shard_ids,
        digests=digests[distinct_indices],
        windows=window_ids[distinct_indices],
    )
    # Duplicates within the block are already confirmed. Spread them evenly across packets, regardless of digest.
    local_duplicates = np.sort(window_ids[order[is_duplicate]])
    offsets = np.linspace(0, len(local_duplicates), len(packets) + 1).astype(np.int64)
    return packets.append_column("settled", to_binary(local_duplicates, offsets))


def _confirm_duplicates(candidates: pa.Table) -> pa.Table:
    digests, offsets = from_binary(candidates["digests"], _DIGEST)
    order, _, is_duplicate = _sort_digests(digests)
    duplicate_mask = np.zeros(len(digests), bool)
    duplicate_mask[order] = is_duplicate
    window_ids = to_binary(
        from_binary(candidates["windows"], np.uint32)[0][duplicate_mask],
        sizes_to_offsets(duplicate_mask)[offsets],
    )
    return pa.table(
        {
            "block": candidates["block"],
            "windows": window_ids,
            "settled": candidates["settled"],
        }
    )


def _sort_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices and, in sorted order, masks for first occurrences and for non-unique digests."""
    order = np.lexsort((digests["low"], digests["high"]))
    sorted_digests = digests[order]
    equals_previous = np.zeros(len(digests) + 1, bool)
    equals_previous[1:-1] = sorted_digests[1:] == sorted_digests[:-1]
    return order, ~equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]


def _remove_block_duplicates(
    window: int, result_fields: pa.Schema, block: pa.Table, duplicates: pa.Table
) -> pa.Table:
    window_ids = np.sort(
        np.concatenate(
            [
                from_binary(duplicates[name], np.uint32)[0]
                for name in ("windows", "settled")
            ]
        )
    )
    block = _sort_block(block)
    text_slices, word_slices = zip(*_iter_word_slices(block))
    results = []
    for texts, words, window_starts in zip(
        text_slices, word_slices, _locate_window_starts(word_slices, window, window_ids)
    ):
        for index, (text, spans) in enumerate(
            zip(texts, _covered_spans(words, window_starts, window))
        ):
            kept_text = (
                _remove_spans(text, words.places_in(index), spans) if spans else text
            )
            results.append(
                (
                    words.counts[index],
                    sum(length for _, length in spans),
                    spans,
                    kept_text,
                )
            )
    table = block.drop_columns("block")
    for field, values in zip(result_fields, zip(*results)):
        null_mask = (
            block["text"].is_null().to_numpy() if field.name == "kept_text" else None
        )
        table = table.append_column(field, pa.array(values, field.type, mask=null_mask))
    return table


def _covered_spans(
    words: Words, window_starts: np.ndarray, window: int
) -> list[list[tuple[int, int]]]:
    """Merge overlapping or adjacent windows into ``(first_word, length)`` spans for each text."""
    spans = [[] for _ in words.counts]
    text_indices = words.owners(window_starts)
    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(window_starts) > window) | (np.diff(text_indices) > 0)
    starts = window_starts[is_boundary[:-1]]
    ends = window_starts[is_boundary[1:]] + window
    text_indices = text_indices[is_boundary[:-1]]
    for text_index, start, length in zip(
        text_indices,
        (starts - words.offsets[text_indices]).tolist(),
        (ends - starts).tolist(),
    ):
        spans[text_index].append((start, length))
    return spans


def _remove_spans(
    text: bytes, word_offsets: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    bounds = [
        0,
        *(
            word_offsets[word]
            for first_word, length in spans
            for word in (first_word, first_word + length)
        ),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
