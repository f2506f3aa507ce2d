"""Token id storage using entropy-coded blocks that are written and read in parallel.

An archive is a directory with the following layout. All numbers are little-endian.

``frequencies.bin``
    ``MAGIC``, one uint32 frequency per token id, computed over the whole corpus, and a CRC-32.
``part-*.rans``
    Blocks of whole documents, sorted by ascending ``doc_id`` within and across files. Each block contains a header
    (``_HEADER_FORMAT``), int64 document ids and lengths, the initial int64 decoder state of each lane, the uint32
    code words, and a CRC-32 of all preceding fields. Decoding a block requires only the frequency table.
``checkpoints/``
    A Parquet table with the file, byte range, ``doc_id`` range and starting token offset of every block. It is
    written last and serves as the archive's manifest, so orphan files from failed tasks are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanmill.llm.arrays import from_binary, sizes_to_offsets, to_binary
from scanmill.llm.rans import FrequencyTable
from scanmill.llm.tokens import Vocabulary, id_lists, with_packed_ids
from scanmill.operators.ordering import SUM, with_running_aggregates
from scanmill.sources import storage
from scanmill.sources.files import arrow_schema
from scanmill.sources.tables import store
from scanmill.workspace import materialize_table

MAGIC = b"RANSTOK1"
BLOCK_TOKENS = 1 << 20

# Document count, null doc_id count, lane count, word count, and the CRC-32 of the decoded token ids.
_HEADER_FORMAT = "<5Q"
_TOKENS_PER_LANE = 512
_BLOCKS_PER_TASK = 128
_WRITTEN_BLOCK_SCHEMA = "part int, file string, offset bigint, size bigint, min_doc_id bigint, max_doc_id bigint, tokens bigint"


class CorruptArchiveError(ValueError):
    """Raised when archive data fails a checksum or format check."""


class _Block(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def write_archive(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``) once and write them to a new archive at ``path``.

    Returns the checkpoints table. A block is flushed once it reaches ``block_tokens``; documents are never split.
    Null or empty text is stored as just the end-of-document id. Null ``doc_id``s sort first; rows with a duplicate
    ``doc_id`` are all kept, ordered by content hash. Empty input produces a valid, empty archive.
    """
    path = storage.qualify_path(docs.sparkSession, path)
    if storage.exists(f"{path}/checkpoints"):
        raise FileExistsError(f"{path} already holds an archive")
    tokenized = with_packed_ids(
        docs.select(F.col("doc_id").cast("bigint"), "text"), vocabulary
    ).drop("text")
    tokenized = materialize_table(tokenized, compression="zstd")
    id_type = vocabulary.id_type
    freq_table = FrequencyTable.from_counts(_count_token_ids(tokenized, vocabulary))
    with storage.replacing(f"{path}/frequencies.bin") as sink:
        sink.write(
            _append_checksum(MAGIC + freq_table.frequencies.astype("<u4").tobytes())
        )
    metadata_schema = arrow_schema(_WRITTEN_BLOCK_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        part_id = TaskContext.get().partitionId()
        metadata = []
        name = f"part-{part_id:07d}-{uuid.uuid4().hex}.rans"
        with storage.replacing(f"{path}/{name}") as sink:
            for block in _build_blocks(
                chain([first_batch], batches), id_type, block_tokens
            ):
                data, bounds = (
                    _encode_block(block, freq_table),
                    pc.min_max(block.doc_ids).as_py(),
                )
                metadata.append(
                    (
                        part_id,
                        name,
                        sink.tell(),
                        len(data),
                        bounds["min"],
                        bounds["max"],
                        len(block.ids),
                    )
                )
                sink.write(data)
        yield pa.record_batch(list(map(list, zip(*metadata))), schema=metadata_schema)

    sort_keys = [F.col("doc_id"), F.xxhash64("packed_ids")]
    blocks = (
        tokenized.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _WRITTEN_BLOCK_SCHEMA)
    )
    checkpoints = with_running_aggregates(
        materialize_table(blocks), [], ["part"], "offset", {"tokens": SUM}
    )
    return store(
        checkpoints.withColumnRenamed("tokens_before", "start"), f"{path}/checkpoints"
    )


def read_archive(
    spark: SparkSession,
    path: str,
    doc_range: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the global token stream, ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array, or as a binary value of little-endian uint32 if ``packed`` is set. Given an
    inclusive ``doc_range``, only overlapping blocks are decoded. Raises ``CorruptArchiveError`` if a block or the
    frequency table is corrupt.
    """
    path = storage.qualify_path(spark, path)
    with storage.open_file(f"{path}/frequencies.bin") as source:
        payload = _verify_and_strip_checksum(source.read(), "frequencies.bin")
    if not payload.startswith(MAGIC):
        raise CorruptArchiveError(f"{path} is not a token archive")
    freq_table = FrequencyTable(np.frombuffer(payload, "<u4", offset=len(MAGIC)))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_file(f"{path}/{entry['file']}") as source:
                data = source.read_at(entry["size"], entry["offset"])
            doc_ids, ids, offsets = _decode_block(
                data, freq_table, f"{entry['file']} at byte {entry['offset']}"
            )
            token_ids = to_binary(ids, offsets) if packed else id_lists(ids, offsets)
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                np.diff(offsets),
                token_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "n_tokens", "token_ids"]
            )

    checkpoints = spark.read.parquet(f"{path}/checkpoints")
    doc_filter = F.lit(True)
    if doc_range:
        low, high = doc_range
        checkpoints = checkpoints.filter(
            (F.col("max_doc_id") >= low) & (F.col("min_doc_id") <= high)
        )
        doc_filter = F.col("doc_id").between(low, high)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, checkpoints.count() // _BLOCKS_PER_TASK
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return (
        checkpoints.repartition(num_partitions)
        .mapInArrow(read_blocks, schema)
        .filter(doc_filter)
    )


def _count_token_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    id_type = vocabulary.id_type
    vocab_size = vocabulary.size

    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        id_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(id_counts, from_binary(batch["packed_ids"], id_type)[0], 1)
        yield pa.record_batch(
            {"id": np.flatnonzero(id_counts), "uses": id_counts[id_counts > 0]}
        )

    partial_counts = tokenized.select("packed_ids").mapInArrow(
        count_partition_ids, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _build_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype, block_tokens: int
) -> Iterator[_Block]:
    def merge_batches(slices: list[pa.RecordBatch]) -> _Block:
        table = pa.Table.from_batches(slices)
        return _Block(
            table["doc_id"].combine_chunks(), *from_binary(table["packed_ids"], id_type)
        )

    pending, num_tokens = [], 0
    for batch in batches:
        start = 0
        for end, num_bytes in enumerate(
            pc.binary_length(batch["packed_ids"]).to_pylist(), 1
        ):
            num_tokens += num_bytes // id_type.itemsize
            if num_tokens >= block_tokens:
                yield merge_batches([*pending, batch[start:end]])
                pending, num_tokens, start = [], 0, end
        pending.append(batch[start:])
    if num_tokens:
        yield merge_batches(pending)


def _encode_block(block: _Block, freq_table: FrequencyTable) -> bytes:
    states, words = freq_table.encode(
        block.ids, lanes=-(-len(block.ids) // _TOKENS_PER_LANE)
    )
    checksum = zlib.crc32(block.ids.astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT,
        len(block.doc_ids),
        block.doc_ids.null_count,
        len(states),
        len(words),
        checksum,
    )
    metadata = np.concatenate(
        [block.doc_ids.fill_null(0).to_numpy(), np.diff(block.offsets), states]
    )
    return _append_checksum(
        header + metadata.astype("<i8").tobytes() + words.astype("<u4").tobytes()
    )


def _decode_block(data: bytes, freq_table: FrequencyTable, location: str) -> _Block:
    data = _verify_and_strip_checksum(data, location)
    num_docs, num_null_ids, num_lanes, num_words, checksum = struct.unpack_from(
        _HEADER_FORMAT, data
    )
    metadata = np.frombuffer(
        data, "<i8", 2 * num_docs + num_lanes, struct.calcsize(_HEADER_FORMAT)
    )
    doc_ids, lengths, states = np.split(metadata, [num_docs, 2 * num_docs])
    words = np.frombuffer(
        data, "<u4", num_words, struct.calcsize(_HEADER_FORMAT) + metadata.nbytes
    )
    try:
        ids = freq_table.decode(states, words, int(lengths.sum())).astype(
            "<u4", copy=False
        )
    except ValueError as error:
        raise CorruptArchiveError(
            f"{location} was written with other frequencies"
        ) from error
    if zlib.crc32(ids) != checksum:
        raise CorruptArchiveError(f"{location} decodes to other ids than were written")
    return _Block(
        pa.array(doc_ids, mask=np.arange(num_docs) < num_null_ids),
        ids,
        sizes_to_offsets(lengths),
    )


def _append_checksum(data: bytes) -> bytes:
    return data + zlib.crc32(data).to_bytes(4, "little")


def _verify_and_strip_checksum(data: bytes, location: str) -> bytes:
    payload = data[:-4]
    if not payload or _append_checksum(payload) != data:
        raise CorruptArchiveError(f"{location} does not match its checksum")
    return payload
