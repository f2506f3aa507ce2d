"""Helpers for ragged NumPy arrays, represented as a flat array of values and an array of group offsets."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``counts[i]`` values from ``starts[i]`` in increments of ``step``."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each group as one binary value, which Spark transfers much faster than a numeric array."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    encoded: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_binary`` into values and offsets."""
    encoded = encoded.cast(pa.large_binary())
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    if not len(encoded):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = encoded.buffers()
    bounds = np.frombuffer(byte_offsets, np.int64, len(encoded) + 1, 8 * encoded.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize
