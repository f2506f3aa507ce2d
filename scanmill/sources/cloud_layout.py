"""Decode byte ranges of a PLY or PCD body. Both formats store a header followed by ASCII or packed binary records."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanmill.sources import storage

ASCII = "ascii"
LITTLE_ENDIAN = "binary_little_endian"
BIG_ENDIAN = "binary_big_endian"
VERTEX = "vertex"

# A header may have any number of lines, but this many bytes without a newline are treated as non-text data.
_MAX_LINE_BYTES = 16 << 20
# Initial batch size for scanning records with lists. The scan is vectorized while list lengths stay constant.
_INITIAL_PROBE_RECORDS = 64
_SEQUENTIAL_SCAN_RECORDS = 1024


class Property(NamedTuple):
    """A record field and its NumPy dtype. List properties also specify the dtype of their length prefix."""

    name: str
    dtype: str
    length_dtype: str | None = None


class Element(NamedTuple):
    name: str
    records: int
    properties: list[Property]


class Header(NamedTuple):
    encoding: str
    elements: list[Element]
    body_start: int
    origin: list[float] | None = None

    @property
    def vertex(self) -> Element:
        return next(element for element in self.elements if element.name == VERTEX)


class Span(NamedTuple):
    """An independently decodable byte range and the number of text lines or binary vertices it contains."""

    start: int
    stop: int
    records: int


def iter_header_lines(source: pa.NativeFile) -> Iterator[tuple[list[str], int]]:
    """Yield each line's tokens and the byte offset of the next line, from the start of the file."""
    offset, chunk_bytes = 0, 2048
    while offset < source.size():
        *lines, remainder = source.read_at(chunk_bytes, offset).split(b"\n")
        lines += [remainder] * (offset + chunk_bytes >= source.size())
        if not lines and chunk_bytes == _MAX_LINE_BYTES:
            return
        for line in lines:
            offset = min(offset + len(line) + 1, source.size())
            yield [token.decode(errors="replace") for token in line.split()], offset
        chunk_bytes = min(2 * chunk_bytes, _MAX_LINE_BYTES)


def cut(source: pa.NativeFile, header: Header, start: int, stop: int) -> Iterator[Span]:
    """Yield the spans for one byte range of a file.

    ASCII bodies are splittable at any offset, so each range counts its own lines. Binary record boundaries cannot
    be detected from an arbitrary offset, so the first range computes the spans for the whole file.
    """
    if header.encoding == ASCII:
        start = max(start, header.body_start)
        text = storage.read_lines(source, start, stop)
        yield Span(start, stop, text.count(b"\n", 0, -1) + bool(text))
    elif start == 0:
        position = header.body_start
        for element in header.elements:
            spans = list(_binary_spans(source, header, element, position, stop)) or [
                Span(position, position, 0)
            ]
            position = spans[-1].stop
            if element is header.vertex:
                yield from spans


def decode(
    source: pa.NativeFile, header: Header, span: Span, records_before: int
) -> tuple[int, pa.Table]:
    """Return the index of a span's first vertex and a table of its vertices in their declared types."""
    vertex = header.vertex
    if not vertex.properties or len({prop.name for prop in vertex.properties}) < len(
        vertex.properties
    ):
        raise ValueError("vertex properties are missing or repeated")
    if header.encoding != ASCII:
        return records_before, _decode_binary(
            source.read_at(span.stop - span.start, span.start), header, span.records
        )

    if span.stop >= source.size() and records_before + span.records < sum(
        elem.records for elem in header.elements
    ):
        raise ValueError("the body is shorter than the header declares")
    text = storage.read_lines(source, span.start, span.stop)
    lines = pc.split_pattern(pa.array([text]), b"\n").flatten()[: span.records]
    record_offset = records_before
    # Non-vertex elements are decoded only for validation.
    for element in header.elements:
        element_lines = lines[
            max(-record_offset, 0) : max(element.records - record_offset, 0)
        ].cast(pa.string())
        if element is vertex:
            vertices = max(record_offset, 0), _decode_text(
                element_lines, element, has_plus=b"+" in text
            )
        elif len(element_lines) and element.properties:
            _decode_text(element_lines, element, has_plus=b"+" in text)
        record_offset -= element.records
    return vertices


def _binary_spans(
    source: pa.NativeFile, header: Header, element: Element, start: int, span_bytes: int
) -> Iterator[Span]:
    remaining = element.records
    width = _fixed_width(element)
    while remaining and element.properties:
        if width:
            record_count = min(
                remaining, max(span_bytes // width, 1), (source.size() - start) // width
            )
            stop = start + record_count * width
        else:
            offsets = _record_offsets(
                source.read_at(span_bytes, start), header, element, remaining
            )
            record_count = len(offsets) - 1
            stop = start + int(offsets[-1])
        if record_count:
            yield Span(start, stop, record_count)
            start, remaining = stop, remaining - record_count
        elif start + span_bytes < source.size():
            span_bytes *= 2
        else:
            raise ValueError("the body is shorter than the header declares")


def _fixed_width(element: Element) -> int | None:
    has_lists = any(prop.length_dtype for prop in element.properties)
    return (
        None
        if has_lists
        else sum(_byte_width(prop.dtype) for prop in element.properties)
    )


def _byte_width(dtype: str | None) -> int:
    return np.dtype(dtype).itemsize if dtype else 0


def _record_offsets(
    data: bytes, header: Header, element: Element, limit: int
) -> np.ndarray:
    """Return the start offsets of up to ``limit`` complete variable-length records, plus the final end offset.

    List lengths are usually constant, as in the faces of a triangle mesh. Records are therefore probed in batches
    that double in size, assuming the layout of the first. On a mismatch, the scan temporarily becomes sequential.
    """
    order = "big" if header.encoding == BIG_ENDIAN else "little"
    widths = [
        (_byte_width(prop.length_dtype), _byte_width(prop.dtype))
        for prop in element.properties
    ]
    offset_chunks = [np.zeros(1, np.int64)]
    probe_size = _INITIAL_PROBE_RECORDS
    while limit:
        position = int(offset_chunks[-1][-1])
        if probe_size:
            ends = _uniform_record_ends(
                data, position, widths, order, min(limit, probe_size)
            )
            probe_size = 2 * probe_size if len(ends) == probe_size else 0
        else:
            ends = _walk_records(
                data, position, widths, order, min(limit, _SEQUENTIAL_SCAN_RECORDS)
            )
            probe_size = _INITIAL_PROBE_RECORDS
        if not len(ends):
            break
        offset_chunks.append(ends)
        limit -= len(ends)
    return np.concatenate(offset_chunks)


def _uniform_record_ends(
    data: bytes, start: int, widths: list[tuple[int, int]], order: str, limit: int
) -> np.ndarray:
    """Return the end offsets of up to ``limit`` consecutive records from ``start`` with identical list lengths."""
    position, prefix_offsets = start, []
    for prefix, item in widths:
        prefix_offsets += range(position - start, position - start + prefix)
        position += (
            prefix + item * int.from_bytes(data[position : position + prefix], order)
            if prefix
            else item
        )
    width = position - start
    count = min(limit, (len(data) - start) // width)
    lengths = np.frombuffer(data, np.uint8)[start : start + count * width].reshape(
        count, width
    )[:, prefix_offsets]
    uniform_count = np.append((lengths != lengths[:1]).any(axis=1), True).argmax()
    return start + width * np.arange(1, uniform_count + 1)


def _walk_records(
    data: bytes, position: int, widths: list[tuple[int, int]], order: str, limit: int
) -> np.ndarray:
    ends = []
    for _ in range(limit):
        for prefix, item in widths:
            position += (
                prefix
                + item * int.from_bytes(data[position : position + prefix], order)
                if prefix
                else item
            )
        if position > len(data):
            break
        ends.append(position)
    return np.array(ends, np.int64)


def _decode_binary(data: bytes, header: Header, record_count: int) -> pa.Table:
    vertex = header.vertex
    order = ">" if header.encoding == BIG_ENDIAN else "<"
    if _fixed_width(vertex):
        packed = np.frombuffer(
            data, [(prop.name, order + prop.dtype) for prop in vertex.properties]
        )
        return pa.table(
            {
                prop.name: packed[prop.name].astype(prop.dtype)
                for prop in vertex.properties
            }
        )

    def read(positions: np.ndarray, dtype: str) -> np.ndarray:
        raw = np.frombuffer(data, np.uint8)[
            positions[:, None] + np.arange(_byte_width(dtype))
        ]
        return raw.ravel().view(order + dtype).astype(dtype)

    return _read_properties(
        vertex, _record_offsets(data, header, vertex, record_count), read, _byte_width
    )


def _decode_text(lines: pa.Array, element: Element, has_plus: bool) -> pa.Table:
    tokens_by_line = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    tokens = tokens_by_line.flatten()
    if has_plus:
        tokens = pc.replace_substring_regex(tokens, r"^\+([^+-])", r"\1")

    def read(positions: np.ndarray, dtype: str) -> np.ndarray:
        return (
            tokens.take(positions).cast(pa.from_numpy_dtype(np.dtype(dtype))).to_numpy()
        )

    return _read_properties(
        element,
        tokens_by_line.offsets.to_numpy().astype(np.int64),
        read,
        lambda dtype: 1,
    )


def _read_properties(
    element: Element, offsets: np.ndarray, read: Callable, width: Callable[[str], int]
) -> pa.Table:
    """Read each property into a column, advancing a vectorized cursor through all records at once."""
    cursor = offsets[:-1]
    ends = offsets[1:]
    columns = {}
    for prop in element.properties:
        leading_dtype = prop.length_dtype or prop.dtype
        if (cursor + width(leading_dtype) > ends).any():
            raise ValueError(f"a record of {element.name} has too few values")
        values = read(cursor, leading_dtype)
        cursor = cursor + width(leading_dtype)
        if prop.length_dtype:
            lengths = values.astype(np.int64)
            if (lengths < 0).any() or (
                cursor + lengths * width(prop.dtype) > ends
            ).any():
                raise ValueError("a list has an impossible length")
            list_offsets = np.concatenate([[0], lengths.cumsum()])
            item_indices = np.arange(list_offsets[-1]) - list_offsets[:-1].repeat(
                lengths
            )
            items = read(
                cursor.repeat(lengths) + item_indices * width(prop.dtype), prop.dtype
            )
            values = pa.ListArray.from_arrays(list_offsets, items)
            cursor = cursor + lengths * width(prop.dtype)
        columns[prop.name] = values
    if (cursor != ends).any():
        raise ValueError(f"a record of {element.name} has too many values")
    return pa.table(columns)
