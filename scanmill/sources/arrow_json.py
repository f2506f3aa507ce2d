"""Vectorized JSON encoding of Arrow columns."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_FINITE = {"nan": '"NaN"', "inf": '"Infinity"', "-inf": '"-Infinity"'}
# Escape backslashes first to avoid double-escaping those added for the other characters.
_ESCAPED_CHARS = ("\\", '"', *map(chr, range(32)))


def encode_json_objects(names: Sequence[str], columns: Sequence[pa.Array]) -> pa.Array:
    """Encode each row as a JSON object, with temporal and decimal values as strings.

    Returns null for rows containing binary values, which JSON cannot represent.
    """
    fragments = []
    for name, column in zip(names, columns):
        prefix = "," if fragments else "{"
        fragments += [
            f"{prefix}{json.dumps(name, ensure_ascii=False)}:",
            _encode_values(column),
        ]
    return pc.binary_join_element_wise(*fragments, "}", "")


def _encode_values(column: pa.Array) -> pa.Array:
    if isinstance(column, pa.ExtensionArray):
        return _encode_values(column.storage)
    if isinstance(column, pa.DictionaryArray):
        return _encode_values(column.dictionary_decode())
    text = _encode_non_null_values(column)
    return pc.if_else(column.is_null(), "null", text) if column.null_count else text


def _encode_non_null_values(column: pa.Array) -> pa.Array:
    dtype = column.type
    if pa.types.is_integer(dtype) or pa.types.is_boolean(dtype):
        return column.cast(pa.string())
    if pa.types.is_floating(dtype):
        return _encode_numbers(column)
    if pa.types.is_struct(dtype):
        return encode_json_objects([field.name for field in dtype], column.flatten())
    if pa.types.is_map(dtype):
        return _encode_lists(pa.ListArray.from_arrays(column.offsets, column.values))
    if pa.types.is_nested(dtype):
        return _encode_lists(column)
    if pa.types.is_temporal(dtype):
        return _encode_strings(
            pc.replace_substring_regex(
                column.cast(pa.string()), r"\.0+($|[^0-9])", r"\1"
            )
        )
    if pa.types.is_decimal(dtype) or dtype in (
        pa.string(),
        pa.large_string(),
        pa.string_view(),
    ):
        return _encode_strings(column.cast(pa.string()))
    return pa.nulls(len(column), pa.string())


def _encode_numbers(column: pa.Array) -> pa.Array:
    # Cast to float64 first so float32 values round-trip exactly when parsed as doubles.
    column = column.cast(pa.float64())
    text = column.cast(pa.string())
    if not pc.all(pc.is_finite(column)).as_py():
        for token, quoted in _NON_FINITE.items():
            text = pc.if_else(pc.equal(text, token), quoted, text)
    return text


def _encode_strings(text: pa.Array) -> pa.Array:
    if pc.any(
        pc.match_substring_regex(text.cast(pa.binary()), r'[\x00-\x1f"\\]')
    ).as_py():
        for char in _ESCAPED_CHARS:
            text = pc.replace_substring(text, char, json.dumps(char)[1:-1])
    return pc.binary_join_element_wise('"', text, '"', "")


def _encode_lists(column: pa.Array) -> pa.Array:
    offsets = np.concatenate(
        [[0], pc.list_value_length(column).fill_null(0).to_numpy().cumsum()]
    )
    items = pa.ListArray.from_arrays(offsets, _encode_values(column.flatten()))
    return pc.binary_join_element_wise("[", pc.binary_join(items, ","), "]", "")
