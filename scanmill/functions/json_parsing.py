"""Strict JSON object parsing that runs entirely in the JVM.

This module works around two limitations of ``from_json``:

* It ignores content after the first value. The input is therefore parsed as the first element of an array, followed
  by a *sentinel*. If the sentinel is not in its expected position, the input was not exactly one value.
* When reading values as strings, it cannot distinguish ``"5"`` from ``5``. Strings are first *tagged* with an ``s`` prefix.

The functions take the name of a string column and build Spark SQL expressions around it.
"""

import secrets
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

STRING_BODY = r'(?:[^"\\]++|\\.)*+'

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = (
    r"(?i)[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?|nan)"
)

# Randomized so that producers cannot guess or forge the key.
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"


class FieldType(NamedTuple):
    """A Spark data type and the SQL template that converts a tagged ``{value}`` to it."""

    dtype: str
    conversion: str


STRING = FieldType("string", "if(startswith({value}, 's'), substr({value}, 2), NULL)")
# Spark adds quotes to a bare NaN or Infinity when reading it as a string.
NUMBER = FieldType("double", """try_cast(btrim({value}, '"') AS double)""")


def _make_lenient_type(pattern: str) -> FieldType:
    """Build a numeric type that also accepts booleans and strings matching ``pattern``, ignoring outer whitespace."""
    matched = rf"lower(regexp_extract({{value}}, r'(?U)^s\s*+({pattern})\s*+$'))"
    conversion = f"""CASE
        WHEN {{value}} IN ('true', 'false') THEN double({{value}} = 'true')
        WHEN startswith({{value}}, 's') THEN try_cast(replace({matched}, 'nan', 'NaN') AS double)
        ELSE {NUMBER.conversion} END"""
    return FieldType("double", conversion)


LENIENT_NUMBER = _make_lenient_type(_DECIMAL)
LENIENT_INTEGER = _make_lenient_type(_INTEGER)


def with_json_fields(
    df: DataFrame,
    json_col: str,
    fields: Mapping[str, FieldType],
    watched: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_object``, the top-level ``fields`` and a ``has_<key>`` flag for each key in ``watched``.

    ``is_object`` is true if the input is exactly one JSON object. Bare ``NaN`` and ``Infinity`` parse as numbers, and
    duplicate keys resolve to the last value. A field is null if it is missing or cannot be converted.

    A typed parse handles nearly every row. Only rejected or ambiguous rows fall back to parsing values as strings.
    """
    dtypes = dict.fromkeys(watched, "string") | {
        name: field.dtype for name, field in fields.items()
    }

    def build_struct(
        is_object: str, raw_values: Mapping[str, str], values: Mapping[str, str]
    ) -> str:
        columns = [f"{is_object} AS is_object"]
        columns += [f"{values[name]} AS `{name}`" for name in fields]
        columns += [f"{raw_values[key]} IS NOT NULL AS has_{key}" for key in watched]
        return f"struct({', '.join(columns)})"

    tagged = {name: f"tagged[{index}]" for index, name in enumerate(dtypes)}
    converted = {
        name: field.conversion.format(value=tagged[name])
        for name, field in fields.items()
    }
    fallback = let(
        "tagged",
        _extract_tagged_values(json_col, list(dtypes)),
        build_struct("tagged IS NOT NULL", tagged, converted),
    )

    # The typed parse treats a JSON null as a missing key and coerces any value in a string field to a string.
    typed = {name: f"typed.{_SENTINEL_KEY}[0].`{name}`" for name in dtypes}
    ambiguity_checks = [f"contains({json_col}, 'null')"] if watched else []
    ambiguity_checks += [
        rf"{typed[name]} RLIKE r'^([-0-9\[{{]|true|false)'"
        for name in fields
        if fields[name] == STRING
    ]
    use_fast_path = " AND ".join(
        [
            _is_sentinel_intact("typed"),
            *(f"({check}) IS NOT TRUE" for check in ambiguity_checks),
        ]
    )

    schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in (dtypes | {_SENTINEL_KEY: "string"}).items()
    )
    parsed = _parse_with_sentinel(json_col, f"struct<{schema}>", allow_non_finite=False)
    return _with_struct_fields(
        df,
        let(
            "typed",
            parsed,
            f"if({use_fast_path}, {build_struct('true', typed, typed)}, {fallback})",
        ),
    )


def explode_members(df: DataFrame, json_col: str) -> DataFrame:
    """Explode each JSON object into one row per top-level ``key``, with the JSON ``type`` of its last value.

    ``is_integer`` flags 64-bit integers. An extra row with a null key represents the object itself. Input that is
    not exactly one object produces no rows.
    """
    is_last = (
        "array_position(reverse(map_keys(object)), member.key) + at = size(object)"
    )
    deduped_entries = f"""if(size(array_distinct(map_keys(object))) = size(object),
        map_entries(object), filter(map_entries(object), (member, at) -> {is_last}))"""
    member_struct = """struct(
        substr(member.key, 2) AS key,
        CASE WHEN member.value IS NULL THEN 'null'
             WHEN member.value IN ('true', 'false') THEN 'boolean'
             ELSE decode(left(member.value, 1), 's', 'string', '[', 'array', '{', 'object', 'number')
        END AS type,
        btrim(member.value, '-0123456789') = '' AND try_cast(member.value AS bigint) IS NOT NULL AS is_integer)"""
    members = (
        f"array_append(transform({deduped_entries}, member -> {member_struct}), NULL)"
    )
    return df.selectExpr("*", f"inline({_bind_tagged_object(json_col, members)})")


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_struct_fields(df: DataFrame, struct_sql: str) -> DataFrame:
    """Add a struct's fields through a single-row generator, so Catalyst cannot inline the parse into later filters."""
    return df.selectExpr("*", f"inline(array({struct_sql}))")


def _parse_with_sentinel(
    json_sql: str, object_type: str, allow_non_finite: bool
) -> str:
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"{_SENTINEL_KEY}":""}}]}}'
    return f"""from_json(
        concat('{prefix}', {json_sql}, '{suffix}'),
        '{_SENTINEL_KEY} array<{object_type}>, fault string',
        map('columnNameOfCorruptRecord', 'fault',
            'allowSingleQuotes', 'false',
            'allowNonNumericNumbers', '{allow_non_finite}'))"""


def _is_sentinel_intact(parsed: str) -> str:
    items = f"{parsed}.{_SENTINEL_KEY}"
    return f"({parsed}.fault IS NULL AND size({items}) <=> 2 AND {items}[0] IS NOT NULL AND {items}[1].{_SENTINEL_KEY} <=> '')"


def _bind_tagged_object(json_col: str, body: str) -> str:
    """Build SQL for ``body`` with ``object`` bound to a map of the tagged keys and values; null for a non-object."""
    next_string_pattern = rf'\G([^"]*+")({STRING_BODY}")'
    tagged, without_strings = (
        f"regexp_replace({json_col}, r'{next_string_pattern}', '{repl}')"
        for repl in ("$1s$2", "$1")
    )
    # Spark also accepts +INF, -INF and +Infinity, which other JSON parsers reject.
    has_nonstandard_infinity = (
        rf"contains({json_col}, 'I') AND {without_strings} RLIKE r'INF|\+I'"
    )
    is_object = f"{_is_sentinel_intact('parsed')} AND NOT ({has_nonstandard_infinity})"
    bound_body = let("object", f"parsed.{_SENTINEL_KEY}[0]", body)
    parsed = _parse_with_sentinel(tagged, "map<string, string>", allow_non_finite=True)
    return let("parsed", parsed, f"if({is_object}, {bound_body}, NULL)")


def _extract_tagged_values(json_col: str, keys: Sequence[str]) -> str:
    """Build SQL for an array of each key's last tagged value: null for a missing key and 'null' for a JSON null."""
    tagged_keys = ", ".join(f"'s{key}'" for key in keys)
    values = "transform(filter(map_entries(object), member -> member.key = wanted), found -> nvl(found.value, 'null'))"
    return _bind_tagged_object(
        json_col,
        f"transform(array({tagged_keys}), wanted -> try_element_at({values}, -1))",
    )
