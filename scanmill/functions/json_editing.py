"""String-level JSON editing. Unlike parsing and reserializing, this preserves unedited content exactly."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmill.functions.json_parsing import STRING_BODY, let

_STRING = f'"{STRING_BODY}"'
_FLAT_ARRAY = r'\[[^"\[\]{}]*+\]'
# Matches up to and including the next bracket or comma outside a string or flat array.
_SEGMENT = rf"(?:{_STRING}|{_FLAT_ARRAY}|" + r'[^"\[\]{},]++)*+[\[\]{},]'


def with_members(
    json_col: str,
    dropped: Sequence[str],
    added: str = "''",
    may_have_dropped: str = "true",
) -> Column:
    """Remove the top-level keys ``dropped`` from a valid JSON object, append ``added`` and return it on one line.

    ``added`` is a SQL expression producing members such as ``"a":1,"b":2``. Key removal is skipped for rows where the
    SQL predicate ``may_have_dropped`` is false.
    """
    single_line = rf"if(contains({json_col}, '\n') OR contains({json_col}, '\r'), translate({json_col}, '\r\n', '  '), {json_col})"
    # Strip the outer braces and end each member with a comma. Line breaks were removed, so \n is a safe end marker.
    members = rf"trim(LEADING ',' FROM replace(btrim({single_line}, '{{ \t') || '\n', '}}\n', ','))"
    filtered = rf"if(members RLIKE r'[\[{{\\]', {_drop_keys_nested_sql(dropped)}, {_drop_keys_flat_sql(dropped)})"
    retained_members = (
        f"if({may_have_dropped}, {let('members', members, filtered)}, {members})"
    )
    return F.expr(
        rf"concat('{{', trim(TRAILING ', \t' FROM {retained_members} || {added}), '}}')"
    )


def _drop_keys_flat_sql(dropped: Sequence[str]) -> str:
    """Build SQL that drops keys from ``members`` with one regex replacement. Assumes no nesting or escapes."""
    key_pattern = "|".join(map(re.escape, dropped))
    return rf"""regexp_replace(members, r'"(?:{key_pattern})"\s*+:\s*+(?:"[^"]*+"|[^,]*+)\s*+,\s*+', '')"""


def _drop_keys_nested_sql(dropped: Sequence[str]) -> str:
    """Build SQL that scans ``members`` by segment, skipping from each dropped top-level key to the next top-level key."""
    key = rf"get_json_object('[' || regexp_extract(piece, r'^\s*+({_STRING})') || ']', '$[0]')"
    should_drop = f"coalesce(if(walk.depth = 0, {key} IN ({', '.join(map(repr, dropped))}), NULL), walk.dropping)"
    next_state = """struct(
        walk.depth + decode(right(piece, 1), '{', 1, '[', 1, ',', 0, -1) AS depth,
        dropping AS dropping,
        if(dropping, walk.kept, walk.kept || piece) AS kept)"""
    return f"""aggregate(
        regexp_extract_all(members, r'{_SEGMENT}', 0),
        struct(0 AS depth, false AS dropping, '' AS kept),
        (walk, piece) -> {let("dropping", should_drop, next_state)},
        walk -> walk.kept)"""
