import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scanmill.operators.messages import clean_points, annotate_messages, extract_reason
from scanmill.queries.cleaning import message_schema_profile
from tests import brute_force
from tests.awkward import BASE_POINT, MESSAGES_BY_REASON, make_message
from tests.support import (
    assert_same_rows,
    make_messages_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)

JSON_TYPES = {
    int: "number",
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
VERDICT_KEYS = ("_clean_result", "_clean_reason")


def members(text: str) -> list:
    """Parse a JSON object into ordered key-value pairs, preserving duplicate keys and number formatting."""
    return json.loads(
        text,
        object_pairs_hook=list,
        parse_float=repr,
        parse_int=repr,
        parse_constant=repr,
    )


def assert_verdict_fields(row: dict) -> None:
    assert row["result"] == ("clean" if row["reason"] == "valid" else "dirty")
    assert "\n" not in row["record"] and "\r" not in row["record"]
    if row["reason"] == "json_parse_error":
        assert json.loads(row["record"]) == {
            "_clean_result": "dirty",
            "_clean_reason": row["reason"],
            "_raw": row["payload"],
        }
        return
    *payload_fields, result_field, (reason_key, reason) = members(row["record"])
    assert payload_fields == [
        field for field in members(row["payload"]) if field[0] not in VERDICT_KEYS
    ]
    assert (result_field, reason_key, reason.split(":")[0]) == (
        ("_clean_result", row["result"]),
        "_clean_reason",
        row["reason"],
    )


@pytest.mark.parametrize("reason", MESSAGES_BY_REASON)
def test_annotates_messages_with_expected_reason(spark, reason):
    annotated_df = annotate_messages(
        make_messages_df(spark, MESSAGES_BY_REASON[reason])
    )
    rows = collect_rows(
        annotated_df.withColumn("recorded", extract_reason(F.col("record")))
    )
    assert len(rows) == len(MESSAGES_BY_REASON[reason])
    for row in rows:
        assert (row["reason"], row["recorded"]) == (reason, reason), row["payload"]
        assert_verdict_fields(row)


def test_parse_error_reports_first_invalid_field(spark):
    (row,) = collect_rows(
        annotate_messages(
            make_messages_df(spark, [make_message(y="?", classification=None)])
        )
    )
    assert json.loads(row["record"])["_clean_reason"] == "parse_error:y"


def test_annotation_is_idempotent(spark):
    payloads = [
        text
        for reason, group in MESSAGES_BY_REASON.items()
        if reason != "json_parse_error"
        for text in group
    ]
    records = [
        row["record"]
        for row in collect_rows(annotate_messages(make_messages_df(spark, payloads)))
    ]
    for row in collect_rows(annotate_messages(make_messages_df(spark, records))):
        assert members(row["record"]) == members(row["payload"])


json_fragments = st.text('"\\{}[],: \n1.e-aé道', max_size=6)
keys = st.sampled_from([*BASE_POINT, *VERDICT_KEYS]) | json_fragments
values = st.recursive(
    st.none() | st.booleans() | st.integers(-3, 70_000) | st.floats() | json_fragments,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(keys, children, max_size=3),
    max_leaves=6,
)
objects = st.builds(
    lambda overrides, indent, escape: json.dumps(
        BASE_POINT | overrides, indent=indent, ensure_ascii=escape
    ),
    st.dictionaries(keys, values, max_size=4),
    st.sampled_from([None, 1]),
    st.booleans(),
)
# Simulate corruption by replacing one character of a message with a random fragment.
corrupted_json = st.builds(
    lambda text, idx, fragment: text[:idx] + fragment + text[idx + 1 :],
    objects,
    st.integers(0, 120),
    json_fragments,
)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(objects | corrupted_json, min_size=40, max_size=40))
def test_validation_matches_stdlib_json_reference(spark, payloads):
    for row in collect_rows(annotate_messages(make_messages_df(spark, payloads))):
        assert row["reason"] == brute_force.get_validation_reason(
            brute_force.parse_json_object(row["payload"])
        ), row["payload"]
        assert_verdict_fields(row)


def test_filtered_plan_has_no_duplicate_parsing_or_python_udfs(spark):
    plan = physical_plan(
        clean_points(make_messages_df(spark, [make_message()])).filter("x > 0")
    )
    (parse_node,) = (node for node in plan.split("+- ") if "from_json" in node)
    # Expect one typed parse, plus a fallback string parse for ambiguous rows.
    assert parse_node.count("from_json") == 2
    assert "Python" not in plan


def test_schema_profile(spark, data_dir):
    parsed = [
        (brute_force.parse_json_object(row["payload"]), row["received_at"])
        for row in read_table_rows(data_dir, "raw_messages")
    ]
    parsed = [(message, ts) for message, ts in parsed if message is not None]
    field_occurrences = (
        {"key": (key, JSON_TYPES[type(value)]), "at": ts}
        for message, ts in parsed
        for key, value in message.items()
    )
    expected = [
        {
            "key_name": key,
            "json_type": json_type,
            "messages": len(rows),
            "share": len(rows) / len(parsed),
        }
        | {
            "first_seen": min(row["at"] for row in rows),
            "last_seen": max(row["at"] for row in rows),
        }
        for (key, json_type), rows in brute_force.group_by(
            field_occurrences, lambda row: row["key"]
        ).items()
    ]
    assert_same_rows(message_schema_profile(spark, data_dir), expected)
