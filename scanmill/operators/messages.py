"""Validation of JSON point messages. The same expressions work on both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.json_editing import with_members
from scanmill.functions.json_parsing import (
    LENIENT_INTEGER,
    LENIENT_NUMBER,
    explode_members,
    with_json_fields,
)
from scanmill.functions.rules import (
    DEFAULT_RULES,
    DIRTY,
    JSON_PARSE_ERROR,
    PARSE_ERROR,
    POINT_FIELDS,
    VALID,
    PointRules,
    verdict,
)
from scanmill.workspace import materialize_table

# JSON keys for the validation outcome in an annotated record, and for the raw payload of a malformed message.
RESULT_KEY = "_clean_result"
REASON_KEY = "_clean_reason"
RAW_KEY = "_raw"

VALIDATION_KEYS = (RESULT_KEY, REASON_KEY)


def decode_points(messages: DataFrame) -> DataFrame:
    """Parse the point fields of each ``payload`` as doubles, using null for missing or unparseable fields.

    Also adds ``is_object``, ``was_marked`` and ``faulty_field``, the first field that causes a parse error.
    """
    fields = dict.fromkeys(POINT_FIELDS, LENIENT_NUMBER) | {
        "classification": LENIENT_INTEGER
    }
    return with_json_fields(
        messages,
        "payload",
        fields,
        watched=("intensity", "classification", *VALIDATION_KEYS),
    ).selectExpr(
        *(f"`{name}`" for name in messages.columns),
        *POINT_FIELDS,
        "is_object",
        f"has_{RESULT_KEY} OR has_{REASON_KEY} AS was_marked",
        """CASE WHEN x IS NULL THEN 'x' WHEN y IS NULL THEN 'y' WHEN z IS NULL THEN 'z'
            WHEN has_intensity AND intensity IS NULL THEN 'intensity'
            WHEN has_classification AND (abs(classification) < double('inf')) IS NOT TRUE THEN 'classification'
        END AS faulty_field""",
    )


def clean_points(messages: DataFrame, rules: PointRules = DEFAULT_RULES) -> DataFrame:
    """Return the messages that pass validation, with their parsed point fields."""
    return (
        decode_points(messages)
        .filter(_validation_reason(rules) == VALID)
        .select(*messages.columns, *POINT_FIELDS)
    )


def annotate_messages(
    messages: DataFrame, rules: PointRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``result``, ``reason`` and ``record``, the payload as single-line JSON annotated with the validation outcome.

    Existing validation keys are overwritten and all other text is preserved. A payload that is not a JSON object
    becomes a dead-letter record, with the original stored under ``_raw``.
    """
    validated = (
        decode_points(messages)
        .withColumn("reason", _validation_reason(rules))
        .withColumn("result", verdict(F.col("reason")))
    )
    annotation_expr = f"""concat('"{RESULT_KEY}":"', result, '","{REASON_KEY}":"', concat_ws(':', reason, faulty_field), '"')"""
    annotated = with_members(
        "payload", VALIDATION_KEYS, annotation_expr, may_have_dropped="was_marked"
    )
    dead_letter = F.expr(
        f"struct(result AS {RESULT_KEY}, reason AS {REASON_KEY}, payload AS {RAW_KEY})"
    )
    record = F.when(F.col("is_object"), annotated).otherwise(
        F.to_json(dead_letter, {"ignoreNullFields": "false"})
    )
    return validated.select(
        *messages.columns, "result", "reason", record.alias("record")
    )


def extract_reason(record: Column) -> Column:
    """Extract the reason code, minus any detail suffix, from an :func:`annotate_messages` record without parsing it."""
    after_key = F.substring_index(record, f',"{REASON_KEY}":"', -1)
    return F.substring_index(F.substring_index(after_key, '"', 1), ":", 1)


def is_dead_letter(record: Column) -> Column:
    """Check whether an annotated record came from a message that was not a JSON object."""
    return record.startswith(
        f'{{"{RESULT_KEY}":"{DIRTY}","{REASON_KEY}":"{JSON_PARSE_ERROR}"'
    )


def _validation_reason(rules: PointRules) -> Column:
    return (
        F.when(~F.col("is_object"), JSON_PARSE_ERROR)
        .when(F.col("faulty_field").isNotNull(), PARSE_ERROR)
        .otherwise(rules.loose_reason())
    )


def profile_keys(messages: DataFrame) -> DataFrame:
    """Report frequency and first/last seen times per top-level key and JSON type. Payloads are never shuffled."""
    key_stats = materialize_table(
        explode_members(messages.select("received_at", "payload"), "payload")
        .groupBy(F.col("key").alias("key_name"), F.col("type").alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    message_ratio = (
        F.col("messages")
        / key_stats.filter("key_name IS NULL").agg(F.sum("messages")).scalar()
    )
    return key_stats.filter("key_name IS NOT NULL").select(
        "key_name",
        "json_type",
        "messages",
        message_ratio.alias("share"),
        "first_seen",
        "last_seen",
    )
