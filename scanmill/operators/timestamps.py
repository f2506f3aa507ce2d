"""Validation and repair of sensor timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import null_to_false
from scanmill.functions.times import (
    MAX_DELAY_SECONDS,
    MICROS_PER_SECOND,
    add_micros,
    micros_between,
)
from scanmill.operators.ordering import (
    ID_BLOCKS,
    LAST_NON_NULL,
    RANGE_BLOCK,
    aggregate_blocks,
    with_running_aggregates,
    accumulate_within_block,
    with_id_blocks,
    with_range_block,
)
from scanmill.operators.skew import skew_join, repartition_by_row_count


def find_timestamp_errors(points: DataFrame) -> DataFrame:
    """Return the points whose ``ts`` is null or earlier than the previous non-null timestamp in their recording."""
    blocked = with_id_blocks(points, "point_id")
    block_keys = ["source_file", *ID_BLOCKS]
    aggregates = {"ts": LAST_NON_NULL}
    block_aggregates = aggregate_blocks(
        blocked, ["source_file"], ID_BLOCKS, "point_id", aggregates
    ).drop("ts")
    partitioned = repartition_by_row_count(
        blocked.select(*block_keys, "point_id", "ts"), points.count(), *block_keys
    )
    # Duplicates of a point are in the same block, so deduplication needs no extra shuffle.
    deduplicated = partitioned.join(block_aggregates, block_keys).distinct()
    with_previous = accumulate_within_block(
        deduplicated, block_keys, "point_id", aggregates
    )
    ts, previous_ts = F.col("ts"), F.col("ts_before")
    return with_previous.filter(ts.isNull() | (ts < previous_ts)).select(
        "point_id",
        "source_file",
        F.when(ts.isNull(), "missing").otherwise("backwards").alias("problem"),
        ts,
        previous_ts.alias("previous_ts"),
        micros_between(ts, previous_ts).alias("back_by_us"),
    )


def with_delay_status(
    points: DataFrame,
    on_time_seconds: int = 60,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Add ``delay_us`` (arrival time minus sensor time), a delay ``status`` and an ``accepted`` flag."""
    delay = F.col("delay_us")
    status = (
        F.when(delay.isNull(), "missing")
        .when(delay < 0, "future")
        .when(delay <= on_time_seconds * MICROS_PER_SECOND, "on_time")
        .when(delay <= max_delay_seconds * MICROS_PER_SECOND, "late")
        .otherwise("stale")
    )
    return (
        points.withColumn("delay_us", micros_between("ts", "received_at"))
        .withColumn("status", status)
        .withColumn("accepted", F.col("status").isin("on_time", "late"))
    )


def repair_frame_times(
    frames: DataFrame, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Set each frame's ``frame_time`` to its capture time if trusted, otherwise interpolate it by ``frame_no``.

    A timestamp is trusted if it is neither after the header's arrival nor more than ``max_delay_seconds`` before it.
    Interpolation requires both a preceding and a following trusted frame in the same recording.
    """
    is_trusted = null_to_false(
        micros_between("captured_at", "received_at").between(
            0, max_delay_seconds * MICROS_PER_SECOND
        )
    )
    flagged = frames.withColumn("is_trusted", is_trusted)
    repaired = skew_join(
        flagged, _interpolate_frame_times(flagged), ["source_file", "frame_no"], "left"
    )
    status = (
        F.when(F.col("is_trusted"), "trusted")
        .when(F.col("estimate").isNotNull(), "interpolated")
        .otherwise("unknown")
    )
    frame_time = F.when(F.col("is_trusted"), F.col("captured_at")).otherwise(
        F.col("estimate")
    )
    return repaired.select(
        "frame_id",
        "source_file",
        "frame_no",
        status.alias("status"),
        frame_time.alias("frame_time"),
    )


def _interpolate_frame_times(frames: DataFrame) -> DataFrame:
    """Compute a timestamp ``estimate`` for each recording and frame number with at least one untrusted frame."""
    anchor = F.min_by(
        F.struct("frame_no", "captured_at"),
        F.when(F.col("is_trusted"), F.col("frame_id")),
    )
    frame_numbers = (
        frames.dropna(subset="frame_no")
        .groupBy("source_file", "frame_no")
        .agg(anchor.alias("anchor"), F.bool_and("is_trusted").alias("all_trusted"))
    )
    # Emit each frame number once per direction. Bitwise NOT reverses the sort order, so one scan handles both.
    looks_back = F.col("looks_back")
    bidirectional = (
        with_range_block(frame_numbers, "source_file", "frame_no")
        .withColumns(
            {"looks_back": F.explode(F.lit([True, False])), "place": F.col("frame_no")}
        )
        .withColumns(
            {
                name: F.when(looks_back, F.col(name)).otherwise(F.bitwise_not(name))
                for name in ("place", RANGE_BLOCK)
            }
        )
    )
    scanned = with_running_aggregates(
        bidirectional,
        ["source_file", "looks_back"],
        [RANGE_BLOCK],
        "place",
        {"anchor": LAST_NON_NULL},
    )
    bounds = (
        scanned.filter(~F.col("all_trusted"))
        .groupBy("source_file", "frame_no")
        .agg(
            F.max_by("anchor_before", looks_back).alias("below"),
            F.min_by("anchor_before", looks_back).alias("above"),
        )
    )
    return bounds.select(
        "source_file",
        "frame_no",
        _interpolate_timestamp(F.col("below"), F.col("above")).alias("estimate"),
    )


def _interpolate_timestamp(lower: Column, upper: Column) -> Column:
    """Interpolate linearly between two frames, rounding down to the microsecond. Decimals keep the product exact."""
    start_frame_no = lower.frame_no.cast("decimal(20,0)")
    span = upper.frame_no - start_frame_no
    numerator = micros_between(lower.captured_at, upper.captured_at) * (
        F.col("frame_no") - start_frame_no
    )
    return add_micros(
        lower.captured_at,
        F.call_function("div", numerator - F.pmod(numerator, span), span),
    )
