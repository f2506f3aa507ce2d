"""Build a table of above-ground objects from the fleet's recordings."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.rules import CLEAN, DEFAULT_RULES, VALID, PointRules, verdict
from scanmill.operators.frames import find_corrupt_frames
from scanmill.operators.segmentation import find_oriented_objects
from scanmill.operators.skew import (
    skew_join,
    broadcast_if_small,
    repartition_by_row_count,
)
from scanmill.operators.terrain import remove_ground
from scanmill.operators.timestamps import with_delay_status
from scanmill.operators.validation import deduplicate_points
from scanmill.sources.tables import store, unsorted_writes
from scanmill.workspace import materialize_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ObjectTableResult:
    """The object table, read back from storage, and the row count at each stage."""

    table: DataFrame
    counts: dict[str, int]


def build_object_table(
    points: DataFrame, output_dir: str, rules: PointRules = DEFAULT_RULES
) -> ObjectTableResult:
    """Clean recorded points, remove the ground, and write each remaining object with an oriented bounding box.

    Overwrites two tables in ``output_dir``. ``points`` holds every distinct point, either in ``result=clean`` or
    quarantined with its ``reason`` in ``result=dirty``. ``objects`` is derived from the stored clean points.
    """
    deduplicated = deduplicate_points(
        repartition_by_row_count(points, points.count(), "point_id")
    )
    expected_count = deduplicated.count()
    validated = _with_reasons(
        deduplicated,
        materialize_table(find_corrupt_frames(points, rules=rules, once=True)),
        rules,
    )
    with unsorted_writes(points.sparkSession, outputs=2):
        stored = store(validated, f"{output_dir}/points", ["result"], mode="overwrite")
    is_clean = F.col("result") == CLEAN
    clean_count, quarantined_count = stored.agg(
        F.count_if(is_clean), F.count_if(~is_clean)
    ).first()
    counts = {
        "distinct": expected_count,
        "clean": clean_count,
        "quarantined": quarantined_count,
    }
    if clean_count + quarantined_count != counts["distinct"]:
        raise RuntimeError(f"Points were lost or repeated while cleaning: {counts}")

    above_ground = materialize_table(
        remove_ground(stored.filter(is_clean).select("point_id", "x", "y", "z"))
    )
    table = store(
        find_oriented_objects(above_ground), f"{output_dir}/objects", mode="overwrite"
    )
    counts |= {"above_ground": above_ground.count(), "objects": table.count()}
    log.info("Rows per stage: %s", counts)
    return ObjectTableResult(table, counts)


def _with_reasons(
    points: DataFrame, corrupt_frames: DataFrame, rules: PointRules
) -> DataFrame:
    """Add ``reason`` and ``result``. Rule violations take precedence, then invalid timestamps, then corrupt frames."""
    corrupt_flags = broadcast_if_small(
        corrupt_frames.withColumn("is_corrupt", F.lit(True)), corrupt_frames.count()
    )
    flagged = skew_join(with_delay_status(points), corrupt_flags, ["frame_id"], "left")
    reason = (
        F.when(rules.reason() != VALID, rules.reason())
        .when(~F.col("accepted"), F.concat("status", F.lit("_time")))
        .when(F.col("is_corrupt"), "corrupt_frame")
        .otherwise(VALID)
    )
    return flagged.select(*points.columns, reason.alias("reason")).withColumn(
        "result", verdict(F.col("reason"))
    )
