"""Split blocks that are too dense for one task into spatially compact buckets (*lanes*) and find candidate pairs.

A block's queries and targets are sorted separately along a Z-order curve and split into buckets of similar size. The
bounding boxes of two buckets show whether their point pairs are all outside the search radius, all inside it, or
neither. Only the last case requires computing point-to-point distances.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES, length
from scanmill.operators.skew import skew_join
from scanmill.workspace import materialize_table

ROUNDING_MARGIN = 1.000001

_BITS_PER_AXIS = 21
# Side length of the cube covered by the Z-order curve. It is large enough for a block; codes wrap around outside it.
_CURVE_SIDE_IN_RADII = 32
# Shifts and masks for bit interleaving: they insert two zero bits between adjacent bits of a 21-bit integer.
_MORTON_SHIFT_MASKS = (
    (32, 0x1F00000000FFFF),
    (16, 0x1F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


class BlockBuckets:
    """Bucket assignments and candidate bucket pairs for dense blocks.

    ``members`` has one row per point and role, with its bucket id in ``lane``.

    ``pairs`` has one row per ``query_lane`` and ``target_lane`` in a block that may contain points within ``radius``
    of each other, with their sizes and minimum ids. ``enclosed`` is true if all their point pairs are within it.
    """

    def __init__(self, points: DataFrame, radius: float, max_points: int):
        roles_expr = "array_compact(array(if(is_query, 'query', NULL), if(is_target, 'target', NULL)))"
        role_rows = _with_morton_code(points, radius).selectExpr(
            "block", f"explode({roles_expr}) AS role", "place", "id", *AXES
        )
        role_rows = materialize_table(role_rows)
        # Range boundaries are sampled, so materialize the result to keep bucket assignments stable.
        partitioned = role_rows.repartitionByRange(
            max(math.ceil(role_rows.count() / max_points), 1),
            "block",
            "role",
            "place",
            "id",
        )
        bucket_id = F.xxhash64("block", "role", F.spark_partition_id())
        self.members = materialize_table(
            partitioned.withColumn("lane", bucket_id).drop("place")
        )

        self.pairs = materialize_table(
            skew_join(self._boxes("query"), self._boxes("target"), ["block"])
            .filter(_box_distance("low", "high") <= radius * ROUNDING_MARGIN)
            .withColumn(
                "enclosed", _box_distance("high", "low") * ROUNDING_MARGIN <= radius
            )
            .drop("block", "query_low", "query_high", "target_low", "target_high")
        )

    def with_members(self, df: DataFrame, role: str) -> DataFrame:
        """Join each row to every point in its ``<role>_lane`` bucket."""
        return skew_join(
            self.members, df.withColumn("lane", F.col(f"{role}_lane")), ["lane"]
        )

    def _boxes(self, role: str) -> DataFrame:
        aggregates = {"size": F.count("*"), "id": F.min("id")}
        aggregates |= {
            "low": F.array(*map(F.min, AXES)),
            "high": F.array(*map(F.max, AXES)),
        }
        buckets = self.members.filter(F.col("role") == role).groupBy(
            "block", F.col("lane").alias(f"{role}_lane")
        )
        return buckets.agg(
            *(
                aggregate.alias(f"{role}_{name}")
                for name, aggregate in aggregates.items()
            )
        )


def _box_distance(from_corner: str, to_corner: str) -> Column:
    """Return the minimum (``low`` to ``high``) or maximum (``high`` to ``low``) distance between two bounding boxes."""
    return length(
        *(
            F.expr(
                f"greatest(query_{from_corner}[{i}] - target_{to_corner}[{i}], target_{from_corner}[{i}] - query_{to_corner}[{i}], 0)"
            )
            for i in range(len(AXES))
        )
    )


def _with_morton_code(points: DataFrame, radius: float) -> DataFrame:
    cell_size = radius * _CURVE_SIDE_IN_RADII / 2**_BITS_PER_AXIS
    bit_cols = [f"digits_{axis}" for axis in AXES]
    points = points.selectExpr(
        "*",
        *(
            f"floor({axis} / {cell_size}D) & {2**_BITS_PER_AXIS - 1} AS {name}"
            for axis, name in zip(AXES, bit_cols)
        ),
    )
    for shift, mask in _MORTON_SHIFT_MASKS:
        points = points.withColumns(
            {
                name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}L")
                for name in bit_cols
            }
        )
    return points.withColumn(
        "place", F.expr("digits_x | shiftleft(digits_y, 1) | shiftleft(digits_z, 2)")
    )
