"""Spatial partitioning for repeatedly aggregating slightly moving positions by voxel without reshuffling them.

The map is split into quadtree squares until each fits in a task. Each such partition (``district``) holds its own
positions and replicas of those in a surrounding halo, so it can aggregate its voxels locally. Only data that has moved
in from beyond the halo is shuffled. A minimum-size square that is still oversized is flagged ``crowded``: it is salted
across several partitions, whose partial sums are then merged.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS
from scanmill.operators.skew import partition_count_for_size

# The smallest square is a tile this many halo widths across. Each quadtree level (rank) above it doubles the width.
_TILE_RIMS, _TOP_RANK = 4, 6
_SQUARE_KEYS = ("rank", "square_x", "square_y")


class SpatialPartitions:
    """A spatial partitioning of ``positions`` that replicates each one to all partitions within ``rim`` of it."""

    def __init__(self, positions: DataFrame, rim: float):
        self._positions = positions
        self._tile = _TILE_RIMS * rim
        num_rows = positions.count()
        min_tasks = partition_count_for_size(positions.sparkSession, num_rows)
        # Quadtree splits leave partitions half full on average, so this gives each about one task.
        self._tasks = 2 * min_tasks
        max_rows = max(num_rows / min_tasks, 1)
        self._reach = {
            f"{bound}_{axis}": F.floor((F.col(axis) + margin) / self._tile)
            for axis in "xy"
            for bound, margin in (("low", -rim), ("high", rim))
        }

        squares = positions.withColumns(self._reach).groupBy(*self._reach).count()
        squares = squares.selectExpr("*", f"explode(sequence(0, {_TOP_RANK})) AS rank")
        for a in "xy":
            squares = squares.selectExpr(
                "*",
                f"explode(sequence(low_{a} >> rank, high_{a} >> rank)) AS square_{a}",
            )
        oversized = (
            squares.groupBy(*_SQUARE_KEYS)
            .agg(F.sum("count").alias("rows"))
            .filter(F.col("rows") > max_rows)
        )
        # Safe to collect: each of these squares exceeds a task's share of the rows, so there are only a few per task.
        oversized_squares = oversized.select(
            F.xxhash64(*_SQUARE_KEYS).alias("key"), "rank", "rows"
        ).collect()
        self._too_full = ", ".join(f"{square.key}L" for square in oversized_squares)
        self._shares = max(
            (
                math.ceil(square.rows / max_rows)
                for square in oversized_squares
                if square.rank == 0
            ),
            default=1,
        )

    def lay_out(self) -> DataFrame:
        """Return one row per distinct position and partition holding it, partitioned by ``district`` for caching."""
        tiles = self._positions.withColumns(self._reach)
        columns = self._positions.columns
        for a in "xy":
            tiles = tiles.selectExpr(
                "*", f"explode(sequence(low_{a}, high_{a})) AS tile_{a}"
            )
        replicas = self._locate(tiles, columns).filter(
            _holds_for_xy("tile_{a} = greatest(low_{a}, square_{a} << rank)")
        )
        partitioned = replicas.select(
            *columns, *_SQUARE_KEYS, "crowded", "district"
        ).repartition(self._tasks, "district")
        return partitioned.distinct().withColumns(self._reach)

    def without_rims(self, df: DataFrame) -> DataFrame:
        """Drop the halo replicas from the output of :meth:`lay_out`, leaving one row per position."""
        return df.filter(
            _holds_for_xy(f"(floor({{a}} / {self._tile}D) >> rank) = square_{{a}}")
        )

    def sum_by_voxel(
        self,
        df: DataFrame,
        voxel_size: float,
        keys: Sequence[str],
        values: Sequence[str],
    ) -> DataFrame:
        """Sum ``values`` by ``keys``, which include the voxel, counting each position once however far it has moved.

        ``df`` is the output of :meth:`lay_out` with each row's current voxel at ``voxel_size``. The result is
        partitioned by ``voxel_district``, so groupings and windows that include this column need no shuffle.
        """

        def with_tile(voxels: DataFrame) -> DataFrame:
            return voxels.withColumns(
                {
                    f"tile_{a}": F.floor(F.col(f"voxel_{a}") * voxel_size / self._tile)
                    for a in "xy"
                }
            )

        df = with_tile(df)
        sums = [F.expr(f"sum({name}) AS {name}") for name in values]
        is_local = _holds_for_xy("(tile_{a} >> rank) = square_{a}") & ~F.col("crowded")
        is_nearest_replica = _holds_for_xy(
            "(least(greatest(tile_{a}, low_{a}), high_{a}) >> rank) = square_{a}"
        )
        outgoing_sums = (
            df.filter(is_nearest_replica & ~is_local)
            .groupBy("district", *keys)
            .agg(*sums)
        )

        columns = ("district AS voxel_district", *keys, *values)
        shuffled_sums = (
            self._locate(with_tile(outgoing_sums), VOXEL_COLUMNS)
            .selectExpr(*columns)
            .repartition(self._tasks, "voxel_district")
        )
        # A union of co-partitioned DataFrames preserves their partitioning.
        return (
            df.filter(is_local)
            .selectExpr(*columns)
            .union(shuffled_sums)
            .groupBy("voxel_district", *keys)
            .agg(*sums)
        )

    def _locate(self, tiles: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Add the square and ``district`` of each row's tile, salting ``crowded`` squares by ``salt_columns``."""

        def is_oversized(rank: int) -> str:
            key = f"xxhash64({rank}, tile_x >> {rank}, tile_y >> {rank})"
            return f"{key} IN ({self._too_full})" if self._too_full else "false"

        rank_cases = " ".join(
            f"WHEN NOT ({is_oversized(rank)}) THEN {rank}"
            for rank in range(_TOP_RANK, 0, -1)
        )
        salt = F.when(
            F.col("crowded"), F.pmod(F.xxhash64(*salt_columns), F.lit(self._shares))
        )
        return (
            tiles.selectExpr(
                "*",
                f"CASE {rank_cases} ELSE 0 END AS rank",
                f"{is_oversized(0)} AS crowded",
            )
            .selectExpr("*", "tile_x >> rank AS square_x", "tile_y >> rank AS square_y")
            .withColumn("district", F.xxhash64(*_SQUARE_KEYS, salt))
        )


def _holds_for_xy(condition: str) -> Column:
    """Return a predicate that requires ``condition`` to hold with both ``x`` and ``y`` substituted for ``{a}``."""
    return F.expr(" AND ".join(condition.format(a=axis) for axis in "xy"))
