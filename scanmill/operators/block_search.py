"""Distributed neighbour search that compares each query with each target within the radius exactly once.

Space is partitioned into cubes. Each cube goes to a task together with a halo of the surrounding targets, one radius
wide, so points are shuffled but pairs never are. Rows have a ``block``, an ``id``, ``x``, ``y`` and ``z``, and the
role flags ``is_query`` and ``is_target``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scanmill.functions.numeric import AXES
from scanmill.operators.lanes import ROUNDING_MARGIN, BlockBuckets
from scanmill.operators.skew import (
    SkewedGroups,
    map_groups,
    partition_count_for_compute,
)
from scanmill.sources.files import arrow_schema
from scanmill.workspace import materialize

MAX_BLOCK_POINTS = 100_000


class Points(NamedTuple):
    """Point ids and coordinates held in memory by a task."""

    ids: np.ndarray
    xyz: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        return cls(
            table["id"].to_numpy(), np.array([table[axis].to_numpy() for axis in AXES])
        )

    def by_id(self, indices: np.ndarray) -> "Points":
        """Return the points at ``indices``, sorted by id."""
        indices = indices[self.ids[indices].argsort()]
        return Points(self.ids[indices], self.xyz.take(indices, axis=1))


def with_search_roles(
    positions: DataFrame,
    is_query: bool = True,
    is_target: bool = True,
    within: Sequence[str] = (),
) -> DataFrame:
    """Prepare positions as search input. Only rows with equal values in the ``within`` columns are compared."""
    block_sql = f"xxhash64({', '.join(['0', *within])}) AS block"
    return positions.selectExpr(
        block_sql, "id", *AXES, f"{is_query} AS is_query", f"{is_target} AS is_target"
    )


def cube_index(coordinate: str, side: float) -> str:
    """Return SQL for the cube index on one axis. Cubes are centred on the origin to keep the ground off a boundary."""
    return f"floor(({coordinate}) / {side}D + 0.5D)"


@dataclass(frozen=True)
class BlockSearch:
    """Blockwise search. ``search`` takes a block's queries and targets and returns the columns of ``schema``."""

    search: Callable[[Points, Points], dict]
    schema: str
    radius: float
    max_points: int = MAX_BLOCK_POINTS

    def in_cubes(
        self, points: DataFrame, sides_in_radii: Sequence[int] = (24, 6)
    ) -> tuple[DataFrame, DataFrame | None]:
        """Search the cubes that fit in a task, subdividing the rest at each successive side length.

        Returns the results and the rows of the blocks that are still oversized, or ``None`` if there are none.
        """
        results = []
        for side in sides_in_radii:
            blocks = SkewedGroups(
                self._cut(points, side * self.radius), ["block"], self.max_points
            )
            results.append(self._run(blocks.ordinary, blocks.tasks))
            if blocks.crowded is None:
                return reduce(DataFrame.union, results), None
            points = materialize(blocks.crowded.drop("group_rows"))
        return reduce(DataFrame.union, results), points

    def in_lanes(
        self,
        points: DataFrame,
        resolve_enclosed: Callable[[BlockBuckets, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Search blocks of any size, returning one partial result per query and target bucket in range.

        If given, ``resolve_enclosed`` computes the results for bucket pairs entirely within the radius of each other.
        """
        buckets = BlockBuckets(points, self.radius, self.max_points)
        pairs_to_search = (
            buckets.pairs.filter("NOT enclosed") if resolve_enclosed else buckets.pairs
        )
        num_rows = pairs_to_search.selectExpr(
            "zeroifnull(sum(query_size + target_size))"
        ).first()[0]
        queries, targets = (
            buckets.with_members(pairs_to_search, role).selectExpr(
                "xxhash64(query_lane, target_lane) AS block",
                "id",
                *AXES,
                f"true AS is_{role}",
                f"false AS is_{other_role}",
            )
            for role, other_role in (("query", "target"), ("target", "query"))
        )
        results = self._run(
            queries.unionByName(targets),
            partition_count_for_compute(points.sparkSession, num_rows),
        )
        return (
            results.union(resolve_enclosed(buckets, buckets.pairs.filter("enclosed")))
            if resolve_enclosed
            else results
        )

    def _cut(self, points: DataFrame, side: float) -> DataFrame:
        """Subdivide the blocks. A query stays in its own cube; a target is copied to every cube within the radius."""
        halo_width = f"if(is_target, {self.radius * ROUNDING_MARGIN}D, 0)"
        for axis in AXES:
            first = cube_index(f"{axis} - {halo_width}", side)
            last = cube_index(f"{axis} + {halo_width}", side)
            points = points.selectExpr(
                "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
            )
        in_own_cube = " AND ".join(
            f"cube_{axis} = {cube_index(axis, side)}" for axis in AXES
        )
        block_sql = "xxhash64(block, cube_x, cube_y, cube_z) AS block"
        return points.selectExpr(
            block_sql,
            "id",
            *AXES,
            f"is_query AND {in_own_cube} AS is_query",
            "is_target",
        )

    def _run(self, points: DataFrame, tasks: int) -> DataFrame:
        search = self.search
        output_schema = arrow_schema(self.schema)

        def search_blocks(blocks: pa.Table, block_offsets: np.ndarray) -> pa.Table:
            all_points = Points.of(blocks)
            results = [output_schema.empty_table()]
            is_query = blocks["is_query"].to_numpy()
            is_target = blocks["is_target"].to_numpy()
            for indices in np.split(np.arange(len(blocks)), block_offsets[1:]):
                queries = indices[is_query[indices]]
                targets = indices[is_target[indices]]
                if len(queries) and len(targets):
                    results.append(
                        pa.table(
                            search(
                                all_points.by_id(queries), all_points.by_id(targets)
                            ),
                            schema=output_schema,
                        )
                    )
            return pa.concat_tables(results)

        return map_groups(points, ["block"], search_blocks, self.schema, tasks)
