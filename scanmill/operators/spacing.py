"""Poisson disk downsampling of a whole map, without coverage gaps or artefacts at partition boundaries.

Within each cube, positions at least one spacing from every face are candidates, visited in pseudo-random order. A
candidate is selected if no existing sample covers it (is closer than the spacing), and other positions are assigned to
the first sample that covers them. Samples cannot conflict across cubes and only cover points in their own cube, so
tasks exchange no data. Unassigned positions near the faces are processed in another pass on a shifted grid. Each axis
can put a point near a face in only one of the four shifts, so every point is in a cube's interior in at least one pass.

Earlier candidates never depend on later ones. A cube too large for one task therefore samples its earliest candidates
in a single task, assigns the positions they cover in parallel, and repeats on the remainder, with an identical result.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES
from scanmill.operators import block_math
from scanmill.operators.block_search import MAX_BLOCK_POINTS, Points, cube_index
from scanmill.operators.neighbours import DistinctPositions
from scanmill.operators.skew import SkewedGroups, skew_join, map_groups
from scanmill.workspace import materialize_table

_CUBE_SIDE_IN_SPACINGS = 64
_NUM_PASSES = 4
_SCHEMA = "id bigint, x double, y double, z double, keeper bigint"


def downsample_by_spacing(
    points: DataFrame, spacing: float = 0.1, max_points: int = MAX_BLOCK_POINTS
) -> DataFrame:
    """Mark points as ``kept`` so that no two of them are closer than ``spacing``.

    Every other point is closer than ``spacing`` to the kept point referenced by its ``kept_point_id``. ``max_points``
    limits how many points a task holds and does not affect the result.
    """
    positions = DistinctPositions(points)
    unassigned, assigned_parts = positions.rows, []
    for pass_index in range(_NUM_PASSES):
        pass_result = materialize_table(
            reduce(
                DataFrame.union,
                _run_sampling_pass(unassigned, spacing, pass_index, max_points),
            )
        )
        assigned_parts.append(pass_result.filter("keeper IS NOT NULL"))
        unassigned = pass_result.filter("keeper IS NULL")
    return positions.to_points(reduce(DataFrame.union, assigned_parts)).select(
        "point_id",
        *AXES,
        (F.col("keeper") == F.col("point_id")).alias("kept"),
        F.col("keeper").alias("kept_point_id"),
    )


def _run_sampling_pass(
    positions: DataFrame, spacing: float, pass_index: int, max_points: int
) -> Iterator[DataFrame]:
    """Yield subsets of the positions with ``keeper`` set to the assigned sample ID, or null if left for a later pass."""
    while True:
        cubes = SkewedGroups(
            _assign_cubes(positions, spacing, pass_index), ["cube"], max_points
        )
        run_sampling = partial(
            map_groups,
            order=["cube"],
            handle=partial(_sample_cubes, spacing),
            schema=_SCHEMA,
            tasks=cubes.tasks,
        )
        yield run_sampling(cubes.ordinary)
        if cubes.crowded is None:
            return
        num_salts = F.ceil(F.count("*") / max_points).alias("lanes")
        cube_stats = materialize_table(
            cubes.crowded.groupBy("cube").agg(
                F.min("turn").alias("first_turn"), num_salts
            )
        )
        skewed_positions = skew_join(
            cubes.crowded.drop("group_rows"), cube_stats, ["cube"]
        )
        yield skewed_positions.filter("first_turn IS NULL").selectExpr(
            "id", *AXES, "bigint(NULL) AS keeper"
        )

        samples = run_sampling(
            skewed_positions.filter("turn <= first_turn + (1 - first_turn) / lanes")
        ).filter("keeper = id")
        cube_samples = skew_join(
            _assign_cubes(samples, spacing, pass_index), cube_stats, ["cube"]
        )
        replicated_samples = cube_samples.selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane", "false AS is_reported"
        )
        salted = skewed_positions.filter("first_turn IS NOT NULL").withColumn(
            "turn", F.lit(None).cast("double")
        )
        salted = salted.selectExpr(
            "*", "pmod(xxhash64(id), lanes) AS lane", "true AS is_reported"
        )
        assignments = materialize_table(
            run_sampling(
                salted.unionByName(replicated_samples).withColumn(
                    "cube", F.xxhash64("cube", "lane")
                )
            )
        )
        yield assignments.filter("keeper IS NOT NULL")
        positions = assignments.filter("keeper IS NULL")


def _sample_cubes(
    spacing: float, cubes: pa.Table, group_offsets: np.ndarray
) -> pa.Table:
    """Greedily sample each cube in ``turn`` order. Positions with a null ``turn`` can be covered but not selected."""
    points = Points.of(cubes)
    sort_keys = cubes["turn"].fill_null(np.inf).to_numpy()
    sample_ids = np.zeros(len(cubes), np.int64)
    is_unassigned = np.ones(len(cubes), bool)
    for row_indices in np.split(np.arange(len(cubes)), group_offsets[1:]):
        row_indices = row_indices[
            np.lexsort((points.ids[row_indices], sort_keys[row_indices]))
        ]
        sample_indices = block_math.greedy_cover(
            points.xyz.take(row_indices, axis=1),
            np.isfinite(sort_keys[row_indices]).sum(),
            spacing,
        )
        sample_ids[row_indices], is_unassigned[row_indices] = (
            points.ids[row_indices[sample_indices]],
            sample_indices < 0,
        )
    result = cubes.select(["id", *AXES]).append_column(
        "keeper", pa.array(sample_ids, mask=is_unassigned)
    )
    return (
        result.filter(cubes["is_reported"])
        if "is_reported" in cubes.column_names
        else result
    )


def _assign_cubes(positions: DataFrame, spacing: float, pass_index: int) -> DataFrame:
    """Add each position's ``cube`` and ``turn``, a pseudo-random sort key in [-1, 1] that is null near a cube face."""
    cube_size = _CUBE_SIDE_IN_SPACINGS * spacing
    margin = 1.001 * spacing
    shifted_coords = [
        f"{axis} + {cube_size * pass_index / _NUM_PASSES}D" for axis in AXES
    ]
    cube_indices = ", ".join(cube_index(coord, cube_size) for coord in shifted_coords)
    interior_conditions = (
        f"{cube_index(f'{coord} - {margin}D', cube_size)} = {cube_index(f'{coord} + {margin}D', cube_size)}"
        for coord in shifted_coords
    )
    sort_key_expr = f"if({' AND '.join(interior_conditions)}, xxhash64(id) / {2.0**63}D, NULL) AS turn"
    return positions.selectExpr(
        "id", *AXES, f"xxhash64({cube_indices}) AS cube", sort_key_expr
    )
