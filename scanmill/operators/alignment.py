"""Align recordings that cover the same street.

Positioning errors slightly rotate and translate each recording, which blurs surfaces when recordings are merged. A
*matching* pass aggregates the points into one *patch* per recording and planar voxel. Two aggregations over the
patches then alternate until convergence: estimate the consensus surface of each voxel, and solve for the yaw and
translation that minimise each recording's distance to those surfaces. Recordings are never compared pairwise.
Alignment runs coarse to fine: large voxels catch large errors, then the corrected points are rematched in smaller ones.

The number of matching passes and iterations depends on the data, so the positions are spatially partitioned once and
stay co-located with their patches. A matching pass shuffles only the sums that a partition cannot compute locally,
and an iteration shuffles only a few sums per recording.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS
from scanmill.functions.numeric import AXES, null_to_false, total
from scanmill.operators.districts import SpatialPartitions
from scanmill.operators.geometry import COVARIANCES, NORMAL, with_principal_shape
from scanmill.operators.skew import skew_join, broadcast_if_small
from scanmill.workspace import LoopState, cached, materialize_table

CORRECTION_COLUMNS = ("yaw", "shift_x", "shift_y", "shift_z")

_FILE_KEY = ["source_file"]
# Identify grids by index, since Spark adds a shuffle for a window whose partition keys include a double.
_CELL = ("grid", *VOXEL_COLUMNS)
_GRID_OFFSETS = (0.5, 0.0)
_VOXEL_KEY = ("voxel_district", *_CELL)
# The axis pair for each covariance column.
_AXIS_PAIRS = ("xx", "yy", "zz", "xy", "xz", "yz")
# Partial derivatives of a patch's displacement along its normal with respect to each correction parameter.
_GRADIENT = ("leverage", *NORMAL)
_DISPLACEMENT_SQL = " + ".join(
    f"{derivative} * {param}"
    for derivative, param in zip(_GRADIENT, CORRECTION_COLUMNS)
)
_SOLUTION_SCHEMA = f"{' double, '.join(CORRECTION_COLUMNS)} double, travel double, last_step double, open_directions bigint"
# A planar voxel needs this many positions beyond one per recording, and a variance ratio below this threshold.
_MIN_DEGREES_OF_FREEDOM = 5
_MAX_THICKNESS = 0.02
# A patch's weight is its position count, capped at this value.
_FULL_WEIGHT_POSITIONS = 5
# In voxel sizes: the residual that halves a patch's weight, and the displacement that triggers rematching.
_OUTLIER_SCALE = 0.1
# In voxel sizes: a recording has converged when its RMS patch displacement in one iteration is below this value.
_TOLERANCE, _COARSE_TOLERANCE = 0.002, 0.01
# Prevents drift in directions that a recording's surfaces leave unconstrained, such as along a featureless street.
_REGULARIZATION = 1.0

_RMS = "sqrt(sum(weight * {0} * {0}) / sum(weight))"


def estimate_corrections(
    points: DataFrame, sizes: Sequence[float] = (2.0, 0.5), max_iterations: int = 25
) -> DataFrame:
    """Return one row per recording with its correction for :func:`apply_corrections` and fit quality metrics.

    ``yaw`` is in radians about (``centre_x``, ``centre_y``). Errors up to about half the first of the voxel ``sizes``
    are detected. ``shared_voxels`` counts the planar voxels of the last size that the recording shares with others, and
    ``matched_share`` is the fraction of its positions that lie on their surfaces. ``rms_before`` and ``rms_after`` are
    the RMS distances from those patches to the consensus surfaces before and after correction.

    ``open_directions`` counts the translation directions that no shared surface constrains, either because the street
    has none or because the error is too large for them to match. A recording has ``converged`` only if there is no such
    direction and it met the tolerance within ``max_iterations`` at the last size. Recordings with no shared voxels get
    a zero correction.
    """
    partitions = SpatialPartitions(points.select(*_FILE_KEY, *AXES), rim=max(sizes))
    with cached(partitions.lay_out()) as positions:
        centre_columns = (
            ((F.min(axis) + F.max(axis)) / 2).alias(f"centre_{axis}") for axis in "xy"
        )
        recordings = (
            partitions.without_rims(positions)
            .groupBy(_FILE_KEY)
            .agg(*centre_columns, F.count("*").alias("all_positions"))
        )
        recordings = materialize_table(recordings)
        corrections = recordings.select(_FILE_KEY).withColumns(
            dict.fromkeys([*CORRECTION_COLUMNS, "travel"], F.lit(0.0))
        )
        num_files, solver_state, match_state = (
            recordings.count(),
            LoopState(),
            LoopState(),
        )

        for voxel_size in sizes:
            # Larger voxels are less precise, so discard corrections small enough to be estimated at this size.
            corrections = corrections.filter(
                F.col("travel") > _OUTLIER_SCALE * voxel_size
            )
            is_coarse, iteration, needs_match = voxel_size != sizes[-1], 0, True
            while needs_match:
                transforms = recordings.join(
                    corrections.select(*_FILE_KEY, *CORRECTION_COLUMNS),
                    _FILE_KEY,
                    "left",
                ).fillna(0, CORRECTION_COLUMNS)
                transforms = broadcast_if_small(transforms, num_files)
                patches = _build_patches(
                    apply_corrections(positions, transforms),
                    partitions,
                    voxel_size,
                    staggered=is_coarse,
                )
                patches = _match_patches(patches, transforms, voxel_size)
                # Keep the corrections used for this match on disk, in case its patches have to be recomputed.
                solver_state, match_state = match_state, solver_state
                displacement, step_size = 0.0, voxel_size
                with cached(
                    patches.sortWithinPartitions(*_VOXEL_KEY)
                ) as cached_patches:
                    while (
                        step_size
                        > (_COARSE_TOLERANCE if is_coarse else _TOLERANCE) * voxel_size
                        and iteration < max_iterations
                    ):
                        corrections = solver_state.advance(
                            _refine_corrections(
                                _with_residuals(
                                    cached_patches,
                                    broadcast_if_small(corrections, num_files),
                                ),
                                voxel_size,
                            )
                        )
                        step_size = corrections.agg(
                            F.zeroifnull(F.max("last_step"))
                        ).first()[0]
                        iteration, displacement = (
                            iteration + 1,
                            displacement + step_size,
                        )
                    needs_match = (
                        displacement > _OUTLIER_SCALE * voxel_size
                        and iteration < max_iterations
                    )
                    if not (is_coarse or needs_match):
                        final_patches = materialize_table(cached_patches)
    return _build_report(recordings, final_patches, corrections, num_files, sizes[-1])


def apply_corrections(points: DataFrame, corrections: DataFrame) -> DataFrame:
    """Rotate each recording about its centre and translate it. Recordings without a correction are unchanged."""
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    corrected = {
        "x": F.col("centre_x")
        + dx * F.cos("yaw")
        - dy * F.sin("yaw")
        + F.col("shift_x"),
        "y": F.col("centre_y")
        + dx * F.sin("yaw")
        + dy * F.cos("yaw")
        + F.col("shift_y"),
        "z": F.col("z") + F.col("shift_z"),
    }
    joined = skew_join(
        points,
        corrections.select(*_FILE_KEY, "centre_x", "centre_y", *CORRECTION_COLUMNS),
        _FILE_KEY,
        "left",
    )
    return joined.withColumns(
        {axis: F.coalesce(value, axis) for axis, value in corrected.items()}
    ).select(*points.columns)


def _build_patches(
    positions: DataFrame,
    partitions: SpatialPartitions,
    voxel_size: float,
    staggered: bool,
) -> DataFrame:
    """Aggregate positions into patches. A ``staggered`` second grid matches surfaces split by a voxel boundary."""
    offsets_sql = ", ".join(
        f"{offset}D" for offset in _GRID_OFFSETS[: 2 if staggered else 1]
    )
    terms = (
        positions.selectExpr(
            "*", f"posexplode(array({offsets_sql})) AS (grid, grid_offset)"
        )
        .selectExpr(
            "*",
            *(
                f"floor({axis} / {voxel_size}D + grid_offset) AS {index}"
                for index, axis in zip(VOXEL_COLUMNS, AXES)
            ),
        )
        # Use voxel-relative coordinates to preserve floating-point precision.
        .withColumns(
            {
                axis: F.expr(f"{axis} - {index} * {voxel_size}D")
                for index, axis in zip(VOXEL_COLUMNS, AXES)
            }
        )
        .selectExpr(
            "*", "1L AS positions", *(f"{a} * {b} AS {a}{b}" for a, b in _AXIS_PAIRS)
        )
    )
    return partitions.sum_by_voxel(
        terms, voxel_size, [*_CELL, *_FILE_KEY], ["positions", *AXES, *_AXIS_PAIRS]
    ).selectExpr(
        *_VOXEL_KEY,
        *_FILE_KEY,
        "positions",
        *(
            f"{index} * {voxel_size}D + {axis} / positions AS {axis}"
            for index, axis in zip(VOXEL_COLUMNS, AXES)
        ),
        *(
            f"({a}{b} - {a} * {b} / positions) / positions AS {name}"
            for name, (a, b) in zip(COVARIANCES, _AXIS_PAIRS)
        ),
    )


def _match_patches(
    patches: DataFrame, corrections: DataFrame, voxel_size: float
) -> DataFrame:
    """Return the corrected patches of planar voxels shared by several recordings, with their uncorrected ``level``."""
    voxel_window = Window.partitionBy(*_VOXEL_KEY)
    position_count = F.col("positions")
    shape = F.col("shape")
    # Pool the within-recording covariances, so the offsets being estimated do not bias the normal.
    pooled = {
        name: F.sum(F.col(name) * position_count).over(voxel_window)
        / F.sum(position_count).over(voxel_window)
        for name in COVARIANCES
    }
    support = {
        "recordings": F.count("*").over(voxel_window),
        "spare": F.sum(position_count - 1).over(voxel_window),
    }
    shared_patches = patches.withColumns(pooled | support).filter(
        f"recordings > 1 AND spare >= {_MIN_DEGREES_OF_FREEDOM}"
    )
    planar_patches = with_principal_shape(shared_patches).filter(
        (shape.smallest < _MAX_THICKNESS * shape.middle)
        & (shape.middle > _MAX_THICKNESS * shape.largest)
    )
    dx = F.expr("x - centre_x - shift_x")
    dy = F.expr("y - centre_y - shift_y")
    normals = {name: shape[name] for name in NORMAL}
    return (
        skew_join(planar_patches, corrections, _FILE_KEY)
        .withColumns(normals | {"leverage": shape.normal_y * dx - shape.normal_x * dy})
        .select(
            "source_file",
            *_VOXEL_KEY,
            "positions",
            *_GRADIENT,
            (
                total(F.col(name) * F.col(axis) for name, axis in zip(NORMAL, AXES))
                - F.expr(_DISPLACEMENT_SQL)
            ).alias("level"),
            F.least("positions", F.lit(_FULL_WEIGHT_POSITIONS)).alias("weight"),
        )
    )


def _with_residuals(patches: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add each patch's displacement under the corrections (``moved``) and ``residual`` from the voxel's mean level."""
    joined = skew_join(
        patches, corrections.select(*_FILE_KEY, *CORRECTION_COLUMNS), _FILE_KEY, "left"
    ).fillna(0, CORRECTION_COLUMNS)
    voxel_window = Window.partitionBy(*_VOXEL_KEY)
    mean_level = F.sum(F.expr("weight * (level + moved)")).over(voxel_window) / F.sum(
        "weight"
    ).over(voxel_window)
    return joined.withColumn("moved", F.expr(_DISPLACEMENT_SQL)).withColumn(
        "residual", F.expr("level + moved") - mean_level
    )


def _refine_corrections(residuals: DataFrame, voxel_size: float) -> DataFrame:
    """Solve each recording's least-squares problem, down-weighting outlier patches such as a car that has moved."""
    lhs_terms = [f"{a} * {b}" for a, b in combinations_with_replacement(_GRADIENT, 2)]
    rhs_terms = [f"{derivative} * (moved - residual)" for derivative in _GRADIENT]
    sums = ", ".join(f"sum(trust * {product})" for product in lhs_terms + rhs_terms)
    equations = (
        residuals.withColumn(
            "trust",
            F.expr(f"weight / (1 + pow(residual / {_OUTLIER_SCALE * voxel_size}D, 2))"),
        )
        .groupBy(*_FILE_KEY, *CORRECTION_COLUMNS)
        .agg(F.expr(f"array({sums}, {', '.join(CORRECTION_COLUMNS)}) AS terms"))
    )
    return equations.select(
        *_FILE_KEY,
        F.inline(F.array(F.arrow_udf(_solve_least_squares, _SOLUTION_SCHEMA)("terms"))),
    )


def _solve_least_squares(terms: pa.Array) -> pa.Array:
    num_params = len(CORRECTION_COLUMNS)
    rows, columns = np.triu_indices(num_params)
    values = terms.flatten().to_numpy().reshape(len(terms), len(rows) + 2 * num_params)
    upper_triangle, rhs, previous = np.split(
        values, [len(rows), len(rows) + num_params], axis=1
    )
    matrices = np.zeros((len(terms), num_params, num_params))
    matrices[:, rows, columns] = matrices[:, columns, rows] = upper_triangle
    solutions = np.linalg.solve(
        matrices + _REGULARIZATION * np.eye(num_params), rhs[:, :, None]
    )[:, :, 0]

    def rms_displacement(corrections: np.ndarray) -> np.ndarray:
        # Normals have unit length, so the trace of the translation block equals the total patch weight.
        sum_of_squares = np.abs(
            np.einsum("ni,nij,nj->n", corrections, matrices, corrections)
        )
        return np.sqrt(sum_of_squares / np.einsum("nii->n", matrices[:, 1:, 1:]))

    results = dict(zip(CORRECTION_COLUMNS, solutions.T)) | {
        "travel": rms_displacement(solutions),
        "last_step": rms_displacement(solutions - previous),
        "open_directions": (
            np.linalg.eigvalsh(matrices[:, 1:, 1:]) < _REGULARIZATION
        ).sum(axis=1),
    }
    return pa.StructArray.from_arrays(list(results.values()), list(results))


def _build_report(
    recordings: DataFrame,
    patches: DataFrame,
    corrections: DataFrame,
    num_files: int,
    voxel_size: float,
) -> DataFrame:
    baseline = _with_residuals(patches, corrections.limit(0)).selectExpr(
        *patches.columns, "residual AS uncorrected"
    )
    fit_metrics = (
        _with_residuals(baseline, broadcast_if_small(corrections, num_files))
        .groupBy(_FILE_KEY)
        .agg(
            F.expr(_RMS.format("uncorrected")).alias("rms_before"),
            F.expr(_RMS.format("residual")).alias("rms_after"),
            F.count("*").alias("shared_voxels"),
            F.expr(
                f"sum(if(abs(residual) <= {_OUTLIER_SCALE * voxel_size}D, positions, 0)) AS matched"
            ),
        )
    )
    joined = recordings.join(
        corrections.join(fit_metrics, _FILE_KEY), _FILE_KEY, "left"
    )
    return joined.fillna(
        dict.fromkeys([*CORRECTION_COLUMNS, "shared_voxels", "matched"], 0)
        | {"open_directions": 3}
    ).select(
        *_FILE_KEY,
        "centre_x",
        "centre_y",
        *CORRECTION_COLUMNS,
        "rms_before",
        "rms_after",
        "shared_voxels",
        (F.col("matched") / F.col("all_positions")).alias("matched_share"),
        "open_directions",
        null_to_false(
            (F.col("open_directions") == 0)
            & (F.col("last_step") <= _TOLERANCE * voxel_size)
        ).alias("converged"),
    )
