"""Per-voxel geometric features: covariance, PCA shape descriptors and surface normals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import voxel_id, voxel_indices
from scanmill.functions.numeric import AXES, alias_columns

COVARIANCES = ("var_x", "var_y", "var_z", "cov_xy", "cov_xz", "cov_yz")
NORMAL = ("normal_x", "normal_y", "normal_z")

_SHAPE_FIELDS = ("largest", "middle", "smallest", *NORMAL)
_MIN_PLANARITY = 1e-6


def covariances() -> list[Column]:
    """Return aggregates for the population covariance matrix of the coordinates, named as in ``COVARIANCES``."""
    aggregates = [
        *map(F.var_pop, AXES),
        F.covar_pop("x", "y"),
        F.covar_pop("x", "z"),
        F.covar_pop("y", "z"),
    ]
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, COVARIANCES)]


def principal_shape() -> Column:
    """Compute a struct of the three eigenvalues and the best-fit plane's normal from the ``COVARIANCES`` columns."""
    return F.arrow_udf(
        _eigendecompose, ", ".join(f"{name} double" for name in _SHAPE_FIELDS)
    )(F.array(*COVARIANCES))


def _eigendecompose(covariance_entries: pa.Array) -> pa.Array:
    matrices = (
        covariance_entries.flatten()
        .to_numpy()
        .reshape(-1, 6)[:, [[0, 3, 4], [3, 1, 5], [4, 5, 2]]]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(matrices)
    normals = eigenvectors[:, :, 0]
    # Make the dominant component positive. Round so that ties resolve to the first axis despite floating-point noise.
    dominant_axes = np.abs(normals).round(12).argmax(axis=1, keepdims=True)
    normals = normals * np.sign(np.take_along_axis(normals, dominant_axes, axis=1))
    return pa.StructArray.from_arrays(
        [*eigenvalues.clip(min=0)[:, ::-1].T, *normals.T], _SHAPE_FIELDS
    )


def with_principal_shape(df: DataFrame) -> DataFrame:
    """Add :func:`principal_shape` as ``shape``, in closed form because Spark loses partitioning at a Python UDF.

    Two nearly equal eigenvalues retain only half their significant digits. The normal of a planar voxel is unaffected.
    """
    steps = [
        {
            "_mean": "(var_x + var_y + var_z) / 3",
            "_xy": "cov_xy",
            "_xz": "cov_xz",
            "_yz": "cov_yz",
        },
        {f"_{axis}": f"var_{axis} - _mean" for axis in AXES},
        {
            "_radius": "sqrt((_x * _x + _y * _y + _z * _z + 2 * (_xy * _xy + _xz * _xz + _yz * _yz)) / 6)",
            "_det": "_x * _y * _z + 2 * _xy * _xz * _yz - _x * _yz * _yz - _y * _xz * _xz - _z * _xy * _xy",
        },
        {
            "_angle": "acos(least(greatest(try_divide(_det, 2 * _radius * _radius * _radius), -1), 1)) / 3"
        },
        {
            "_largest": "_mean + 2 * _radius * cos(_angle)",
            "_smallest": "_mean + 2 * _radius * cos(_angle + 2 * pi() / 3)",
        },
        {"_middle": "3 * _mean - _largest - _smallest"}
        | {f"_{axis}": f"var_{axis} - _smallest" for axis in AXES},
        # After subtracting the smallest eigenvalue from the diagonal, every cofactor row is parallel to the normal.
        # The row with the largest norm is the most numerically stable.
        {
            "_cxx": "_y * _z - _yz * _yz",
            "_cyy": "_x * _z - _xz * _xz",
            "_czz": "_x * _y - _xy * _xy",
        },
        {
            "_cxy": "_xz * _yz - _xy * _z",
            "_cxz": "_xy * _yz - _xz * _y",
            "_cyz": "_xy * _xz - _yz * _x",
        },
        {
            f"_n{axis}": f"CASE greatest(_cxx, _cyy, _czz) WHEN _cxx THEN _c{a} WHEN _cyy THEN _c{b} ELSE _c{c} END"
            for axis, (a, b, c) in zip(
                AXES, (("xx", "xy", "xz"), ("xy", "yy", "yz"), ("xz", "yz", "zz"))
            )
        },
        {"_length": "sqrt(_nx * _nx + _ny * _ny + _nz * _nz)"},
    ]
    result = df
    for step in steps:
        result = result.withColumns(
            {name: F.expr(formula) for name, formula in step.items()}
        )
    eigenvalue_exprs = (f"greatest(_{name}, 0) AS {name}" for name in _SHAPE_FIELDS[:3])
    normal_exprs = (
        f"try_divide(_n{axis}, _length) AS {name}" for axis, name in zip(AXES, NORMAL)
    )
    # The explode stops predicate pushdown from inlining all these expressions into a filter on the shape.
    return result.select(
        *df.columns,
        F.expr(
            f"explode(array(struct({', '.join([*eigenvalue_exprs, *normal_exprs])}))) AS shape"
        ),
    )


def compute_voxel_geometry(points: DataFrame, voxel_size: float = 0.5) -> DataFrame:
    """Compute the count, density, extent and covariance of the points in each voxel."""
    extents = {f"extent_{axis}": F.max(axis) - F.min(axis) for axis in AXES}
    return (
        points.groupBy(*voxel_indices(voxel_size))
        .agg(F.count("*").alias("points"), *alias_columns(extents), *covariances())
        .select(
            voxel_id(),
            "points",
            (F.col("points") / voxel_size**3).alias("density"),
            *extents,
            *COVARIANCES,
        )
    )


def estimate_voxel_normals(
    points: DataFrame, voxel_size: float = 0.5, min_positions: int = 5
) -> DataFrame:
    """Estimate the linearity, planarity, scattering and surface normal of each voxel's distinct positions.

    Collinear or isotropically distributed positions do not define a plane, so their normal is null.
    """
    shapes = (
        points.select(*AXES)
        .distinct()
        .groupBy(*voxel_indices(voxel_size))
        .agg(F.count("*").alias("positions"), *covariances())
        .filter(F.col("positions") >= min_positions)
        .select(voxel_id(), "positions", principal_shape().alias("shape"))
    )
    shape = F.col("shape")
    planarity = F.try_divide(shape.middle - shape.smallest, shape.largest)
    return shapes.select(
        "voxel_id",
        "positions",
        F.try_divide(shape.largest - shape.middle, shape.largest).alias("linearity"),
        planarity.alias("planarity"),
        F.try_divide(shape.smallest, shape.largest).alias("scattering"),
        *(
            F.when(planarity >= _MIN_PLANARITY, shape[name]).alias(name)
            for name in NORMAL
        ),
    )
