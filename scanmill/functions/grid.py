"""Spatial indexing for voxels and map tiles.

A voxel is centred on a multiple of its size, so its index is a *rounded* quotient. A tile starts at a multiple of
its size, so its index is a *floored* quotient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanmill.functions.numeric import AXES

VOXEL_SIZE = 0.1
VOXEL_COLUMNS = ("voxel_x", "voxel_y", "voxel_z")
TILE_COLUMNS = ("tile_x", "tile_y")


def voxel_indices(size: float = VOXEL_SIZE, dtype: str = "bigint") -> list[Column]:
    """Return ``voxel_x``, ``voxel_y`` and ``voxel_z``: coordinates divided by ``size``, rounded half away from zero.

    Equivalent to ``round``, but avoids its decimal string conversion, which would dominate scan time. Set ``dtype``
    to ``double`` if coordinates are unvalidated and may be very large.
    """
    quotients = {name: f"({axis} / {size}D)" for name, axis in zip(VOXEL_COLUMNS, AXES)}
    return [
        F.expr(
            f"{dtype}(if(abs({q} - rint({q})) = 0.5D, {q} + signum({q}) / 2, rint({q}))) AS {name}"
        )
        for name, q in quotients.items()
    ]


def voxel_id() -> Column:
    """Concatenate the three voxel indices with underscores, e.g. ``3_-3_1``."""
    index_exprs = (
        f"nvl(string(try_cast({index} AS bigint)), format_string('%.0f', double({index})))"
        for index in VOXEL_COLUMNS
    )
    return F.expr(f"concat_ws('_', {', '.join(index_exprs)}) AS voxel_id")


def tile_indices(size: float, names: tuple[str, str] = TILE_COLUMNS) -> list[Column]:
    """Return the indices of the square map tile containing ``x`` and ``y``."""
    return [
        F.expr(f"floor({axis} / {size}D) AS {name}") for axis, name in zip(AXES, names)
    ]


def voxel_district(voxels_per_side: int = 1000) -> Column:
    """Return the key of the square XY block, ``voxels_per_side`` voxels wide, that contains a voxel."""
    return F.concat_ws(
        "_",
        F.floor(F.col("voxel_x") / voxels_per_side),
        F.floor(F.col("voxel_y") / voxels_per_side),
    )
