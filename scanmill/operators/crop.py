"""Crop the point cloud to many regions at once.

Each region is indexed by the grid cells that its bounding box overlaps. Points are equi-joined to regions on the
cell key, and the exact containment test runs only on those candidate pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import tile_indices
from scanmill.functions.numeric import AXES, is_finite, squared_norm
from scanmill.functions.rules import DEFAULT_RULES, PointRules
from scanmill.operators.validation import valid_points
from scanmill.workspace import materialize_table

CELL_SIZE = 2.0

_CELL_KEYS = ("cell_x", "cell_y")
_ROUNDING_MARGIN = 1e-6

_IS_POLYGON = """shape = 'polygon' AND size(outline) >= 3
    AND forall(outline, corner -> abs(corner.x) < double('inf') AND abs(corner.y) < double('inf'))"""
# Orient each edge from its lower endpoint (foot) to its upper one (head), so winding order does not matter.
_EDGES = """zip_with(outline, slice(outline, 2, size(outline)) || slice(outline, 1, 1),
    (a, b) -> if(a.y <= b.y, struct(a AS foot, b AS head), struct(b AS foot, a AS head)))"""
# Positive if the point lies left of the edge, and zero if it is collinear with the edge.
_CROSS_PRODUCT = (
    "(e.head.x - e.foot.x) * (y - e.foot.y) - (e.head.y - e.foot.y) * (x - e.foot.x)"
)
# Ray casting: each edge crossing toggles the result. A point on an edge gives null, which propagates and counts as inside.
_IN_POLYGON = f"""aggregate(edges, false, (inside, e) -> CASE
    WHEN y < e.foot.y OR y > e.head.y THEN inside
    WHEN x BETWEEN least(e.foot.x, e.head.x) AND greatest(e.foot.x, e.head.x) AND {_CROSS_PRODUCT} = 0 THEN NULL
    ELSE inside != (y < e.head.y AND {_CROSS_PRODUCT} > 0) END) IS NOT FALSE"""


def crop_to_solids(
    points: DataFrame,
    regions: DataFrame,
    rules: PointRules = DEFAULT_RULES,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the valid points in or on each box and sphere. A region with invalid bounds matches no points."""
    is_box = (F.col("shape") == "box") & is_finite(
        *(f"box_{bound}.{axis}" for bound in ("min", "max") for axis in AXES)
    )
    is_sphere = F.expr("shape = 'sphere' AND radius >= 0") & is_finite(
        "radius", "centre.x", "centre.y", "centre.z"
    )
    solids = regions.filter(is_box | is_sphere).withColumn("is_box", is_box)
    for axis in "xy":
        min_sql = f"if(is_box, box_min.{axis}, centre.{axis} - radius)"
        max_sql = f"if(is_box, box_max.{axis}, centre.{axis} + radius)"
        solids = _explode_cells(solids, axis, min_sql, max_sql, rules, cell_size)
    in_box = " AND ".join(
        f"{axis} BETWEEN box_min.{axis} AND box_max.{axis}" for axis in AXES
    )
    in_sphere = squared_norm(
        *(F.expr(f"{axis} - centre.{axis}") for axis in AXES)
    ) <= squared_norm("radius")
    is_inside = F.when(F.col("is_box"), F.expr(in_box)).otherwise(in_sphere)
    return _join_points_to_regions(
        valid_points(points, rules), solids, is_inside, cell_size
    )


def crop_to_polygons(
    points: DataFrame,
    regions: DataFrame,
    rules: PointRules = DEFAULT_RULES,
    cell_size: float = CELL_SIZE,
) -> DataFrame:
    """Return the valid points, at any height, on the boundary of each polygon or inside it by the even-odd rule.

    The test casts a ray in the positive ``x`` direction, so each cell keeps only the edges that its rays can intersect.
    """
    size_sql = f"{cell_size}D"
    polygons = regions.filter(_IS_POLYGON).selectExpr(
        "region_id", "outline", f"{_EDGES} AS edges"
    )
    grid_rows = _explode_cells(
        polygons, "y", "array_min(outline.y)", "array_max(outline.y)", rules, cell_size
    ).selectExpr(
        "region_id",
        "cell_y",
        f"filter(edges, e -> e.foot.y / {size_sql} < cell_y + 1 AND e.head.y / {size_sql} >= cell_y) AS edges",
    )
    endpoint_xs = "edges.foot.x || edges.head.x"
    cells = _explode_cells(
        grid_rows,
        "x",
        f"array_min({endpoint_xs})",
        f"array_max({endpoint_xs})",
        rules,
        cell_size,
    ).selectExpr(
        "region_id",
        *_CELL_KEYS,
        f"filter(edges, e -> greatest(e.foot.x, e.head.x) / {size_sql} >= cell_x) AS edges",
    )
    return _join_points_to_regions(
        valid_points(points, rules), cells, F.expr(_IN_POLYGON), cell_size
    )


def _explode_cells(
    regions: DataFrame,
    axis: str,
    min_sql: str,
    max_sql: str,
    rules: PointRules,
    cell_size: float,
) -> DataFrame:
    """Return one row per cell along ``axis`` between the bounds, clamped to the map to cap the cost of huge regions."""
    low, high = getattr(rules, axis)
    start = F.greatest(F.expr(min_sql) - _ROUNDING_MARGIN, F.lit(low))
    end = F.least(F.expr(max_sql) + _ROUNDING_MARGIN, F.lit(high))
    cells = F.when(
        start <= end, F.sequence(F.floor(start / cell_size), F.floor(end / cell_size))
    )
    if existing_keys := [name for name in _CELL_KEYS if name in regions.columns]:
        # Repartition before exploding the second axis, so a huge region is spread across tasks.
        regions = regions.repartition(
            regions.sparkSession.sparkContext.defaultParallelism,
            "region_id",
            *existing_keys,
        )
    return regions.filter(f"{min_sql} IS NOT NULL").withColumn(
        f"cell_{axis}", F.explode(cells)
    )


def _join_points_to_regions(
    points: DataFrame, cells: DataFrame, is_inside: Column, cell_size: float
) -> DataFrame:
    """Join points to the regions that contain them.

    The cells are materialised first, since Spark would otherwise estimate their size from the unexploded regions.
    """
    keyed_points = points.select(
        "point_id", *AXES, *tile_indices(cell_size, _CELL_KEYS)
    )
    candidates = keyed_points.join(
        materialize_table(cells.drop("outline", "shape")), list(_CELL_KEYS)
    )
    return (
        candidates.filter(is_inside)
        .select("region_id", "point_id", *AXES)
        .dropDuplicates(["region_id", "point_id"])
    )
