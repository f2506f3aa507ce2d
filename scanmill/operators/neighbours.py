"""Exact neighbour searches over a whole map.

Points with identical coordinates are deduplicated into one *position*, and dense cubes are subdivided. A region can
still be too dense for one task, so each search has an exact fast path that avoids pairwise comparisons within it.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanmill.functions.grid import VOXEL_COLUMNS, voxel_indices
from scanmill.functions.numeric import AXES
from scanmill.operators import block_math
from scanmill.operators.block_search import (
    MAX_BLOCK_POINTS,
    BlockSearch,
    Points,
    with_search_roles,
)
from scanmill.operators.components import connected_components
from scanmill.operators.lanes import BlockBuckets
from scanmill.operators.skew import skew_join
from scanmill.operators.validation import deduplicate_points
from scanmill.workspace import materialize, materialize_table

# Below this threshold, a smaller radius no longer helps to split up dense regions of real measurements.
_MIN_RADIUS = 1e-6


class DistinctPositions:
    """Points deduplicated by coordinates. ``rows`` has ``x``, ``y``, ``z`` and the minimum ``point_id`` as ``id``."""

    def __init__(self, points: DataFrame):
        self._points = points.select("point_id", *AXES)
        aggregates = (
            F.expr("min(point_id) AS id"),
            F.expr("min(point_id) < max(point_id) AS is_shared"),
        )
        self._grouped = materialize(self._points.groupBy(*AXES).agg(*aggregates))
        self.rows = self._grouped.drop("is_shared")

    def to_points(self, results: DataFrame) -> DataFrame:
        """Expand results keyed by position ``id`` to one row per ``point_id``.

        ``results`` is read twice, so materialize it first. Only the few points that share a position need a join;
        every other point already has its position's id.
        """
        shared_positions = materialize_table(
            results.drop(*AXES).join(
                self._grouped.filter("is_shared").drop("is_shared"), "id"
            )
        )
        coincident_points = deduplicate_points(
            skew_join(self._points, shared_positions, AXES)
            .filter("point_id != id")
            .drop("id")
        )
        representatives = results.withColumnRenamed("id", "point_id")
        return representatives.union(coincident_points.select(*representatives.columns))


def count_neighbours(
    positions: DataFrame, radius: float, max_points: int = MAX_BLOCK_POINTS
) -> DataFrame:
    """Return each ``id`` with ``neighbours``, the number of other positions at most ``radius`` away."""

    def count_in_radius(queries: Points, targets: Points) -> dict:
        return {
            "id": queries.ids,
            "found": block_math.count_within(queries.xyz, targets.xyz, radius),
        }

    search = BlockSearch(count_in_radius, "id bigint, found bigint", radius, max_points)
    counts, dense_blocks = search.in_cubes(with_search_roles(positions))
    if dense_blocks is not None:
        counts = counts.union(
            search.in_lanes(dense_blocks, _count_enclosed)
            .groupBy("id")
            .agg(F.sum("found"))
        )
    return counts.selectExpr("id", "found - 1 AS neighbours")


def _count_enclosed(lanes: BlockBuckets, pairs: DataFrame) -> DataFrame:
    target_counts = pairs.groupBy("query_lane").agg(F.sum("target_size").alias("found"))
    return lanes.with_members(target_counts, "query").select("id", "found")


def nearest_distances(
    positions: DataFrame, k: int, radius: float, max_points: int = MAX_BLOCK_POINTS
) -> DataFrame:
    """Return each position with sorted ``distances`` to its ``k`` nearest neighbours; infinite beyond ``radius``."""
    including_self = _nearest_distances(
        with_search_roles(positions), k + 1, radius, max_points
    )
    return including_self.withColumn("distances", F.slice("distances", 2, k))


def _nearest_distances(
    points: DataFrame, k: int, radius: float, max_points: int
) -> DataFrame:
    """Compute k-NN distances. Dense blocks try a much smaller radius first, which resolves nearly all their queries."""

    def compute_distances(queries: Points, targets: Points) -> dict:
        distances, _ = block_math.nearest(queries.xyz, targets.xyz, k, radius)
        distance_lists = pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * k, distances.ravel()
        )
        return {
            "id": queries.ids,
            **dict(zip(AXES, queries.xyz)),
            "distances": distance_lists,
        }

    schema = "id bigint, x double, y double, z double, distances array<double>"
    search = BlockSearch(compute_distances, schema, radius, max_points)
    results, dense_blocks = search.in_cubes(points, sides_in_radii=[24])
    if dense_blocks is None:
        return results
    if radius > _MIN_RADIUS:
        small_radius_results = _nearest_distances(
            dense_blocks, k, radius / 10, max_points
        )
        resolved = materialize(
            small_radius_results.filter(F.array_max("distances") <= radius)
        )
        unresolved = (
            dense_blocks.filter("is_query")
            .join(resolved, "id", "left_anti")
            .withColumn("is_target", F.lit(False))
        )
        results = results.union(resolved)
        dense_blocks = dense_blocks.withColumn("is_query", F.lit(False)).unionByName(
            materialize(unresolved)
        )
    k_smallest = F.slice(F.sort_array(F.flatten(F.collect_list("distances"))), 1, k)
    return results.union(
        search.in_lanes(dense_blocks).groupBy("id", *AXES).agg(k_smallest)
    )


def find_nearest_target(
    queries: DataFrame,
    targets: DataFrame,
    radius: float,
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Return the ``id``, ``distance`` and nearest ``target`` for each query that has a target within ``radius``.

    Ties are broken by lowest target id. Intended for cases where one of the two sides is sparse.
    """

    def find_nearest(block_queries: Points, block_targets: Points) -> dict:
        distances, nearest_indices = block_math.nearest(
            block_queries.xyz, block_targets.xyz, 1, radius
        )
        has_match = np.isfinite(distances[:, 0])
        return {
            "id": block_queries.ids[has_match],
            "distance": distances[has_match, 0],
            "target": block_targets.ids[nearest_indices[has_match]],
        }

    search = BlockSearch(
        find_nearest, "id bigint, distance double, target bigint", radius, max_points
    )
    matches, dense_blocks = search.in_cubes(
        with_search_roles(queries, is_target=False).union(
            with_search_roles(targets, is_query=False)
        )
    )
    if dense_blocks is None:
        return matches
    dense_matches = (
        search.in_lanes(dense_blocks)
        .groupBy("id")
        .agg(F.min(F.struct("distance", "target")).alias("best"))
    )
    return matches.union(dense_matches.select("id", "best.*"))


def link_neighbours(
    positions: DataFrame,
    radius: float,
    group_cols: Sequence[str] = (),
    max_points: int = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Label each ``id`` with its connected ``component``: the lowest id reachable in hops of at most ``radius``.

    Only positions with equal values in ``group_cols`` are linked. Each task finds the local components of its blocks.
    A position in two local components connects them, and only this small graph is resolved across the cluster.
    """

    def label_components(queries: Points, targets: Points) -> dict:
        ids, nodes = np.unique(
            np.concatenate([queries.ids, targets.ids]), return_inverse=True
        )
        return {
            "id": ids,
            "piece": ids[
                block_math.label_components_within(
                    queries.xyz, targets.xyz, radius, nodes
                )
            ],
        }

    search = BlockSearch(
        label_components, "id bigint, piece bigint", radius, max_points
    )
    local_labels, dense_blocks = search.in_cubes(
        with_search_roles(positions, within=group_cols)
    )
    local_labels = materialize(
        local_labels
        if dense_blocks is None
        else local_labels.union(_link_dense_blocks(search, dense_blocks))
    )
    label_bounds = materialize(
        local_labels.groupBy("id").agg(
            F.min("piece").alias("node"), F.max("piece").alias("highest")
        )
    )
    edges = local_labels.join(label_bounds.filter("node != highest"), "id").selectExpr(
        "node", "piece AS other"
    )
    labelled = skew_join(label_bounds, connected_components(edges), ["node"], "left")
    return labelled.selectExpr("id", "nvl(component, node) AS component")


def _link_dense_blocks(search: BlockSearch, dense_blocks: DataFrame) -> DataFrame:
    """Find each block's largest component from one position per small voxel, then query only the positions outside it.

    All positions in such a voxel are within the radius of each other, and a block has a bounded number of voxels.
    Edges are undirected, so any edge leaving the largest component is found from its other endpoint.
    """
    label_components = search.search

    def find_largest_component(voxels: pa.Table) -> pa.Table:
        voxels = voxels.sort_by("id")
        labels, label_indices = np.unique(
            label_components(Points.of(voxels), Points.of(voxels))["piece"],
            return_inverse=True,
        )
        largest_index = np.bincount(
            label_indices, voxels["positions"].to_numpy()
        ).argmax()
        member_voxels = voxels.select(["block", *VOXEL_COLUMNS]).filter(
            label_indices == largest_index
        )
        return member_voxels.append_column(
            "piece", pa.array(np.full(len(member_voxels), labels[largest_index]))
        )

    voxelized = dense_blocks.select("*", *voxel_indices(search.radius / 4))
    voxel_keys = ["block", *VOXEL_COLUMNS]
    voxels = voxelized.groupBy(*voxel_keys).agg(
        F.min(F.struct("id", *AXES)).alias("first"), F.count("*").alias("positions")
    )
    schema = ", ".join(f"{name} bigint" for name in (*voxel_keys, "piece"))
    labelled_voxels = (
        voxels.select(*voxel_keys, "first.*", "positions")
        .groupBy("block")
        .applyInArrow(find_largest_component, schema)
    )
    points = skew_join(
        voxelized, materialize_table(labelled_voxels), voxel_keys, "left"
    )
    labelled_points = points.select("id", "piece").dropna()
    return labelled_points.union(
        search.in_lanes(
            points.withColumn("is_query", F.isnull("piece")), _link_enclosed
        )
    )


def _link_enclosed(lanes: BlockBuckets, pairs: DataFrame) -> DataFrame:
    """Merge each enclosed bucket pair into one component.

    Each point is linked to its bucket's minimum id, and both minimum ids are linked to the lower of the two.
    """
    label_dfs = [
        pairs.selectExpr(
            "explode(array(query_id, target_id)) AS id",
            "least(query_id, target_id) AS piece",
        )
    ]
    for role in ("query", "target"):
        bucket_labels = pairs.selectExpr(
            f"{role}_lane", f"{role}_id AS piece"
        ).distinct()
        label_dfs.append(lanes.with_members(bucket_labels, role).select("id", "piece"))
    return reduce(DataFrame.union, label_dfs)
