"""Distance searches within one block of points, as run by a task of :mod:`scanmill.operators.block_search`.

Points are arrays of shape (3, n). They are split into small boxes, and distances are computed only between boxes
that are neither entirely outside nor entirely within the search radius. Internally, distances and radii are squared.
"""

import math
from collections.abc import Iterator

import numpy as np

_BOX_POINTS = 96
_LINK_CANDIDATES = 384
_BOXES_PER_MERGE = 32
_SAMPLING_BATCH_SIZE = 2048


class Boxes:
    """Points split at medians into boxes of at most ``_BOX_POINTS``. Iterating yields each box's indices and points."""

    def __init__(self, xyz: np.ndarray):
        boxes, stack = [], [np.arange(xyz.shape[1])]
        while stack:
            box = stack.pop()
            if len(box) <= _BOX_POINTS:
                boxes.append(box)
            else:
                box_xyz = xyz.take(box, axis=1)
                split_index = math.ceil(len(box) / _BOX_POINTS) // 2 * _BOX_POINTS
                stack += np.split(
                    box[
                        box_xyz[np.ptp(box_xyz, axis=1).argmax()].argpartition(
                            split_index
                        )
                    ],
                    [split_index],
                )
        self.xyz = xyz
        self.order = np.concatenate(boxes)
        self.sizes = np.array([len(box) for box in boxes])
        self.starts = self.sizes.cumsum() - self.sizes
        self.low = np.minimum.reduceat(
            xyz.take(self.order, axis=1), self.starts, axis=1
        )
        self.high = np.maximum.reduceat(
            xyz.take(self.order, axis=1), self.starts, axis=1
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (box, self.xyz.take(box, axis=1))
            for box in np.split(self.order, self.starts[1:])
        )

    def members(self, box_mask: np.ndarray) -> np.ndarray:
        sizes = self.sizes[box_mask]
        return self.order[
            np.arange(sizes.sum())
            + (self.starts[box_mask] - sizes.cumsum() + sizes).repeat(sizes)
        ]

    def enclosed(self, query_xyz: np.ndarray, radius_sq: float) -> np.ndarray:
        """Return a mask of the boxes that lie entirely within the radius of every point in ``query_xyz``."""
        low, high = _bounding_box(query_xyz)
        return (
            _squared_norms_in_place(np.maximum(self.high - low, high - self.low))
            <= radius_sq
        )

    def near(
        self, query_xyz: np.ndarray, radius_sq: float, skip: np.ndarray = np.False_
    ) -> np.ndarray:
        """Return the indices of candidate neighbours of ``query_xyz``, excluding the boxes marked in ``skip``."""
        low, high = _bounding_box(query_xyz)
        candidates = self.members(
            (
                _squared_norms_in_place(
                    np.maximum(np.maximum(self.low - high, low - self.high), 0)
                )
                <= radius_sq
            )
            & ~skip
        )
        xyz = self.xyz.take(candidates, axis=1)
        return candidates[
            _squared_norms_in_place(xyz - np.minimum(np.maximum(xyz, low), high))
            <= radius_sq
        ]

    def distances(self, query_xyz: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return _squared_norms_in_place(
            query_xyz[:, :, None] - self.xyz.take(indices, axis=1)[:, None, :]
        )


def count_within(queries: np.ndarray, targets: np.ndarray, radius: float) -> np.ndarray:
    """Count the targets at most ``radius`` away from each query."""
    boxes = Boxes(targets)
    radius_sq = _reach(radius)
    counts = np.zeros(queries.shape[1], np.int64)
    for box, query_xyz in Boxes(queries):
        enclosed = boxes.enclosed(query_xyz, radius_sq)
        in_radius = (
            boxes.distances(query_xyz, boxes.near(query_xyz, radius_sq, enclosed))
            <= radius_sq
        )
        counts[box] = (
            in_radius.sum(axis=1, dtype=np.int32) + boxes.sizes[enclosed].sum()
        )
    return counts


def nearest(
    queries: np.ndarray, targets: np.ndarray, k: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distances to each query's ``k`` nearest targets, and the index of the nearest one.

    Ties go to the lowest index. A target that is missing or beyond ``radius`` has an infinite distance.
    """
    boxes = Boxes(targets)
    max_radius_sq = _reach(radius)
    best_distances = np.full((queries.shape[1], k), np.inf)
    nearest_indices = np.zeros(queries.shape[1], np.int64)
    for box, query_xyz in Boxes(queries):
        # A small initial radius resolves most queries and bounds the search radius for the rest.
        radius_sq = min(max_radius_sq, (np.ptp(query_xyz, axis=1).max() / 5) ** 2)
        while len(box):
            candidates = np.sort(boxes.near(query_xyz, radius_sq))
            if len(candidates):
                distances = boxes.distances(query_xyz, candidates)
                num_neighbours = min(k, len(candidates))
                nearest_indices[box] = candidates[distances.argmin(axis=1)]
                distances.partition(num_neighbours - 1)
                best_distances[box, :num_neighbours] = np.sort(
                    distances[:, :num_neighbours]
                )
            box = box[np.minimum(best_distances[box, -1], max_radius_sq) > radius_sq]
            query_xyz = queries.take(box, axis=1)
            radius_sq = min(max_radius_sq, best_distances[box, -1].max(initial=0))
    return (
        np.where(best_distances <= max_radius_sq, np.sqrt(best_distances), np.inf),
        nearest_indices,
    )


def label_components_within(
    queries: np.ndarray, targets: np.ndarray, radius: float, nodes: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its component, linking query-target pairs at most ``radius`` apart.

    ``nodes`` holds zero-based ids for the queries and then the targets; a point in both sets has the same id in each.
    """
    boxes = Boxes(targets)
    radius_sq = _reach(radius)
    labels = np.arange(nodes.max() + 1)
    query_nodes, target_nodes = np.split(nodes, [queries.shape[1]])
    edges = [np.zeros((2, 0), np.int64)]
    for box, query_xyz in Boxes(queries):
        box_nodes = query_nodes[box]
        candidates = boxes.near(query_xyz, radius_sq)
        while len(candidates):
            sample_slice = slice(0, None, math.ceil(len(candidates) / _LINK_CANDIDATES))
            sample = candidates[sample_slice]
            candidates = np.delete(candidates, sample_slice)
            rows, columns = np.divmod(
                np.flatnonzero(boxes.distances(query_xyz, sample) <= radius_sq),
                len(sample),
            )
            edges.append([box_nodes[rows], target_nodes[sample][columns]])
            if len(candidates) or len(edges) > _BOXES_PER_MERGE:
                labels = merge_labels(labels, *np.concatenate(edges, axis=1))
                edges = edges[:1]
                # In a dense cluster a small sample connects the box to most candidates, which can then be skipped.
                if np.ptp(labels[box_nodes]) == 0:
                    candidates = candidates[
                        labels[target_nodes[candidates]] != labels[box_nodes[0]]
                    ]
    return merge_labels(labels, *np.concatenate(edges, axis=1))


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorised union-find: merge the sets of each pair of nodes, labelling a set by its lowest node."""
    while True:
        left, right = labels[left], labels[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return labels
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def greedy_cover(xyz: np.ndarray, num_candidates: int, spacing: float) -> np.ndarray:
    """Return, for each point, the index of the first selected point closer than ``spacing``, or -1.

    The first ``num_candidates`` points are visited in order, and each is selected unless an earlier selection covers it.
    """
    num_points = xyz.shape[1]
    radius_sq = _reach(math.nextafter(spacing, 0))
    covered_by = np.full(num_points, num_points)
    uncovered = np.arange(num_points)
    while len(batch := uncovered[uncovered < num_candidates][:_SAMPLING_BATCH_SIZE]):
        selected = batch[_select_greedy_samples(xyz.take(batch, axis=1), radius_sq)]
        for point_indices, sample_indices in _pairs_within(
            xyz.take(uncovered, axis=1), xyz.take(selected, axis=1), radius_sq
        ):
            np.minimum.at(
                covered_by, uncovered[point_indices], selected[sample_indices]
            )
        uncovered = uncovered[covered_by[uncovered] == num_points]
    return np.where(covered_by < num_points, covered_by, -1)


def _select_greedy_samples(xyz: np.ndarray, radius_sq: float) -> np.ndarray:
    """Select all points with no earlier undecided neighbour in each round, which equals sequential greedy selection."""
    later, earlier = np.hstack(
        [
            np.array(pairs)[:, pairs[0] > pairs[1]]
            for pairs in _pairs_within(xyz, xyz, radius_sq)
        ]
    )
    covered = np.zeros(xyz.shape[1], bool)
    while len(later):
        covered[later[np.isin(earlier, later, invert=True, kind="table")]] = True
        undecided = ~(covered[later] | covered[earlier])
        later = later[undecided]
        earlier = earlier[undecided]
    return ~covered


def _pairs_within(
    queries: np.ndarray, targets: np.ndarray, radius_sq: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    boxes = Boxes(targets)
    for box, query_xyz in boxes if queries is targets else Boxes(queries):
        candidates = boxes.near(query_xyz, radius_sq)
        rows, columns = np.nonzero(boxes.distances(query_xyz, candidates) <= radius_sq)
        yield box[rows], candidates[columns]


def _reach(radius: float) -> float:
    """Return the largest float whose square root is at most ``radius``, so squared distances compare like distances."""
    radius_sq = radius * radius
    while math.sqrt(next_float := math.nextafter(radius_sq, math.inf)) <= radius:
        radius_sq = next_float
    return radius_sq


def _bounding_box(xyz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return xyz.min(axis=1, keepdims=True), xyz.max(axis=1, keepdims=True)


def _squared_norms_in_place(offsets: np.ndarray) -> np.ndarray:
    """Return squared norms, overwriting ``offsets``. Used for both bounds and distances so they round consistently."""
    x, y, z = np.square(offsets, out=offsets)
    x += y
    x += z
    return x
