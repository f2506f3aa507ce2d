"""A hierarchical index for Hamming distance search over fingerprints sorted in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray code order share many bits. Each node stores the bits common to its subtree as a mask and a pattern,
so a single comparison of two nodes gives a lower bound on the distance between their fingerprints.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from scanmill.llm.arrays import sizes_to_offsets, concat_ranges

_PAIR_BATCH_SIZE = 1 << 15


class _TreeLevel(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    last_child: np.ndarray | None = None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """A forest of binary trees over unsigned fingerprints, all searched together.

    Each tree indexes one consecutive group of fingerprints, with group lengths given by ``sizes``.
    """

    def __init__(self, fingerprints: np.ndarray, sizes: np.ndarray):
        self._order = np.lexsort(
            (gray_rank(fingerprints), np.repeat(np.arange(len(sizes)), sizes))
        )
        self._levels = [
            _TreeLevel(~np.zeros_like(fingerprints), fingerprints[self._order])
        ]
        self.comparisons = 0
        while sizes.max() > 1:
            level = self._levels[-1]
            offsets = sizes_to_offsets(sizes)
            sizes = (sizes + 1) // 2
            first = concat_ranges(offsets[:-1], sizes, step=2)
            last = np.minimum(first + 1, np.repeat(offsets[1:] - 1, sizes))
            common_mask = (
                level.mask[first]
                & level.mask[last]
                & ~(level.pattern[first] ^ level.pattern[last])
            )
            self._levels.append(
                _TreeLevel(common_mask, level.pattern[first] & common_mask, first, last)
            )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of fingerprints in the same tree that differ in at most ``max_distance`` bits.

        Results come in bounded batches. The search traverses node pairs top-down and prunes a pair, along with its
        subtrees, as soon as its partial distance exceeds ``max_distance``.
        """
        roots = np.arange(len(self._levels[-1].mask))
        stack = [(len(self._levels) - 1, roots, roots, np.zeros(len(roots), np.uint8))]
        while stack:
            height, left, right, distances = stack.pop()
            if height == 0:
                yield self._order[left[left != right]], self._order[
                    right[left != right]
                ]
                continue
            child_pairs = self._descend(height, left, right, distances, max_distance)
            for start in range(0, len(child_pairs[0]), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        *(
                            column[start : start + _PAIR_BATCH_SIZE]
                            for column in child_pairs
                        ),
                    )
                )

    def _descend(
        self,
        height: int,
        left: np.ndarray,
        right: np.ndarray,
        distances: np.ndarray,
        max_distance: int,
    ) -> list[np.ndarray]:
        """Return the child pairs still within ``max_distance`` after counting bits not compared at the parent level."""
        parent_level = self._levels[height]
        child_level = self._levels[height - 1]
        unchecked_bits = ~(parent_level.mask[left] & parent_level.mask[right])

        def iter_children(nodes: np.ndarray) -> Iterator[tuple]:
            first = parent_level.first_child[nodes]
            last = parent_level.last_child[nodes]
            for child, exists in ((first, True), (last, last != first)):
                yield child, exists, child_level.mask[
                    child
                ] & unchecked_bits, child_level.pattern[child]

        candidates = []
        for lhs, rhs in product(iter_children(left), iter_children(right)):
            (left_idx, left_exists, left_mask, left_bits), (
                right_idx,
                right_exists,
                right_mask,
                right_bits,
            ) = (lhs, rhs)
            totals = distances + np.bitwise_count(
                (left_bits ^ right_bits) & left_mask & right_mask
            )
            in_range = np.flatnonzero(
                (totals <= max_distance)
                & (left_idx <= right_idx)
                & left_exists
                & right_exists
            )
            candidates.append(
                (left_idx[in_range], right_idx[in_range], totals[in_range])
            )
            self.comparisons += len(totals)
        return [np.concatenate(column) for column in zip(*candidates)]
