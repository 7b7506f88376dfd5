"""A hierarchical index of 64-bit fingerprints for Hamming distance search.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(2015). Adjacent fingerprints in Gray code order share many bits. Each node stores the bits common to its
subtree that no ancestor already stores, so the bit differences along a path sum to the Hamming distance,
and a search can prune a subtree as soon as the partial distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FAN_OUT = 4
VISIT_BATCH_SIZE = 2**14


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit value in the reflected binary Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one depth, with one row per sibling group. Each node covers `span` consecutive fingerprints."""

    masks: np.ndarray
    patterns: np.ndarray
    span: int


class GrayIndex:
    def __init__(self, fingerprints: np.ndarray):
        self._order = np.argsort(gray_rank(fingerprints))
        self._sorted = fingerprints[self._order]
        self.levels: list[TreeLevel] = []
        shared_masks = np.full(len(fingerprints), ~np.uint64(0))
        values = self._sorted
        span = 1
        while len(values) > 1:
            shared_masks = _group_siblings(shared_masks)
            values = _group_siblings(values)
            parent_masks = np.bitwise_and.reduce(
                shared_masks & ~(values ^ values[:, :1]), axis=1
            )
            node_masks = shared_masks & ~parent_masks[:, None]
            self.levels.insert(0, TreeLevel(node_masks, values & node_masks, span))
            shared_masks = parent_masks
            values = values[:, 0]
            span = span * FAN_OUT

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of each fingerprint pair within `max_distance` bits exactly once, in bounded batches.

        Each fingerprint is compared only with its predecessors. The root is skipped because all share its bits.
        """
        count = len(self._sorted)
        stack = (
            [(0, np.arange(count), np.zeros(count, int), np.zeros(count, np.uint8))]
            if self.levels
            else []
        )
        while stack:
            depth, *frontier = stack.pop()
            if len(frontier[0]) > VISIT_BATCH_SIZE:
                stack.append((depth, *(array[VISIT_BATCH_SIZE:] for array in frontier)))
            queries, parents, parent_distances = (
                array[:VISIT_BATCH_SIZE] for array in frontier
            )

            level = self.levels[depth]
            masked = self._sorted[queries, None] & level.masks.take(parents, axis=0)
            distances = (
                np.bitwise_count(masked ^ level.patterns.take(parents, axis=0))
                + parent_distances[:, None]
            ).ravel()
            hits = np.flatnonzero(distances <= max_distance)
            queries = queries[hits // FAN_OUT]
            nodes = parents[hits // FAN_OUT] * FAN_OUT + hits % FAN_OUT
            preceding = np.flatnonzero(nodes * level.span < queries)
            if level.span == 1:
                yield self._order[queries[preceding]], self._order[nodes[preceding]]
            else:
                stack.append(
                    (
                        depth + 1,
                        queries[preceding],
                        nodes[preceding],
                        distances[hits[preceding]],
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Return the lowest index in each fingerprint's connected component, linking pairs within `max_distance` bits."""
        roots = np.arange(len(self._sorted))
        for left, right in self.close_pairs(max_distance):
            while (unmerged := roots[left] != roots[right]).any():
                left = roots[left[unmerged]]
                right = roots[right[unmerged]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
        return roots


def _group_siblings(values: np.ndarray) -> np.ndarray:
    return np.pad(values, (0, -len(values) % FAN_OUT), mode="edge").reshape(-1, FAN_OUT)
