"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node partitions fingerprints by their distance to a vantage point. By the triangle inequality, two
fingerprints within r bits of each other differ by at most r in that distance, so a pair can cross
the node's boundary only if both lie within r of it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ALL_BITS = np.uint64(2**64 - 1)
_VANTAGE_TRIALS = 4
_LEAF_PAIRS = 1 << 17


class HammingMetric(NamedTuple):
    """Hamming distance restricted to the bits in `mask`, with search radius `reach`."""

    mask: np.uint64
    reach: int


class _Split(NamedTuple):
    """A node's boundary: the sphere of `radius` around `vantage`."""

    metric: HammingMetric
    vantage: np.uint64
    radius: int

    def beyond(self, points: np.ndarray) -> np.ndarray:
        """Return each point's signed distance to the boundary; 0 or less means inside."""
        return (
            np.bitwise_count((points ^ self.vantage) & self.metric.mask).view(np.int8)
            - self.radius
        )


def covering_metrics(max_distance: int) -> list[HammingMetric]:
    """Build metrics on disjoint bits so that any pair within `max_distance` matches at least one.

    Distances over all 64 bits concentrate around 32, so a search radius of 4 puts two thirds of the
    fingerprints near every boundary. A few trees with radius 1 have far less overlap between branches.
    """
    num_masks = max_distance // 2 + 1
    masks = [
        np.uint64(sum(1 << bit for bit in range(offset, 64, num_masks)))
        for offset in range(num_masks)
    ]
    return [HammingMetric(mask, 1) for mask in masks[:-1]] + [
        HammingMetric(masks[-1], max_distance % 2)
    ]


class VantageTree:
    """A tree for finding pairs within both `max_distance` bits and the search radius of `metric`.

    The upper levels are fitted to `sample`, with at most `leaf_size` sampled fingerprints per leaf,
    and each leaf is a shard. The root is node 1, and node n has children 2n (inside its boundary)
    and 2n + 1 (outside). The lower levels are built within each shard.
    """

    def __init__(
        self,
        sample: np.ndarray,
        leaf_size: int,
        metric: HammingMetric,
        max_distance: int,
    ):
        # Fall back to all 64 bits to split fingerprints that are identical under the metric's mask.
        self._metrics = (metric, HammingMetric(_ALL_BITS, max_distance))
        self._max_distance = max_distance
        self._splits: dict[int, _Split] = {}
        stack = [(1, sample)]
        rng = np.random.default_rng(0)
        while stack:
            node, points = stack.pop()
            if len(points) > leaf_size and node < 2**61:
                self._splits[node] = split = self._split(points, rng)
                inside = split.beyond(points) <= 0
                stack += [(2 * node, points[inside]), (2 * node + 1, points[~inside])]

    def route(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's id, its primary points, and replicas that may have a neighbour in it.

        A pair only needs to share one shard, so where their paths diverge only the inner point is
        replicated.
        """
        stack = [(1, points, points[:0])]
        while stack:
            node, primaries, replicas = stack.pop()
            if not len(primaries) + len(replicas):
                continue
            if node not in self._splits:
                yield node, primaries, replicas
                continue
            split = self._splits[node]
            primary_dist = split.beyond(primaries)
            replica_dist = split.beyond(replicas)
            margin = split.metric.reach
            outer_replicas = np.concatenate(
                [
                    replicas[replica_dist > -margin],
                    primaries[(primary_dist <= 0) & (primary_dist > -margin)],
                ]
            )
            stack.append(
                (
                    2 * node,
                    primaries[primary_dist <= 0],
                    replicas[replica_dist <= margin],
                )
            )
            stack.append((2 * node + 1, primaries[primary_dist > 0], outer_replicas))

    def spanning_links(
        self, primaries: np.ndarray, replicas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return at most one edge per fingerprint, preserving the connectivity of a shard's close pairs.

        Queries traverse the shard's tree as a batch, pruning branches that the triangle inequality
        rules out or that are already connected.
        """
        points = np.concatenate([primaries, replicas])
        union_find = _UnionFind(len(points))
        rng = np.random.default_rng(0)
        stack = [(np.arange(len(primaries)), np.arange(len(points)))]
        while stack:
            members, queries = stack.pop()
            if len(members) * len(queries) <= _LEAF_PAIRS or len(members) == 1:
                is_close = (
                    np.bitwise_count(points[members, None] ^ points[queries])
                    <= self._max_distance
                )
                rows, columns = np.divmod(
                    np.flatnonzero(is_close), max(len(queries), 1)
                )
                union_find.join(members[rows], queries[columns])
            elif np.ptp(union_find.roots(np.concatenate([members, queries]))):
                split = self._split(points[members], rng)
                member_dist = split.beyond(points[members])
                query_dist = split.beyond(points[queries])
                stack.append(
                    (
                        members[member_dist <= 0],
                        queries[query_dist <= split.metric.reach],
                    )
                )
                stack.append(
                    (
                        members[member_dist > 0],
                        queries[query_dist > -split.metric.reach],
                    )
                )
        roots = points[union_find.roots(np.arange(len(points)))]
        return points[roots != points], roots[roots != points]

    def _split(self, points: np.ndarray, rng: np.random.Generator) -> _Split:
        """Return the most balanced of a few random splits. Requires at least two distinct points."""
        metric = next(
            metric for metric in self._metrics if np.ptp(points & metric.mask)
        )
        candidates = []
        for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIALS)]:
            inside_counts = np.cumsum(
                np.bincount(_Split(metric, vantage, 0).beyond(points))
            )
            imbalance = np.abs(2 * inside_counts - len(points))
            candidates.append(
                (imbalance.min(), _Split(metric, vantage, int(imbalance.argmin())))
            )
        return min(candidates)[1]


class _UnionFind:
    """Vectorised union-find over array indices."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[nodes] = roots = parents
        return roots

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := left != right).any():
            left = self.roots(left[unmerged])
            right = self.roots(right[unmerged])
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
