"""A multiway tree over vectors that knows how far each split point is from its siblings' subtrees.

A node has up to ``FANOUT`` split points; a vector belongs to the subtree of the
nearest one, so subtrees are separated by hyperplanes (Brin's GNAT, 1995).  For
each split point the node stores the smallest and largest distance to the vectors
of every subtree.  A search for vectors at certain distances from a query measures
the query's distances to the split points and skips each subtree for which some
split point's range can't meet them.

The split points come from a bounded sample; the ranges must cover all vectors.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
LEVELS = 2
# Keeps rounding from ruling out a subtree.
SLACK = 1e-6


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    a, b = a.astype(float), b.astype(float)
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] - 2 * (a @ b.T) + (b ** 2).sum(1), 0))


def spread_out(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors of a sample, each the farthest from those before it."""
    chosen = [0]
    nearest = distances(sample, sample[:1])[:, 0]
    while len(chosen) < count and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
        nearest[chosen] = 0
    return sample[chosen]


class Tree:
    """Split points by node; a node is named by the numbers of the subtrees that lead to it."""

    def __init__(self, sample: np.ndarray):
        self.points: dict[tuple[int, ...], np.ndarray] = {}
        self.ranges: dict[tuple[int, ...], np.ndarray] = {}
        self._split((), sample)

    def _split(self, node: tuple[int, ...], sample: np.ndarray) -> None:
        points = self.points[node] = spread_out(sample, FANOUT)
        if len(node) + 1 < LEVELS:
            own = distances(sample, points).argmin(1)
            for child in range(len(points)):
                members = sample[own == child]
                self._split((*node, child), members if len(members) else points[child:child + 1])

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each vector, as a number for each level, and its distances to the split points on the way."""
        path = np.zeros((len(vectors), LEVELS), np.int64)
        passed = np.zeros((len(vectors), LEVELS, FANOUT))
        for node, points in sorted(self.points.items(), key=lambda item: len(item[0])):
            here = np.flatnonzero((path[:, :len(node)] == node).all(1))
            found = distances(vectors[here], points)
            passed[here, len(node), :len(points)] = found
            path[here, len(node)] = found.argmin(1)
        return path, passed

    def set_ranges(self, leaves: list[tuple[tuple[int, ...], np.ndarray, np.ndarray]]) -> None:
        """Take the least and greatest distances of each leaf's vectors to the split points on their way."""
        for node, points in self.points.items():
            ranges = self.ranges[node] = np.tile([np.inf, -np.inf], (len(points), len(points), 1))
            for path, least, greatest in leaves:
                if path[:len(node)] == node:
                    subtree, level = ranges[:, path[len(node)]], len(node)
                    subtree[:, 0] = np.minimum(subtree[:, 0], least[level, :len(points)])
                    subtree[:, 1] = np.maximum(subtree[:, 1], greatest[level, :len(points)])

    def measure(self, vectors: np.ndarray, node: tuple[int, ...]) -> np.ndarray:
        """Distances of vectors to the split points of one node."""
        return distances(vectors, self.points[node])

    def may_hold(self, leaf: tuple[int, ...], measured: dict[tuple[int, ...], np.ndarray], nearest: np.ndarray,
                 farthest: np.ndarray) -> np.ndarray:
        """Which queries can have vectors in ``leaf`` at distances from ``nearest`` to ``farthest``.

        ``measured`` has the queries' distances to the split points of every node.
        """
        alive = np.ones(len(nearest), bool)
        for level in range(LEVELS):
            node = leaf[:level]
            least, greatest = self.ranges[node][:, leaf[level]].T
            away = measured[node]
            slack = SLACK * (1 + away + greatest)
            alive &= (np.maximum(away - greatest, least - away) <= farthest[:, None] + slack).all(1)
            alive &= (away + greatest >= nearest[:, None] - slack).all(1)
        return alive
