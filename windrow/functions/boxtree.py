"""A k-d tree in flat arrays, searched for a whole batch of points at once inside a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_OPEN_PAIRS = 1 << 14


class BoxTree(NamedTuple):
    """A complete binary tree of bounding boxes: node 1 is the root, and node n has the children 2n and 2n + 1.

    ``lows`` and ``highs`` are indexed ``[axis, node]``; ``members`` lists the items of each leaf.
    """

    lows: np.ndarray
    highs: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, lows: np.ndarray, highs: np.ndarray, leaf_size: int) -> BoxTree:
        """Over one box per row (a point if ``lows`` is ``highs``). Some items are repeated to fill the leaves."""
        depth = max(0, math.ceil(math.log2(len(lows) / leaf_size)))
        members = np.resize(
            np.arange(len(lows)), (1, math.ceil(len(lows) / 2**depth) * 2**depth)
        )
        for _ in range(depth):
            corners = lows.T[:, members]
            along_widest = corners[
                np.ptp(corners, axis=2).argmax(axis=0), np.arange(len(members))
            ]
            halves = np.argpartition(along_widest, members.shape[1] // 2, axis=1)
            members = np.take_along_axis(members, halves, axis=1).reshape(
                2 * len(members), -1
            )
        return cls(
            _reduce_node_bounds(np.minimum, lows.T[:, members]),
            _reduce_node_bounds(np.maximum, highs.T[:, members]),
            np.sort(members),
        )

    @property
    def depth(self) -> int:
        return len(self.members).bit_length() - 1

    def by_leaf(self, items: np.ndarray) -> np.ndarray:
        """The items' values indexed ``[axis, leaf, member]``."""
        return np.ascontiguousarray(items.T[:, self.members])

    def _squared_gaps(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        total = np.zeros(len(nodes))
        for values, lows, highs in zip(points.T, self.lows, self.highs):
            value = values[rows]
            total += np.square(
                value - np.minimum(np.maximum(value, lows[nodes]), highs[nodes])
            )
        return total

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """For each point, the leaf reached by always taking the nearer child."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            left = 2 * nodes
            nodes = left + (
                self._squared_gaps(points, rows, left + 1)
                < self._squared_gaps(points, rows, left)
            )
        return nodes - len(self.members)

    def leaves_within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (rows, leaves) for every leaf within a point's radius, in pieces of bounded size.

        The caller may shrink ``squared_radii`` between pieces.
        """
        pending = [(np.arange(len(points)), np.ones(len(points), dtype=np.int64))]
        while pending:
            rows, nodes = pending.pop()
            near = self._squared_gaps(points, rows, nodes) <= squared_radii[rows]
            rows, nodes = rows[near], nodes[near]
            if len(nodes) and nodes[0] >= len(self.members):
                yield rows, nodes - len(self.members)
                continue
            rows = rows.repeat(2)
            nodes = (2 * nodes[:, None] + (0, 1)).ravel()
            for start in range(0, len(rows), _MAX_OPEN_PAIRS):
                pending.append(
                    (
                        rows[start : start + _MAX_OPEN_PAIRS],
                        nodes[start : start + _MAX_OPEN_PAIRS],
                    )
                )


def _reduce_node_bounds(combine: np.ufunc, leaf_items: np.ndarray) -> np.ndarray:
    """One corner per node, from the corners ``[axis, leaf, item]``."""
    levels = [combine.reduce(leaf_items, axis=2)]
    while levels[0].shape[1] > 1:
        levels.insert(0, combine(levels[0][:, ::2], levels[0][:, 1::2]))
    return np.ascontiguousarray(np.hstack([levels[0], *levels]))


def nearest_items(
    tree: BoxTree, items: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each point, the nearest item and its distance.

    The first of equally near items wins. A point that is not finite is infinitely far from all of them.
    """
    return nearest_items_by_leaf(tree, tree.by_leaf(items), points)


def nearest_items_by_leaf(
    tree: BoxTree, leaf_values: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``nearest_items`` for items that are laid out ``by_leaf``. Only the leaves near the points are read."""
    points = np.where(np.isnan(points), np.inf, points)
    best = np.full(len(points), tree.members.size)
    best_squares = np.full(len(points), np.inf)

    def visit(rows: np.ndarray, leaves: np.ndarray) -> None:
        squares = sum(
            np.square(values[leaves] - axis[rows, None])
            for axis, values in zip(points.T, leaf_values)
        )
        places = squares.argmin(axis=1)
        found = tree.members[leaves, places]
        found_squares = squares[np.arange(len(rows)), places]
        best[rows[found_squares < best_squares[rows]]] = tree.members.size
        np.minimum.at(best_squares, rows, found_squares)
        wins = found_squares == best_squares[rows]
        np.minimum.at(best, rows[wins], found[wins])

    visit(np.arange(len(points)), tree.home_leaves(points))
    for rows, leaves in tree.leaves_within(points, best_squares):
        visit(rows, leaves)
    return best, np.sqrt(best_squares)
