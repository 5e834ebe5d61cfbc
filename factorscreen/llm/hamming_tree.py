"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A node keeps one vantage point and a radius: fingerprints within the radius
go inside, the others outside.  By the triangle inequality everything within
``reach`` bits of a query lies inside if the query's distance is at most the
radius plus ``reach``, and outside if it is more than the radius less
``reach``, so other branches are never looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Comparisons held in memory at once.
BLOCK_CELLS = 1 << 20


@dataclass
class Node:
    vantage: np.uint64
    radius: int
    inside: Node | int
    outside: Node | int


def build(points: np.ndarray, leaf_size: int, depth: int = 64, reach: int = 0) -> tuple[Node | int, int]:
    """Tree over distinct ``points`` and its number of leaves.

    Leaves are numbered from 0 and hold ``leaf_size`` points or fewer, or lie
    at ``depth``.  With a ``reach``, each radius is the one of the middle half
    that has the fewest points up to ``reach`` bits outside.
    """
    count = 0

    def grow(points: np.ndarray, depth: int) -> Node | int:
        nonlocal count
        if len(points) > leaf_size and depth:
            vantage = points[len(points) // 2]
            away = np.bitwise_count(points ^ vantage)
            radius = int(np.median(away))
            if reach:
                low, high = np.quantile(away, (0.25, 0.75)).astype(int)
                radius = min(range(low, high + 1), key=lambda r: np.count_nonzero((away > r) & (away <= r + reach)))
            near = away <= radius
            if near.all():
                radius -= 1
                near = away <= radius
            return Node(vantage, radius, grow(points[near], depth - 1), grow(points[~near], depth - 1))
        count += 1
        return count - 1

    return grow(points, depth), count


def route(tree: Node | int, points: np.ndarray, reach: int, inward: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, indices of points)`` for each leaf that can hold something
    within ``reach`` bits of the points; reach 0 gives each point's own leaf.

    ``inward`` sends points near a border only from outside to inside.  Two
    points within ``reach`` bits still meet in some leaf: where a border parts
    them, the outer one also goes inside."""
    waiting = [(tree, np.arange(len(points)))]
    while waiting:
        node, index = waiting.pop()
        if not len(index):
            continue
        if isinstance(node, int):
            yield node, index
            continue
        away = np.bitwise_count(points[index] ^ node.vantage).astype(np.int16)
        waiting.append((node.inside, index[away <= node.radius + reach]))
        waiting.append((node.outside, index[away > node.radius - (0 if inward else reach)]))


def spanning_links(points: np.ndarray, reach: int, leaf_size: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever the pairs within ``reach`` bits connect.

    ``points`` are distinct.  Returns ``(point, smallest point of its group)``
    for each point that isn't its group's smallest: as many links as points,
    however many pairs there are.
    """
    points = np.sort(points)
    label = np.arange(len(points))
    tree, _ = build(points, leaf_size)
    members = dict(route(tree, points, 0))
    for leaf, queries in route(tree, points, reach):
        held = members[leaf]
        step = max(1, BLOCK_CELLS // len(held))
        for at in range(0, len(queries), step):
            some = queries[at : at + step]
            close = np.bitwise_count(points[some][:, None] ^ points[held][None, :]) <= reach
            a, b = np.nonzero(close)
            _merge(label, some[a], held[b])
    label = _roots(label, np.arange(len(label)))
    moved = label != np.arange(len(label))
    return points[moved], points[label[moved]]


def _roots(label: np.ndarray, at: np.ndarray) -> np.ndarray:
    root = label[at]
    while (up := label[root]).tobytes() != root.tobytes():
        root = up
    return root


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair ``a[i], b[i]``; a root is its group's smallest."""
    while True:
        x, y = _roots(label, a), _roots(label, b)
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
