"""Metric trees built middle-out from anchors, for exact k-means assignment.

Anchors are placed one after another on the point farthest from its own anchor, and
each takes the points nearer to it.  The anchors' balls are then merged pairwise upwards
and divided by anchors of their own downwards.  Every ball caches the number and sum of
its points, so a ball that lies wholly nearest to one centre is assigned in one step.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

#: Balls with at most this many points aren't divided.
LEAF_POINTS = 160


class Tree(NamedTuple):
    """Points in an order in which every ball is one stretch, and the balls, the root last."""

    points: np.ndarray
    places: np.ndarray
    pivots: np.ndarray
    radii: np.ndarray
    totals: np.ndarray
    stretches: np.ndarray
    children: np.ndarray


class Ball(NamedTuple):
    """A ball while the tree grows: its number, pivot, radius and points."""

    number: int
    pivot: np.ndarray
    radius: float
    rows: np.ndarray


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean length of each row."""
    return np.sqrt((vectors * vectors).sum(1))


def anchor_owners(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point, for at most ``count`` anchors."""
    chosen, owner, distance = [0], np.zeros(len(points), "i8"), lengths(points - points[0])
    while len(chosen) < count and distance.max() > 0:
        new = int(distance.argmax())
        apart = lengths(points[chosen] - points[new])
        # Points within half the way to the new anchor stay with their own.
        rows = np.flatnonzero(2 * distance > apart[owner])
        nearer = lengths(points[rows] - points[new])
        won = nearer < distance[rows]
        owner[rows[won]], distance[rows[won]] = len(chosen), nearer[won]
        chosen.append(new)
    return owner


def build_tree(vectors: np.ndarray) -> Tree:
    """The metric tree of some integer vectors (at least one)."""
    points = vectors.astype("f8")
    balls: list[tuple] = []

    def add(rows: np.ndarray, pivot: np.ndarray, radius: float, total: np.ndarray, parts: tuple[int, int]) -> Ball:
        balls.append((pivot, radius, total, len(rows), *parts))
        return Ball(len(balls) - 1, pivot, radius, rows)

    def leaf(rows: np.ndarray) -> Ball:
        pivot = points[rows].mean(0)
        return add(rows, pivot, lengths(points[rows] - pivot).max(), vectors[rows].sum(0), (-1, -1))

    def join(a: Ball, b: Ball) -> Ball:
        rows, total = np.concatenate([a.rows, b.rows]), balls[a.number][2] + balls[b.number][2]
        pivot = total / len(rows)
        radius = max(np.linalg.norm(part.pivot - pivot) + part.radius for part in (a, b))
        return add(rows, pivot, radius, total, (a.number, b.number))

    def grow(rows: np.ndarray) -> Ball:
        owner = anchor_owners(points[rows], math.isqrt(len(rows))) if len(rows) > LEAF_POINTS else np.zeros(len(rows))
        if not owner.any():
            return leaf(rows)
        return merge([grow(rows[owner == anchor]) for anchor in range(int(owner.max()) + 1)])

    def merge(parts: list[Ball]) -> Ball:
        """Join two balls at a time, those first that fit into the smallest ball."""
        pivots, radii = np.array([part.pivot for part in parts]), np.array([part.radius for part in parts])
        size = np.array([lengths(pivots - pivot) for pivot in pivots]) + radii[:, None] + radii
        np.fill_diagonal(size, np.inf)
        joined = parts[0]
        for _ in range(len(parts) - 1):
            a, b = sorted(np.unravel_index(size.argmin(), size.shape))
            joined = join(parts[a], parts[b])
            parts[a], pivots[a], radii[a] = joined, joined.pivot, joined.radius
            size[b], size[:, b], radii[b] = np.inf, np.inf, np.inf
            size[a] = size[:, a] = lengths(pivots - joined.pivot) + radii + joined.radius
            size[a, a] = np.inf
        return joined

    root = grow(np.arange(len(points)))
    pivots, radii, totals, counts, left, right = (np.array(column) for column in zip(*balls))
    # A ball's points are those of its left child, then those of its right one.
    starts = np.zeros(len(balls), "i8")
    for number in range(len(balls) - 1, -1, -1):
        if left[number] >= 0:
            starts[left[number]] = starts[number]
            starts[right[number]] = starts[number] + counts[left[number]]
    return Tree(vectors[root.rows].astype("i4"), root.rows.astype("i4"), pivots, radii, totals,
                np.c_[starts, starts + counts], np.c_[left, right])


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """The nearest entry of each point in tree order (ties to the first), and (ball, entry) of balls owned as a whole.

    A ball inherits the entries that may own points of its parent and drops those that
    are farther from all its points than another entry.
    """
    owner, whole = np.zeros(len(tree.points), "i8"), []
    distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])
    places = entries.astype("f8")
    norms = (entries * entries).sum(1)
    # Floating-point products are much faster, and exact below 2 ** 53.
    largest = max(abs(tree.points).max(), abs(entries).max(), 1)
    exact = places if 4 * int(largest) ** 2 * entries.shape[1] < 1 << 53 else entries
    waiting = [(len(tree.radii) - 1, distinct)]
    while waiting:
        ball, candidates = waiting.pop()
        distance = lengths(places[candidates] - tree.pivots[ball])
        # The margin covers rounding; an entry kept in vain costs only time.
        candidates = candidates[distance <= (distance.min() + 2 * tree.radii[ball]) * (1 + 1e-9) + 1e-6]
        start, end = tree.stretches[ball]
        if len(candidates) == 1:
            owner[start:end] = candidates[0]
            whole.append((ball, int(candidates[0])))
        elif tree.children[ball, 0] < 0:
            # A point's own square is the same for all entries.
            rest = norms[candidates] - 2 * (tree.points[start:end].astype(exact.dtype) @ exact[candidates].T)
            owner[start:end] = candidates[rest.argmin(1)]
        else:
            waiting += [(child, candidates) for child in tree.children[ball]]
    return owner, whole


def add_owned(tree: Tree, entries: np.ndarray, counts: np.ndarray, totals: np.ndarray) -> None:
    """Add the number and sum of the points that each entry owns to ``counts`` and ``totals``."""
    owner, whole = assign(tree, entries)
    single = np.ones(len(owner), bool)
    for ball, entry in whole:
        start, end = tree.stretches[ball]
        single[start:end] = False
        counts[entry] += end - start
        totals[entry] += tree.totals[ball]
    np.add.at(counts, owner[single], 1)
    np.add.at(totals, owner[single], tree.points[single])
