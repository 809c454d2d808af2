"""Exact search for the greatest inner products with a cover tree.

Vectors get one more component that makes all of them equally long, so they lie
on a sphere. The tree covers them level by level: every level halves the angle
within which a node's centre covers its vectors. By the triangle inequality on
the sphere, the angle between a query and a node's centre, give or take the
covering angle, bounds the query's inner product with everything below the node.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

# Vectors that a leaf may hold without a try to split it.
LEAF_ROWS = 256
# Rows that a centre must cover on average. A node whose first ``TRIED_CENTRES`` cover fewer stays a leaf: its
# vectors are too far apart for the next level to rule out any.
COVERED_ROWS = 64
TRIED_CENTRES = 32
# Rounding of single-precision products moves angles by less than this.
ANGLE_SLACK = 5e-3


class Window:
    """The ``size`` best rows found so far with a score from ``low`` to ``high``: highest first, ties by smaller id."""

    def __init__(self, size: int, low: float = -np.inf, high: float = np.inf):
        self.size, self.low, self.high = size, low, high
        self.best: list[tuple] = []

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Takes in rows given in the order of their ids."""
        inside = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(inside) > self.size:
            found = scores[inside]
            last = np.partition(found, len(found) - self.size)[len(found) - self.size]
            # Of the rows that tie for the last places, the first have the smaller ids.
            inside = np.concatenate((inside[found > last], inside[found == last][: self.size]))
        self.best = sorted(self.best + [(-int(scores[i]), ids[i].item()) for i in inside])[: self.size]
        if len(self.best) == self.size:
            self.low = max(self.low, -self.best[-1][0])


class CoverTree:
    """``vectors`` holds whole numbers; ``ids`` ascend."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        peak = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
        # The smallest type that holds every inner product exactly.
        kind = np.float32 if peak < 1 << 24 else np.float64 if peak < 1 << 53 else np.int64
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(kind)
        norms = (vectors.astype(np.float64) ** 2).sum(1)
        self.radius = float(np.sqrt(norms.max(initial=0))) or 1.0
        height = np.sqrt(np.maximum(self.radius**2 - norms, 0))
        self.sphere = (np.column_stack((vectors, height)) / self.radius).astype(np.float32)
        self.centres: list[int] = []
        self.angles: list[float] = []
        self.children: list[list[int]] = []
        self.members: list[np.ndarray | None] = []
        if len(ids):
            self._grow()
        self.centre_rows = np.array(self.centres, np.int64)
        self.angle = np.array(self.angles)

    def _add(self, centre: int, rows: np.ndarray) -> int:
        cosines = self.sphere[rows] @ self.sphere[centre]
        self.angles.append(float(np.arccos(np.clip(cosines.min(), -1, 1))) + ANGLE_SLACK)
        self.centres.append(centre)
        self.children.append([])
        self.members.append(rows)
        return len(self.centres) - 1

    def _grow(self) -> None:
        open_nodes = [(self._add(0, np.arange(len(self.ids))), np.pi / 2)]
        while open_nodes:
            node, reach = open_nodes.pop()
            rows = self.members[node]
            if len(rows) <= LEAF_ROWS or self.angles[node] < 2 * ANGLE_SLACK:
                continue
            while reach > self.angles[node]:
                reach /= 2
            groups = self._cover(rows, reach)
            if groups is None:
                continue
            self.members[node] = None
            for centre, covered in groups:
                child = self._add(centre, covered)
                self.children[node].append(child)
                open_nodes.append((child, reach / 2))

    def _cover(self, rows: np.ndarray, reach: float) -> list[tuple[int, np.ndarray]] | None:
        """Centres further apart than ``reach`` and the rows each covers; None if centres cover hardly more than themselves."""
        groups, left, near = [], rows, np.cos(reach)
        while len(left):
            covered = self.sphere[left] @ self.sphere[left[0]] >= near
            covered[0] = True
            groups.append((int(left[0]), left[covered]))
            left = left[~covered]
            if len(groups) % TRIED_CENTRES == 0 and len(rows) - len(left) < COVERED_ROWS * len(groups):
                return None
        return groups

    def search(self, query: np.ndarray, wanted, windows: list[Window]) -> None:
        """Fills the windows with rows whose label ``wanted`` accepts, best nodes first."""
        if not self.centres or not windows:
            return
        query = query.astype(self.vectors.dtype)
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))
        scale, slack = length * self.radius, 1 + 1e-5 * length * self.radius
        direction = (query / (length or 1.0)).astype(np.float32)
        heap: list[tuple[float, float, int]] = []

        def push(nodes: list[int]) -> None:
            centres = self.sphere[self.centre_rows[nodes], :-1] @ direction
            towards = np.arccos(np.clip(centres, -1, 1))
            most = scale * np.cos(np.maximum(towards - self.angle[nodes], 0)) + slack
            least = scale * np.cos(np.minimum(towards + self.angle[nodes], np.pi)) - slack
            for entry in zip((-most).tolist(), least.tolist(), nodes):
                heappush(heap, entry)

        push([0])
        while heap:
            most, least, node = heappop(heap)
            if all(-most < w.low for w in windows):
                return
            if not any(-most >= w.low and least <= w.high for w in windows):
                continue
            rows = self.members[node]
            if rows is None:
                push(self.children[node])
                continue
            fits = rows[wanted(self.labels[rows], self.ids[rows])]
            scores = self.vectors[fits] @ query
            for window in windows:
                window.offer(scores, self.ids[fits])
