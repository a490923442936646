"""Gradient-boosted trees over a few numeric columns, kept as flat arrays.

Fitted on a bounded sample; scoring walks all rows down one tree at a time
with array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees in one array each; a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    start: float
    depth: int

    def probability(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 80, depth: int = 3, rate: float = 0.2,
        bins: int = 64, weight: float = 1.0, least: float = 1.0) -> Trees:
    """Trees for the probability that y is 1.

    ``directions`` holds for each column 1 (the probability may only rise with
    it), -1 (only fall) or 0 (free).  A split that breaks its column's direction
    isn't taken, and the midpoint of a constrained split bounds everything
    below it, so the whole model is monotonic.  With no rows or one kind of y
    there are no trees, and all rows get the share of ones.
    """
    n, columns = x.shape
    share = (y.sum() + 0.5) / (n + 1)
    start = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []
    if not 0 < y.sum() < n:
        trees = 0
    cuts = [np.unique(np.quantile(x[:, c], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) if n else np.array([])
            for c in range(columns)]
    codes = np.stack([np.searchsorted(cuts[c], x[:, c]) for c in range(columns)], axis=1) if n else x
    total = np.full(n, start)

    def leaf_value(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + weight), low, high))

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        at = len(nodes)
        g, h = slope[rows].sum(), bend[rows].sum()
        nodes.append([0, np.inf, at, at, rate * leaf_value(g, h, low, high)])
        best = (1e-6, None)
        for c in range(columns) if level < depth else ():
            if not len(cuts[c]):
                continue
            gl = np.cumsum(np.bincount(codes[rows, c], slope[rows], len(cuts[c]) + 1))[:-1]
            hl = np.cumsum(np.bincount(codes[rows, c], bend[rows], len(cuts[c]) + 1))[:-1]
            gain = gl**2 / (hl + weight) + (g - gl) ** 2 / (h - hl + weight) - g**2 / (h + weight)
            vl, vr = (np.clip(-a / (b + weight), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
            gain[(hl < least) | (h - hl < least) | (directions[c] * (vr - vl) < 0)] = 0
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (c, k, vl[k], vr[k]))
        if best[1]:
            c, k, vl, vr = best[1]
            middle, way = (vl + vr) / 2, directions[c]
            goes_left = codes[rows, c] <= k
            nodes[at][0], nodes[at][1] = c, cuts[c][k]
            nodes[at][2] = grow(rows[goes_left], level + 1, middle if way < 0 else low, middle if way > 0 else high)
            nodes[at][3] = grow(rows[~goes_left], level + 1, middle if way > 0 else low, middle if way < 0 else high)
        else:
            total[rows] += nodes[at][4]
        return at

    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = p - y, p * (1 - p)
        roots.append(grow(np.arange(n), 0, -np.inf, np.inf))
    flat = np.array(nodes, float).reshape(-1, 5)
    whole = [flat[:, k].astype(np.int64) for k in (0, 2, 3)]
    return Trees(whole[0], flat[:, 1], whole[1], whole[2], flat[:, 4], np.array(roots, np.int64), start, depth)
