"""An R-tree over count vectors that finds pairs of sets whose overlap may reach a similarity."""

from __future__ import annotations

import numpy as np

FANOUT = 16
_CELLS = 1 << 22  # coordinates compared at once


def may_join(tops, least, most, i, j, num: int, den: int) -> np.ndarray:
    """Whether sets below nodes ``i`` and ``j`` may reach the similarity, by largest coordinates and smallest and largest sizes."""
    keep = np.empty(len(i), dtype=bool)
    step = max(1, _CELLS // tops.shape[1])
    for k in range(0, len(i), step):
        a, b = i[k : k + step], j[k : k + step]
        # no smaller set reaches a much larger one
        near = (den * most[a] >= num * least[b]) & (den * most[b] >= num * least[a])
        a, b = a[near], b[near]
        shared = np.minimum(tops[a], tops[b]).sum(axis=1, dtype=np.int64)
        # overlap / (a + b - overlap) >= num / den
        near[near] = shared * (num + den) >= num * (least[a] + least[b])
        keep[k : k + step] = near
    return keep


def group_pairs(counts: np.ndarray, group: np.ndarray, num: int, den: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within each group (rows of equal ``group`` are neighbours) whose bound reaches the similarity.

    Large groups get a tree each; small ones are single leaves, compared together.
    """
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    size = np.diff(edge)
    total = counts.sum(axis=1, dtype=np.int64)
    left = np.repeat(np.where(size <= 2 * FANOUT, edge[1:], edge[:-1]), size) - np.arange(len(group))  # later rows of a small group, and itself
    found = []
    for apart in range(1, min(2 * FANOUT, int(size.max(initial=0)))):
        i = np.flatnonzero(left > apart)
        keep = may_join(counts, total, total, i, i + apart, num, den)
        found.append((i[keep], i[keep] + apart))
    for a, b in zip(edge[:-1][size > 2 * FANOUT], edge[1:][size > 2 * FANOUT]):
        i, j = CountTree(counts[a:b], num, den).pairs()
        found.append((i + a, j + a))
    none = np.zeros(0, np.int64)
    return tuple(np.concatenate([none, *x]) for x in zip(*found)) if found else (none, none)


class CountTree:
    """Bulk-loaded tree over points ``counts`` (one row per set, one column per token group).

    A node keeps the largest coordinate of each column and the smallest set
    size below it.  Two sets overlap in at most the sum of their smaller
    coordinates, so two nodes whose bound stays under what their smallest sets
    need hold no similar pair and are not opened.
    """

    def __init__(self, counts: np.ndarray, num: int, den: int):
        self.num, self.den = num, den  # similarity of at least num / den
        self.size = counts.sum(axis=1, dtype=np.int64)
        spread = np.argsort(-counts.var(axis=0), kind="stable")[:2] if len(counts) else [0, 0]
        # neighbours in size, then in the two coordinates that spread most, share leaves
        self.order = np.lexsort((counts[:, spread[1]], counts[:, spread[0]], self.size // 8))
        tops, sizes = counts[self.order], self.size[self.order]
        self.levels = [(tops, sizes, sizes)]
        while len(tops) > FANOUT:
            cut = np.arange(0, len(tops), FANOUT)
            least, most = self.levels[-1][1:]
            tops = np.maximum.reduceat(tops, cut)
            self.levels.append((tops, np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut)))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions (i, j), each pair once, whose bound reaches the similarity."""
        top = len(self.levels) - 1
        i, j = np.triu_indices(len(self.levels[top][0]))
        for level in range(top, -1, -1):
            if level == 0:
                i, j = i[i != j], j[i != j]
            keep = may_join(*self.levels[level], i, j, self.num, self.den)
            i, j = i[keep], j[keep]
            if level:
                width = len(self.levels[level - 1][0])
                child = np.arange(FANOUT)
                a = (i[:, None] * FANOUT + child).repeat(FANOUT, axis=1).ravel()
                b = np.tile(j[:, None] * FANOUT + child, FANOUT).ravel()
                once = (a <= b) & (a < width) & (b < width)
                i, j = a[once], b[once]
        return self.order[i], self.order[j]
