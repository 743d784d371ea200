"""Suffix arrays of byte strings in numpy: Larsson-Sadakane refinement and Kasai common prefixes."""

from __future__ import annotations

import numpy as np

_LANE = 512  # text positions that one lane of the prefix scan walks through


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in byte order.

    Suffixes are first ordered by eight bytes.  Each round then doubles the
    sorted length by sorting the groups that are still tied by the rank of the
    suffix that follows the sorted part; sorted groups are not touched again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(8):
        head = (head << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(head)
    ranked = head[order]
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(new)
    rank = np.full(n + 1, -1, np.int64)  # of a suffix: where its group starts; past the end: before all
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    size = 8
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        suffix = order[tied]
        group, follow = rank[suffix], rank[np.minimum(suffix + size, n)] + 1
        by = np.argsort((group << 32) | follow)
        suffix, group, follow = suffix[by], group[by], follow[by]
        order[tied] = suffix
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        starts = np.flatnonzero(new)
        rank[suffix] = np.repeat(tied[starts], np.diff(np.append(starts, len(tied))))
        tied = tied[~(new & np.append(new[1:], True))]
        size *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, cap: int) -> np.ndarray:
    """For each place of ``order``: bytes its suffix shares with the one before it, up to ``cap``.

    Walks the text in position order, as a suffix shares at most one byte less
    than the suffix one position earlier did.  Lanes walk stretches of the text
    side by side.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    at = np.arange(0, n, _LANE)
    end = np.minimum(at + _LANE, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        a, b = at + length, other + length
        same = (other >= 0) & (length < cap) & (a < n) & (b < n)
        same &= data[np.minimum(a, n - 1)] == data[np.minimum(np.maximum(b, 0), n - 1)]
        done = ~same
        shared[at[done]] = length[done]
        length = np.where(same, length + 1, np.maximum(length - 1, 0))
        at = at + done
        if (at >= end).any():
            on = at < end
            at, end, length = at[on], end[on], length[on]
    return shared[order]


def repeated_windows(data: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Group equal windows of ``length`` bytes that begin at the positions marked in ``wanted``.

    Returns their begins and for each the number of its group; windows in one
    group are equal, and equal windows are in one group.
    """
    order = suffix_order(data)
    group = np.cumsum(common_prefixes(data, order, length) < length)
    here = wanted[order]
    return order[here], group[here]
