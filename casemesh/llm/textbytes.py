"""Words and rolling hashes of whole Arrow text columns, computed in numpy on their UTF-8 bytes.

A column is walked in slices of bounded size, so memory follows the slice (or
one very long text), not the Arrow batch.  All hashes are 64-bit, equal for
equal byte strings in every process, and independent of where a text lies in
its slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 256 << 10  # numpy needs about a hundred times as much while it hashes a slice
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _byte_values()
FOLDED_VALUES = BYTE_VALUES.copy()  # A-Z hash as a-z
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

# Words by white space: everything but space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Words by letters and digits: ASCII letters and digits, and every byte of other characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Slice(NamedTuple):
    """Consecutive texts of a column: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than texts, from 0


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``limit`` bytes, or one longer text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Slice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


_powers = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0 to n - 1, and their inverses, modulo 2**64."""
    if n > _powers.get("n", 0):
        size = 1 << max(12, int(n - 1).bit_length())
        made = []
        for base in (_MULTIPLIER, _INVERSE):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            made.append(np.cumprod(p, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:  # for one very long word only; not kept
            return made[0][:n], made[1][:n]
        _powers.update(n=size, p=made[0], q=made[1])
    return _powers["p"][:n], _powers["q"][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Hash ``data[start:end]`` for each span; ``start`` ascends.  Equal strings get equal hashes."""
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = max(i + 1, int(np.searchsorted(start, base + SLICE_BYTES // 2)))
        top = int(end[i:j].max())
        p, inverse = powers(top - base + 1)
        total = np.zeros(top - base + 1, dtype=np.uint64)
        np.cumsum(values[data[base:top]] * p[:-1], out=total[1:])
        s, e = start[i:j] - base, end[i:j] - base
        out[i:j] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


class Words(NamedTuple):
    start: np.ndarray  # byte positions in the slice
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # index of each text's first word; one more entry than texts


def words(part: Slice, kind: np.ndarray, values: np.ndarray = FOLDED_VALUES) -> Words:
    """The words of each text: maximal runs of bytes marked in ``kind``, hashed with A-Z as a-z."""
    inside = kind[part.data]
    n = len(inside)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = part.offsets[:-1][part.offsets[:-1] < n]  # a word never runs on into the next text
    begins[edges] = inside[edges]
    last = part.offsets[1:][part.offsets[1:] > 0] - 1
    stops[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(start, end, span_hashes(part.data, start, end, values), np.searchsorted(start, part.offsets))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive word hashes; the result is shorter by ``length - 1``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        total = total * np.uint64(0xA24BAED4963EE407) + hashes[k : k + count]
    return mix(total)
