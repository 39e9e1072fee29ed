"""Flat word arrays: the words of a whole batch of texts as numpy columns.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return) of the UTF-8 text, so they never cross a text's end. Every word gets a
64-bit hash; sequences of words are compared by hashes built from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(1 << max(n, 2).bit_length(), base, dtype=U64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose result bits all depend on all input bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings ``data[start[i]:end[i]]``."""
    n = len(data)
    sums = np.zeros(n + 1, dtype=U64)
    np.cumsum(_BYTE_VALUES[data] * power_table(_BASE, n), out=sums[1:])
    raw = (sums[end] - sums[start]) * power_table(_BASE_INVERSE, n + 1)[start]
    return mix(raw + (end - start).astype(U64))


@dataclass
class Words:
    """Words of some texts, in order; word i is ``data[start[i]:end[i]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.end)


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[offsets[i]:offsets[i + 1]]``; ``lower`` folds A-Z."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(data, start, end, np.searchsorted(start, offsets))


def text_pieces(column: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most`` bytes.

    Yields first row, end row, the bytes and the text offsets in them. Nulls are
    empty texts. A text longer than ``most`` makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        stop = min(stop, len(column))
        yield row, stop, flat[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and each text's first such run.

    The run that starts at word i of text t is at ``out[first[t] + i]``.
    """
    count = np.maximum(np.diff(first) - size + 1, 0)
    runs = np.concatenate(([0], np.cumsum(count)))
    if not runs[-1]:
        return np.zeros(0, dtype=U64), runs
    total = np.zeros(len(values) - size + 1, dtype=U64)
    for k in range(size):
        total *= U64(0xD6E8FEB86659FD93)
        total += values[k : k + len(total)]
    at = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], count)
    return mix(total[at]), runs
