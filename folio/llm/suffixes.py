"""Suffix arrays of word sequences."""

from __future__ import annotations

import numpy as np


def suffix_order(values: np.ndarray, first: np.ndarray, together: bool = False) -> np.ndarray:
    """Starts of all suffixes of the sequences ``values[first[i]:first[i + 1]]`` in sorted order (prefix doubling).

    A suffix ends with its sequence. By default each sequence is sorted by itself,
    one after the other; ``together`` sorts the suffixes of all. Of equal
    suffixes, that of the earlier sequence comes first.
    """
    count = np.diff(first)
    sequence = np.repeat(np.arange(len(count)), count)
    end = first[1:][sequence]
    key = np.unique(values, return_inverse=True)[1]
    if not together:
        key = sequence << 32 | key
    order = np.argsort(key, kind="stable")
    slots, rank, size = np.arange(len(values)), np.zeros(len(values), dtype=np.int64), 1
    at, key = order.copy(), key[order]
    while True:
        new = np.diff(key, prepend=-1) != 0
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        tied = ~(new & np.append(new[1:], True))
        slots, at = slots[tied], at[tied]
        if not len(at):
            return order
        after = at + size
        second = np.where(after < end[at], len(count) + rank[np.minimum(after, len(rank) - 1)], sequence[at])
        key = rank[at] << 32 | second
        within = np.argsort(key, kind="stable")
        at, key = at[within], key[within]
        order[slots] = at
        size *= 2
