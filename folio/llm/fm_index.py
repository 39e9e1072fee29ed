"""Compressed full-text index over word segments, searched backwards for many segments at once.

The segments' words are numbered and joined, each segment closed by a separator.
The index keeps the Burrows-Wheeler transform of this sequence in a wavelet tree:
one bit per word and level, in 64-bit words with running counts. Besides the tree
it marks where neighbouring suffixes differ within ``length - 1`` and within
``length`` words, and stores the earliest place of each run of ``length`` words.

Matching statistics are computed from right to left. One backward step extends a
match by a word. A match of ``length`` words first forgets its last word, by
widening its range of suffixes to all that share the words before.
"""

from __future__ import annotations

import numpy as np

from folio.llm.suffixes import suffix_order
from folio.llm.words import U64, windows


class BitVector:
    """Bits that can be counted up to any position at once."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, dtype=U64)
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def count(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        word = at >> 6
        below = (U64(1) << (at & 63).astype(U64)) - U64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """A sequence of numbers as one bit vector per binary digit, highest first.

    Each level holds the sequence sorted by the digits above it, zeros first.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for digit in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            bits = (symbols >> digit & 1).astype(bool)
            self.levels.append((digit, BitVector(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[~bits], symbols[bits]))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the first ``symbol`` at or after position ``at`` lies below the last level."""
        for digit, bits, zeros in self.levels:
            ones = bits.count(at)
            at = np.where(symbol >> digit & 1, zeros + ones, at - ones)
        return at


class SegmentIndex:
    """Index of the segments ``words[first[i]:first[i + 1]]``, none of them empty.

    ``place`` gives each word's position in the corpus; smaller is earlier.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray, place: np.ndarray, length: int):
        self.length, n_segments = length, len(first) - 1
        self.vocabulary, symbol = np.unique(words, return_inverse=True)
        symbol = symbol + 1
        order = suffix_order(symbol, first, together=True)
        opens = np.zeros(len(words), dtype=bool)
        opens[first[:-1]] = True
        previous = np.where(opens[order], 0, symbol[order - 1])
        self.tree = WaveletTree(np.concatenate((symbol[first[1:] - 1], previous)))
        self.rows = n_segments + len(words)
        every = np.arange(len(self.vocabulary) + 1)
        smaller = np.concatenate(([0, n_segments], n_segments + np.cumsum(np.bincount(symbol)[1:])))[:-1]
        self.offset = smaller - self.tree.descend(every, np.zeros_like(every))
        self.shorter, starts = self._blocks(words, first, order, length - 1)
        self.shorter_starts = np.append(starts, self.rows)
        self.whole, starts = self._blocks(words, first, order, length)
        self.earliest = np.minimum.reduceat(np.concatenate((np.zeros(n_segments, dtype=np.int64), place[order])), starts)

    def _blocks(self, words: np.ndarray, first: np.ndarray, order: np.ndarray, length: int):
        """Marks at the first of neighbouring suffixes that share ``length`` words, and these rows."""
        grams, runs = windows(words, first, length)
        count = np.diff(runs)
        key, full = np.zeros(len(words), dtype=U64), np.zeros(len(words), dtype=bool)
        at = np.arange(len(grams)) + np.repeat(first[:-1] - runs[:-1], count)
        key[at], full[at] = grams, True
        key, full = key[order], full[order]
        same = np.zeros(self.rows, dtype=bool)
        same[self.rows - len(words) + 1 :] = full[1:] & full[:-1] & (key[1:] == key[:-1])
        return BitVector(~same), np.flatnonzero(~same)

    def earlier_elsewhere(self, words: np.ndarray, first: np.ndarray, place: np.ndarray) -> np.ndarray:
        """For each word: do the ``length`` words from it on also start at an earlier place?

        The segments must be among the indexed ones, so a match never breaks off.
        """
        symbol = np.searchsorted(self.vocabulary, words) + 1
        found = np.zeros(len(words), dtype=bool)
        by_size = np.argsort(first[:-1] - first[1:], kind="stable")
        size, end = np.diff(first)[by_size], first[1:][by_size]
        low, high = np.zeros(len(size), dtype=np.int64), np.full(len(size), self.rows)
        for step in range(1, int(size.max(initial=0)) + 1):
            open_segments = int(np.searchsorted(-size, -step, side="right"))
            low, high, at = low[:open_segments], high[:open_segments], end[:open_segments] - step
            if step > self.length:
                block = self.shorter.count(low + 1)
                low, high = self.shorter_starts[block - 1], self.shorter_starts[block]
            word = symbol[at]
            low, high = (self.offset[word] + self.tree.descend(word, edge) for edge in (low, high))
            if step >= self.length:
                repeated = np.flatnonzero(high - low > 1)
                least = self.earliest[self.whole.count(low[repeated] + 1) - 1]
                found[at[repeated]] = least < place[at[repeated]]
        return found
