"""Token ids of whole texts, looked up word by word.

Tokenizers whose words never influence each other need to encode every distinct
word only once. The table keeps what it has encoded, up to a bound.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np

Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of all items of the runs ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class WordIds:
    """Maps words to runs of token ids; ``encode`` gives (all ids, ids per word) of new words."""

    def __init__(self, encode: Encoder, most_words: int = 400_000):
        self._encode = encode
        self._most = most_words
        self._clear()

    def _clear(self) -> None:
        self._codes: dict[bytes, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.int32)
        self._ends = np.zeros(1 << 14, dtype=np.int64)

    def _add(self, words: list[bytes]) -> None:
        ids, lengths = self._encode(words)
        known = len(self._codes)
        used = self._ends[known - 1] if known else 0
        while len(self._ids) < used + len(ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        while len(self._ends) < known + len(words):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        self._ids[used : used + len(ids)] = ids
        self._ends[known : known + len(words)] = used + np.cumsum(lengths)
        self._codes.update(zip(words, range(known, known + len(words)), strict=True))

    def lookup(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words`` in order, and the number of ids of each word."""
        if not words:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        if len(self._codes) > self._most:
            self._clear()
        codes = np.fromiter(map(self._codes.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unseen = np.flatnonzero(codes < 0)
        if len(unseen):
            self._add(list(dict.fromkeys(words[i] for i in unseen)))
            codes[unseen] = [self._codes[words[i]] for i in unseen]
        starts = np.where(codes > 0, self._ends[codes - 1], 0)
        lengths = self._ends[codes] - starts
        return self._ids[ragged(starts, lengths)], lengths
