"""Suffix order and backward search against sorting and direct search."""

import numpy as np
import pytest

from folio.llm.fm_index import BitVector, SegmentIndex
from folio.llm.suffixes import suffix_order
from folio.llm.words import U64


def random_segments(seed: int, most: int = 60):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 30, rng.integers(1, most))
    first = np.concatenate(([0], np.cumsum(sizes)))
    return rng.integers(0, int(rng.integers(1, 5)) + 1, first[-1]).astype(U64), first


@pytest.mark.parametrize("seed", range(15))
def test_suffix_order(seed):
    values, first = random_segments(seed)
    suffixes = [
        (values[i:b].tolist(), k, i) for k, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)) for i in range(a, b)
    ]
    assert suffix_order(values, first, together=True).tolist() == [i for _, _, i in sorted(suffixes)]
    assert suffix_order(values, first).tolist() == [i for _, _, i in sorted(suffixes, key=lambda s: (s[1], s[0]))]


def test_bit_counts():
    bits = np.random.default_rng(0).random(1000) < 0.3
    counts = BitVector(bits).count(np.arange(1001))
    assert counts.tolist() == [0, *np.cumsum(bits).tolist()]


@pytest.mark.parametrize("seed", range(25))
@pytest.mark.parametrize("length", [2, 5])
def test_earlier_runs_are_found(seed, length):
    words, first = random_segments(seed)
    place = np.random.default_rng(seed).permutation(len(words))
    found = SegmentIndex(words, first, place, length).earlier_elsewhere(words, first, place)
    earliest: dict[tuple, int] = {}
    runs = {}
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        for i in range(a, b - length + 1):
            runs[i] = tuple(words[i : i + length].tolist())
            earliest[runs[i]] = min(place[i], earliest.get(runs[i], place[i]))
    assert found.tolist() == [i in runs and bool(earliest[runs[i]] < place[i]) for i in range(len(words))]
