"""Near-duplicate groups against all pairs of shingle sets."""

import random

import numpy as np
import pytest

from folio.llm.components import connected_components
from folio.llm.near_duplicates import links_in_group, near_duplicate_groups


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Size of each text's shingle set and the smallest id of its group, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(3))
def test_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts: dict[int, str | None] = {100: None, 101: "", 102: " \n", 103: "one two", 104: "ONE two", 105: "one\ttwo three"}
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    other = [f"v{rng.randrange(5000)}" for _ in range(40)]
    for i in range(60):
        texts[i] = edited(rng, base, rng.randrange(9))
    for i in range(60, 80):
        texts[i] = edited(rng, other, rng.randrange(3))
    for i in range(80, 90):
        texts[i] = texts[0]
    # A chain: each text resembles its neighbours only.
    chain = [f"c{i}" for i in range(400)]
    for i in range(20):
        texts[200 + i] = " ".join(chain[10 * i : 10 * i + 100])
    rows = [(i, t, 7) for i, t in texts.items()]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(found) == len(rows)


def test_rows_without_id_and_repeated_rows(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in found) == [
        (-1, -1, True), (3, 3, True), (3, 3, True), (4, 3, False),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("seed", range(10))
def test_group_links_connect_what_all_pairs_connect(seed):
    rng = np.random.default_rng(seed)
    sets = [np.unique(rng.integers(0, 14, rng.integers(4, 12))) for _ in range(40)]

    def parts(pairs):
        group = list(range(len(sets)))
        for i, j in pairs:
            group = [group[i] if g == group[j] else g for g in group]
        return [group.index(g) for g in group]

    pairs = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))
    ]
    links = links_in_group(sets, 5, np.zeros(len(sets), dtype=int))
    assert parts(links) == parts(pairs)
    assert len(links) < len(sets)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(70, 70), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 40)}
