"""Removal of repeated passages against a direct search over all windows."""

import random

import pytest

from folio.llm import substring_dedup
from folio.llm.substring_dedup import WINDOW_WORDS, remove_repeated_passages


def plain_removal(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    seen, out = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").encode().split()
        gone = set()
        for k in range(len(words) - WINDOW_WORDS + 1):
            window = tuple(words[k : k + WINDOW_WORDS])
            if window in seen:
                gone.update(range(k, k + WINDOW_WORDS))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[i] = len(words), len(gone), kept
    return out


def corpus(seed: int) -> dict[int, str | None]:
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(300)}" for _ in range(rng.randrange(18, 60))] for _ in range(6)]
    texts: dict[int, str | None] = {900: None, 901: "", 902: "é\n日本 x", 903: "spin " * 100, 904: "a b " * 40}
    for i in range(60):
        words = []
        for _ in range(rng.randrange(6)):
            passage = rng.choice(passages)
            a = rng.randrange(10)
            words += passage[a : len(passage) - rng.randrange(5)] + [f"u{rng.randrange(9999)}" for _ in range(rng.randrange(30))]
        texts[i] = rng.choice([" ", "\n", "\t "]).join(words)
    for i in range(60, 75):
        texts[i] = texts[0]
    return texts


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("frequent", [None, 3])
def test_equals_direct_search(spark, monkeypatch, seed, frequent):
    if frequent:
        monkeypatch.setattr(substring_dedup, "FREQUENT_ANCHOR", frequent)
    texts = corpus(seed)
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, span string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(rows).collect()}
    assert found == plain_removal(texts)


def test_short_texts_that_repeat_a_few_words(spark):
    texts = {}
    for size in range(21, 52):
        for period in range(1, 17):
            words = [f"s{size}p{period}w{k % period}" for k in range(size)]
            texts[len(texts)] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(rows).collect()}
    assert found == plain_removal(texts)


def test_a_widely_shared_passage_fills_no_shard(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "FREQUENT_ANCHOR", 3)
    dealt, segment_words = [], substring_dedup._segment_words
    monkeypatch.setattr(substring_dedup, "_segment_words", lambda *a: dealt.append(segment_words(*a)) or dealt[-1])
    shared = " ".join(f"w{i}" for i in range(30))
    texts = {i: f"a{i} b{i} c{i} {shared} d{i} e{i} f{i}" for i in range(40)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(rows).collect()}
    assert found == plain_removal(texts)
    assert all(r["count"] <= 3 for r in dealt[0].groupBy("key").count().collect())


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(rows).collect())
    assert found == [(0, 0), (2, 0), (2, 0), (3, 30)]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
