"""Repetition figures against a direct count over all pairs of word windows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from folio.llm import repetition
from folio.llm.words import text_pieces

TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "a b c d e a b c d e",
    "x " * 40,
    "a b c d e f g a b c d x a b c d e f g",
    "same line\nsame line\n\nsame line \n \nother",
    "tab\tand\vothers\x1f stay | # * $ % & < > é ß 日本",
    "no break space stays one word",
]


def plain_figures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()
    repeated, longest = set(), 0
    for i in range(len(words)):
        for j in range(i + 1, len(words)):
            n = 0
            while j + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            if n >= repetition.REPEAT_WORDS:
                repeated.update(range(i, i + n), range(j, j + n))
                longest = max(longest, n)
    lines, n_dup_lines = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            n_dup_lines += line in lines
            lines.add(line)
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, sum(text.count(c) for c in "#*$%&|<>"), n_dup_lines, len(repeated), longest


def figures(texts: list[str | None]) -> list[tuple[int, ...]]:
    out = []
    for _, _, data, offsets in text_pieces(pa.array(texts, pa.string()), most=300):
        out += zip(*(np.asarray(c).tolist() for c in repetition.measure(data, offsets)), strict=True)
    return out


def test_figures_equal_a_direct_count():
    assert figures(TEXTS) == [plain_figures(t) for t in TEXTS]


@pytest.mark.parametrize("seed", range(20))
def test_random_texts_of_few_words(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "dd "]) for _ in range(rng.randrange(80))) for _ in range(8)]
    assert figures(texts) == [plain_figures(t) for t in texts]


def test_verdicts(spark):
    varied = " ".join(f"w{i}" for i in range(4000))
    long_repeat = varied + " " + " ".join(f"w{i}" for i in range(301))
    rows = [(1, "too short"), (2, varied), (3, long_repeat), (4, "spin " * 30), (5, None), (2, varied)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = repetition.repetition_figures(texts).select("doc_id", repetition.keeps_text()).collect()
    assert sorted(tuple(r) for r in found) == [(1, False), (2, True), (2, True), (3, False), (4, False), (5, False)]


def test_a_passage_pasted_twice_is_rejected_in_a_text_of_ordinary_length(spark):
    words = [f"w{i}" for i in range(2000)]
    texts = spark.createDataFrame([(1, " ".join(words + words[:150])), (2, " ".join(words))], "doc_id long, text string")
    kept = repetition.repetition_figures(texts).where(repetition.keeps_text())
    assert [r.doc_id for r in kept.collect()] == [r.doc_id for r in repetition.drop_repetitive(texts).collect()] == [2]


def test_empty_table_and_clashing_columns(spark):
    texts = spark.createDataFrame([], "n_words string, text string, doc_id string")
    assert repetition.repetition_figures(texts).collect() == []
