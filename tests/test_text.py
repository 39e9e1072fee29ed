"""Cleaning, chunking and the keyword analyser on hand-derived cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from folio.functions import text as textfn
from folio.operators import browse

CLEAN_CASES = [
    (None, ""),
    ("  a\t b\n\nc ", "a b c"),
    ("a\u00a0b", "a b"),
    ("42\n", ""),
    (" 42", "42"),
    ("body\n42\nmore", "body 42 more"),
    ("Chapter 3 Tides\nBody text.", ""),
    ("\nChapter 3 Tides", "Chapter 3 Tides"),
    ("chapter 3 Tides", "chapter 3 Tides"),
    ("a\u3000b\x1cc\r\nd\x0ce", "a b c d e"),
]


def test_clean_text(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r["i"]: r["c"] for r in df.select("i", textfn.clean_text(F.col("t")).alias("c")).collect()}
    assert [got[i] for i in range(len(CLEAN_CASES))] == [c for _, c in CLEAN_CASES]


def _letters(n: int, stops: tuple[int, ...] = ()) -> str:
    chars = ["x"] * n
    for p in stops:
        chars[p] = "."
    return "".join(chars)


CHUNK_CASES = [
    (1000, (), [1000]),
    (1001, (), [1000, 101]),
    (1800, (), [1000, 900]),
    (1850, (), [1000, 950, 50]),
    (1900, (), [1000, 1000, 100]),
    (1500, (799,), [1000, 600]),
    (1500, (800,), [801, 799]),
    (1500, (850, 950), [951, 649]),
    (1500, (1000,), [1000, 600]),
]


def assert_chunk_rules(text: str, spans: list[tuple[int, int]], size=1000, overlap=100, lookback=200) -> None:
    """What holds for the cut points of any text: cover, overlap, size, and cuts after the last full stop in reach."""
    assert spans[0][0] == 0 and max(end for _, end in spans) == len(text)
    for (_, end), (begin, _) in zip(spans, spans[1:], strict=False):
        assert begin == end - overlap or end == len(text)
    for begin, end in spans:
        assert end - begin <= size
        if end < len(text):
            reach = text[begin + size - lookback : begin + size]
            assert end == begin + size - lookback + reach.rindex(".") + 1 if "." in reach else end == begin + size


def test_text_vector_positions(spark):
    df = spark.createDataFrame(
        [
            (1, "The infants were feeding, 2.5 mg/kg; the infant feeds."), (2, "the and of"), (3, ""), (4, None),
            (None, "Doses"), (5, "dose"), (5, "dose"),
        ],
        "id bigint, text string",
    )
    rows = browse.text_vectors(df).collect()
    got = {r["id"]: [(x["lexeme"], list(x["positions"])) for x in r["lexemes"]] for r in rows}
    assert got[1] == [
        ("2", [5]),
        ("5", [6]),
        ("feed", [4, 11]),
        ("infant", [2, 10]),
        ("kg", [8]),
        ("mg", [7]),
    ]
    assert got[2] == got[3] == got[4] == []
    assert len(rows) == 7 and got[None] == got[5] == [("dose", [1])]


@pytest.mark.parametrize(
    "token,lexeme",
    [
        ("classes", "class"),
        ("ponies", "poni"),
        ("cats", "cat"),
        ("glass", "glass"),
        ("status", "status"),
        ("feeding", "feed"),
        ("agreed", "agreed"),
        ("going", "go"),
        ("happy", "happi"),
        ("day", "day"),
        ("bed", "bed"),
        ("ties", "ti"),
    ],
)
def test_stem_rules(spark, token, lexeme):
    got = spark.range(1).select(textfn.stem(F.lit(token)).alias("s")).head()["s"]
    assert got == lexeme


def test_query_terms(spark):
    df = spark.createDataFrame(
        [(1, "  Infant FEEDING infants? "), (2, "the and"), (3, None), (4, "a & b | !c")], "i int, s string"
    )
    got = {r["i"]: list(r["t"]) for r in df.select("i", textfn.query_terms(F.col("s")).alias("t")).collect()}
    assert got == {1: ["feed", "infant"], 2: [], 3: [], 4: ["b", "c"]}
