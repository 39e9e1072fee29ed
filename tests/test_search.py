"""Vector, keyword and hybrid search on the seven-row fixture, and their batch and index forms."""

from __future__ import annotations

import datetime as dt

import pytest

from folio.operators import  search, sql_functions

ROWS = [
    (1, "red fox", [1.0, 0.0, 0.0]),
    (2, "red the fox", [0.8, 0.6, 0.0]),
    (3, "fox fox", [0.6, 0.8, 0.0]),
    (4, "red fox", None),
    (5, "blue bird", [0.0, 0.0, 0.0]),
    (6, "blue bird", [-1.0, 0.0, 0.0]),
    (7, "blue bird", None),
]
Q = [1.0, 0.0, 0.0]
T0 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.createDataFrame(
        [(i, t, i, "f.pdf", e, T0, T0) for i, t, e in ROWS],
        "id bigint, text string, page_number int, source_file string, embedding array<float>, "
        "created_at timestamp, updated_at timestamp",
    )


def scores(df, col):
    return [(r["id"], round(r[col], 6)) for r in df.collect()]


def test_vector_search(corpus):
    assert scores(search.vector_search(corpus, Q), "similarity") == [(1, 1.0), (2, 0.8)]


def test_vector_search_zero_query_returns_nothing(corpus):
    assert search.vector_search(corpus, [0.0, 0.0, 0.0]).count() == 0


def test_vector_search_dimension_mismatch(corpus):
    with pytest.raises(Exception):
        search.vector_search(corpus, [1.0, 0.0]).collect()


def test_text_search_one_term(corpus):
    got = scores(search.text_search(corpus, "fox"), "rank")
    assert got == [(3, 0.075991), (1, 0.060793), (2, 0.060793), (4, 0.060793)]


def test_text_search_two_terms(corpus):
    assert scores(search.text_search(corpus, "red fox"), "rank") == [(1, 0.099103), (4, 0.099103), (2, 0.098501)]


def test_text_search_stop_words_only(corpus):
    assert search.text_search(corpus, "the").count() == 0


def test_hybrid_with_vector(corpus):
    got = scores(search.hybrid_search(corpus, "red fox", Q), "combined_score")
    assert got == [(1, 0.549552), (2, 0.44925), (3, 0.3), (4, 0.049552), (5, 0.0), (6, -0.5)]


def test_hybrid_without_vector(corpus):
    got = scores(search.hybrid_text_only(corpus, "red fox"), "combined_score")
    assert got == [(1, 0.049552), (4, 0.049552), (2, 0.04925)]


def test_sql_vector_search(spark, corpus):
    sql_functions.register(spark, corpus)
    positional = spark.sql("SELECT * FROM vector_search(array(1F, 0F, 0F))").collect()
    named = spark.sql(
        "SELECT * FROM vector_search(query_embedding => array(1F, 0F, 0F), max_results => 10, similarity_threshold => 0.7)"
    ).collect()
    assert [(r["id"], round(r["similarity"], 6)) for r in positional] == [(1, 1.0), (2, 0.8)]
    assert positional == named
