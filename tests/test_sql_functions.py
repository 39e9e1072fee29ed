"""The SQL table functions give the rows of the DataFrame searches."""

import pytest

from folio.operators import search, sql_functions

VECTOR = [0.5, -0.25, 1.0]
VECTOR_SQL = "array(0.5F, -0.25F, 1.0F)"


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [
        (1, "Feeding an infant: infants feed, infants sleep.", [0.5, -0.25, 1.0]),
        (2, "The infant was fed; feeding follows. It's fine", [1.0, 0.0, 0.0]),
        (3, "No keyword here", [0.5, -0.25, 0.9]),
        (4, "infant " + "word " * 120 + "feeding", None),
        (5, "infant only", [0.0, 0.0, 0.0]),
        (6, "", None),
    ]
    df = spark.createDataFrame([(i, t, i, "f.pdf", v) for i, t, v in rows],
                               "id bigint, text string, page_number int, source_file string, embedding array<float>")
    sql_functions.register(spark, df)
    return df


def close(found, wanted):
    found, wanted = ([tuple(r) for r in df.collect()] for df in (found, wanted))
    assert [r[:4] for r in found] == [r[:4] for r in wanted]
    assert [r[4:] for r in found] == [pytest.approx(r[4:], abs=1e-12) for r in wanted]


@pytest.mark.parametrize(
    "call,arguments",
    [
        ("'infant feeding'", {}),
        ("'infants'", {}),
        ("'the'", {}),
        ("NULL", {}),
        (f"'infant feeding', {VECTOR_SQL}", {"query_embedding": VECTOR}),
        (f"query_embedding => {VECTOR_SQL}, search_text => 'Feeds INFANT?'", {"query_embedding": VECTOR}),
        (f"'infant', {VECTOR_SQL}, 0.9, 0.1, 2", {"query_embedding": VECTOR, "text_weight": 0.9, "vector_weight": 0.1, "max_results": 2}),
        ("'it''s'') OR (1=1 -- fine', max_results => 3", {"max_results": 3}),
    ],
)
def test_hybrid_search(spark, corpus, call, arguments):
    words = spark.sql(f"SELECT {call.split('search_text => ')[-1].split(', ')[0]}").first()[0]
    rows = spark.sql(f"SELECT * FROM hybrid_search({call}) ORDER BY combined_score DESC, id")
    close(rows, search.hybrid_search(corpus, words, **arguments))


def test_vector_search(spark, corpus):
    close(spark.sql(f"SELECT * FROM vector_search({VECTOR_SQL}) ORDER BY similarity DESC, id"), search.vector_search(corpus, VECTOR))
    joined = spark.sql(f"SELECT count(*) FROM vector_search({VECTOR_SQL}, max_results => 1) JOIN folio_corpus USING (id)")
    assert joined.first()[0] == 1
