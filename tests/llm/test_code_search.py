"""Vector search against all inner products."""

import numpy as np
import pytest

from folio.llm.code_search import CodeIndex, learn_codes, nearest_vectors


def test_probing_finds_every_code_within_the_radius():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 1 << 40, 3000).astype(np.uint64)
    index = CodeIndex(codes, 40)
    for radius in (0, 3, 9, 14, 40):
        for query in codes[:5]:
            assert index.within(query, radius).tolist() == np.flatnonzero(np.bitwise_count(codes ^ query) <= radius).tolist()


def test_codes_of_few_vectors():
    assert len(learn_codes(np.eye(3)[:1], 5).encode(np.eye(3))) == 3


def test_recall_and_scores(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    found = nearest_vectors(rows, rows.where("vec_id % 20 = 0")).toPandas()
    table = rows.toPandas()
    ids, matrix = table.vec_id.to_numpy(), np.stack(table.embedding).astype(np.float64)
    hits = 0
    for query_id, answers in found.groupby("query_id"):
        answers = answers.sort_values("rank")
        scores = matrix @ matrix[ids == query_id][0]
        assert answers["rank"].tolist() == list(range(1, 21))
        assert np.allclose(answers.score, scores[np.searchsorted(ids, answers.vec_id)], atol=1e-12)
        assert (np.diff(answers.score) <= 0).all()
        scores[ids == query_id] = -np.inf
        hits += np.isin(answers.vec_id, ids[np.argsort(-scores)[:20]]).sum()
    assert found.query_id.nunique() == (ids % 20 == 0).sum()
    assert hits >= 0.9 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5]), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]),
        (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [1.0]), (20, [0.0, 1.0]), (40, [0.0, 0.0]), (None, [1.0, 1.0]), (10, []),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=3).collect()
    assert sorted(tuple(r) for r in found) == [
        (0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 0.5), (20, 1, 3, 0.5), (20, 2, 0, 0.0), (20, 3, 1, 0.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, None)]])
def test_no_usable_vector(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest_vectors(table, table).collect() == []
