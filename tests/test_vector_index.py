"""The vector index against brute force: assignment, probing search, similarity join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from folio.operators import search
from folio.plans import index_jobs


def _vectors(corpus):
    rows = corpus.where(F.col("embedding").isNotNull()).select("id", "embedding").collect()
    ids = np.array([r["id"] for r in rows])
    mat = np.array([r["embedding"] for r in rows], dtype=np.float64)
    keep = np.linalg.norm(mat, axis=1) > 0
    return ids[keep], mat[keep]


def test_all_probes_equal_exact_search(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet")
    cents = spark.read.parquet(f"{sf001}/ivf_centroids.parquet")
    index = index_jobs.ivf_assign(spark, corpus, cents, f"{scratch}/index")
    q = [float(x) for x in corpus.where(F.col("embedding").isNotNull()).orderBy("id").head()["embedding"]]
    exact = search.vector_search(corpus, q, 0.2, 25).collect()
    probed = index_jobs.ivf_search(index, cents, q, probes=100, similarity_threshold=0.2, max_results=25).collect()
    assert [(r["id"], round(r["similarity"], 9)) for r in exact] == [(r["id"], round(r["similarity"], 9)) for r in probed]
    one = index_jobs.ivf_search(index, cents, q, probes=1, similarity_threshold=0.2, max_results=25).collect()
    assert {r["id"] for r in one} <= {r["id"] for r in exact} or len(exact) == 25


def test_assigning_an_empty_corpus(spark, sf001, scratch):
    corpus, cents = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("corpus", "ivf_centroids"))
    index = index_jobs.ivf_assign(spark, corpus.limit(0), cents, f"{scratch}/index")
    assert index.select("id", "list_id").collect() == []


def test_search_over_trained_lists(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet")
    trained = index_jobs.ivf_train(corpus, lists=40, rounds=3).cache()
    index = index_jobs.ivf_build(corpus, trained, f"{scratch}/index")
    counts = {r.list_id: r["count"] for r in index.groupBy("list_id").count().collect()}
    assert sum(counts.values()) == len(_vectors(corpus)[0])
    q = [float(x) for x in corpus.where(F.col("embedding").isNotNull()).orderBy("id").head()["embedding"]]
    exact = search.vector_search(corpus, q, 0.2, 25).collect()
    assert index_jobs.ivf_tree_search(index, trained, q, 40, 0.2, 25).collect() == exact
    few = index_jobs.ivf_tree_search(index, trained, q, 4, 0.2, 25).collect()
    assert few[0] == exact[0] and {r.id for r in few if r.similarity >= exact[-1].similarity} <= {r.id for r in exact}


def test_threshold_report(spark):
    corpus = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [0.8, 0.6]), (3, [0.0, 2.0]), (4, None), (5, [0.0, 0.0])], "id long, embedding array<float>"
    )
    kind = (
        "request_id bigint, mode string, search_text string, query_embedding array<float>, similarity_threshold double, "
        "max_results int, text_weight double, vector_weight double"
    )
    asked = [(1, "vector", [3.0, 0.0]), (2, "vector", [-1.0, 0.0]), (3, "vector", [3.0, 0.0]), (4, "text", [1.0, 0.0]), (5, "vector", None)]
    requests = spark.createDataFrame([(i, m, None, q, None, 1, None, None) for i, m, q in asked], kind)
    report = index_jobs.similarity_threshold_report(corpus, requests, (0.5, 0.9), 2)
    assert sorted(tuple(r) for r in report.collect()) == [(0.5, 3, 1, 4 / 3, 2.0), (0.9, 3, 1, 2 / 3, 1.0)]
    none = index_jobs.similarity_threshold_report(corpus, requests.limit(0), (0.5,), 2)
    assert [tuple(r) for r in none.collect()] == [(0.5, 0, 0, None, None)]
    lonely = index_jobs.similarity_threshold_report(corpus.limit(0), requests, (0.5,), 2)
    assert [tuple(r) for r in lonely.collect()] == [(0.5, 3, 3, 0.0, 0.0)]


def test_recall_report_of_random_vectors(spark):
    draw = np.random.default_rng(3)
    chunks, asked, centroids = draw.normal(size=(600, 32)), draw.normal(size=(9, 32)), draw.normal(size=(4, 32))
    chunks[300:320] = chunks[0]
    asked[0] = chunks[0]
    chunks, asked, centroids = (m.astype(np.float32).astype(float) for m in (chunks, asked, centroids))
    corpus = spark.createDataFrame(
        [(i, "", v.tolist()) for i, v in enumerate(chunks)], "id long, text string, embedding array<float>"
    ).repartition(3)
    requests = spark.createDataFrame(
        [(i, "vector", None, v.tolist(), 0.1, 3 + i, None, None) for i, v in enumerate(asked)],
        "request_id long, mode string, search_text string, query_embedding array<float>, similarity_threshold double, "
        "max_results int, text_weight double, vector_weight double",
    )
    lists = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(centroids)], "list_id int, centroid array<float>")

    unit = [m / np.linalg.norm(m, axis=1, keepdims=True) for m in (chunks, asked, centroids)]
    similar, own = np.round(unit[1] @ unit[0].T, 9), np.argmax(unit[0] @ unit[2].T, axis=1)
    for probes in (1, 2):
        probed = np.argsort(-(unit[1] @ unit[2].T), axis=1)[:, :probes]
        best, found = {}, {}
        for i, row in enumerate(similar):
            order = [c for c in np.lexsort((np.arange(600), -row)) if row[c] >= 0.1]
            best[i] = order[: 3 + i]
            found[i] = [c for c in order if own[c] in probed[i]][: 3 + i]
        answers = index_jobs.probed_answers(corpus, requests, lists, probes)
        got = {i: [] for i in best}
        for r in answers.orderBy("request_id", "rank").collect():
            got[r["request_id"]].append(r["id"])
        assert got == found
        report = index_jobs.ivf_recall_report(corpus, requests, lists, probes).collect()
        assert {r["request_id"]: (r["exact_n"], r["found_n"]) for r in report} == {
            i: (len(best[i]), len(set(best[i]) & set(found[i]))) for i in best
        }


def test_probing_makes_no_row_for_each_pair(spark, sf001):
    corpus, requests, lists = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("corpus", "search_requests", "ivf_centroids"))
    plan = index_jobs.probed_answers(corpus, requests, lists, 1)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
