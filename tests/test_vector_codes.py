"""Vector search by product-quantised codes against the search over whole vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from folio.operators import search, vector_codes
from folio.plans import index_jobs


def test_estimates_equal_the_similarity_of_the_typical_parts(spark):
    rng = np.random.default_rng(8)
    vectors = rng.standard_normal((300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [1.0])]
    corpus = spark.createDataFrame(rows, "id long, embedding array<float>")
    book = vector_codes.learn_codebook(corpus, 6, parts=4)
    query = rng.standard_normal(6)
    codes = vector_codes.encode_vectors(corpus, book)
    found = codes.select("id", "code", book.similarity(F.col("code"), query).alias("s")).collect()
    assert sorted(r.id for r in found) == list(range(300))
    for r in found:
        rebuilt = np.concatenate([typical[c] for typical, c in zip(book.typical, r.code, strict=True)])
        assert np.isclose(r.s, rebuilt @ query / np.linalg.norm(query))
        assert np.linalg.norm(rebuilt - vectors[r.id] / np.linalg.norm(vectors[r.id])) < 0.5


def test_coded_lists(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet")
    trained = index_jobs.ivf_train(corpus, lists=20, rounds=3).cache()
    book = vector_codes.learn_codebook(corpus, 32)
    codes = index_jobs.ivf_build(corpus.select("id", "embedding"), trained, f"{scratch}/codes", book)
    assert set(codes.columns) == {"id", "branch_id", "list_id", "code"}
    q = [float(x) for x in corpus.where(F.col("embedding").isNotNull()).orderBy("id").head()["embedding"]]
    found = index_jobs.ivf_coded_search(codes, trained, corpus, book, q, 20)
    assert found.collect() == search.vector_search(corpus, q).collect()
