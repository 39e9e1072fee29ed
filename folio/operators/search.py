"""Vector, keyword and hybrid search over a corpus DataFrame.

The corpus has columns ``id, text, page_number, source_file, embedding``
(plus timestamps).  Every search is one scan followed by a top-k: Spark plans
``orderBy(...).limit(k)`` as ``TakeOrderedAndProject``, which keeps k rows per
partition and never sorts the corpus.  Ties always break by ascending id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import ranking, text as textfn, vectors

RESULT_COLUMNS = ("id", "text", "page_number", "source_file")


def analyse_query(spark: SparkSession, search_text: str | None) -> list[str]:
    """The query's distinct lexemes, analysed by the same expressions as the corpus."""
    if search_text is None:
        return []
    row = spark.range(1).select(textfn.query_terms(F.lit(search_text)).alias("t")).head()
    return list(row["t"])


def _top(df: DataFrame, score: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(score), F.asc("id")).limit(int(k))


def similarity_column(q: Sequence[float] | None) -> Column:
    if q is None:
        return F.lit(None).cast("double")
    return vectors.cosine_to(F.col("embedding"), q)


def vector_search(
    corpus: DataFrame,
    query_embedding: Sequence[float],
    similarity_threshold: float = 0.7,
    max_results: int = 10,
    late_fetch: bool = True,
) -> DataFrame:
    """Rows nearest to ``query_embedding`` by cosine similarity, at or above the threshold.

    Rows with NULL or zero vectors, or undefined similarity, are skipped.  With
    ``late_fetch`` the first pass reads only ``id`` and ``embedding``; the text of
    the k winners is then read with an ``id IN (...)`` filter pushed to the scan,
    so the large text column is not read for every row.
    """
    if query_embedding is None:
        raise ValueError("vector_search needs a query vector")
    scored = corpus.select("id", similarity_column(query_embedding).alias("similarity")).where(
        F.col("similarity") >= F.lit(float(similarity_threshold))
    )
    top = _top(scored, "similarity", max_results)
    if not late_fetch:
        full = corpus.select(*RESULT_COLUMNS, similarity_column(query_embedding).alias("similarity"))
        return _top(full.where(F.col("similarity") >= F.lit(float(similarity_threshold))), "similarity", max_results)
    spark = corpus.sparkSession
    winners = top.collect()  # at most max_results rows
    if not winners:
        return corpus.select(*RESULT_COLUMNS, F.lit(None).cast("double").alias("similarity")).limit(0)
    ids = [r["id"] for r in winners]
    scores = spark.createDataFrame([(r["id"], float(r["similarity"])) for r in winners], "id bigint, similarity double")
    rows = corpus.where(F.col("id").isin(ids)).select(*RESULT_COLUMNS)
    return rows.join(F.broadcast(scores), "id").select(*RESULT_COLUMNS, "similarity").orderBy(
        F.desc("similarity"), F.asc("id")
    )


def _matched(terms: list[str]) -> Column:
    empty = F.expr("cast(array() as array<struct<lexeme:string,pos:int>>)")
    if not terms:
        return empty
    return F.when(textfn.may_hold_any(F.col("text"), terms), textfn.query_positions(F.col("text"), terms)).otherwise(empty)


def _holds_all(matched: Column, terms: list[str]) -> Column:
    if not terms:
        return F.lit(False)
    return F.size(F.array_distinct(F.transform(matched, lambda m: m["lexeme"]))) == F.lit(len(terms))


def keyword_scored(corpus: DataFrame, terms: list[str], keep: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    """Rows holding every term, with ``rank`` and ``n`` (matched positions)."""
    if not terms:
        return corpus.select(*keep).limit(0).withColumn("n", F.lit(0)).withColumn("rank", F.lit(0.0))
    pre = corpus.where(textfn.may_hold_all(F.col("text"), terms))
    with_m = pre.select(*dict.fromkeys([*keep, "text"]), _matched(terms).alias("_m"))
    hits = with_m.where(_holds_all(F.col("_m"), terms)).withColumn("n", F.size("_m"))
    return ranking.with_text_rank(hits, "_m", len(terms), "rank").select(*keep, "n", "rank")


def text_match(corpus: DataFrame, search_text: str) -> DataFrame:
    """Rows whose lexemes include every query term; no terms match nothing."""
    terms = analyse_query(corpus.sparkSession, search_text)
    return keyword_scored(corpus, terms, ("id", "source_file", "page_number")).select("id", "source_file", "page_number")


def rank_frequency(corpus: DataFrame, search_text: str) -> DataFrame:
    """Frequency rank of a one-lexeme query, for every row holding it."""
    terms = analyse_query(corpus.sparkSession, search_text)
    if len(terms) != 1:
        raise ValueError(f"rank_frequency needs exactly one query lexeme, got {terms}")
    return keyword_scored(corpus, terms, ("id",)).select("id", F.col("n").cast("int").alias("n"), "rank")


def rank_proximity(corpus: DataFrame, search_text: str) -> DataFrame:
    """Proximity rank of a several-lexeme query, for every row holding all of them."""
    terms = analyse_query(corpus.sparkSession, search_text)
    if len(terms) < 2:
        raise ValueError(f"rank_proximity needs two or more query lexemes, got {terms}")
    return keyword_scored(corpus, terms, ("id",)).select("id", "rank")


def text_search(corpus: DataFrame, search_text: str, max_results: int = 10, preview_length: int = 150) -> DataFrame:
    """Keyword matches by descending rank, with an always-marked preview."""
    terms = analyse_query(corpus.sparkSession, search_text)
    hits = keyword_scored(corpus, terms, ("id", "text", "page_number", "source_file"))
    top = _top(hits, "rank", max_results)
    return top.select(
        "id",
        textfn.text_preview(F.col("text"), preview_length, always=True).alias("preview"),
        "page_number",
        "source_file",
        "rank",
    )


def hybrid_scored(
    corpus: DataFrame,
    terms: list[str],
    query_embedding: Sequence[float] | None,
    text_weight: float = 0.5,
    vector_weight: float = 0.5,
) -> DataFrame:
    """Every qualifying row with text_rank, vector_similarity and combined_score."""
    has_q = query_embedding is not None
    matched = _matched(terms)
    base = corpus.select(*RESULT_COLUMNS, "embedding", matched.alias("_m"))
    qualifies = _holds_all(F.col("_m"), terms)
    if has_q:
        qualifies = qualifies | F.col("embedding").isNotNull()
    sim = F.coalesce(similarity_column(query_embedding), F.lit(0.0)) if has_q else F.lit(0.0)
    candidates = base.where(qualifies).withColumn("vector_similarity", sim)
    scored = ranking.with_text_rank(candidates, "_m", len(terms), "text_rank").select(
        *RESULT_COLUMNS, "text_rank", "vector_similarity"
    )
    return scored.withColumn(
        "combined_score",
        F.lit(float(text_weight)) * F.col("text_rank") + F.lit(float(vector_weight)) * F.col("vector_similarity"),
    )


def hybrid_search(
    corpus: DataFrame,
    search_text: str | None,
    query_embedding: Sequence[float] | None = None,
    text_weight: float = 0.5,
    vector_weight: float = 0.5,
    max_results: int = 10,
) -> DataFrame:
    """Rows ranked by text_weight * text_rank + vector_weight * similarity, best first.

    A row qualifies if it holds every query term or, given a query vector, has a
    vector.  Scores are not normalised; the limit applies after scoring.
    """
    terms = analyse_query(corpus.sparkSession, search_text)
    scored = hybrid_scored(corpus, terms, query_embedding, text_weight, vector_weight)
    return _top(scored, "combined_score", max_results)


def hybrid_text_only(corpus: DataFrame, search_text: str | None, text_weight: float = 0.5, max_results: int = 10) -> DataFrame:
    """Hybrid search without a query vector: keyword matches only, similarity 0."""
    return hybrid_search(corpus, search_text, None, text_weight, 0.5, max_results)


def cosine_similarity(corpus: DataFrame, query_embedding: Sequence[float]) -> DataFrame:
    """Similarity of every row's vector to the query; NULL for missing or zero vectors."""
    return corpus.select("id", similarity_column(query_embedding).alias("similarity"))
