"""Search jobs over a folder of tables, with SQL that states their answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import browse, search
from folio.plans.common import ONE_WORD_QUERY, PROBE_VECTOR_SQL, TWO_WORD_QUERY, corpus, probe_vector


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 rows at similarity >= 0.7 to the probe vector."""
    c = corpus(spark, data_dir)
    return search.vector_search(c, probe_vector(c), 0.7, 10)


def cosine_similarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return search.cosine_similarity(c, probe_vector(c))


def hybrid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return search.hybrid_search(c, TWO_WORD_QUERY, probe_vector(c), 0.5, 0.5, 10)


def hybrid_text_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.hybrid_text_only(corpus(spark, data_dir), TWO_WORD_QUERY, 0.5, 10)


def text_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.text_search(corpus(spark, data_dir), TWO_WORD_QUERY, 10, 150)


def text_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.text_match(corpus(spark, data_dir), TWO_WORD_QUERY)


def rank_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.rank_frequency(corpus(spark, data_dir), ONE_WORD_QUERY)


def rank_proximity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.rank_proximity(corpus(spark, data_dir), TWO_WORD_QUERY)


def page_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.page_range(corpus(spark, data_dir), 100, 200)


def source_like_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.source_like(corpus(spark, data_dir), "%part2%")


def browse_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.browse_pages(corpus(spark, data_dir), 100, 200, "%handbook%")


def created_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.created_range(corpus(spark, data_dir))


def text_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.text_preview(corpus(spark, data_dir), 100, False)


def head_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.head_by_id(corpus(spark, data_dir), 5, 100)


def search_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.search_view(corpus(spark, data_dir))


def text_vector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return browse.text_vectors(corpus(spark, data_dir))


_COSINE_TO_PROBE = f"""
  CASE WHEN c.embedding IS NULL THEN NULL
       WHEN list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[]) = 0 THEN NULL
       ELSE greatest(-1.0, least(1.0,
            list_dot_product(c.embedding::DOUBLE[], q.v::DOUBLE[])
            / (sqrt(list_dot_product(c.embedding::DOUBLE[], c.embedding::DOUBLE[]))
               * sqrt(list_dot_product(q.v::DOUBLE[], q.v::DOUBLE[]))))) END
"""

COSINE_TO_PROBE_SQL = f"""
SELECT c.id, {_COSINE_TO_PROBE} AS similarity
FROM corpus c, (SELECT {PROBE_VECTOR_SQL} AS v) q
"""

VECTOR_SEARCH_SQL = f"""
SELECT id, text, page_number, source_file, similarity FROM (
  SELECT c.id, c.text, c.page_number, c.source_file, {_COSINE_TO_PROBE} AS similarity
  FROM corpus c, (SELECT {PROBE_VECTOR_SQL} AS v) q
) WHERE similarity >= 0.7 ORDER BY similarity DESC, id LIMIT 10
"""

PAGE_RANGE_SQL = "SELECT id, page_number, source_file FROM corpus WHERE page_number BETWEEN 100 AND 200"

SOURCE_LIKE_SQL = "SELECT id, source_file, page_number FROM corpus WHERE source_file LIKE '%part2%'"

BROWSE_PAGES_SQL = """
SELECT id, page_number, source_file, text FROM corpus
WHERE page_number BETWEEN 100 AND 200 AND source_file LIKE '%handbook%'
ORDER BY page_number, id
"""

CREATED_RANGE_SQL = """
SELECT id, created_at, source_file FROM corpus
WHERE created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'
"""

TEXT_PREVIEW_SQL = """
SELECT id, substr(text, 1, 100) || CASE WHEN length(text) > 100 THEN '...' ELSE '' END AS preview FROM corpus
"""

HEAD_BY_ID_SQL = """
SELECT id, substr(text, 1, 100) || '...' AS preview, page_number, source_file, embedding IS NOT NULL AS has_embedding
FROM corpus ORDER BY id LIMIT 5
"""
