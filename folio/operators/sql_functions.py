"""Vector and hybrid search as SQL table functions with named arguments and defaults.

``register(spark, corpus)`` publishes the corpus as the temporary view
``folio_corpus`` and creates the temporary SQL table functions

    vector_search(query_embedding, similarity_threshold => 0.7, max_results => 10)
    hybrid_search(search_text, query_embedding => NULL, text_weight => 0.5,
                  vector_weight => 0.5, max_results => 10)

The bodies are plain Spark SQL over the same analysis and ranks as the
DataFrame searches.  The limit is a filter on ``row_number()``, because a table
function cannot use an argument in ``LIMIT``; with literal arguments the
optimizer still plans a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.functions import ranking
from folio.functions import text as textfn

CORPUS_VIEW = "folio_corpus"

_DOT = "aggregate(zip_with({a}, {b}, (x, y) -> CAST(x AS DOUBLE) * CAST(y AS DOUBLE)), 0D, (acc, x) -> acc + x)"

_SIMILARITY = f"""
CASE WHEN c.embedding IS NULL OR query_embedding IS NULL THEN NULL
     WHEN size(c.embedding) != size(query_embedding)
       THEN CAST(raise_error('vector length differs from the query') AS DOUBLE)
     WHEN {_DOT.format(a="c.embedding", b="c.embedding")} = 0
       OR {_DOT.format(a="query_embedding", b="query_embedding")} = 0 THEN NULL
     ELSE greatest(-1D, least(1D,
          {_DOT.format(a="c.embedding", b="query_embedding")}
          / (sqrt({_DOT.format(a="c.embedding", b="c.embedding")})
             * sqrt({_DOT.format(a="query_embedding", b="query_embedding")}))))
END"""

VECTOR_SEARCH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION vector_search(
    query_embedding ARRAY<FLOAT>,
    similarity_threshold DOUBLE DEFAULT 0.7,
    max_results INT DEFAULT 10)
RETURNS TABLE (id BIGINT, text STRING, page_number INT, source_file STRING, similarity DOUBLE)
RETURN
  SELECT id, text, page_number, source_file, similarity FROM (
    SELECT id, text, page_number, source_file, similarity,
           row_number() OVER (ORDER BY similarity DESC, id) AS rn
    FROM (SELECT c.id, c.text, c.page_number, c.source_file, {_SIMILARITY} AS similarity FROM {CORPUS_VIEW} c)
    WHERE similarity >= similarity_threshold)
  WHERE rn <= max_results
"""


def _stem_sql(token: str) -> str:
    out = token
    for pattern, replacement in textfn.STEM_RULES:
        out = f"regexp_replace({out}, r'{pattern}', '{replacement}')"
    return f"CASE WHEN length({token}) > 3 THEN {out} ELSE {token} END"


_STOP_LIST = ", ".join(f"'{word}'" for word in textfn.STOP_WORDS)
_QUERY_TERMS = f"""
array_distinct(transform(
  filter(regexp_extract_all(lower(coalesce(search_text, '')), r'{textfn.TOKEN}', 0), t -> t NOT IN ({_STOP_LIST})),
  t -> {_stem_sql("t")}))"""

# The tokens of a row whose lexeme is a query term. Only those that begin like a term are stemmed.
_MATCHES = f"""
filter(
  transform(
    filter(
      transform(regexp_extract_all(lower(c.text), r'{textfn.TOKEN}', 0), (t, i) -> struct(t AS tok, i + 1 AS pos)),
      p -> exists(q.prefixes, f -> startswith(p.tok, f)) AND p.tok NOT IN ({_STOP_LIST})),
    p -> struct({_stem_sql("p.tok")} AS lexeme, p.pos AS pos)),
  m -> array_contains(q.terms, m.lexeme))"""

_FREQUENCY_RANK = f"""
0.1D * aggregate(sequence(1, size(matches)), 0D, (acc, j) -> acc + 1D / (CAST(j AS DOUBLE) * CAST(j AS DOUBLE)))
/ {ranking.ZETA2}D"""

_DISTANCE = "(y.pos - element_at(matches, i).pos)"
_PROXIMITY_RANK = f"""
1D - aggregate(sequence(1, size(matches)), 1D, (product, i) -> product * aggregate(
  slice(matches, i + 1, {ranking.MAX_DISTANCE}), 1D, (acc, y) ->
    CASE WHEN y.lexeme != element_at(matches, i).lexeme AND {_DISTANCE} <= {ranking.MAX_DISTANCE}
         THEN acc * (1D - 0.1D * sqrt(1D / (1.005D + 0.05D * exp({_DISTANCE} / 1.5D - 2D))))
         ELSE acc END))"""

HYBRID_SEARCH_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION hybrid_search(
    search_text STRING,
    query_embedding ARRAY<FLOAT> DEFAULT NULL,
    text_weight DOUBLE DEFAULT 0.5,
    vector_weight DOUBLE DEFAULT 0.5,
    max_results INT DEFAULT 10)
RETURNS TABLE (id BIGINT, text STRING, page_number INT, source_file STRING,
               text_rank DOUBLE, vector_similarity DOUBLE, combined_score DOUBLE)
RETURN
  WITH query AS (
    SELECT terms, transform(terms, t -> left(t, greatest(length(t) - 1, 1))) AS prefixes
    FROM (SELECT {_QUERY_TERMS} AS terms)),
  matched AS (
    SELECT c.id, c.text, c.page_number, c.source_file, size(q.terms) AS n_terms,
           c.embedding IS NOT NULL AND query_embedding IS NOT NULL AS has_vectors,
           coalesce({_SIMILARITY}, 0D) AS vector_similarity,
           CASE WHEN exists(q.prefixes, f -> contains(lower(c.text), f)) THEN {_MATCHES}
                ELSE CAST(array() AS ARRAY<STRUCT<lexeme: STRING, pos: INT>>) END AS matches
    FROM {CORPUS_VIEW} c CROSS JOIN query q),
  scored AS (
    SELECT *, CASE WHEN size(matches) = 0 THEN 0D WHEN n_terms = 1 THEN {_FREQUENCY_RANK}
                   ELSE {_PROXIMITY_RANK} END AS text_rank
    FROM matched
    WHERE has_vectors OR (n_terms > 0 AND size(array_distinct(transform(matches, m -> m.lexeme))) = n_terms)),
  placed AS (
    SELECT *, row_number() OVER (ORDER BY combined_score DESC, id) AS rn
    FROM (SELECT *, text_weight * text_rank + vector_weight * vector_similarity AS combined_score FROM scored))
  SELECT id, text, page_number, source_file, text_rank, vector_similarity, combined_score
  FROM placed WHERE rn <= max_results
"""


def register(spark: SparkSession, corpus: DataFrame) -> None:
    """Publish ``corpus`` as a view and register the search table functions over it."""
    corpus.createOrReplaceTempView(CORPUS_VIEW)
    spark.sql(VECTOR_SEARCH_FUNCTION)
    spark.sql(HYBRID_SEARCH_FUNCTION)
