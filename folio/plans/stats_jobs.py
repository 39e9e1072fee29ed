"""Statistics and report jobs over a folder of tables, with SQL that states some of their answers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import browse, search, stats
from folio.plans.common import ONE_WORD_QUERY, corpus
from folio.session import run_dir
from folio.sources import files
from folio.sources.tables import read_table

log = logging.getLogger(__name__)


def total_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.total_records(corpus(spark, data_dir))


def source_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.source_stats(corpus(spark, data_dir))


def embedding_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.embedding_coverage(corpus(spark, data_dir))


def column_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_profile(corpus(spark, data_dir))


def page_gap_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.page_gap_report(corpus(spark, data_dir))


def lexeme_frequency_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.lexeme_frequency_top(corpus(spark, data_dir), 20)


def approx_distinct_lexemes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_distinct_lexemes(corpus(spark, data_dir))


def approx_text_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_text_length_quantiles(corpus(spark, data_dir))


def top_search_queries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.top_search_queries(read_table(spark, data_dir, "search_requests"), 10)


def change_lag_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.change_lag_report(read_table(spark, data_dir, "corpus_changes"))


def extraction_failures_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.extraction_failures_daily(read_table(spark, data_dir, "raw_pages"))


def storage_footprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = files.storage_footprint(read_table(spark, data_dir, "file_listing"), read_table(spark, data_dir, "manifest"))
    return out


def load_verification_report(corpus_df: DataFrame, term: str = ONE_WORD_QUERY) -> DataFrame:
    """The post-load checks as (section, item, value) rows.

    Also logs five sample rows by id with 100-character previews, as the load
    check prints them.
    """
    for row in browse.head_by_id(corpus_df, 5, 100).collect():
        log.info("sample %s p.%s %s: %s", row["id"], row["page_number"], row["source_file"], row["preview"])
    total = corpus_df.agg(F.lit("total").alias("section"), F.lit("records").alias("item"), F.count(F.lit(1)).alias("value"))
    cov = stats.embedding_coverage(corpus_df).select(
        F.inline(
            F.array(
                F.struct(F.lit("coverage").alias("section"), F.lit("with_embeddings").alias("item"), F.col("records_with_embeddings").alias("value")),
                F.struct(F.lit("coverage").alias("section"), F.lit("without_embeddings").alias("item"), F.col("records_without_embeddings").alias("value")),
            )
        )
    )
    per_source = corpus_df.groupBy("source_file").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("source").alias("section"), F.coalesce("source_file", F.lit("(none)")).alias("item"), "value"
    )
    top = search.text_search(corpus_df, term, 3)
    ranked = top.select("id", "rank").collect()  # at most three rows
    spark = corpus_df.sparkSession
    hits = spark.createDataFrame(
        [("search", str(r["id"]), i + 1) for i, r in enumerate(ranked)], "section string, item string, value bigint"
    )
    parts = [total, cov, per_source, hits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p.select("section", "item", F.col("value").cast("bigint")))
    return out.select("section", "item", F.col("value").cast("bigint").alias("value"))


def load_verification_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report on the corpus; fresh column statistics are written beside it."""
    c = corpus(spark, data_dir)
    stats.column_statistics(c).write.parquet(f"{run_dir(spark, 'load_verification')}/column_statistics")
    return load_verification_report(c)


TOTAL_RECORDS_SQL = "SELECT count(*) AS total_records FROM corpus"

SOURCE_STATS_SQL = """
SELECT source_file, count(*) AS record_count, min(page_number) AS min_page, max(page_number) AS max_page,
       avg(length(text)) AS avg_text_length
FROM corpus GROUP BY source_file ORDER BY source_file NULLS LAST
"""

EMBEDDING_COVERAGE_SQL = """
SELECT count(*) AS total_records, count(embedding) AS records_with_embeddings,
       count(*) - count(embedding) AS records_without_embeddings FROM corpus
"""

PAGE_GAP_REPORT_SQL = """
WITH p AS (SELECT DISTINCT source_file, page_number FROM corpus
           WHERE source_file IS NOT NULL AND page_number IS NOT NULL),
l AS (SELECT source_file, page_number, lag(page_number) OVER (PARTITION BY source_file ORDER BY page_number) AS prev FROM p)
SELECT source_file, prev + 1 AS gap_start, page_number - 1 AS gap_end, page_number - prev - 1 AS gap_pages
FROM l WHERE page_number - prev > 1
"""

STORAGE_FOOTPRINT_SQL = """
WITH f AS (SELECT l.path, l.length, l.path IN (SELECT path FROM manifest) AS listed FROM file_listing l)
SELECT 'listed' AS category, count(*) FILTER (WHERE listed) AS n_files, coalesce(sum(length) FILTER (WHERE listed), 0) AS total_bytes FROM f
UNION ALL SELECT 'unlisted', count(*) FILTER (WHERE NOT listed), coalesce(sum(length) FILTER (WHERE NOT listed), 0) FROM f
UNION ALL SELECT 'total', count(*), coalesce(sum(length), 0) FROM f
"""

CHANGE_LAG_REPORT_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM corpus_changes),
l AS (SELECT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS lag FROM c)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, count(*) AS n_changes, count(*) FILTER (WHERE lag > 86400) AS n_late,
       max(lag) AS max_lag_seconds, count(DISTINCT id) AS n_targets
FROM l GROUP BY 1
"""

EXTRACTION_FAILURES_DAILY_SQL = """
WITH p AS (SELECT DISTINCT * FROM raw_pages)
SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS day,
       count(*) FILTER (WHERE error IS NULL) AS pages_ok,
       count(*) FILTER (WHERE error IS NOT NULL AND page_in_file IS NOT NULL) AS pages_failed,
       count(*) FILTER (WHERE error IS NOT NULL AND page_in_file IS NULL) AS files_failed,
       (count(*) FILTER (WHERE error IS NOT NULL))::DOUBLE / count(*) AS failure_rate
FROM p GROUP BY 1
"""

APPROX_TEXT_LENGTH_QUANTILES_SQL = """
SELECT source_file, count(*) AS n,
       quantile_disc(length(text), 0.5) AS p50, quantile_disc(length(text), 0.95) AS p95
FROM corpus GROUP BY source_file
"""
