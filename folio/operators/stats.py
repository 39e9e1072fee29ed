"""Corpus statistics, load checks and log reports.

All of these are grouped aggregations with map-side partial aggregation, so a
hot group (one source file holding a large share of rows) is combined inside
each task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import text as textfn
from folio.operators.ordering import global_row_number
from folio.session import utc_day

DAY_SECONDS = 86_400


def total_records(corpus: DataFrame) -> DataFrame:
    return corpus.agg(F.count(F.lit(1)).alias("total_records"))


def source_stats(corpus: DataFrame) -> DataFrame:
    """Per source file: rows, first and last page, mean text length; NULL file last."""
    return (
        corpus.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("page_number").alias("min_page"),
            F.max("page_number").alias("max_page"),
            F.avg(F.length("text")).alias("avg_text_length"),
        )
        .orderBy(F.asc_nulls_last("source_file"))
    )


def source_totals(corpus: DataFrame) -> DataFrame:
    """``source_stats`` in a form that changes can be added to: the text length as a sum."""
    return corpus.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum(F.length("text").cast("bigint")).alias("text_chars"),
        F.min("page_number").alias("min_page"), F.max("page_number").alias("max_page"),
    )


def refreshed_totals(totals: DataFrame, before: DataFrame, after: DataFrame, corpus: DataFrame) -> DataFrame:
    """``source_totals`` after a merge that replaced the rows ``before`` with the rows ``after``.

    Counts and lengths follow from these rows alone. Of the merged ``corpus``, only
    the pages of files that lost their first or last page are read.
    """
    moved = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    gone, come = (F.when(F.col("sign") == s, F.col("page_number")) for s in (-1, 1))
    delta = moved.groupBy(F.col("source_file").alias("file")).agg(
        F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.length("text")).alias("chars"),
        F.min(gone).alias("low_gone"), F.max(gone).alias("high_gone"), F.min(come).alias("low"), F.max(come).alias("high"),
    )
    both = totals.join(delta, totals["source_file"].eqNullSafe(delta["file"]), "full")
    lost = (F.col("low_gone") <= F.col("min_page")) | (F.col("high_gone") >= F.col("max_page"))
    summed = both.select(
        F.coalesce("source_file", "file").alias("source_file"),
        (F.coalesce("record_count", F.lit(0)) + F.coalesce("rows", F.lit(0))).alias("record_count"),
        (F.coalesce("text_chars", F.lit(0)) + F.coalesce("chars", F.lit(0))).alias("text_chars"),
        F.least("min_page", "low").alias("min_page"),
        F.greatest("max_page", "high").alias("max_page"),
        F.coalesce(lost, F.lit(False)).alias("lost"),
    ).where("record_count > 0")
    again = summed.where("lost").select(F.col("source_file").alias("file"))
    pages = corpus.select("source_file", "page_number")
    found = pages.join(again, pages["source_file"].eqNullSafe(again["file"]), "left_semi").groupBy("source_file").agg(
        F.min("page_number").alias("low"), F.max("page_number").alias("high")
    ).withColumnRenamed("source_file", "file")
    return summed.join(found, F.col("lost") & summed["source_file"].eqNullSafe(found["file"]), "left").select(
        "source_file", "record_count", "text_chars",
        F.when(F.col("lost"), F.col("low")).otherwise(F.col("min_page")).alias("min_page"),
        F.when(F.col("lost"), F.col("high")).otherwise(F.col("max_page")).alias("max_page"),
    )


def stats_of_totals(totals: DataFrame) -> DataFrame:
    """The columns of ``source_stats`` from ``source_totals``."""
    mean = F.col("text_chars").cast("double") / F.col("record_count")
    return totals.select("source_file", "record_count", "min_page", "max_page", mean.alias("avg_text_length"))


def embedding_coverage(corpus: DataFrame) -> DataFrame:
    """Rows with and without a vector; a zero vector counts as present."""
    agg = corpus.agg(F.count(F.lit(1)).alias("total_records"), F.count("embedding").alias("records_with_embeddings"))
    return agg.select(
        "total_records",
        "records_with_embeddings",
        (F.col("total_records") - F.col("records_with_embeddings")).alias("records_without_embeddings"),
    )


def run_summary(chunks: DataFrame) -> DataFrame:
    """Chunk count, distinct page numbers over all files, and the sorted file names."""
    return chunks.agg(
        F.count(F.lit(1)).alias("total_chunks"),
        F.count_distinct("page_number").alias("distinct_pages"),
        F.sort_array(F.collect_set("source_file")).alias("source_files"),
    )


PROFILE_COLUMNS = ("id", "text", "page_number", "source_file", "created_at", "updated_at")


def _rank_correlation(corpus: DataFrame, column: str) -> DataFrame:
    """Pearson correlation between rank by (value, id) and rank by id, over non-null rows.

    Both ranks are permutations of 1..m, so the correlation is
    1 - 6 * sum(d^2) / (m * (m^2 - 1)) with d the difference of a row's ranks.
    """
    rows = corpus.where(F.col(column).isNotNull()).select("id", F.col(column).alias("v"))
    if column == "id":  # both ranks are the same
        agreed = F.when(F.count("id") >= 2, F.lit(1.0))
        return rows.agg(agreed.alias("correlation")).select(F.lit(column).alias("attname"), "correlation")
    by_value = global_row_number(rows, ["v", "id"], name="r_value").select("id", "r_value")
    by_id = global_row_number(rows.select("id"), ["id"], name="r_id")
    d = by_value.join(by_id, "id").select(((F.col("r_value") - F.col("r_id")).cast("double") ** 2).alias("d2"))
    m = F.count(F.lit(1)).cast("double")
    corr = F.when(m < 2, F.lit(None).cast("double")).otherwise(F.lit(1.0) - F.lit(6.0) * F.sum("d2") / (m * (m * m - 1)))
    return d.agg(corr.alias("correlation")).select(F.lit(column).alias("attname"), "correlation")


def column_statistics(corpus: DataFrame) -> DataFrame:
    """Per scalar column, from one pass: an estimate of its distinct values, its nulls and its mean length as text."""
    rows = corpus.agg(
        *(
            F.struct(
                F.lit(c).alias("attname"),
                F.approx_count_distinct(c).alias("n_distinct_est"),
                F.count_if(F.col(c).isNull()).alias("n_null"),
                F.avg(F.length(F.col(c).cast("string"))).alias("avg_length"),
            ).alias(c)
            for c in PROFILE_COLUMNS
        )
    )
    return rows.select(F.inline(F.array(*PROFILE_COLUMNS)))


def column_profile(corpus: DataFrame) -> DataFrame:
    """Per scalar column: distinct non-null values, null share and order correlation with id.

    Texts are told apart by their SHA-256, so that counting shuffles no whole texts.
    """
    counts = corpus.select(*PROFILE_COLUMNS).withColumn("text", F.unhex(F.sha2("text", 256))).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(c).alias(f"d_{c}") for c in PROFILE_COLUMNS],
        *[F.count(c).alias(f"n_{c}") for c in PROFILE_COLUMNS],
    )
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("attname"),
                        F.col(f"d_{c}").alias("n_distinct"),
                        F.try_divide(F.col("_rows") - F.col(f"n_{c}"), F.col("_rows")).alias("null_frac"),
                    )
                    for c in PROFILE_COLUMNS
                ]
            )
        ).alias("s")
    ).select("s.*")
    corr = None
    for c in PROFILE_COLUMNS:
        part = _rank_correlation(corpus, c)
        corr = part if corr is None else corr.unionByName(part)
    return stacked.join(corr, "attname", "left").select(
        "attname", F.col("n_distinct").cast("bigint"), F.col("null_frac").cast("double"), "correlation"
    )


def page_gap_report(corpus: DataFrame) -> DataFrame:
    """Maximal runs of page numbers missing between each file's first and last page."""
    pages = corpus.where(F.col("source_file").isNotNull() & F.col("page_number").isNotNull()).select(
        "source_file", "page_number"
    ).distinct()
    w = Window.partitionBy("source_file").orderBy("page_number")
    with_prev = pages.withColumn("_prev", F.lag("page_number").over(w))
    gaps = with_prev.where(F.col("page_number") - F.col("_prev") > 1)
    return gaps.select(
        "source_file",
        (F.col("_prev") + 1).cast("int").alias("gap_start"),
        (F.col("page_number") - 1).cast("int").alias("gap_end"),
        (F.col("page_number") - F.col("_prev") - 1).cast("int").alias("gap_pages"),
    )


def lexeme_postings(corpus: DataFrame) -> DataFrame:
    """``(lexeme, id, positions, tf)`` for every lexeme of every row."""
    toks = textfn.token_stream(corpus.select("id", "text"))
    return toks.groupBy("lexeme", "id").agg(
        F.array_sort(F.collect_list("pos")).alias("positions"), F.count(F.lit(1)).cast("int").alias("tf")
    )


def lexeme_frequency_top(corpus: DataFrame, k: int = 20) -> DataFrame:
    """The k lexemes held by the most rows; ties by lexeme.

    Token counts are first combined per (id, lexeme) inside each task (a row's
    tokens never leave its task before that), then per lexeme, where partial
    aggregation folds a very common lexeme before the shuffle.
    """
    toks = textfn.token_stream(corpus.select("id", "text"))
    per_row = toks.groupBy("id", "lexeme").agg(F.count(F.lit(1)).alias("tf"))
    agg = per_row.groupBy("lexeme").agg(
        F.count(F.lit(1)).alias("doc_count"), F.sum("tf").cast("bigint").alias("occurrences")
    )
    return agg.orderBy(F.desc("doc_count"), F.asc("lexeme")).limit(int(k))




def approx_distinct_lexemes(corpus: DataFrame) -> DataFrame:
    """Vocabulary size per source file (NULL file its own group).

    Pairs of file and lexeme become distinct inside each task before the shuffle,
    so at most vocabulary times files travel, and the count is exact.
    """
    words = textfn.token_stream(corpus.select("source_file", "text")).select("source_file", "lexeme").distinct()
    return words.groupBy("source_file").agg(F.count("*").alias("n_lexemes_est"))


def approx_text_length_quantiles(corpus: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th percentile of chunk length per source file, from a quantile sketch."""
    agg = corpus.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.length("text"), [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select(
        "source_file",
        F.col("n").cast("bigint"),
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
    )


def top_search_queries(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent analysed queries and their share of requests with terms."""
    keyed = requests.select(F.array_join(textfn.query_terms(F.col("search_text")), " ").alias("query_key")).where(
        F.col("query_key") != ""
    )
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("query_key").agg(F.count(F.lit(1)).alias("n_requests"))
    top = counts.orderBy(F.desc("n_requests"), F.asc("query_key")).limit(int(k))
    return top.select("query_key", "n_requests", (F.col("n_requests") / total).cast("double").alias("share"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id; rows sharing a change_id are copies."""
    return changes.dropDuplicates(["change_id"])


def lag_seconds(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "lag_seconds", (F.unix_micros("received_at") - F.unix_micros("changed_at")).cast("double") / F.lit(1e6)
    )


def change_lag_report(changes: DataFrame) -> DataFrame:
    """Per UTC day of change: volume, late arrivals, worst lag and distinct targets."""
    c = lag_seconds(distinct_changes(changes)).withColumn("day", utc_day(F.col("changed_at")))
    return c.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(F.col("lag_seconds") > DAY_SECONDS, 1)).alias("n_late"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        F.count_distinct("id").alias("n_targets"),
    )


def page_row_key(pages: DataFrame) -> DataFrame:
    """Raw pages with ``_row_key``, a digest of the whole row for exact-repeat removal.

    Shuffling a 32-byte digest instead of the page text keeps de-duplication cheap
    when pages are long.
    """
    digest = F.sha2(
        F.concat_ws(
            "\u0000",
            F.col("path"),
            F.coalesce(F.col("page_in_file").cast("string"), F.lit("\u0001")),
            F.coalesce(F.col("text"), F.lit("\u0001")),
            F.coalesce(F.col("error"), F.lit("\u0001")),
            F.col("extracted_at").cast("string"),
        ),
        256,
    )
    return pages.withColumn("_row_key", digest)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Raw pages with exact repeated rows removed."""
    return page_row_key(pages).dropDuplicates(["_row_key"]).drop("_row_key")


def failure_counts(pages: DataFrame) -> DataFrame:
    """Per UTC day of extraction: good pages, failed pages and failed files."""
    failed = F.col("error").isNotNull()
    return pages.groupBy(utc_day(F.col("extracted_at")).alias("day")).agg(
        F.count_if(~failed).alias("pages_ok"),
        F.count_if(failed & F.col("page_in_file").isNotNull()).alias("pages_failed"),
        F.count_if(failed & F.col("page_in_file").isNull()).alias("files_failed"),
    )


def with_failure_rate(counts: DataFrame) -> DataFrame:
    failed = F.col("pages_failed") + F.col("files_failed")
    return counts.withColumn("failure_rate", failed / (F.col("pages_ok") + failed))


def extraction_failures_daily(raw_pages: DataFrame) -> DataFrame:
    return with_failure_rate(failure_counts(distinct_pages(raw_pages)))
