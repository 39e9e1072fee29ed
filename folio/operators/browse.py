"""Filters, previews and projections of the corpus.

Range and pattern filters are plain predicates, so Catalyst pushes them to the
Parquet scan (``PushedFilters``); on a table written by
``write_clustered`` they skip most files and row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import text as textfn
from folio.session import utc_ts


def like(col: Column, pattern: str) -> Column:
    """Case-sensitive SQL LIKE with no escape character.

    '%' is any run and '_' one code point.  Spark's own LIKE (which is pushed to
    Parquet) is used unless the pattern holds a backslash, Spark's escape.
    """
    if "\\" not in pattern:
        return col.like(pattern)
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        elif ch.isalnum():
            parts.append(ch)
        else:
            parts.append("\\" + ch)
    return col.rlike("(?s)^" + "".join(parts) + "$")


def page_range(corpus: DataFrame, lo: int = 100, hi: int = 200) -> DataFrame:
    """Rows whose page lies in [lo, hi]; NULL pages never match."""
    return corpus.where(F.col("page_number").between(int(lo), int(hi))).select("id", "page_number", "source_file")


def source_like(corpus: DataFrame, pattern: str = "%part2%") -> DataFrame:
    """Rows whose file name matches the LIKE pattern; NULL names never match."""
    return corpus.where(like(F.col("source_file"), pattern)).select("id", "source_file", "page_number")


def browse_pages(corpus: DataFrame, lo: int = 100, hi: int = 200, pattern: str = "%handbook%") -> DataFrame:
    """Rows of a page range within matching files, in page order, then id."""
    cond = F.col("page_number").between(int(lo), int(hi)) & like(F.col("source_file"), pattern)
    return corpus.where(cond).select("id", "page_number", "source_file", "text").orderBy("page_number", "id")


def created_range(
    corpus: DataFrame,
    t0: str | dt.datetime = "2025-03-01 00:00:00",
    t1: str | dt.datetime = "2025-03-31 23:59:59.999999",
) -> DataFrame:
    """Rows created within [t0, t1] (UTC, both ends included)."""
    return corpus.where(F.col("created_at").between(utc_ts(t0), utc_ts(t1))).select("id", "created_at", "source_file")


def text_preview(corpus: DataFrame, n: int = 100, always: bool = False) -> DataFrame:
    return corpus.select("id", textfn.text_preview(F.col("text"), n, always).alias("preview"))


def head_by_id(corpus: DataFrame, n: int = 5, preview_length: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest ids, with always-marked previews."""
    top = corpus.select("id", "text", "page_number", "source_file", F.col("embedding").isNotNull().alias("has_embedding"))
    top = top.orderBy("id").limit(int(n))
    return top.select(
        "id",
        textfn.text_preview(F.col("text"), preview_length, always=True).alias("preview"),
        "page_number",
        "source_file",
        "has_embedding",
    )


def search_view(corpus: DataFrame) -> DataFrame:
    """The corpus without vectors, plus lexemes, length and a 100-character preview."""
    base = corpus.select("id", "text", "page_number", "source_file", "created_at", "updated_at")
    return base.select(
        "*",
        textfn.text_vector(F.col("text")).alias("text_vector"),
        F.length("text").alias("text_length"),
        textfn.text_preview(F.col("text"), 100).alias("text_preview"),
    )


def text_vectors(corpus: DataFrame) -> DataFrame:
    """Each row's lexemes with their positions."""
    return corpus.select("id", textfn.text_vector(F.col("text")).alias("lexemes"))
