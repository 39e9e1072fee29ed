"""Defaults shared by the jobs that run the operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions import vectors
from folio.sources.tables import read_table

# Merge and load time of the jobs when none is given, so reruns are comparable.
DEFAULT_NOW = "2026-07-01 00:00:00"
# Keyword queries the jobs run: one lexeme, and two lexemes (infant, feed).
ONE_WORD_QUERY = "infant"
TWO_WORD_QUERY = "infant feeding"
DIM = 32


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus")


def probe_vector(corpus_df: DataFrame) -> list[float]:
    """The vector of the lowest-id row with a usable (non-null, non-zero) vector.

    Searching with a stored vector gives a query whose answer is known to hold
    that row and its repeated loads.
    """
    row = (
        corpus_df.where(F.col("embedding").isNotNull() & ~vectors.is_zero(F.col("embedding")))
        .select("id", "embedding")
        .orderBy("id")
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError("the corpus holds no usable vector")
    return [float(x) for x in row[0]["embedding"]]


PROBE_VECTOR_SQL = (
    "(SELECT embedding FROM corpus WHERE embedding IS NOT NULL "
    "AND list_max(list_transform(embedding, lambda x: abs(x))) > 0 ORDER BY id LIMIT 1)"
)
