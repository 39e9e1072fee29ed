"""Readers for the service's tables, stored as one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "manifest",
    "file_listing",
    "raw_pages",
    "corpus",
    "chunk_export",
    "corpus_changes",
    "search_requests",
    "ivf_centroids",
    "pdf_files",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet keeps the schema, nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a folder as is, a single file as a glob matching only it."""
    from folio.session import hadoop_fs

    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{name[:-1]}[{name[-1]}]"
