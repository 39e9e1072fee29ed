"""The file store: resolving the load manifest against the files that exist.

A manifest lists ``(file_order, path, page_offset)``; a listing holds one row
per stored file ``(path, length, modification_time)``, either a table or the
output of ``list_store`` (Spark's ``binaryFile`` source without the content).
Paths match exactly: case and white space matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_store(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """One row per file under ``root``: path, length, modification_time (no content read)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        "length",
        F.col("modificationTime").alias("modification_time"),
    )


def read_files(spark: SparkSession, found: DataFrame, root: str, glob: str = "*") -> DataFrame:
    """The bytes of the found manifest files: found columns plus ``content``.

    ``binaryFile`` raises on a missing path, so the store is read as a folder and
    joined to the resolved manifest instead of being read by name.
    """
    store = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.regexp_replace("path", "^file:", "").alias("path"), "content")
    )
    return found.join(store, "path")


def manifest_scan(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose file exists, with the offset (NULL read as 0) and size.

    A path listed twice yields two rows, one per file_order.
    """
    files = listing.select("path", "length")
    return manifest.join(files, "path").select(
        "file_order", "path", F.coalesce(F.col("page_offset"), F.lit(0)).cast("int").alias("page_offset"), "length"
    )


def manifest_audit(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Every manifest row with ``found``: whether the store holds exactly that path."""
    present = listing.select("path").distinct().withColumn("_found", F.lit(True))
    return manifest.join(present, "path", "left").select(
        "file_order", "path", F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


def missing_files(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest rows whose file is not in the store."""
    return manifest.join(listing.select("path"), "path", "left_anti").select("file_order", "path")


def storage_footprint(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files and bytes of the store, split into listed, unlisted and total."""
    listed_paths = manifest.select("path").distinct().withColumn("_listed", F.lit(True))
    flagged = listing.join(listed_paths, "path", "left").withColumn("_listed", F.coalesce("_listed", F.lit(False)))
    agg = flagged.agg(
        F.count(F.when(F.col("_listed"), 1)).alias("listed_n"),
        F.coalesce(F.sum(F.when(F.col("_listed"), F.col("length"))), F.lit(0)).alias("listed_b"),
        F.count(F.when(~F.col("_listed"), 1)).alias("unlisted_n"),
        F.coalesce(F.sum(F.when(~F.col("_listed"), F.col("length"))), F.lit(0)).alias("unlisted_b"),
        F.count(F.lit(1)).alias("total_n"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("total_b"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("category"), F.col(f"{c}_n").cast("bigint").alias("n_files"), F.col(f"{c}_b").cast("bigint").alias("total_bytes"))
            for c in ("listed", "unlisted", "total")
        ]
    )
    return agg.select(F.inline(rows))


def readable_bytes(n: int) -> str:
    """Bytes in readable units, as a size report prints them."""
    value = float(n)
    for unit in ("bytes", "kB", "MB", "GB", "TB"):
        if value < 1024 or unit == "TB":
            return f"{int(value)} {unit}" if unit == "bytes" else f"{value:.1f} {unit}"
        value /= 1024
    return f"{n} bytes"
