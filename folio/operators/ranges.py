"""A corpus kept in folders of id ranges, so that a merge rewrites only the ranges it touches.

Every merge publishes one snapshot that holds the ranges it has changed. The
corpus is the newest folder of each range over all published snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import table
from folio.session import hadoop_fs, published_snapshots, write_snapshot

#: Ids in a range: about 200 MB of chunks with their vectors.
RANGE_IDS = 200_000
_PREFIX = "id_range="


def _range(size: int) -> Column:
    return F.floor(F.col("id") / F.lit(size)).alias("id_range")


def write_ranges(rows: DataFrame, root: str, size: int = RANGE_IDS) -> str:
    """Publish whole ranges; they replace earlier folders of the same ranges."""
    placed = rows.select(*table.CORPUS_COLUMNS, _range(size))
    return write_snapshot(placed.repartition("id_range"), root, partition_by=("id_range",))


def range_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest published folder of each range."""
    newest = {}
    for snapshot in published_snapshots(spark, root):
        fs, folder = hadoop_fs(spark, snapshot)
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(_PREFIX):
                newest[int(name.removeprefix(_PREFIX))] = f"{snapshot}/{name}"
    return newest


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], table.CORPUS_SCHEMA)
    return spark.read.schema(table.CORPUS_SCHEMA).parquet(*folders)


def read_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The corpus as published last."""
    return _read(spark, list(range_folders(spark, root).values()))


def merge_into_ranges(spark: SparkSession, root: str, changes: DataFrame, now=None, size: int = RANGE_IDS) -> list[int]:
    """Merge a change feed; reads and rewrites only ranges with a changed or new id, and returns their numbers."""
    accepted, _ = table.accepted_changes(changes)
    touched = sorted(r[0] for r in accepted.select(_range(size)).distinct().collect())  # one number for each range
    if touched:
        folders = range_folders(spark, root)
        rows = _read(spark, [folders[t] for t in touched if t in folders])
        write_ranges(table.merge_changes(rows, changes, now), root, size)
    return touched
