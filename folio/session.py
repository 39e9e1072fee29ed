"""Session helpers: shared work folders, snapshots and UTC time literals.

Jobs that write tables (snapshots, side outputs, indexes) write under the
shared folder that the cluster names in ``spark.checkpoint.dir``.  The library
never invents a machine-local folder: if the session names none, the caller
must pass an explicit output path.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this cluster, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; set it to a shared folder or pass an output path"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the shared folder."""
    root = (base or shared_dir(spark)).rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root}/folio/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def utc_ts(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall time, independent of the session time zone."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int((value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def now_literal(now: str | _dt.datetime | None) -> Column:
    """The load or merge time: the given instant, else the query's current time."""
    return F.current_timestamp() if now is None else utc_ts(now)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path`` and the path object itself."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def bytes_under(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (a folder written by Spark)."""
    fs, jpath = hadoop_fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def write_snapshot(df: DataFrame, table_root: str, mode_fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new snapshot folder of ``table_root`` and publish it.

    A snapshot is published by an empty marker file whose name holds its number
    and folder. Creating it is one step, and markers are never deleted, so
    readers see the old snapshot or the new one whenever a writer stops.
    """
    spark, root = df.sparkSession, table_root.rstrip("/")
    name = f"snapshot-{uuid.uuid4().hex}"
    df.write.format(mode_fmt).mode("errorifexists").partitionBy(*partition_by).save(f"{root}/{name}")
    markers = _snapshot_markers(spark, root)
    number = int(markers[-1].partition(".")[0]) + 1 if markers else 1
    fs, marker = hadoop_fs(spark, f"{root}/_published/{number:012d}.{name}")
    if not fs.createNewFile(marker):
        raise FileExistsError(f"{marker} exists")
    return f"{root}/{name}"


def _snapshot_markers(spark: SparkSession, root: str) -> list[str]:
    fs, folder = hadoop_fs(spark, f"{root}/_published")
    return sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []


def published_snapshots(spark: SparkSession, table_root: str) -> list[str]:
    """The folders of all published snapshots of ``table_root``, oldest first."""
    root = table_root.rstrip("/")
    return [f"{root}/{marker.partition('.')[2]}" for marker in _snapshot_markers(spark, root)]


def current_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """The folder of the snapshot of ``table_root`` published last, if any."""
    return next(reversed(published_snapshots(spark, table_root)), None)
