"""Exactly-once outputs for ``foreachBatch`` streams: batch folders published by commit markers.

A micro-batch writes each of its outputs into a fresh folder, then writes one
marker ``_commits/<batch_id>`` naming those folders.  Readers see only the
folders of committed batches, so a batch interrupted mid-way leaves nothing
visible; when the stream restarts, Spark replays that batch with the same id
and it writes new folders.  A batch whose marker already exists is skipped,
so a replay after the marker was written never repeats its rows.  Nothing is
ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from folio.session import hadoop_fs


class BatchLedger:
    """Committed micro-batch outputs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}"

    def is_committed(self, batch_id: int) -> bool:
        fs, path = hadoop_fs(self.spark, self._marker(batch_id))
        return bool(fs.exists(path))

    def new_folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: int, folders: dict[str, str]) -> None:
        """Publish the batch's folders; the marker appears in one rename."""
        jvm = self.spark._jvm
        fs, final = hadoop_fs(self.spark, self._marker(batch_id))
        tmp = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/.{batch_id:012d}.{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        out.write(bytearray(json.dumps(folders).encode("utf-8")))
        out.close()
        if not fs.rename(tmp, final):
            raise RuntimeError(f"batch {batch_id} was committed concurrently")

    def _batches(self) -> list[tuple[int, object]]:
        """(batch id, marker path) of every committed batch, in order."""
        fs, commits = hadoop_fs(self.spark, f"{self.root}/_commits")
        paths = [status.getPath() for status in fs.listStatus(commits)] if fs.exists(commits) else []
        return sorted(((int(p.getName()), p) for p in paths if not p.getName().startswith(".")), key=lambda b: b[0])

    def _folders(self, marker) -> dict[str, str]:
        jvm = self.spark._jvm
        fs = marker.getFileSystem(self.spark._jsc.hadoopConfiguration())
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(marker), "UTF-8"))
        text = "".join(iter(reader.readLine, None))
        reader.close()
        return json.loads(text)

    def last(self) -> tuple[int, dict[str, str]]:
        """Id and folders of the batch committed last; -1 and none before the first."""
        batches = self._batches()
        return (batches[-1][0], self._folders(batches[-1][1])) if batches else (-1, {})

    def committed_folders(self, name: str, after: int = -1) -> list[str]:
        """Folders of output ``name`` from the batches committed after batch ``after``, in batch order."""
        found = (self._folders(marker).get(name) for batch_id, marker in self._batches() if batch_id > after)
        return [folder for folder in found if folder]

    def read(self, name: str, schema: str, after: int = -1) -> DataFrame:
        """Every committed row of output ``name`` (an empty frame of ``schema`` when none)."""
        folders = self.committed_folders(name, after)
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


def pass_over(batch: DataFrame) -> None:
    """Run a replayed batch whose outputs are published already, so that the stream's state moves on."""
    batch.write.format("noop").mode("overwrite").save()


BATCH_BYTES = 1 << 30  # of waiting files that one micro-batch takes


def arriving(spark: SparkSession, schema: str, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` as a stream, ``BATCH_BYTES`` or ``files_per_trigger`` at a time.

    Every batch costs the same jobs however little it holds, so many small files share one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(source)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(source)


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep the keys they have seen in RocksDB, on disk, instead of in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)
