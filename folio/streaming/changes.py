"""Applying the corpus change feed as a stream, merged on read.

The stream drops changes that came before (by change_id, kept in its state).
Each micro-batch sends changes with NULL text to a quarantine output, and
appends the rest, stamped with the processing time, to a change log.  Nothing rewrites the corpus per batch: the current table is
the corpus overlaid with, for each id, the logged change of greatest
``(changed_at, change_id)``; a late change therefore never overwrites newer
values, though it still counts as a touch.  ``compact`` folds the log into a
new snapshot, which then takes the place of the corpus; it keeps the order key of
each row's last change, so late changes are judged as before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.table import CORPUS_COLUMNS, CORPUS_SCHEMA
from folio.session import bytes_under
from folio.streaming.ledger import BatchLedger, arriving, pass_over, state_on_disk

CHANGE_SCHEMA = (
    "change_id bigint, id bigint, text string, page_number int, source_file string, embedding array<float>, "
    "changed_at timestamp, received_at timestamp"
)
LOG_SCHEMA = CHANGE_SCHEMA + ", applied_at timestamp"


LAST_CHANGE = "last_change struct<changed_at: timestamp, change_id: bigint>"


def _log(spark: SparkSession, state_dir: str) -> BatchLedger:
    return BatchLedger(spark, f"{state_dir}/tables")


def _snapshots(spark: SparkSession, state_dir: str) -> BatchLedger:
    """Compacted snapshots, each under the id of the last batch folded into it."""
    return BatchLedger(spark, f"{state_dir}/snapshots")


def _apply_batch(spark: SparkSession, state_dir: str, corpus: DataFrame | None, max_log_bytes: int | None):
    ledger = _log(spark, state_dir)

    def run(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return pass_over(batch)
        changes, log_dir, bad_dir = (ledger.new_folder(name, batch_id) for name in ("changes", "log", "quarantine"))
        now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
        batch.withColumn("applied_at", now).write.parquet(changes)
        stamped = spark.read.schema(LOG_SCHEMA).parquet(changes)
        stamped.where(F.col("text").isNotNull()).write.parquet(log_dir)
        stamped.where(F.col("text").isNull()).write.parquet(bad_dir)
        ledger.commit(batch_id, {"log": log_dir, "quarantine": bad_dir})
        if max_log_bytes is not None and log_bytes(spark, state_dir) > max_log_bytes:
            compact(spark, corpus, state_dir)

    return run


def start(
    spark: SparkSession,
    source: str,
    state_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    corpus: DataFrame | None = None,
    max_log_bytes: int | None = None,
):
    """Start the stream over the Parquet files of ``source``; progress lives in ``state_dir``.

    With ``corpus`` and ``max_log_bytes`` the log is compacted whenever it outgrows that size.
    """
    stream = arriving(spark, CHANGE_SCHEMA, source, files_per_trigger)
    run = _apply_batch(spark, state_dir, corpus, max_log_bytes)
    writer = stream.dropDuplicates(["change_id"]).writeStream.foreachBatch(run)
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def log_bytes(spark: SparkSession, state_dir: str) -> int:
    """Size of the log entries that no snapshot holds yet."""
    folded, _ = _snapshots(spark, state_dir).last()
    return sum(bytes_under(spark, folder) for folder in _log(spark, state_dir).committed_folders("log", folded))


def _merged(spark: SparkSession, corpus: DataFrame, state_dir: str) -> DataFrame:
    """The last snapshot (or the corpus) overlaid with the log after it, with ``last_change`` of each row.

    The winning change per id is found with ``max_by``, combined inside each
    task before the shuffle, so an id with very many changes stays cheap.
    """
    folded, folders = _snapshots(spark, state_dir).last()
    if folders:
        base = spark.read.schema(f"{CORPUS_SCHEMA}, {LAST_CHANGE}").parquet(folders["corpus"])
    else:
        base = corpus.select(*CORPUS_COLUMNS, F.lit(None).cast(LAST_CHANGE.partition(" ")[2]).alias("last_change"))
    order = F.struct("changed_at", "change_id")
    win = _log(spark, state_dir).read("log", LOG_SCHEMA, folded).groupBy("id").agg(
        F.max_by(F.struct("text", "page_number", "source_file", "embedding"), order).alias("w"),
        F.max(order).alias("change"),
        F.max("applied_at").alias("touched_at"),
        F.min("applied_at").alias("first_at"),
    )
    merged = base.withColumn("_present", F.lit(True)).join(win, "id", "full_outer")
    newer = F.col("change").isNotNull() & (F.col("last_change").isNull() | (F.col("change") > F.col("last_change")))
    return merged.select(
        "id",
        *(F.when(newer, F.col(f"w.{c}")).otherwise(F.col(c)).alias(c) for c in ("text", "page_number", "source_file", "embedding")),
        F.when(F.col("_present").isNull(), F.col("first_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.coalesce("touched_at", "updated_at").alias("updated_at"),
        F.when(newer, F.col("change")).otherwise(F.col("last_change")).alias("last_change"),
    )


def current_corpus(spark: SparkSession, corpus: DataFrame, state_dir: str) -> DataFrame:
    """The corpus with every committed change applied (merge on read)."""
    return _merged(spark, corpus, state_dir).select(*CORPUS_COLUMNS)


def compact(spark: SparkSession, corpus: DataFrame, state_dir: str) -> DataFrame:
    """Fold the log into a new snapshot and return the snapshot's rows.

    The snapshot is compared with the merged view before one marker publishes it
    and retires the log entries it holds; a stop before that changes nothing.
    """
    snapshots = _snapshots(spark, state_dir)
    folded, folders = snapshots.last()
    newest, _ = _log(spark, state_dir).last()
    if not folders or newest > folded:
        view = _merged(spark, corpus, state_dir)
        folders = {"corpus": snapshots.new_folder("corpus", max(newest, 0))}
        view.write.parquet(folders["corpus"])
        written = spark.read.schema(view.schema).parquet(folders["corpus"])
        if _digest(view) != _digest(written):
            raise ValueError(f"the snapshot {folders['corpus']} differs from the table it should hold")
        snapshots.commit(max(newest, 0), folders)
    return spark.read.schema(f"{CORPUS_SCHEMA}, {LAST_CHANGE}").parquet(folders["corpus"]).select(*CORPUS_COLUMNS)


def _digest(rows: DataFrame) -> tuple:
    return tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))).first())
