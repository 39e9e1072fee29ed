"""Daily counts of extracted pages and failures, kept current while pages arrive.

The stream drops exact repeats by a digest of the whole row, kept in its state.
Each micro-batch adds its counts to the totals of the batch before and publishes
the new totals, one row per day, under one commit marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import stats
from folio.streaming.ledger import BatchLedger, arriving, pass_over, state_on_disk
from folio.streaming.pages import PAGE_SCHEMA

COUNTS = ("pages_ok", "pages_failed", "files_failed")
COUNT_SCHEMA = "day date, pages_ok bigint, pages_failed bigint, files_failed bigint"


def _totals(ledger: BatchLedger) -> DataFrame:
    last, _ = ledger.last()
    return ledger.read("counts", COUNT_SCHEMA, after=last - 1)


def _count_batch(ledger: BatchLedger):
    def run(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return pass_over(batch)
        both = _totals(ledger).unionByName(stats.failure_counts(batch))
        folder = ledger.new_folder("counts", batch_id)
        both.groupBy("day").agg(*(F.sum(c).alias(c) for c in COUNTS)).write.parquet(folder)
        ledger.commit(batch_id, {"counts": folder})

    return run


def start(spark: SparkSession, source: str, state_dir: str, files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the Parquet page files of ``source``; progress lives in ``state_dir``."""
    ledger = BatchLedger(spark, f"{state_dir}/tables")
    stream = arriving(spark, PAGE_SCHEMA, source, files_per_trigger)
    keyed = stats.page_row_key(stream).select("_row_key", "page_in_file", "error", "extracted_at")
    writer = keyed.dropDuplicates(["_row_key"]).writeStream.foreachBatch(_count_batch(ledger))
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def daily_failures(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts and failure rate per UTC day over all pages that have arrived."""
    return stats.with_failure_rate(_totals(BatchLedger(spark, f"{state_dir}/tables")))
