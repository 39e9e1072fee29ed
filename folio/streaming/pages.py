"""Ingesting extracted pages as they arrive.

The stream drops pages that came before (exact repeats, by a digest of the whole
row, kept in its state).  Each micro-batch then writes the error rows of listed, present files to a side output, and appends the chunks
of its good pages, cut and embedded exactly as the batch job does.  The
manifest and the store listing are static inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.operators import ingest, stats
from folio.operators.embed import HashingEncoder
from folio.streaming.ledger import BatchLedger, arriving, pass_over, state_on_disk

PAGE_SCHEMA = "path string, page_in_file int, text string, error string, extracted_at timestamp"
CHUNK_SCHEMA = (
    "file_order bigint, source_file string, page_number int, chunk_index int, text string, embedding array<float>"
)
ERROR_SCHEMA = "path string, page_in_file int, error string"


def _ingest_batch(ledger: BatchLedger, manifest: DataFrame, listing: DataFrame, encoder):
    def run(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return pass_over(batch)
        folders = {name: ledger.new_folder(name, batch_id) for name in ("pages", "errors", "chunks")}
        batch.drop("_row_key").write.parquet(folders["pages"])
        pages = ledger.spark.read.schema(PAGE_SCHEMA).parquet(folders["pages"])
        ingest.ingest_errors(manifest, listing, pages).write.parquet(folders["errors"])
        ingest.ingest_chunks(manifest, listing, pages, encoder).write.parquet(folders["chunks"])
        ledger.commit(batch_id, folders)

    return run


def start(
    spark: SparkSession,
    source: str,
    manifest: DataFrame,
    listing: DataFrame,
    state_dir: str,
    encoder=None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream over the Parquet page files of ``source``; progress lives in ``state_dir``."""
    ledger = BatchLedger(spark, f"{state_dir}/tables")
    stream = arriving(spark, PAGE_SCHEMA, source, files_per_trigger)
    run = _ingest_batch(ledger, manifest, listing, encoder or HashingEncoder())
    fresh = stats.page_row_key(stream).dropDuplicates(["_row_key"])
    writer = fresh.writeStream.foreachBatch(run).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with state_on_disk(spark):
        return writer.start()


def chunks(spark: SparkSession, state_dir: str) -> DataFrame:
    return BatchLedger(spark, f"{state_dir}/tables").read("chunks", CHUNK_SCHEMA)


def errors(spark: SparkSession, state_dir: str) -> DataFrame:
    """Distinct errors; a page may fail again in a later batch."""
    return BatchLedger(spark, f"{state_dir}/tables").read("errors", ERROR_SCHEMA).distinct()
