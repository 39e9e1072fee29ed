"""Streams fed in several files with a restart in between end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from folio.operators import  stats, table
from folio.streaming import changes, failures, pages
from folio.streaming.ledger import BatchLedger

CORPUS_VALUES = ["id", "text", "page_number", "source_file", "embedding"]


def freeze(row):
    return tuple(tuple(x) if isinstance(x, list) else x for x in row)


def _split_by(df, col, parts, folder):
    """Write ``df`` as ``parts`` files in ``col`` order, returning their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(col, df.columns[0])))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p}"
        ranked.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, paths, landing, start):
    """Move files into the landing folder one group at a time, restarting the stream for each group."""
    for path in paths:
        spark.read.parquet(path).write.mode("append").parquet(landing)
        start().awaitTermination()


def test_change_stream_matches_batch_merge(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet")
    feed = spark.read.parquet(f"{sf001}/corpus_changes.parquet")
    paths = _split_by(feed, "received_at", 3, f"{scratch}/parts")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _feed(spark, paths, landing, lambda: changes.start(spark, landing, state, files_per_trigger=1))
    streamed = changes.current_corpus(spark, corpus, state)
    merged = table.merge_changes(corpus, feed)
    old = corpus.select("id")
    cols = [*CORPUS_VALUES, "created_at"]
    a = {freeze(r) for r in streamed.join(old, "id", "left_semi").select(*cols).collect()}
    b = {freeze(r) for r in merged.join(old, "id", "left_semi").select(*cols).collect()}
    assert a == b
    assert streamed.count() == merged.count()
    a_new = {freeze(r) for r in streamed.join(old, "id", "left_anti").select(*CORPUS_VALUES).collect()}
    b_new = {freeze(r) for r in merged.join(old, "id", "left_anti").select(*CORPUS_VALUES).collect()}
    assert a_new == b_new


def test_compacted_log_matches_batch_merge(spark, sf001, scratch):
    corpus = spark.read.parquet(f"{sf001}/corpus.parquet")
    feed = spark.read.parquet(f"{sf001}/corpus_changes.parquet")
    paths = _split_by(feed, "received_at", 3, f"{scratch}/parts")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    # A limit of 0 bytes folds the log after every batch; the first changes are delivered again at the end.
    _feed(spark, [*paths, paths[0]], landing, lambda: changes.start(spark, landing, state, corpus=corpus, max_log_bytes=0))
    assert changes.log_bytes(spark, state) == 0
    want = {freeze(r) for r in table.merge_changes(corpus, feed).select(*CORPUS_VALUES).collect()}
    for rows in (changes.current_corpus(spark, corpus, state), changes.compact(spark, corpus, state)):
        got = rows.select(*CORPUS_VALUES).collect()
        assert len(got) == len(want) and {freeze(r) for r in got} == want


def test_failure_counts_after_every_batch(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_pages.parquet")
    paths = _split_by(raw, "page_in_file", 3, f"{scratch}/parts")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    for path in [*paths, paths[1]]:
        _feed(spark, [path], landing, lambda: failures.start(spark, landing, state))
        got = failures.daily_failures(spark, state).orderBy("day").collect()
        assert got == stats.extraction_failures_daily(spark.read.parquet(landing)).orderBy("day").collect()


def test_a_batch_published_before_a_stop_counts_once(spark, scratch):
    schema = "path string, page_in_file int, text string, error string, extracted_at timestamp"
    landing, state = f"{scratch}/landing", f"{scratch}/state"

    def arrive(*numbers):
        rows = [("/a.pdf", n, "text", None, dt.datetime(2025, 1, 1)) for n in numbers]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        failures.start(spark, landing, state).awaitTermination()

    arrive(1, 2)
    arrive(2, 3)
    # As if the stream had stopped after publishing its last batch, before it noted that the batch was done.
    noted = f"{state}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(noted) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{noted}/{name}")
    arrive(3, 4)
    assert [r["pages_ok"] for r in failures.daily_failures(spark, state).collect()] == [4]


def test_waiting_page_files_share_a_batch(spark, scratch):
    landing, state, now = f"{scratch}/landing", f"{scratch}/state", dt.datetime(2025, 1, 1)
    for n in range(4):
        page = [("/a.pdf", n, f"Page {n} tells of foxes.", None, now)]
        spark.createDataFrame(page, pages.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    manifest = spark.createDataFrame([(1, "/a.pdf", 0)], "file_order int, path string, page_offset int")
    listing = spark.createDataFrame([("/a.pdf", now, 9)], "path string, modification_time timestamp, length long")
    pages.start(spark, landing, manifest, listing, state).awaitTermination()
    assert sorted(r["page_number"] for r in pages.chunks(spark, state).collect()) == [0, 1, 2, 3]
    assert len(BatchLedger(spark, f"{state}/tables").committed_folders("chunks")) == 1


def _small_change_files(spark, landing, count=3):
    now = dt.datetime(2025, 1, 1)
    for n in range(1, count + 1):
        change = [(n, 1, f"version {n}", 1, "a.pdf", [1.0], now, now)]
        spark.createDataFrame(change, changes.CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return spark.createDataFrame([(1, "old", 1, "a.pdf", [1.0], now, now)], table.CORPUS_SCHEMA)


def test_waiting_change_files_share_a_batch(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    corpus = _small_change_files(spark, landing)
    changes.start(spark, landing, state).awaitTermination()
    assert [r["text"] for r in changes.current_corpus(spark, corpus, state).collect()] == ["version 3"]
    assert len(BatchLedger(spark, f"{state}/tables").committed_folders("log")) == 1


def test_waiting_change_files_are_folded_once(spark, scratch):
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    corpus = _small_change_files(spark, landing)
    changes.start(spark, landing, state, corpus=corpus, max_log_bytes=0).awaitTermination()
    assert [r["text"] for r in changes.compact(spark, corpus, state).collect()] == ["version 3"]
    assert len(BatchLedger(spark, f"{state}/snapshots").committed_folders("corpus")) == 1


def test_waiting_page_files_are_counted_in_one_batch(spark, scratch):
    landing, state, now = f"{scratch}/landing", f"{scratch}/state", dt.datetime(2025, 1, 1)
    for n in range(3):
        page = [("/a.pdf", n, "text", None, now)]
        spark.createDataFrame(page, pages.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    failures.start(spark, landing, state).awaitTermination()
    assert [r["pages_ok"] for r in failures.daily_failures(spark, state).collect()] == [3]
    assert len(BatchLedger(spark, f"{state}/tables").committed_folders("counts")) == 1
