"""The clustered corpus layout: nothing lost, and filters on any layout column skip most files."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import functions as F

from folio.operators import table

SCHEMA = "id bigint, source_file string, page_number int, created_at timestamp"


def _share_of_files(spark, path: str, column: str, probes: int = 25) -> float:
    """The share of files whose value range holds a value, on average over values spread over the rows."""
    rows = spark.read.parquet(path)
    ranges = rows.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("low"), F.max(column).alias("high")).collect()
    values = sorted(r[0] for r in rows.select(column).dropna().collect())
    picked = [values[len(values) * i // probes] for i in range(probes)]
    hit = sum(r.low is not None and r.low <= v <= r.high for v in picked for r in ranges)
    return hit / len(picked) / len(ranges)


def test_the_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3))).T
    place = table.hilbert_place(cells, 3)
    assert sorted(place) == list(range(512))
    steps = np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def test_every_filter_skips_most_files(spark, data_root, scratch):
    corpus = spark.read.parquet(f"{data_root}/sf0.1/corpus.parquet")
    table.write_clustered(corpus, f"{scratch}/corpus", files=64)
    written = spark.read.parquet(f"{scratch}/corpus")
    assert written.schema == corpus.schema
    assert written.exceptAll(corpus).isEmpty() and written.count() == corpus.count()
    for column in table.LAYOUT_COLUMNS:
        assert (share := _share_of_files(spark, f"{scratch}/corpus", column)) < 0.4, (column, share)


def test_equal_and_missing_values(spark, scratch):
    day = dt.datetime(2026, 1, 1)
    rows = [(i, None, None, day) for i in range(50)] + [(50 + i, "it's", 7, day) for i in range(50)]
    table.write_clustered(spark.createDataFrame(rows, SCHEMA), f"{scratch}/same", files=4)
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/same").collect()) == rows
    table.write_clustered(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert spark.read.schema(SCHEMA).parquet(f"{scratch}/none").count() == 0
