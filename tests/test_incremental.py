"""Tables kept current from a change feed, against the same tables computed anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from folio.operators import ranges, table

OLD, NOW = dt.datetime(2025, 1, 5), dt.datetime(2026, 7, 1)
CHANGES = (
    "change_id bigint, id bigint, text string, page_number int, source_file string, embedding array<float>, "
    "changed_at timestamp, received_at timestamp"
)


def _corpus(spark):
    rows = [
        (1, "one", 1, "a"), (2, "two", 5, "a"), (3, "three", 9, "a"), (4, "four", 2, "b"), (5, "five", 3, None),
        (6, "six", None, "c"), (7, "seven", 7, "d"), (2001, "far", 1, "e"),
    ]
    return spark.createDataFrame([(*r, [1.0], OLD, OLD) for r in rows], table.CORPUS_SCHEMA)


def _changes(spark):
    rows = [
        (10, 1, "one", 6, "a"),  # the first page of a moves
        (11, 3, "three", 9, "b"),  # a loses its last page to b
        (12, 7, "7", 4, None),  # d is left without rows
        (13, 8, "eight", 8, "new"), (14, 6, None, 1, "c"), (15, 5, "older", 3, "a"), (16, 5, "five", 3, None), (16, 5, "five", 3, None),
    ]
    day = dt.timedelta(days=1)
    return spark.createDataFrame([(*r, None, OLD + r[0] * day, OLD + r[0] * day) for r in rows], CHANGES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_small_feed_leaves_most_ranges(spark, scratch):
    rows = spark.range(1000).select(
        "id", F.lit("t").alias("text"), F.lit(1).alias("page_number"), F.lit("f").alias("source_file"),
        F.lit(None).cast("array<float>").alias("embedding"), F.lit(OLD).alias("created_at"), F.lit(OLD).alias("updated_at"),
    )
    ranges.write_ranges(rows, scratch, 100)
    first = ranges.range_folders(spark, scratch)
    changes = _changes(spark).where("id < 8").unionByName(_changes(spark).where("id = 8").withColumn("id", F.lit(1234).cast("bigint")))
    assert ranges.merge_into_ranges(spark, scratch, changes, NOW, 100) == [0, 12]
    second = ranges.range_folders(spark, scratch)
    assert {r for r in second if second[r] != first.get(r)} == {0, 12} and len(second) == 11
    assert _rows(ranges.read_ranges(spark, scratch)) == _rows(table.merge_changes(rows, changes, NOW))
    assert ranges.merge_into_ranges(spark, scratch, changes.limit(0), NOW, 100) == []
