"""Row numbering over several files and long vector texts."""

import pytest
from pyspark.sql import functions as F

from folio.functions import vectors
from folio.session import current_snapshot, write_snapshot


@pytest.mark.parametrize("size", [1, 1536, 4096, 20_000])
def test_long_vector_texts(spark, size):
    good = "[" + ", ".join(["-1.5e-3"] * size) + "]"
    texts = spark.createDataFrame([(good,), (good[:-1],), (good[:-1] + ",]",)], "t string")
    found = [r["v"] for r in texts.select(vectors.parse_vector(F.col("t")).alias("v")).collect()]
    assert len(found[0]) == size and found[1:] == [None, None]


def test_snapshots_stay_readable(spark, scratch):
    root = f"{scratch}/table"
    assert current_snapshot(spark, root) is None
    first = write_snapshot(spark.range(3), root)
    assert current_snapshot(spark, root) == first
    spark.range(9).write.parquet(f"{root}/snapshot-unfinished")  # a writer that stopped before publishing
    assert spark.read.parquet(current_snapshot(spark, root)).count() == 3
    second = write_snapshot(spark.range(5), root)
    assert current_snapshot(spark, root) == second != first
