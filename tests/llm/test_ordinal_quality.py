"""Held-out accuracy of the ordinal model."""

import pytest
from pyspark.sql import functions as F

from folio.llm.jobs import select_by_grade
from folio.llm.ordinal_quality import fit, grade_texts, selected


def test_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    labelled = documents.join(labels.withColumn("grade", grade), "doc_id")
    model = fit(labelled.where("doc_id % 4 != 0"))
    assert (model.threshold[1:] >= model.threshold[:-1]).all()
    held_out = labelled.where("doc_id % 4 = 0")
    graded = grade_texts(held_out, model).join(held_out.select("doc_id", "grade"), "doc_id")
    by_grade = graded.groupBy("grade").agg(F.avg(selected().cast("int")).alias("kept"), F.avg("expected_grade").alias("mean"))
    kept, mean = ({r.grade: r[c] for r in by_grade.collect()} for c in ("kept", "mean"))
    # One in twenty labels of the table is wrong at random, most visibly among the toxic ones.
    assert kept[2] > 0.98 and kept[1] < 0.3 and kept[0] < 0.3
    assert mean[0] < mean[2] and mean[1] < mean[2]


def test_odd_rows(spark):
    rows = [("good words here", 1)] * 10 + [("bad words here", 0)] * 10 + [(None, 1), ("x", None)]
    model = fit(spark.createDataFrame(rows, "text string, grade int"))
    texts = spark.createDataFrame([(1, "good"), (2, "bad"), (3, None), (3, None), (4, "")], "doc_id long, text string")
    found = grade_texts(texts, model).collect()
    by_id = {r.doc_id: r.expected_grade for r in found}
    assert len(found) == 5 and by_id[1] > by_id[2] and by_id[3] == by_id[4]
    assert grade_texts(texts.limit(0), model).collect() == []
    with pytest.raises(ValueError):
        fit(spark.createDataFrame([("a", 1)], "text string, grade int"))


def test_labels_without_a_grade(spark):
    texts = [(i, "good words here" if i % 2 else "bad words here", "x") for i in range(40)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, grade string")
    kind = "doc_id long, quality int, toxic int"
    labels = [(i, i % 2, 0) for i in range(30)] + [(30, None, 0), (32, 1, None), (None, 1, 0), (34, None, None)]
    chosen = {r.doc_id for r in select_by_grade(documents, spark.createDataFrame(labels, kind)).collect() if r.selected}
    assert chosen == {i for i in range(40) if i % 2}
    none = select_by_grade(documents, spark.createDataFrame([], kind))
    assert {tuple(r)[1:] for r in none.collect()} == {(None, None, False)} and none.count() == 40
    assert select_by_grade(documents.limit(0), spark.createDataFrame(labels, kind)).collect() == []
