"""Corpus table maintenance: ids, load validation, change merges, de-duplication, layout.

The corpus table is a Parquet dataset with columns
``id, text, page_number, source_file, embedding, created_at, updated_at``.
Rewrites produce a new snapshot folder published atomically
(``folio.session.write_snapshot``); appends rely on Spark's output committer,
so a failed job leaves no rows behind and can simply run again.
"""

from __future__ import annotations

import datetime as dt
import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import vectors
from folio.operators.ordering import global_row_number, partitions_by_size
from folio.session import now_literal, path_exists

log = logging.getLogger(__name__)

CORPUS_COLUMNS = ("id", "text", "page_number", "source_file", "embedding", "created_at", "updated_at")
CORPUS_SCHEMA = (
    "id bigint, text string, page_number int, source_file string, embedding array<float>, "
    "created_at timestamp, updated_at timestamp"
)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def next_id(corpus: DataFrame) -> Column:
    """max(id) + 1 of the corpus (1 when empty), as a scalar subquery."""
    return corpus.agg(F.coalesce(F.max("id") + 1, F.lit(1)).cast("bigint")).scalar()


def assign_ids(records: DataFrame, order_cols: list[str], start: int | Column) -> DataFrame:
    """Consecutive ids from ``start`` in ``order_cols`` order (a total order)."""
    return global_row_number(records, order_cols, name="id", start=start)


# Validation of interchange records (four strings each).


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +$", "")


def page_number_valid(page: Column) -> Column:
    """NULL, '' or an optionally signed decimal integer within 32-bit range (spaces trimmed)."""
    t = _trim_spaces(page)
    digits = t.rlike(r"^[+-]?[0-9]+$")
    as_dec = F.regexp_replace(F.regexp_replace(t, r"^\+", ""), r"^(-?)0+(?=[0-9])", "$1").try_cast("decimal(38,0)")
    in_range = as_dec.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return page.isNull() | (page == "") | (digits & F.coalesce(in_range, F.lit(False)))


def parse_page_number(page: Column) -> Column:
    return F.when(page.isNull() | (page == ""), F.lit(None).cast("int")).otherwise(
        F.regexp_replace(_trim_spaces(page), r"^\+", "").try_cast("int")
    )


def embedding_valid(text: Column, dim: int) -> Column:
    parsed = vectors.parse_vector(text)
    return text.isNull() | (text == "") | (parsed.isNotNull() & (F.size(parsed) == F.lit(dim)))


def quarantine_reason(records: DataFrame, dim: int = 32) -> Column:
    """The first failing check of a record, or NULL when it is valid."""
    return (
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(~page_number_valid(F.col("page_number")), F.lit("bad_page_number"))
        .when(~embedding_valid(F.col("embedding"), dim), F.lit("bad_embedding"))
    )


def load_quarantine(records: DataFrame, dim: int = 32) -> DataFrame:
    """Invalid interchange records with the first reason."""
    judged = records.select("export_file", "record_no", quarantine_reason(records, dim).alias("reason"))
    return judged.where(F.col("reason").isNotNull())


def vector_from_json(records: DataFrame) -> DataFrame:
    """Parsed vectors of interchange records, with ``valid``."""
    text = F.col("embedding")
    blank = text.isNull() | (text == "")
    parsed = vectors.parse_vector(text)
    return records.select(
        "export_file",
        "record_no",
        F.when(blank, F.lit(None).cast("array<float>")).otherwise(parsed).alias("embedding"),
        (blank | parsed.isNotNull()).alias("valid"),
    )


def records_to_rows(records: DataFrame, start: int | Column, now=None, dim: int = 32) -> DataFrame:
    """Valid interchange records as corpus rows with consecutive ids from ``start``."""
    valid = records.where(quarantine_reason(records, dim).isNull())
    typed = valid.select(
        "export_file",
        "record_no",
        "text",
        parse_page_number(F.col("page_number")).alias("page_number"),
        "source_file",
        F.when(F.col("embedding").isNull() | (F.col("embedding") == ""), F.lit(None).cast("array<float>"))
        .otherwise(vectors.parse_vector(F.col("embedding")))
        .alias("embedding"),
    )
    numbered = assign_ids(typed, ["export_file", "record_no"], start)
    ts = now_literal(now)
    return numbered.select(
        "id", "text", "page_number", "source_file", "embedding", ts.alias("created_at"), ts.alias("updated_at")
    )


def constraint_violations(rows: DataFrame, existing_ids: DataFrame | None = None) -> DataFrame:
    """Rows breaking the corpus constraints: NULL text, NULL or repeated id, invalid vector."""
    bad_row = rows.select(
        "id",
        F.when(F.col("text").isNull(), F.lit("null_text"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .when(
            F.col("embedding").isNotNull()
            & ((F.size("embedding") == 0) | ~F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))),
            F.lit("bad_embedding"),
        )
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    repeated = rows.groupBy("id").count().where(F.col("count") > 1).select("id", F.lit("repeated_id").alias("reason"))
    out = bad_row.unionByName(repeated)
    if existing_ids is not None:
        clash = rows.select("id").join(existing_ids.select("id"), "id", "left_semi").select(
            "id", F.lit("existing_id").alias("reason")
        )
        out = out.unionByName(clash)
    return out


def append_rows(rows: DataFrame, table_path: str, check: bool = True) -> None:
    """Append corpus rows to the table at ``table_path``, creating it if absent.

    With ``check`` the rows are validated first and any violation rejects the
    whole append.  The append commits as one Spark job: all rows or none.
    """
    spark = rows.sparkSession
    if check:
        existing = spark.read.parquet(table_path).select("id") if path_exists(spark, table_path) else None
        bad = constraint_violations(rows, existing)
        first = bad.limit(1).collect()
        if first:
            raise ValueError(f"load rejected: {first[0]['reason']} at id {first[0]['id']}")
    rows.select(*CORPUS_COLUMNS).write.mode("append").parquet(table_path)


# Change feed.


def accepted_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct changes: one row per change_id, NULL text rejected."""
    distinct = changes.dropDuplicates(["change_id"])
    return distinct.where(F.col("text").isNotNull()), distinct.where(F.col("text").isNull())


def winning_changes(accepted: DataFrame) -> DataFrame:
    """Per target id, the change with the greatest (changed_at, change_id).

    ``max_by`` combines map-side, so an id with very many changes is reduced
    inside each task before the shuffle.
    """
    order = F.struct("changed_at", "change_id")
    value = F.struct("change_id", "text", "page_number", "source_file", "embedding", "changed_at")
    return accepted.groupBy("id").agg(F.max_by(value, order).alias("w")).select("id", "w.*")


def merge_changes(corpus: DataFrame, changes: DataFrame, now: str | dt.datetime | None = None) -> DataFrame:
    """The corpus after the change feed: latest accepted change per id wins.

    Touched rows take the winner's values, keep created_at and get
    updated_at = now; unknown ids become new rows created now.  Every join has the
    winners on one side, so a small feed is broadcast and the corpus stays in place.
    """
    accepted, _ = accepted_changes(changes)
    win = winning_changes(accepted).select(
        "id",
        F.col("text").alias("w_text"),
        F.col("page_number").alias("w_page"),
        F.col("source_file").alias("w_source"),
        F.col("embedding").alias("w_embedding"),
        F.lit(True).alias("touched"),
    )
    ts = now_literal(now)
    touched = F.coalesce(F.col("touched"), F.lit(False))
    updated = corpus.join(win, "id", "left").select(
        "id",
        F.when(touched, F.col("w_text")).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.col("w_page")).otherwise(F.col("page_number")).alias("page_number"),
        F.when(touched, F.col("w_source")).otherwise(F.col("source_file")).alias("source_file"),
        F.when(touched, F.col("w_embedding")).otherwise(F.col("embedding")).alias("embedding"),
        "created_at",
        F.when(touched, ts).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    known = corpus.select("id").join(win.select("id"), "id", "left_semi")
    inserted = win.join(known, "id", "left_anti").select(
        "id", "w_text", "w_page", "w_source", "w_embedding", ts.alias("created_at"), ts.alias("updated_at")
    )
    return updated.union(inserted)


def change_feed_audit(corpus: DataFrame, changes: DataFrame) -> DataFrame:
    """Every distinct change classified as winner, superseded or rejected, with flags."""
    per_change = changes.groupBy("change_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("id").alias("id"),
        F.any_value("text").isNull().alias("_rejected"),
        F.any_value("changed_at").alias("changed_at"),
        F.any_value("received_at").alias("received_at"),
    )
    accepted = per_change.where(~F.col("_rejected"))
    winners = accepted.groupBy("id").agg(
        F.max_by("change_id", F.struct("changed_at", "change_id")).alias("change_id")
    ).select("change_id", F.lit(True).alias("_winner"))
    targets = corpus.select("id", "created_at", F.lit(True).alias("_exists"))
    out = per_change.join(winners, "change_id", "left").join(targets, "id", "left")
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(86_400 * 1_000_000)
    return out.select(
        "change_id",
        "id",
        F.col("copies").cast("bigint"),
        F.when(F.col("_rejected"), F.lit("rejected"))
        .when(F.col("_winner"), F.lit("winner"))
        .otherwise(F.lit("superseded"))
        .alias("status"),
        F.col("_exists").isNull().alias("new_target"),
        late.alias("late"),
        F.coalesce(F.col("_exists") & (F.col("changed_at") < F.col("created_at")), F.lit(False)).alias("before_created"),
    )


# Repeated loads.


def content_key(df: DataFrame) -> Column:
    """A digest of text, page, file and vector: equal content, equal key (NULL equals NULL)."""
    parts = F.to_json(
        F.struct(
            F.col("text").alias("t"),
            F.col("page_number").alias("p"),
            F.col("source_file").alias("s"),
            F.col("embedding").alias("e"),
        )
    )
    return F.concat(F.sha2(parts, 256), F.lit(":"), F.length("text").cast("string"))


def duplicate_groups(corpus: DataFrame) -> DataFrame:
    """Groups of two or more rows with identical content: keep_id, dup_ids, n."""
    keyed = corpus.select("id", content_key(corpus).alias("_k"))
    groups = keyed.groupBy("_k").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("n"), F.collect_list("id").alias("_ids")
    ).where(F.col("n") > 1)
    return groups.select(
        "keep_id",
        F.array_sort(F.array_remove("_ids", F.col("keep_id"))).alias("dup_ids"),
        F.col("n").cast("bigint"),
    )


def dedup_corpus(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, removed ids): the smallest id of each content group stays."""
    keyed = corpus.select("id", content_key(corpus).alias("_k"))
    keep = keyed.groupBy("_k").agg(F.min("id").alias("id")).select("id")
    kept = corpus.join(keep, "id", "left_semi")
    removed = corpus.select("id").join(keep, "id", "left_anti")
    return kept.select(*CORPUS_COLUMNS), removed


LAYOUT_COLUMNS = ("source_file", "page_number", "created_at")
#: Rows whose values place the cell bounds of a clustered layout. They only shape the files.
LAYOUT_SAMPLE_ROWS = 20_000
LAYOUT_BITS = 6


def _layout_cell(column: str, bounds: list[tuple[object, int]]) -> Column:
    """The cell of the last of the rising ``bounds`` that a value has reached, found by halving; 0 for null."""
    if not bounds:
        return F.lit(0)
    middle = len(bounds) // 2
    value, cell = bounds[middle]
    above = F.lit(cell) if middle + 1 == len(bounds) else F.greatest(F.lit(cell), _layout_cell(column, bounds[middle + 1 :]))
    return F.when(F.col(column) >= F.lit(value), above).otherwise(_layout_cell(column, bounds[:middle]))


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places of cells on a Hilbert curve; ``cells`` has one row of whole numbers below ``2**bits`` for each dimension.

    Cells that follow each other on the curve are neighbours.
    """
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for row in x:
            turned = (row >> bit) & 1 == 1
            swapped = np.where(turned, 0, (x[0] ^ row) & lower)
            x[0] ^= np.where(turned, lower, swapped)
            row ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= ((x[-1] >> bit) & 1) * ((1 << bit) - 1)
    x ^= flips
    place = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | (row >> bit) & 1
    return place


def curve_position(corpus: DataFrame, by: tuple[str, ...] = LAYOUT_COLUMNS) -> Column:
    """Place of a row on a Hilbert curve through the columns ``by``, so that near places are near in every column.

    Each column is cut into up to 64 cells with about equal numbers of rows.
    """
    sample = corpus.select(*by).orderBy(F.xxhash64("id"), "id").limit(LAYOUT_SAMPLE_ROWS).collect()
    cells = []
    for column in by:
        values = sorted(row[column] for row in sample if row[column] is not None)
        cuts = range(1, 1 << LAYOUT_BITS)
        bounds = {values[len(values) * i // len(cuts) - 1]: i for i in cuts} if len(values) >= len(cuts) else {}
        cells.append(_layout_cell(column, list(bounds.items())))

    @F.pandas_udf("bigint")
    def place(*columns: pd.Series) -> pd.Series:
        return pd.Series(hilbert_place(np.stack([c.to_numpy() for c in columns]), LAYOUT_BITS))

    return place(*cells)


def write_clustered(corpus: DataFrame, path: str, by: tuple[str, ...] = LAYOUT_COLUMNS, files: int | None = None) -> None:
    """Write the corpus along a space-filling curve through the columns ``by``.

    Each output file then covers a narrow range of every layout column, and its
    Parquet statistics let a filter on any one of them skip most of the data. A
    hot value spans several files because the other columns and the id split it.
    """
    n = files or partitions_by_size(corpus)
    placed = corpus.withColumn("_place", curve_position(corpus, by))
    keys = ["_place", *by, "id"]
    laid = placed.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    laid.drop("_place").write.mode("errorifexists").parquet(path)
