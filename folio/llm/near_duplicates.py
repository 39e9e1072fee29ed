"""Near-duplicate groups: circulant MinHash, banding and exact Jaccard verification.

1. Every text becomes its set of five-word shingles. One permutation scatters
   the shingles; a second one, shifted by 0, 1, 2, ..., gives all signature
   coordinates. Texts with equal sets form a class, and its smallest id stands
   for them from here on.
2. Texts that agree in a band of coordinates share a bucket. The member that
   shares most with others becomes the bucket's hub, so that the many buckets of
   a group of copies fall together into few hub groups.
3. In a hub group, sets are compared in full. Most members link to the hub. Only
   those that do not are compared with the other members. Each group gives fewer
   links than it has members. Large groups are cut into blocks, and every two
   blocks meet in a task of their own.
4. Connected components of the links are the groups.

Two texts at the threshold of 0.75 miss all 24 bands with a probability of
2 in a million; more similar ones with less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.word_ids import ragged
from folio.llm.words import U64, Words, mix, split_words, text_pieces, windows
from folio.session import run_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 24
BAND_ROWS = 3
BLOCK_SHINGLES = 1 << 21
DENSE_PART = 8  # shingles held by more than one in so many members count as common

_SHIFT = 0x9E3779B97F4A7C15


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted: all hashes, and where each text's begin.

    A text of fewer words than a shingle has its whole word sequence as the only one.
    """
    values, count = words.hashes(), words.count
    grams, runs = windows(values, words.first, SHINGLE_WORDS)
    sets = [grams[a:b] for a, b in zip(runs[:-1].tolist(), runs[1:].tolist(), strict=True)]
    for text in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)).tolist():
        own = values[words.first[text] : words.first[text + 1]]
        whole = np.zeros(1, dtype=U64)
        for value in own:
            whole = mix(whole * U64(3) + value)
        sets[text] = whole
    sets = [np.unique(s) for s in sets]
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    return np.concatenate(sets) if sets else grams, first


def band_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of band keys for each set; none of the sets may be empty."""
    scattered = mix(shingles ^ U64(0x5851F42D4C957F2D))
    keys = np.zeros((BANDS, len(first) - 1), dtype=U64)
    for k in range(BANDS * BAND_ROWS):
        # The second permutation, circularly shifted by k places.
        x = (scattered + U64(k * _SHIFT & 0xFFFFFFFFFFFFFFFF)) * U64(0xD1342543DE82EF95)
        x ^= x >> U64(32)
        x *= U64(0xAF251AF3B0F025B5)
        keys[k // BAND_ROWS] = mix(keys[k // BAND_ROWS] + np.minimum.reduceat(x, first[:-1]) + U64(k + 1))
    return keys.T


def _features(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit fingerprint of the set, and the band keys (null without words)."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_pieces(batch.column(1)):
                shingles, first = shingle_sets(split_words(data, offsets, lower=True))
                size = np.diff(first)
                full = size > 0
                prints = [np.zeros(len(size), dtype=np.int64) for _ in range(2)]
                keys = pa.nulls(len(size), pa.list_(pa.int64()))
                if full.any():
                    begin = np.append(first[:-1][full], first[-1])
                    for out, seed in zip(prints, (1, 2), strict=True):
                        out[full] = np.add.reduceat(mix(shingles + U64(seed)), begin[:-1]).astype(np.int64)
                    ends = np.concatenate(([0], np.cumsum(full))) * BANDS
                    flat = band_keys(shingles, begin).astype(np.int64).reshape(-1)
                    keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(size), *map(pa.array, prints), keys],
                    ["doc_id", "n_shingles", "print_1", "print_2", "keys"],
                )

    return texts.mapInArrow(
        features, "doc_id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, keys array<bigint>"
    )


def _hub_groups(features: DataFrame) -> DataFrame:
    """doc_id and hub of every two class members that share a bucket; a hub belongs to its own group."""
    classes = features.where("n_shingles > 0").groupBy("n_shingles", "print_1", "print_2")
    buckets = classes.agg(F.min_by(F.struct("doc_id", "keys"), "doc_id").alias("first")).select(
        "first.doc_id", "n_shingles", F.explode("first.keys").alias("key")
    )
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    spark = features.sparkSession
    path = run_dir(spark, "shared-buckets")
    buckets.join(shared, "key").write.parquet(path)
    members = spark.read.schema("key bigint, doc_id bigint, n_shingles bigint, members bigint").parquet(path)
    reach = members.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    hubs = members.join(reach, "doc_id").groupBy("key").agg(F.max(F.struct("reach", -F.col("doc_id"))).alias("best"))
    return members.join(hubs.select("key", (-F.col("best.col2")).alias("hub")), "key").select(
        "doc_id", "hub", "n_shingles"
    ).distinct()


def links_in_group(sets: list[np.ndarray], hub: int, side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group: positions in ``sets``, fewer than there are sets.

    Sets are compared with the hub, and with each other where ``side`` differs
    or is 0 for both.
    """
    size = np.array([len(s) for s in sets])
    first = np.concatenate(([0], np.cumsum(size)))
    member = np.repeat(np.arange(len(sets)), size)
    in_hub = np.isin(np.concatenate(sets), sets[hub])

    def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= MIN_PERCENT * (a + b - shared)

    near = similar(np.bincount(member[in_hub], minlength=len(sets)), size, size[hub])
    links = [(int(i), hub) for i in np.flatnonzero(near) if i != hub]
    apart = np.flatnonzero(~near)
    if not len(apart) or len(sets) < 3:
        return links
    # Shingles of many members are counted by a matrix product, the others through their lists of members.
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    is_dense = holders > len(sets) // DENSE_PART
    dense = np.zeros((len(sets), int(is_dense.sum())), dtype=np.float32)
    dense[member[is_dense[column]], (np.cumsum(is_dense) - 1)[column[is_dense[column]]]] = 1
    by_shingle = member[np.argsort(column, kind="stable")]
    begin = np.cumsum(holders) - holders
    group = np.where(near, hub, np.arange(len(sets)))
    for i in apart.tolist():
        own = column[first[i] : first[i + 1]]
        own = own[~is_dense[own] & (holders[own] > 1)]
        shared = dense @ dense[i] + np.bincount(by_shingle[ragged(begin[own], holders[own])], minlength=len(sets))
        found = np.flatnonzero(similar(shared, size[i], size) & ((side != side[i]) | (side == 0)))
        for j in found[np.unique(group[found], return_index=True)[1]].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Verified links ``a``, ``b`` inside the hub groups."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in text_pieces(batch.column(1)):
                shingles, first = shingle_sets(split_words(data, offsets, lower=True))
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(shingles.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), lists], ["doc_id", "shingles"]
                )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        ids = rows["doc_id"].to_numpy()
        hub = int(np.flatnonzero(ids == rows["hub"].iloc[0])[0])
        pair = rows["first_block"].iloc[0] != rows["second_block"].iloc[0]
        side = np.where(rows["block"] == rows["first_block"], 1, 2) if pair else np.zeros(len(rows), dtype=int)
        found = links_in_group(list(rows["shingles"]), hub, side)
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    wanted = groups.select("doc_id").distinct()
    shingles = texts.join(wanted, "doc_id").select("doc_id", "text").mapInArrow(sets, "doc_id bigint, shingles array<bigint>")
    blocks = groups.groupBy("hub").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    placed = groups.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    # A member meets every block, its own included; the hub is in all tasks of its group.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.transform(
        every, lambda b: F.struct(F.least(b, F.col("block")).alias("i"), F.greatest(b, F.col("block")).alias("j"))
    )
    all_pairs = F.flatten(
        F.transform(every, lambda i: F.transform(F.sequence(i, F.col("blocks") - 1), lambda j: F.struct(i.alias("i"), j.alias("j"))))
    )
    tasks = placed.withColumn("task", F.explode(F.when(F.col("doc_id") == F.col("hub"), all_pairs).otherwise(own)))
    rows = tasks.join(shingles, "doc_id").select(
        "doc_id", "hub", "block", F.col("task.i").alias("first_block"), F.col("task.j").alias("second_block"), "shingles"
    )
    return rows.groupBy("hub", "first_block", "second_block").applyInPandas(compare, "a bigint, b bigint")


def near_duplicate_groups(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle sets overlap by 75 percent or more of their union, directly or through others.

    Words are runs of non-space characters with A-Z folded to lower case.
    Returns doc_id, n_shingles, component_id (the smallest id of the group) and
    kept (true for that text), one row per input row. Texts without words, and
    null ones, are groups of their own. Ids are integers that name one text;
    rows that repeat an id and its text get equal results. Rows without an id
    are returned without a group and kept. Other columns play no part.
    """
    spark = texts.sparkSession
    rows = texts.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    path = run_dir(spark, "signatures")
    _features(rows).write.parquet(path)
    features = spark.read.parquet(path)
    named = features.where("doc_id is not null")
    found = connected_components(_links(rows, _hub_groups(named)))
    prints = ["n_shingles", "print_1", "print_2"]
    classes = named.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("node"))
    groups = classes.join(found, "node", "left").select(*prints, F.coalesce("component", "node").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return features.join(groups, prints, "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
