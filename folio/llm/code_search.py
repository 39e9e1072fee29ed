"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation is learnt on a sample of the vectors so that the signs of the rotated
coordinates lose little (iterative quantisation). The sample also tells the
Hamming radius that holds most true neighbours. Vectors are dealt to shards. A
shard cuts its codes into substrings and indexes each of them. Codes within
radius r of a query differ from it by at most r / (number of substrings), rounded
down, in one substring at least, so probing these values finds every one of them.
The vectors found are ranked by their exact inner products.

Queries and vectors meet in blocks of bounded size; each gives at most k rows for
a query, which are then merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.word_ids import ragged
from folio.llm.words import U64

#: Vectors that the codes are learnt on at most; they are collected.
MAX_SAMPLE = 10_000
TARGET_RECALL = 0.97
BLOCK_ROWS = 1 << 14
PART_BITS = 8
TURNS = 50


@dataclass
class BinaryCodes:
    """Codes of up to 64 bits: signs of the centred vectors after a rotation."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors - self.centre) @ self.rotation > 0
        padded = np.zeros((len(vectors), 64), dtype=bool)
        padded[:, : self.bits] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(U64).ravel()


def learn_codes(sample: np.ndarray, k: int) -> BinaryCodes:
    """Fit the rotation and the radius on a sample of vectors, one per row."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    spread = np.linalg.svd(moved, full_matrices=False)[2][:64].T
    flat = moved @ spread
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(TURNS):
        u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (u @ v).T
    codes = BinaryCodes(centre, spread @ turn, 0)
    queries = sample[:500]
    score = queries @ sample.T
    np.fill_diagonal(score, -np.inf)
    near = np.argsort(-score, axis=1)[:, : min(k, len(sample) - 1)]
    code = codes.encode(sample)
    distance = np.bitwise_count(code[near] ^ code[: len(queries), None])
    codes.radius = int(np.quantile(distance, TARGET_RECALL, method="higher")) if distance.size else codes.bits
    return codes


class CodeIndex:
    """Codes of one shard, indexed by each of their substrings."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.codes, self.bits = codes, bits
        self.parts = -(-bits // PART_BITS)
        values = codes.view(np.uint8).reshape(-1, 8)[:, : self.parts]
        self.rows = np.argsort(values, axis=0, kind="stable")
        count = np.stack([np.bincount(values[:, p], minlength=256) for p in range(self.parts)])
        self.count, self.begin = count, np.cumsum(count, axis=1) - count

    def within(self, query: np.uint64, radius: int) -> np.ndarray:
        """All rows whose code differs from ``query`` in ``radius`` bits at most."""
        found = np.zeros(len(self.codes), dtype=bool)
        masks = _near_values(min(radius // self.parts, PART_BITS))
        for part in range(self.parts):
            value = int(query) >> PART_BITS * part & 255 ^ masks
            found[self.rows[ragged(self.begin[part, value], self.count[part, value]), part]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ query) <= radius]


_masks: dict[int, np.ndarray] = {}


def _near_values(radius: int) -> np.ndarray:
    """Differences of two substrings that are ``radius`` bits apart at most."""
    if radius not in _masks:
        chosen = (c for n in range(radius + 1) for c in combinations(range(PART_BITS), n))
        _masks[radius] = np.array([sum(1 << b for b in c) for c in chosen])
    return _masks[radius]


def _usable(vector: Column, size: int | None) -> Column:
    """Vectors of the right length with finite components, not all of them zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))
    return good if size is None else good & (F.size(vector) == size)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(table.num_rows, -1) if table.num_rows else flat.reshape(0, 1)


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner products that each query vector finds, best first.

    ``vectors`` and ``queries`` share their column names. Returns query_id, rank
    (from 1), vec_id and score, the inner product in double precision; equal
    scores go to the smaller id. A query's own id is no answer. If fewer than
    ``k`` vectors lie within the learnt radius in a shard, it is widened. Null and
    zero vectors, vectors with null or non-finite components, and those of
    another length than most take no part. Ids are integers; rows that repeat one
    are answers of their own.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    rows, asked = (t.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")) for t in (vectors, queries))
    sizes = rows.where(_usable(F.col("vector"), None)).groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    rows, asked = (t.where(_usable(F.col("vector"), usual["size"]) & F.col("id").isNotNull()) for t in (rows, asked))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(MAX_SAMPLE).select("vector").toArrow()
    codes = learn_codes(_matrix(sample), k)
    n_shards, n_blocks = (-(-t.count() // BLOCK_ROWS) or 1 for t in (rows, asked))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        ids, found = shard.column("id").to_numpy(), []
        if shard.num_rows and block.num_rows:
            held, wanted = _matrix(shard), _matrix(block)
            index = CodeIndex(codes.encode(held), codes.bits)
            for query_id, query, code in zip(block.column("id").to_pylist(), wanted, codes.encode(wanted), strict=True):
                radius = codes.radius
                while True:
                    near = index.within(code, radius)
                    near = near[ids[near] != query_id]
                    if len(near) >= k or radius >= codes.bits:
                        break
                    radius += index.parts
                score = (held[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query_id), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["query_id", "vec_id", "score"])

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>"))
        ).groupBy("shard", "block")

    shards = dealt(rows, "shard", n_shards, "block", n_blocks)
    blocks = dealt(asked, "block", n_blocks, "shard", n_shards)
    near = shards.cogroup(blocks).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
