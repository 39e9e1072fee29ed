"""Product-quantised vectors: a few bytes in place of each vector, for searches that read little.

A unit vector is cut into parts, and each part is replaced by the number of the
nearest of 256 typical parts. The similarity to a query is then a sum of table
lookups. Searches rank these estimates first and settle the best of them with
the stored vectors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators import search
from folio.operators.vector_index import usable

PARTS = 16
#: Vectors that the typical parts are learnt from at most. All vectors are coded.
TRAINING_ROWS = 20_000
ROUNDS = 8
#: Candidates that are settled with their stored vectors, for each result asked for.
SETTLED = 20


def _unit(m: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(norms == 0, 1.0, norms)


@dataclass
class Codebook:
    """``typical[p]`` holds the typical values of part p, one row each."""

    typical: list[np.ndarray]

    @property
    def dim(self) -> int:
        return sum(t.shape[1] for t in self.typical)

    def parts_of(self, unit: np.ndarray) -> list[np.ndarray]:
        return np.split(unit, np.cumsum([t.shape[1] for t in self.typical])[:-1], axis=1)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the nearest typical value for each part of each vector."""
        parts = zip(self.parts_of(_unit(vectors)), self.typical, strict=True)
        return np.stack([np.argmin((t**2).sum(axis=1) - 2 * part @ t.T, axis=1) for part, t in parts], axis=1)

    def tables(self, query: Sequence[float]) -> list[np.ndarray]:
        """What each typical value of each part adds to the similarity to ``query``."""
        parts = self.parts_of(_unit(np.asarray([query], dtype=np.float64)))
        return [t @ part[0] for part, t in zip(parts, self.typical, strict=True)]

    def similarity(self, code: Column, query: Sequence[float]) -> Column:
        """Estimated cosine similarity of coded vectors to ``query``."""
        looked_up = [F.get(F.lit(table.tolist()), F.get(code, F.lit(p))) for p, table in enumerate(self.tables(query))]
        total = looked_up[0]
        for part in looked_up[1:]:
            total = total + part
        return total


def learn_codebook(corpus: DataFrame, dim: int, parts: int = PARTS) -> Codebook:
    """Typical parts of the vectors, by k-means over a bounded sample."""
    pool = corpus.where(usable(F.col("embedding"), dim)).select("id", "embedding")
    sample = pool.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("embedding").toArrow().column(0)
    if not len(sample):
        raise ValueError("the corpus holds no usable vector")
    unit = _unit(sample.combine_chunks().flatten().to_numpy().reshape(-1, dim).astype(np.float64))
    typical = []
    for part in np.array_split(unit, parts, axis=1):
        centres = part[:256].copy()
        for _ in range(ROUNDS):
            near = np.argmin((centres**2).sum(axis=1) - 2 * part @ centres.T, axis=1)
            sums, count = np.zeros_like(centres), np.bincount(near, minlength=len(centres))
            np.add.at(sums, near, part)
            centres[count > 0] = sums[count > 0] / count[count > 0, None]
        typical.append(centres)
    return Codebook(typical)


def encode_vectors(rows: DataFrame, book: Codebook) -> DataFrame:
    """``rows`` with a usable vector, each vector replaced by its ``code``."""

    @F.pandas_udf("array<smallint>")
    def code(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(book.encode(np.stack(vectors.to_numpy())).astype(np.int16)))

    others = [c for c in rows.columns if c != "embedding"]
    return rows.where(usable(F.col("embedding"), book.dim)).select(*others, code("embedding").alias("code"))


def coded_search(
    codes: DataFrame, corpus: DataFrame, book: Codebook, query: Sequence[float], similarity_threshold: float = 0.7,
    max_results: int = 10,
) -> DataFrame:
    """Vector search that reads codes (``id``, ``code``) and only the best candidates' vectors.

    Rows and similarities are true ones; a row is missed only if its estimate is
    not among the best ``SETTLED * max_results``.
    """
    estimated = codes.select("id", book.similarity(F.col("code"), query).alias("estimate"))
    best = estimated.orderBy(F.desc("estimate"), "id").limit(SETTLED * max_results).collect()
    return search.vector_search(corpus.where(F.col("id").isin([r["id"] for r in best])), query, similarity_threshold, max_results)


def recall_of_codes(
    codes: DataFrame, rows: DataFrame, book: Codebook, queries: Sequence[Sequence[float]], max_results: int = 10
) -> float:
    """The share of the nearest rows of each query that a search by codes finds; ``rows`` are those that were coded."""
    found = wanted = 0
    for query in queries:
        exact = {r["id"] for r in search.vector_search(rows, query, -1.0, max_results).collect()}
        wanted += len(exact)
        found += len(exact & {r["id"] for r in coded_search(codes, rows, book, query, -1.0, max_results).collect()})
    return found / wanted if wanted else 1.0
