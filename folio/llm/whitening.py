"""Whitening of embeddings: their leading principal components at unit variance.

The components come from Chebyshev-filtered subspace iteration. The covariance is
never built: each pass over the vectors multiplies it with a thin block. A
polynomial of it, evaluated by its three-term recurrence, damps the unwanted part
of the spectrum; QR and a Rayleigh-Ritz step then rotate the block onto the
eigenvectors. This goes on until the residuals certify the wanted ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import run_dir

COMPONENTS = 8
GUARD = 24
SCALE, SHIFT = 1024, 100_000
LARGEST = 1 << 40
TOLERANCE = 1e-13
MOST_DEGREE = 12
MOST_GROWTH = 14.0
MOST_FILTERS = 200
DEVIATION = pa.decimal128(38, 0)


def _whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors with only finite entries, as whole numbers."""
    for batch in batches:
        ids, lists = batch.columns
        entries = lists.flatten().cast(pa.float64())
        finite = np.isfinite(entries.to_numpy(zero_copy_only=False))
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(lengths)
        bad = np.concatenate(([0], np.cumsum(~finite)))
        usable = (lengths > 0) & (bad[ends] == bad[ends - lengths])
        kept = entries.to_numpy(zero_copy_only=False)[np.repeat(usable, lengths)]
        whole = np.clip(np.floor(SCALE * kept), -LARGEST, LARGEST).astype(np.int64) + SHIFT
        offsets = np.concatenate(([0], np.cumsum(lengths[usable]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [ids.filter(pa.array(usable)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole))], ["id", "x"]
        )


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, size)


def _sum_rows(vectors: DataFrame, size: int, partial: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``partial`` over all vectors, as a matrix of ``size`` rows; each task adds up its own share first."""

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for batch in batches:
            total += partial(_matrix(batch.column(0), size))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(size), pa.int32()), *map(pa.array, total.T)], ["row", *(f"c{i}" for i in range(width))]
        )

    names = [f"c{i}" for i in range(width)]
    shares = vectors.select("x").mapInArrow(share, "row int, " + ", ".join(f"{c} double" for c in names))
    rows = shares.groupBy("row").agg(*(F.sum(c) for c in names)).collect()
    return np.array([r[1:] for r in sorted(rows)])


def leading_eigenvectors(
    multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, guard: int = GUARD
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the product of the covariance with a thin matrix.
    """
    block = np.linalg.qr(np.random.default_rng(13).standard_normal((size, min(size, wanted + guard))))[0]
    wanted = min(wanted, size)
    for _ in range(MOST_FILTERS):
        product = multiply(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if residual.max() <= TOLERANCE * max(values[0], 0) or block.shape[1] == size:
            return values[:wanted], block[:, :wanted]
        # The polynomial stays below one on [0, cut] and grows fast above it.
        half = max(values[-1], values[0] * 1e-12) / 2
        degree = int(np.clip(MOST_GROWTH / np.arccosh(max(values[0] / half - 1, 1 + 1e-6)), 1, MOST_DEGREE))
        before, now = block, (product - half * block) / half
        for _ in range(1, degree):
            before, now = now, 2 * (multiply(now) - half * now) / half - before
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"the components did not settle within {MOST_FILTERS} filters")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector: one row for each vector and component.

    An entry ``c`` counts as the whole number ``floor(1024 * c) + 100000``; sums of
    these are exact. Columns: the id, component (from 1, by falling variance), n
    (vectors used), deviation (summed squares of ``n * x - sum``), whitened,
    explained (share of the variance) and identity_error (how far the covariance
    of the whitened coordinates is from the identity).

    Vectors that are null, empty or hold null or non-finite entries are left out,
    and so are those whose length is not the most common one. Entries beyond 2**30
    count as 2**30. Repeated rows and ids count each time. Components without variance are left
    out, so equal vectors and an empty table give no rows. Of components with
    equal variance any orthogonal choice may come. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("x"))
    rows.mapInArrow(_whole_vectors, "id bigint, x array<bigint>").write.parquet(folder)
    every = spark.read.schema("id bigint, x array<bigint>").parquet(folder)
    result = (
        f"{id_col} bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    lengths = every.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], result)
    size, n = lengths
    used = every.where(F.size("x") == size)
    sums = used.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect()
    total = np.array([s for _, s in sorted(sums)], dtype=np.int64)
    # Centred on whole numbers first, so that no digits are lost.
    whole, rest = total // n, (total % n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def multiply(block: np.ndarray) -> np.ndarray:
        return _sum_rows(used, size, lambda x: centred(x).T @ (centred(x) @ block), block.shape[1]) / n

    variance = _sum_rows(used, size, lambda x: (centred(x) ** 2).sum(axis=0)[:, None], 1).sum() / n
    if variance == 0:
        return spark.createDataFrame([], result)
    values, axes = leading_eigenvectors(multiply, size, components)
    varied = values > 1e-12 * variance
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column(1), size)
            gaps = x - whole
            if len(x) and n * float(np.abs(gaps).max() + 1) >= 2**31 / np.sqrt(size):
                gaps = gaps.astype(object)  # the squares may pass 64 bits
            deviation = ((gaps * n - total % n) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * k, n)),
                    pa.array(deviation.tolist(), DEVIATION).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(x))),
                    pa.array(np.full(len(x) * k, error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return used.mapInArrow(coordinates, result)
