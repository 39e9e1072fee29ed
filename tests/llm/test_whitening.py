"""Whitened coordinates against a full eigendecomposition."""

import math

import numpy as np
import pytest

from folio.llm.whitening import leading_eigenvectors, whiten


def plain_whitening(vectors: list[list[float]], components: int) -> tuple[np.ndarray, ...]:
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors], dtype=np.int64)
    n, total = len(x), x.sum(axis=0)
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, total, strict=True)) for row in x]
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return deviation, centred @ axes / np.sqrt(values), values / (centred**2).sum() * n


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 90), 0.7 ** np.arange(90), np.r_[5.0, 5.0, np.ones(88)]])
def test_eigenvectors_of_known_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((90, 90)))[0]
    matrix = turn * spectrum @ turn.T
    values, axes = leading_eigenvectors(lambda block: matrix @ block, 90, 2)
    assert np.allclose(values, np.sort(spectrum)[::-1][:2], rtol=1e-12)
    assert np.allclose(matrix @ axes, axes * values, atol=1e-11)
    assert np.allclose(axes.T @ axes, np.eye(2), atol=1e-12)


def test_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((400, 50)) * np.linspace(1, 3, 50) + 7).tolist()
    rows = [(i, v, "x", 3) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 50, [1.0] * 49 + [inf], [None] + [1.0] * 49, [1.0, 2.0]]
    table = spark.createDataFrame(
        rows + [(1000 + i, v, None, 4) for i, v in enumerate(odd)], "vec_id long, embedding array<double>, id string, n int"
    )
    found = whiten(table.repartition(3)).toPandas().sort_values(["vec_id", "component"])
    deviation, whitened, explained = plain_whitening(vectors, 8)
    assert found.vec_id.tolist() == np.repeat(np.arange(400), 8).tolist()
    assert found.component.tolist() == list(range(1, 9)) * 400
    assert set(found.n) == {400}
    assert found.deviation.tolist() == np.repeat(deviation, 8).tolist()
    mine = found.whitened.to_numpy().reshape(-1, 8)
    assert np.allclose(mine * np.sign(mine[0]), whitened * np.sign(whitened[0]), atol=1e-8)
    assert np.allclose(found.explained.to_numpy()[:8], explained, rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error.max() < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [[float(i * 2**29), 1.0] for i in (-2, -1, 0, 1, 3)]
    found = whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    expected = plain_whitening([[min(v[0], 2.0**30), 1.0] for v in vectors], 1)[0]
    assert [int(r.deviation) for r in sorted(found)] == expected


def test_few_and_equal_vectors(spark):
    def components(vectors):
        rows = list(enumerate(vectors))
        return sorted((r[0], r[1]) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect())

    assert components([]) == []
    assert components([None]) == []
    assert components([[1.0, 2.0]] * 3) == []
    assert components([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]]) == [(0, 1), (1, 1), (2, 1)]
