import numpy as np
import pytest

from linkrec.llm import whitening

VECTORS = "vec_id long, embedding array<float>"


def _rows(n, dims, seed=1, spread=None):
    r = np.random.default_rng(seed)
    x = r.normal(size=(n, dims)) @ np.diag(spread if spread is not None else np.linspace(3, 0.4, dims)) + 2
    return [(i, [float(np.float32(v)) for v in row]) for i, row in enumerate(x)]


def _expected(rows, components):
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    n, sums = len(x), [int(s) for s in x.sum(axis=0)]
    deviation = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    return deviation, centred @ vectors[:, :components] / np.sqrt(values[:components]), values[:components] / values.sum()


@pytest.mark.parametrize("dims,components,guards", [(20, 32, 32), (60, 4, 3), (40, 40, 0)])
def test_whitened_vectors_equal_a_full_decomposition(spark, dims, components, guards):
    rows = _rows(700, dims)
    # Made-up odd rows: none of them takes part.
    odd = [(900, None), (901, [1.0] * (dims - 1) + [None]), (902, [float("nan")] * dims), (903, [float("inf")] + [0.0] * (dims - 1))]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    got = sorted(whitening.whiten(frame, components=components, guards=guards).collect())
    deviation, white, explained = _expected(rows, min(components, dims))
    assert [r.vec_id for r in got] == list(range(700)) and got[0].n == 700
    assert [int(r.deviation) for r in got] == deviation
    found = np.array([r.whitened for r in got])
    signs = np.sign((found * white).sum(axis=0))
    assert np.abs(found * signs - white).max() < 1e-8
    assert np.array(got[0].explained) == pytest.approx(explained, rel=1e-9)
    assert 0 <= got[0].identity_error < 1e-10
    assert np.abs(found.T @ found / 700 - np.eye(found.shape[1])).max() < 1e-10


def test_lengths_are_fitted_apart_and_flat_directions_have_no_component(spark):
    rows = [(i, [float(i), 1.0, -float(i % 3)]) for i in range(30)] + [(100 + i, [float(i)]) for i in range(4)]
    rows += [(None, [5.0, 5.0]), (7, [5.0, 5.0]), (8, [])]
    got = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS)).collect() if r.n != 30 or r.vec_id != 7}
    assert len(got[0].whitened) == 2 and got[0].n == 30
    assert [round(got[100 + i].whitened[0] / got[103].whitened[0], 9) for i in range(4)] == [-1, round(-1 / 3, 9), round(1 / 3, 9), 1]
    assert got[None].whitened == [] and got[None].n == 2 and got[None].deviation == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


def test_large_deviations_stay_exact():
    x = np.array([[3_000_000_000, 5], [1, 7]])
    sums = [int(s) for s in x.sum(axis=0)]
    n = 2_000_000
    want = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert [int(v) for v in whitening._squares(x, n, sums).to_pylist()] == want
