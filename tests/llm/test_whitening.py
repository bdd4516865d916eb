"""Whitened embeddings against numpy. All vectors are made up."""

import numpy as np
import pytest

from tradewind.llm.eigenpairs import count_below, largest_eigenpairs, tridiagonal
from tradewind.llm.whitening import Steps, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def with_eigenvalues(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], np.full(40, 2.0), np.r_[np.full(20, 3.0), np.linspace(1, 2, 30), np.zeros(10)],
    10.0 ** -np.linspace(0, 9, 50), np.r_[1.0, 1 + 1e-9, np.linspace(0.1, 0.9, 60)]])
def test_eigenpairs_of_known_matrices(values):
    matrix = with_eigenvalues(values)
    found, vectors = largest_eigenpairs(matrix, 32)
    want = np.sort(np.asarray(values, float))[::-1][:32]
    want = want[want > 0]
    assert len(found) == len(want)
    np.testing.assert_allclose(found, want, atol=1e-13 * want[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * want[0])


def test_inertia_counts_eigenvalues_below_a_shift():
    diagonal, off = tridiagonal(with_eigenvalues([1.0, 2.0, 2.0, 5.0]))
    assert [count_below(diagonal, off, s) for s in (0, 1.5, 2.5, 6)] == [0, 1, 3, 4]


def test_whitening_equals_numpy_and_leaves_out_unusable_vectors(spark):
    data = (np.random.default_rng(4).standard_normal((300, 40)) * np.linspace(0.2, 3, 40)).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None] + [0.0] * 38, "x"), (903, [float("nan")] * 40, "x"),
           (904, [float("-inf")] + [0.0] * 39, "x"), (905, [1.0, 2.0], None), (906, [1e30] * 40, "x")]
    again = [(5, data[5].tolist(), None), (None, data[6].tolist(), "x")]  # a repeated row and a null id
    got = whiten(spark.createDataFrame(rows + odd + again, SCHEMA).repartition(5), components=32).toPandas()
    x = np.floor(np.vstack([data, data[5:7]]).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = np.abs(centred @ vectors / np.sqrt(values))
    assert len(got) == n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-10
    np.testing.assert_allclose(got["explained"][0], values / np.trace(centred.T @ centred / n), rtol=1e-10)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    for row in got.dropna(subset="vec_id").itertuples():
        np.testing.assert_allclose(np.abs(row.whitened), want[int(row.vec_id)], atol=1e-9)
        assert row.deviation == deviation[int(row.vec_id)]


def test_tables_without_variance_have_no_components(spark):
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).collect()
    assert [(r.whitened, r.deviation, r.explained) for r in same] == [([], 0, [])] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    # one direction of variance among three entries
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0], "") for i in range(9)], SCHEMA)).collect()
    assert {len(r.whitened) for r in line} == {1} and line[0].explained[0] == pytest.approx(1)


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [1e11], ""), (2, [-1e11], ""), (3, [0.0], "")]
    got = {r.vec_id: r.deviation for r in whiten(spark.createDataFrame(rows, SCHEMA), steps=Steps(1, 0)).collect()}
    assert got[1] is None and got[3] is not None
