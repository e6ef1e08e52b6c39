from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallkit.llm.spectrum import eigenvalues_above, greatest_eigenpairs
from recallkit.llm.whitening import is_usable, whiten


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize(
    "values",
    [[5, 4, 3, 2, 1], [7] * 6, [9, 9, 9, 4, 4, 4, 4, 1, 1], [1e6, 5, 5 - 1e-7, 5 - 2e-7, 1, 1e-3], [3, 2, 0, 0, 0], [4],
     list(np.linspace(40, 80, 60)), list(1.5 ** np.arange(40))],
)
@pytest.mark.parametrize("count", [1, 3, 16])
def test_eigenpairs_of_spread_close_equal_and_zero_eigenvalues(values, count):
    matrix = symmetric(values)
    found, vectors = greatest_eigenpairs(matrix, count)
    expected = sorted((v for v in values if v > 0), reverse=True)[:count]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_inertia_counts_eigenvalues_of_indefinite_matrices():
    for seed in range(30):
        values = np.random.default_rng(seed).integers(-5, 6, 12) + 0.5
        assert [eigenvalues_above(symmetric(values, seed), shift) for shift in (-9, 0, 2, 9)] == [(values > s).sum() for s in (-9, 0, 2, 9)]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert eigenvalues_above(np.zeros((3, 3)), 0) == 0


def rows(seed=2, n=200, size=5):
    rng = np.random.default_rng(seed)
    x = (rng.standard_normal((n, size)) * [30, 20, 10, 5, 5] @ symmetric([1, 1, 2, 2, 3]) + 1_000_000).astype(int)
    return [(i, v.tolist()) for i, v in enumerate(x)]


def test_whitening_matches_the_decomposed_covariance_of_the_distinct_vectors(spark):
    data = rows()
    odd = [(900, data[0][1]), (900, data[0][1]), (None, data[1][1]), (901, None), (902, [1, 2, None, 4, 5]), (903, [1, 2]), (904, [])]
    found = whiten(spark.createDataFrame(data + odd, "vec_id long, vector array<long>").repartition(4), 3).collect()
    x = np.array(sorted({tuple(v) for _, v in data}), object)
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    by_row = {}
    for row in found:
        by_row.setdefault(row["vec_id"], {})[row["component"]] = row
    assert set(by_row) == {i for i, _ in data} | {900, None} and len(found) == 3 * (len(data) + 3)
    wanted = dict(data) | {900: data[0][1], None: data[1][1]}
    signs = {}
    for i, v in wanted.items():
        apart = [n * a - s for a, s in zip(v, sums, strict=True)]
        for k in (1, 2, 3):
            row = by_row[i][k]
            expected = float(sum(Fraction(a, n) * Fraction(d) for a, d in zip(apart, vectors[:, -k].tolist(), strict=True))) / values[-k] ** 0.5
            signs.setdefault(k, np.sign(expected * row["whitened"]))
            assert row["whitened"] == pytest.approx(signs[k] * expected, abs=1e-9)
            assert (row["n"], int(row["deviation"])) == (n, sum(a * a for a in apart))
            assert row["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
            assert row["identity_error"] < 1e-9


def test_vectors_far_apart_stay_exact(spark):
    data = [(1, [2**40, 0]), (2, [-(2**40), 5]), (3, [7, -9])]
    found = whiten(spark.createDataFrame(data, "vec_id long, vector array<long>"), 1).collect()
    sums = [7, -4]
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {i: sum((3 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in data}


def test_tables_without_variance_have_no_components(spark):
    for data in ([], [(1, None)], [(1, [])], [(1, [3, 4]), (2, [3, 4])]):
        found = whiten(spark.createDataFrame(data, "vec_id long, vector array<long>"))
        assert found.columns[:2] == ["vec_id", "component"] and found.count() == 0


def test_vectors_with_a_missing_or_infinite_component_are_not_usable(spark):
    data = [([1.0, 2.0],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf"), 1.0],), ([],)]
    found = spark.createDataFrame(data, "v array<float>").select(is_usable(F.col("v"))).collect()
    assert [r[0] for r in found] == [True, False, False, False, False, True]
