"""Whitening: the eigensolver, and whole results against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from chatlens.llm import whitening as W


@pytest.mark.parametrize(
    "values",
    [[1.0, 2, 3], [5.0] * 4, [0.0] * 3, [1e-9, 1, 1, 1e6], [7.0, 7, 7, 1, 1], list(range(40)), [2.0 ** -i for i in range(30)], [1.0], [1 + 1e-13, 1]],
)
def test_components_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(len(values)).standard_normal((len(values),) * 2))[0]
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, vectors = W.leading_components(a, 8)
    size = max(values) or 1.0
    assert np.allclose(found, sorted(values, reverse=True)[:8], atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-13 * size * len(values))


def test_components_of_a_diagonal_matrix_with_the_mean_as_a_value():
    found, vectors = W.leading_components(np.diag([1.0, 3, 2, 2]), 4)
    assert np.allclose(found, [3, 2, 2, 1]) and np.allclose(vectors.T @ vectors, np.eye(4))


def rows_of_numpy(vectors: list[tuple[int, list[float]]]) -> dict:
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in vectors])
    n, sums = len(x), x.sum(0)
    c = x - sums / n
    values, components = np.linalg.eigh(c.T @ c / n)
    values, components = values[::-1][:8], components[:, ::-1][:, :8]
    white = c @ components / np.sqrt(values)
    off = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    share = values / np.trace(c.T @ c / n)
    return {(vectors[i][0], k + 1): (n, off[i], white[i, k], share[k]) for i in range(n) for k in range(len(values))}


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    good = [(i, (rng.standard_normal(11) * 0.3 * np.arange(1, 12)).tolist()) for i in range(500)]
    # Made-up faults: no vector, a missing, infinite or undefined entry, and another length.
    bad = [(900, None), (901, [None] * 11), (902, [math.inf] * 11), (903, [0.0] * 10 + [math.nan]), (904, [1.0]), (905, []), (906, [1e300] * 11)]
    df = spark.createDataFrame([(i, v, "kept out", 0) for i, v in good + bad], "id bigint, e array<double>, n string, component int")
    got = W.whiten(df.repartition(5), "e", "id").collect()
    expected = rows_of_numpy(good)
    assert {(r["id"], r["component"]) for r in got} == set(expected) and len(got) == len(expected)
    signs = {k: np.sign(sum(r["whitened"] * expected[r["id"], k][2] for r in got if r["component"] == k)) for k in range(1, 9)}
    for r in got:
        n, off, white, share = expected[r["id"], r["component"]]
        assert (r["n"], r["deviation"]) == (n, off) and r["identity_error"] < 1e-9
        assert abs(r["whitened"] * signs[r["component"]] - white) < 1e-8 and abs(r["explained"] - share) < 1e-12


def test_whitening_of_odd_tables(spark):
    schema = "id bigint, e array<float>"
    assert W.whiten(spark.createDataFrame([], schema), "e", "id").collect() == []
    assert W.whiten(spark.createDataFrame([(1, []), (2, None)], schema), "e", "id").collect() == []
    same = W.whiten(spark.createDataFrame([(None, [1.0, 2.0]), (1, [1.0, 2.0])], schema), "e", "id").collect()
    assert [(r["id"], r["component"], r["n"], r["deviation"], r["whitened"]) for r in sorted(same, key=repr)] == [
        (i, k, 2, 0, None) for i in (1, None) for k in (1, 2)
    ]
    flat = W.whiten(spark.createDataFrame([(i, [float(i), 0.5]) for i in range(3)], schema), "e", "id").collect()
    assert [r["whitened"] is None for r in sorted(flat, key=lambda r: (r["id"], r["component"]))] == [False, True] * 3
