"""Whitening against a dense eigenvalue solver.  All rows are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from offerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string"


def triangles() -> dict[str, np.ndarray]:
    r = np.random.default_rng(0)
    turn = np.linalg.qr(r.normal(size=(40, 40)))[0]
    repeated = r.normal(size=(200, 12))
    repeated[:, 3], repeated[:, 7] = repeated[:, 4], 0
    return {
        "random": r.normal(size=(200, 30)),
        "graded": r.normal(size=(200, 20)) * 10.0 ** -np.arange(20),
        "repeated": repeated,
        "equal values": turn @ np.diag([3.0] * 10 + [1.0] * 30),
        "identity": np.eye(9),
        "one": np.ones((5, 1)),
    }


@pytest.mark.parametrize("name", triangles())
def test_directions_against_dense_solver(name):
    r = np.linalg.qr(triangles()[name], mode="r")
    values, directions = whitening.right_directions(r)
    expected = np.linalg.svd(r)[1] ** 2
    assert values == pytest.approx(expected, rel=1e-12, abs=1e-13 * expected[0])
    assert np.abs(directions.T @ directions - np.eye(len(r))).max() < 1e-10
    assert np.abs(r.T @ (r @ directions) - directions * values).max() < 1e-12 * expected[0]


def test_whitened_rows_against_dense_solver(spark):
    r = np.random.default_rng(4)
    usable = r.normal(size=(500, 6)) * [5, 4, 3, 2, 1, 0.5] + 100
    usable[7] = usable[8]
    odd = [None, [], [1.0, None, 1, 1, 1, 1], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0] * 5]
    rows = [(i, None if x is None else list(map(lambda v: v if v is None else float(v), x)), "clash") for i, x in enumerate([*usable, *odd])]
    got = defaultdict(dict)
    for x in whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5), components=4).collect():
        got[x.vec_id][x.component] = x
    assert sorted(got) == list(range(500))
    steps = np.floor(usable * 64).astype(int) + 1_000_000
    centred = steps - steps.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = np.array([[got[i][c].whitened for c in range(1, 5)] for i in range(500)])
    expected = centred @ vectors[:, :4] / np.sqrt(values[:4])
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-8)
    assert [got[0][c].explained for c in range(1, 5)] == pytest.approx(values[:4] / values.sum())
    sums = [int(s) for s in steps.sum(axis=0)]
    assert all(got[i][1].deviation == sum((500 * int(x) - s) ** 2 for x, s in zip(steps[i], sums, strict=True)) for i in range(500))
    assert got[0][1].identity_error < 1e-10 and got[0][1].n == 500


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [None]])
def test_rows_without_variance(spark, vectors):
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whitened(table).count() == 0


def test_fewer_vectors_than_dimensions(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0, 3.0], None), (1, [3.0, 2.0, 5.0], None)], SCHEMA)
    assert sorted((r.component, abs(round(r.whitened, 9)), round(r.explained, 9)) for r in whitening.whitened(table).collect()) == [(1, 1, 1)] * 2
