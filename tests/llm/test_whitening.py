"""Whitened coordinates against a dense eigendecomposition, with exact deviations."""

import math

import numpy as np
import pytest

from starforge.llm import whitening


def test_leading_pairs_of_hard_spectra():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((60, 60)))[0]
    for spectrum in (np.ones(60), np.r_[np.full(40, 2.0), np.ones(20)], np.r_[1e6, np.linspace(2, 1, 59)],
                     np.r_[5.0, 4, 3, np.zeros(57)], np.geomspace(1, 1e-9, 60), np.linspace(1.001, 1, 60)):
        matrix = turn * spectrum @ turn.T
        values, vectors = whitening.leading_eigenpairs(lambda block, m=matrix: m @ block, 60, 16)
        assert np.abs(values - spectrum[:16]).max() <= 1e-13 * spectrum[0]
        assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() <= 1e-12 * spectrum[0]


@pytest.fixture(scope="module")
def vectors() -> dict:
    """Made-up vectors of 40 dimensions with copies, and rows that can't be used."""
    rng = np.random.default_rng(2)
    data = rng.standard_normal((400, 40)) * np.linspace(3, 0.2, 40)
    rows = {i: v.astype(np.float32).tolist() for i, v in enumerate(data)}
    rows |= {1000 + i: rows[7] for i in range(50)}
    return rows | {2000: None, 2001: [None] + rows[1][1:], 2002: [math.nan] + rows[1][1:],
                   2003: [math.inf] + rows[1][1:], 2004: [], 2005: [1.0, 2.0]}


def test_matches_a_dense_decomposition(spark, vectors):
    frame = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()], "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(frame.unionByName(frame.where("vec_id = 3"))).collect()
    whole = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in vectors.items() if i < 2000}
    fitted = sorted(set(map(tuple, whole.values())))
    n, sums = len(fitted), [sum(column) for column in zip(*fitted)]
    centred = np.array(fitted) - np.array(sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:16], basis[:, ::-1][:, :16]
    rows = {(r.vec_id, r.component): r for r in found}
    assert len(rows) == 16 * len(whole) and len(found) == len(rows) + 16
    got = np.array([[rows[i, k].whitened for k in range(1, 17)] for i in whole])
    expected = (np.array([whole[i] for i in whole]) - np.array(sums) / n) @ basis / np.sqrt(values)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got - expected * signs).max() < 1e-8
    for (i, k), row in rows.items():
        assert row.n == n and row.deviation == sum((n * x - s) ** 2 for x, s in zip(whole[i], sums))
        assert abs(row.explained / (values[k - 1] / np.trace(centred.T @ centred / n)) - 1) < 1e-10
        assert row.identity_error < 1e-10


def test_sums_of_many_parts(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MOST_PARTIALS", 2)
    rows = spark.range(0, 1000, 1, 9).selectExpr("array(id, id * id) AS x")
    centre = whitening.Vectors(rows).centre()
    assert centre == whitening.Centre(1000, (499500, 332833500))


def test_deviations_beyond_a_long():
    x = np.array([[5_000_000, 3], [0, 3]])
    centre = whitening.Centre(10 ** 9, (10 ** 15, 3 * 10 ** 9))
    expected = [sum((10 ** 9 * int(v) - s) ** 2 for v, s in zip(row, centre.sums)) for row in x]
    assert [int(d.as_py()) for d in centre.deviations(x)] == expected


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 3.0])], schema)).collect()
    assert [(r.component, round(abs(r.whitened), 9)) for r in line] == [(1, 1.0), (1, 1.0)]
