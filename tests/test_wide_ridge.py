"""Regression over many features against the exact solution."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from quarry.operators import ridge, wide_ridge


def sparse_rows(spark, x: np.ndarray, y: np.ndarray):
    rows = [(np.flatnonzero(v).tolist(), v[np.flatnonzero(v)].tolist(), float(t)) for v, t in zip(x, y)]
    return spark.createDataFrame(rows, "slots array<int>, weights array<double>, rating double").repartition(3)


def test_equals_the_one_pass_fit(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 10)) * (rng.random((200, 10)) < 0.4)
    rows = sparse_rows(spark, x, x @ rng.normal(size=10) + 3 + rng.normal(size=200))
    weights, bias = wide_ridge.fit(rows, 10, 0.01)
    exact = ridge.fit(rows, 10, 0.01)
    assert np.allclose(weights, exact.weights, atol=1e-8) and bias == pytest.approx(exact.bias, abs=1e-8)
    assert wide_ridge.fit(rows.limit(0), 10, 0.01)[1] == 0.0


def test_more_features_than_a_matrix_should_hold(spark):
    rng = np.random.default_rng(3)
    n, size = 150, 10_000
    x = np.zeros((n, size))
    for row in x:
        row[rng.choice(size, 40, replace=False)] = rng.normal(size=40)
    y = rng.normal(size=n)
    weights, _ = wide_ridge.fit(sparse_rows(spark, x, y), size, 0.1)
    centred = x - x.mean(axis=0)  # the same minimum from a matrix of rows by rows
    exact = centred.T @ np.linalg.solve(centred @ centred.T + n * 0.1 * np.eye(n), y - y.mean())
    assert np.allclose(weights, exact, atol=1e-8)
