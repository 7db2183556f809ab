"""Linear regression by full-batch gradient descent on the mean squared error.

The MSE gradient depends on the data only through the sufficient statistics
``n, sum(x), sum(y), X^T X, X^T y``. One Spark aggregation computes them (partially
per task, so any row count works), after which each descent step costs O(d^2) on
the driver whatever the number of rows: 1,000 steps cost one pass over the data,
not 1,000 jobs. Only d x d numbers ever leave the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class SufficientStats:
    n: int
    sum_x: np.ndarray
    sum_y: float
    xtx: np.ndarray
    xty: np.ndarray


def sufficient_stats(df: DataFrame, features: str, label: str, dim: int) -> SufficientStats:
    """One pass over ``df`` for ``n, sum(x), sum(y), X^T X, X^T y`` of dense ``features``."""
    x = [F.element_at(F.col(features), j + 1) for j in range(dim)]
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    aggs += [F.sum(x[j]).alias(f"sx{j}") for j in range(dim)]
    aggs += [F.sum(x[j] * y).alias(f"xy{j}") for j in range(dim)]
    aggs += [F.sum(x[j] * x[k]).alias(f"xx{j}_{k}") for j in range(dim) for k in range(j, dim)]
    row = df.agg(*aggs).first()
    n = int(row["n"])

    def val(name: str) -> float:
        return float(row[name]) if row[name] is not None else 0.0

    xtx = np.zeros((dim, dim))
    for j in range(dim):
        for k in range(j, dim):
            xtx[j, k] = xtx[k, j] = val(f"xx{j}_{k}")
    return SufficientStats(
        n=n,
        sum_x=np.array([val(f"sx{j}") for j in range(dim)]),
        sum_y=val("sy"),
        xtx=xtx,
        xty=np.array([val(f"xy{j}") for j in range(dim)]),
    )


def gradient_from_stats(stats: SufficientStats, weights: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """MSE gradient ``((2/n) X^T r, (2/n) sum(r))`` with ``r = Xw + b - y``."""
    n = stats.n
    grad_w = (2.0 / n) * (stats.xtx @ weights + bias * stats.sum_x - stats.xty)
    grad_b = (2.0 / n) * (float(stats.sum_x @ weights) + n * bias - stats.sum_y)
    return grad_w, grad_b


def fit_descent(stats: SufficientStats, steps: int = 1000, lr: float = 0.01,
                l2: float = 0.0) -> tuple[np.ndarray, float]:
    """Run exactly ``steps`` descent steps from zero with a fixed rate.

    Weights and bias are updated from the same residuals; ``l2`` adds ``2 * l2 * w``
    to the weight gradient (the bias is not penalised). Diverging weights raise.
    """
    if stats.n == 0:
        raise ValueError("cannot fit a regression on no rows")
    w = np.zeros(len(stats.sum_x))
    b = 0.0
    for _ in range(steps):
        gw, gb = gradient_from_stats(stats, w, b)
        if l2:
            gw = gw + 2.0 * l2 * w
        w = w - lr * gw
        b = b - lr * gb
    if not (np.all(np.isfinite(w)) and np.isfinite(b)):
        raise ArithmeticError("gradient descent diverged; lower the learning rate or scale the features")
    return w, float(b)


def gradient(df: DataFrame, features: str, label: str, weights: list[float], bias: float) -> DataFrame:
    """The full-batch MSE gradient at ``(weights, bias)`` as one Spark aggregation.

    One row: ``grad_weights`` (array) and ``grad_bias``.
    """
    dim = len(weights)
    r = predict(F.col(features), weights, bias) - F.col(label)
    n = F.count(F.lit(1))
    grads = [(F.lit(2.0) / n) * F.sum(r * F.element_at(F.col(features), j + 1)) for j in range(dim)]
    return df.agg(F.array(*grads).alias("grad_weights"),
                  ((F.lit(2.0) / n) * F.sum(r)).alias("grad_bias"))


def predict(features: Column, weights: list[float], bias: float) -> Column:
    """``w . x + b`` for a dense feature column, with the model inlined as literals."""
    terms = [F.element_at(features, j + 1) * F.lit(float(w)) for j, w in enumerate(weights)]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total + F.lit(float(bias))
