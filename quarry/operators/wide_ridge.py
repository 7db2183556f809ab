"""Linear regression with a squared penalty for more features than a square matrix could hold.

The normal equations are solved by conjugate gradients, which need the matrix only as a
product with a vector. A step sends the vector to all tasks; each goes through its rows and
adds up its share of the product, and the shares are summed by feature. So memory grows with
the features, not with their square, and nothing but sums leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most features: their weights take 160 MB on the driver and in each task.
MOST_FEATURES = 20_000_000
MOST_STEPS = 1000


def weighted_rows(rows: DataFrame, size: int, factors: Callable, *sent: np.ndarray) -> np.ndarray:
    """Sum of all row vectors, each times a factor: ``factors(products, labels)`` gets their products with the vectors ``sent``."""
    shared = rows.sparkSession.sparkContext.broadcast(sent)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["slots"]).to_numpy(zero_copy_only=False))
            slots, values = (batch[c].flatten().to_numpy(zero_copy_only=False) for c in ("slots", "weights"))
            products = [np.bincount(row, values * v[slots], batch.num_rows) for v in shared.value]
            factor = np.broadcast_to(factors(products, batch["rating"].to_numpy(zero_copy_only=False)), batch.num_rows)
            total += np.bincount(slots, values * factor[row], size)
        found = np.flatnonzero(total)
        for lo in range(0, len(found), 1 << 20):
            some = found[lo:lo + (1 << 20)]
            yield pa.record_batch({"slot": pa.array(some), "total": pa.array(total[some])})

    sums = rows.select("slots", "weights", "rating").mapInArrow(add, "slot long, total double").groupBy("slot").agg(F.sum("total")).toArrow()
    shared.destroy()
    out = np.zeros(size)
    out[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return out


def fit(rows: DataFrame, size: int, penalty: float, tolerance: float = 1e-10) -> tuple[np.ndarray, float]:
    """Weights w and bias b that minimise mean((w.x + b - rating)^2) + penalty * |w|^2, b without a penalty.

    ``rows`` is a written table of sparse vectors (slots below ``size``, weights) with a
    rating. The steps end when the gradient is ``tolerance`` of the one at w = 0. Without rows all is 0.
    """
    if size > MOST_FEATURES:
        raise ValueError(f"{size} features, but at most {MOST_FEATURES} can be fitted")
    n, label = rows.agg(F.count(F.lit(1)), F.avg("rating")).first()
    if not n:
        return np.zeros(size), 0.0
    mean = weighted_rows(rows, size, lambda products, labels: 1.0) / n
    rest = weighted_rows(rows, size, lambda products, labels: labels - label) / n
    weights, direction, left = np.zeros(size), rest.copy(), rest @ rest
    enough = left * tolerance**2
    for _ in range(MOST_STEPS):
        if left <= enough:
            break
        curved = weighted_rows(rows, size, lambda products, labels: products[0], direction) / n
        curved += penalty * direction - mean * (mean @ direction)
        step = left / (direction @ curved)
        weights += step * direction
        rest -= step * curved
        left, before = rest @ rest, left
        direction = rest + left / before * direction
    else:
        raise ArithmeticError(f"no minimum within {MOST_STEPS} steps")
    return weights, float(label - weights @ mean)
