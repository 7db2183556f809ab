"""Linear regression with a squared penalty on sparse vectors, solved exactly from one pass.

Each task adds up the products of all columns of its rows. Their number depends on the
vector's size, not on the rows, so the sums of all tasks are added by bands of the matrix, in two
levels, and solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.neighbors import TILE, dense_rows

#: Rows of the matrix that are added up together, and sums of such a band that meet at the end.
BAND, TASKS_TOGETHER = 64, 64


@dataclass
class RidgeModel:
    """Fitted weights and bias; ``mean_label`` is the mean of the labels. No bias and mean without training rows."""

    weights: np.ndarray
    bias: float | None
    mean_label: float | None

    def prediction(self) -> Column:
        """Prediction for a sparse vector in the columns slots and weights."""
        fitted = F.lit(self.weights)
        product = F.zip_with("slots", "weights", lambda slot, x: F.get(fitted, slot) * x)
        return F.aggregate(product, F.lit(0.0), lambda total, x: total + x) + F.lit(self.bias).cast("double")


def fit(rows: DataFrame, size: int, penalty: float) -> RidgeModel:
    """Weights w and bias b that minimise mean((w.x + b - rating)^2) + penalty * |w|^2 over ``rows`` (slots, weights, rating)."""
    side = size + 2

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for part in (b.slice(i, TILE) for b in batches for i in range(0, b.num_rows, TILE)):
            x = np.column_stack([dense_rows(part["slots"], part["weights"], size), np.ones(part.num_rows), part["rating"].to_numpy()])
            total += x.T @ x
        bands = [total[i:i + BAND].ravel() for i in range(0, side, BAND)]
        yield pa.record_batch({"band": pa.array(np.arange(len(bands))), "sums": pa.array(bands, pa.list_(pa.float64()))})

    def add(table: pa.Table) -> pa.Table:
        total = table["sums"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        return pa.table({"band": table["band"][:1], "sums": pa.array([total], pa.list_(pa.float64()))})

    kind = "band long, sums array<double>"
    found = rows.select("slots", "weights", "rating").mapInArrow(products, kind)
    part = F.pmod(F.spark_partition_id(), F.lit(TASKS_TOGETHER))
    found = found.withColumn("part", part).groupBy("band", "part").applyInArrow(add, kind).groupBy("band").applyInArrow(add, kind)
    total = np.zeros((side, side))
    for band, sums in found.collect():  # the matrix in bands
        total[band * BAND:(band + 1) * BAND] = np.reshape(sums, (-1, side))
    n = total[size, size]
    if not n:
        return RidgeModel(np.zeros(size), None, None)
    total /= n
    centre, label = total[size, :size], total[size, size + 1]
    spread = total[:size, :size] - np.outer(centre, centre) + penalty * np.eye(size)
    weights = np.linalg.solve(spread, total[:size, size + 1] - centre * label)
    return RidgeModel(weights, float(label - weights @ centre), float(label))
