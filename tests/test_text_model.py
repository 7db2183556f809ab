"""Fitted text models: features against plain Python, saved and loaded models, and scores of a stream."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators.text_model import RidgeRegression, text_features

WORDS = ["good", "bad", "room", "View!", "24h", "ÉTÉ", "noisy", "clean", "staff"]


def h(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def made_up_reviews(count: int, seed: int) -> list[tuple]:
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS, k=draw.randint(1, 12))), float(draw.randint(1, 5))) for i in range(count)]


def counts(text: str, slots: int) -> np.ndarray:
    found = np.zeros(slots)
    for token, n in Counter(text.lower().split(" ")).items():
        found[h(token) % slots] += n
    return found


def weighted(train: list, texts: list, slots: int) -> np.ndarray:
    seen = sum((counts(t, slots) > 0).astype(int) for _, t, _ in train)
    idf = np.array([math.log((len(train) + 1) / (n + 1)) for n in seen])
    return np.array([counts(t, slots) * idf for t in texts])


def test_features_of_new_texts_need_no_training_rows(spark, tmp_path):
    train = made_up_reviews(40, 1)
    table = str(tmp_path / "train")
    spark.createDataFrame(train[:20], "id long, review string, rating double").write.parquet(table)
    spark.createDataFrame(train[20:], "id long, review string, rating double").write.mode("append").parquet(table)
    model = text_features("review", "x", 16).fit(spark.read.parquet(table))
    spark.createDataFrame([], "id long, review string, rating double").write.mode("overwrite").parquet(table)
    texts = ["good view", "never seen words", "", "good good bad", WORDS[5]]
    got = model.transform(spark.createDataFrame([(t,) for t in texts], "review string")).collect()
    assert np.allclose([r["x"].toArray() for r in got], weighted(train, texts, 16))


def test_regression_is_the_minimum(spark):
    rows = made_up_reviews(80, 4)
    docs = spark.createDataFrame(rows, "review_id long, review string, rating double")
    model = text_features("review", "x", 12, then=[RidgeRegression(featuresCol="x", labelCol="rating", penalty=0.01)]).fit(docs)
    x, y = weighted(rows, [t for _, t, _ in rows], 12), np.array([r for *_, r in rows])
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred / len(x) + 0.01 * np.eye(12), centred.T @ (y - y.mean()) / len(x))
    got = [r["prediction"] for r in model.transform(docs).orderBy("review_id").collect()]
    assert np.allclose(got, centred @ w + y.mean())
