"""Weighted mixing of sources against a plain water-filling in Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, queries

KIND = "doc_id long, source string, text string, size string"


def plain_targets(sizes: dict, weights: dict, epochs: int) -> dict:
    """Targets of all sources: the level is raised until they hold all words."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(epochs * n, weights[s] * level) for s, n in sizes.items()) < sum(sizes.values()):
            low = level
        else:
            high = level
    return {s: min(epochs * n, weights[s] * high) for s, n in sizes.items()}


def made_up_documents():
    """Three sources and a missing one, with repeated rows, a missing id, a long text and texts without words."""
    rows = [(i, "abc"[i % 7 % 3], "w " * (i % 23), "own column") for i in range(400)]
    rows += [(5, "b", "five words in this row", None)] * 3 + [(None, "c", "no id", None), (401, None, "x \t y\n" * 4000, None)]
    return rows + [(402, "empty", None, None), (403, "empty", " \n", None), (404, "", "z", None)]


@pytest.mark.parametrize("weights", [{"a": 5, "b": 2, "c": 1, None: 5, "empty": 2, "": 1}, {"a": 1, "b": 50, "c": 0, None: 1, "empty": 0, "": 9}])
def test_each_source_gives_its_target(spark, weights):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, KIND).repartition(5)
    shares = spark.createDataFrame(list(weights.items()), "source string, weight long")
    sizes = {s: sum(len((t or "").split()) for _, x, t, _ in rows if x == s) for s in weights}
    wanted = plain_targets(sizes, weights, 3)
    measured = mixing.measure(docs)
    plan = mixing.plan_sources(measured, shares)
    got = mixing.take(measured, plan).drop("text", "draw").toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 3 * got["size"]).all()
    for source, target in wanted.items():
        own = got[got["source"].isna() if source is None else got["source"] == source]
        assert own["target"].iloc[0] == pytest.approx(target, rel=1e-6, abs=1e-6)
        assert abs(own["taken"].sum() - target) <= 4  # the repeated row has one draw, so its copies share the cut
    again = mixing.measure(docs.repartition(2))
    again = mixing.take(again, mixing.plan_sources(again, shares)).drop("text", "draw").toPandas()
    order = ["doc_id", "source", "size", "taken"]
    assert got.sort_values(order, ignore_index=True).equals(again.sort_values(order, ignore_index=True))
    texts = mixing.mixed_texts(docs, plan).toPandas()
    assert sum(len(t.split()) for t in texts["text"]) == got["taken"].sum()
    whole = {t for _, _, t, _ in rows}
    assert sum(t not in whole for t in texts["text"]) <= 8  # only texts on a cut are shorter, and they are beginnings
    assert all(any(w and w.startswith(t) for w in whole) for t in texts["text"])


def test_empty_table_and_lone_document(spark):
    shares = spark.createDataFrame([("a", 5)], "source string, weight long")
    for rows, taken in (([], []), ([(1, "a", "one two three", None)], [3]), ([(1, "b", "no weight", None)], [0])):
        measured = mixing.measure(spark.createDataFrame(rows, KIND))
        assert [r["taken"] for r in mixing.take(measured, mixing.plan_sources(measured, shares)).collect()] == taken


def test_document_mix_weighs_sources_by_name(spark, tmp_path):
    rows = made_up_documents()
    spark.createDataFrame(rows, KIND).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_mix(spark, str(tmp_path))
    names = sorted({s for _, s, _, _ in rows if s is not None}) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    sizes = {s: sum(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, x, t, _ in rows if x == s) for s in names}
    wanted = plain_targets(sizes, weights, 3)
    found = {r["source_size"]: r["target"] for r in got.select("source_size", "target").distinct().collect()}
    assert found == pytest.approx({sizes[s]: wanted[s] for s in names}, rel=1e-6)
    assert abs(got.agg(F.sum("taken")).first()[0] - sum(sizes.values())) <= 10
