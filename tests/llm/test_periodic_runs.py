"""Periodic runs against a check of every stretch and period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words: list, length: int, exponent: int) -> list[tuple[int, int, int]]:
    """All runs by comparing each word with the one a period behind it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end - start + period
            if end > start and size >= max(length, exponent * period):
                found.setdefault((start, size), period)  # the smallest period comes first
            start = max(end, start) + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapse(words: list, runs: list) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("length, exponent", [(6, 4), (4, 2), (2, 2), (9, 3)])
def test_runs_of_random_symbols(length, exponent):
    draw = random.Random(length)
    for _ in range(400):
        words = draw.choices(range(draw.randint(1, 4)), k=draw.randint(0, 60))
        if draw.random() < 0.5:
            words += words[-draw.randint(1, 9):] * draw.randint(1, 6) + draw.choices(range(3), k=5)
        got = [tuple(r) for r in find_runs(np.array(words, np.int64), length, exponent).tolist()]
        assert got == plain_runs(words, length, exponent)


def test_texts_with_odd_ones(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices(["a", "b", "é,", "A"], k=draw.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " \n\t", "one", "ha " * 50, "x\x0b\x0cy\r\n" * 30, "no break " * 8, "ab ab ab ab ab"]
    texts += ["so on and " * 60_000, " ".join(map(str, range(100_000)))]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)] + [(5, texts[5], "own")] * 2,
                                 "doc_id long, text string, runs string").repartition(3)
    got = periodic_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        words = (texts[row["doc_id"] or 0] or "").encode().split()
        words = [w.decode() for w in words]
        if len(words) > 1000:
            runs = [(0, 180_000, 3)] if words[0] == "so" else []
        else:
            runs = plain_runs(words, 6, 4)
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == plain_collapse(words, runs)


def test_empty_table_and_wrong_settings(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(docs, exponent=1)
