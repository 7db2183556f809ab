"""Hand-computed cases and properties of the core operators, on small rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_number
from quarry.functions.text import clean_tokens, whitespace_tokens
from quarry.operators import linreg, tfidf
from quarry.operators.lsh import CosineLSH, CosineLSHModel, shares_bucket, signature_distance
from quarry.operators.rows import keyed_split, ordered_split, with_row_number
from quarry.operators.tags import rows_at_max, tag_counts


def test_number_parsing(spark):
    # Made-up price lines, including the malformed shapes a feed can carry.
    cases = {"12.50": 12.5, " 12 ": 12.0, "1.25e+01": 12.5, ".5": 0.5, "5.": 5.0, "-3": -3.0,
             "\t7\r": 7.0, "NA": None, "n/a": None, "1,299.00": None, "$15.00": None, "12..5": None,
             "": None, "nan": None, "1e999": None, "+.e1": None, "Infinity": None}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["v"] for r in df.select("line", parse_number(F.col("line")).alias("v")).collect()}
    assert got == cases


def test_clean_tokens_fuse_and_drop(spark):
    df = spark.createDataFrame([("Café  A-b\nc",), (None,), ("",)], "t string")
    got = [r["x"] for r in df.select(clean_tokens(F.col("t")).alias("x")).collect()]
    assert got == [["caf", "abc"], None, []]


def test_whitespace_tokens_like_string_split(spark):
    df = spark.createDataFrame([("A  b\nC, ",), ("",), ("   ",), ("x\t\ty",)], "t string")
    got = [r["x"] for r in df.select(whitespace_tokens(F.col("t")).alias("x")).collect()]
    assert got == [["a", "", "b", "c,"], [""], [], ["x", "", "y"]]


def test_unicode_lowercase_matches_python(spark):
    texts = ["İstanbul", "ΣΟΦΟΣ ΛΟΓΟΣ", "ÀÉÎ", "Straße", "ǅ"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["l"] for r in df.select(F.lower("t").alias("l")).collect()]
    assert got == [t.lower() for t in texts]


def test_rows_at_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 1), ("d", None)], "k string, plays long")
    assert sorted(r["k"] for r in rows_at_max(df, "plays").collect()) == ["a", "b"]


def test_tag_counts_trim_and_empties(spark):
    df = spark.createDataFrame([("x; y",), ("y;;",), ("",), (None,)], "tags string")
    raw = {r["tag"]: r["tag_count"] for r in tag_counts(df, "tags").collect()}
    trimmed = {r["tag"]: r["tag_count"] for r in tag_counts(df, "tags", trim=True).collect()}
    assert raw == {"x": 1, " y": 1, "y": 1}
    assert trimmed == {"x": 1, "y": 2}


def test_row_numbers_dense_and_independent_of_layout(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, ts long")
    a = {r["id"]: r["row_number"] for r in with_row_number(df.repartition(7), ["ts", "id"]).collect()}
    b = {r["id"]: r["row_number"] for r in with_row_number(df.coalesce(1), ["ts", "id"], partitions=3).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 1001))
    expected = {i: n + 1 for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert a == expected


@pytest.mark.parametrize("n,train", [(442, 353), (1, 0), (0, 0)])
def test_ordered_split_sizes(spark, n, train):
    df = spark.createDataFrame([(i,) for i in range(n)], "row_no long")
    got = ordered_split(df, ["row_no"]).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in got}
    assert counts.get("train", 0) == train and counts.get("test", 0) == n - train


def test_keyed_split_disjoint_complete_repeatable(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = keyed_split(df, "k", [0.8, 0.2], 1337)
    b = keyed_split(df.repartition(3), "k", [0.8, 0.2], 1337)
    assert a.count() == 5000
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / 5000
    assert 0.77 < share < 0.83


def test_descent_steps_by_hand(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([2.0], 4.0)], "features array<double>, label double")
    stats = linreg.sufficient_stats(df, "features", "label", 1)
    w, b = linreg.fit_descent(stats, steps=1, lr=0.1)
    assert w[0] == pytest.approx(1.0) and b == pytest.approx(0.6)
    w, b = linreg.fit_descent(stats, steps=2, lr=0.1)
    assert w[0] == pytest.approx(1.32) and b == pytest.approx(0.78)
    w, _ = linreg.fit_descent(stats, steps=2, lr=0.1, l2=2.5)
    assert w[0] == pytest.approx(0.82)


def test_gradient_column_equals_statistics(spark):
    rnd = random.Random(3)
    rows = [([rnd.uniform(-1, 1) for _ in range(3)], rnd.uniform(0, 10)) for _ in range(200)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    w, b = [0.5, -1.0, 2.0], 0.3
    got = linreg.gradient(df, "features", "label", w, b).first()
    import numpy as np
    gw, gb = linreg.gradient_from_stats(linreg.sufficient_stats(df, "features", "label", 3), np.array(w), b)
    assert got["grad_weights"] == pytest.approx(list(gw), rel=1e-9)
    assert got["grad_bias"] == pytest.approx(gb, rel=1e-9)


def test_signature_bit_and_zero_vector(spark):
    model = CosineLSHModel([[1.0, -1.0]])
    df = spark.createDataFrame([([1.0, 1.0],)], "features array<double>")
    assert model.transform(df).first()["signature"] == [1]
    zero = spark.createDataFrame([([0.0, 0.0],)], "features array<double>")
    with pytest.raises(Exception):
        model.transform(zero).collect()


def test_signature_distance_and_buckets(spark):
    # Bits + + - - and + - - + as packed masks (bit p set for +1).
    df = spark.createDataFrame([(0b0011, 0b1001)], "a int, b int")
    row = df.select(signature_distance(F.col("a"), F.col("b"), 4).alias("d"),
                    shares_bucket(F.col("a"), F.col("b"), 1).alias("t1"),
                    shares_bucket(F.col("a"), F.col("b"), 2, bits_per_table=2).alias("t2")).first()
    assert row["d"] == 0.5 and row["t1"] is True and row["t2"] is False


def test_signature_ignores_positive_scaling(spark):
    rnd = random.Random(5)
    rows = [(i, [rnd.uniform(-1, 1) for _ in range(6)]) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    scaled = df.select("id", F.transform("features", lambda x: x * 7.5).alias("features"))
    model = CosineLSH(numHashTables=4, bitsPerTable=2, seed=11).fit(df)
    a = sorted(model.transform(df).select("id", "signature").collect())
    b = sorted(model.transform(scaled).select("id", "signature").collect())
    assert a == b


def test_model_save_load_round_trip(spark, tmp_path):
    df = spark.createDataFrame([([float(j + i) for j in range(5)],) for i in range(4)], "features array<double>")
    model = CosineLSH(numHashTables=3, bitsPerTable=1, seed=42).fit(df)
    model.save(str(tmp_path / "m"))
    loaded = CosineLSHModel.load(str(tmp_path / "m"))
    assert loaded.planes == model.planes and loaded.getNumHashTables() == 3
    assert model.transform(df).collect() == loaded.transform(df).collect()


def test_unequal_lengths_fail(spark):
    df = spark.createDataFrame([([1.0, 2.0],), ([1.0, 2.0, 3.0],)], "features array<double>")
    with pytest.raises(ValueError):
        CosineLSH().fit(df)


def _brute_pairs(vectors, t):
    out = {}
    ids = sorted(vectors)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            va, vb = vectors[a], vectors[b]
            dot = sum(v * vb.get(k, 0.0) for k, v in va.items())
            na = math.sqrt(sum(v * v for v in va.values()))
            nb = math.sqrt(sum(v * v for v in vb.values()))
            if na and nb and dot / (na * nb) >= t:
                out[(a, b)] = dot / (na * nb)
    return out


def test_probing_neighbouring_buckets_finds_the_nearest_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(9999, [0.0] * 16), (9998, None)], "id long, features array<double>")
    model = CosineLSH(numHashTables=6, bitsPerTable=8, seed=2).fit(df)  # evenly spread vectors are the hardest case
    unit, found = x / np.linalg.norm(x, axis=1)[:, None], 0
    for key in range(3):
        vector = (x[key] + 0.3 * rng.normal(size=16)).tolist()
        nearest = np.argsort(-unit @ np.array(vector))[:10]
        got = model.nearest_probed(df, vector, 10, "id", candidates=400).collect()
        assert [r["rank"] for r in got] == list(range(1, 11))
        found += len({r["id"] for r in got} & set(nearest.tolist()))
    assert found / 30 >= 0.9
    lonely = (-x[:3].mean(axis=0) * 100).tolist()
    everything = model.nearest_probed(df.where("id < 20"), lonely, 10, "id", candidates=5000).collect()
    assert [r["id"] for r in everything] == np.argsort(-unit[:20] @ np.array(lonely), kind="stable")[:10].tolist()
    assert model.nearest_probed(df.limit(0), lonely, 10, "id", candidates=50).collect() == []


def test_words_are_counted_inside_each_row(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, ""), (3, None), (4, "a")], "id long, t string")
    found = tfidf.term_frequency(docs, "id", "t")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (1, "b", 2), (4, "a", 1)]
    slots = tfidf.hashing_tf(docs, "id", "t", 1)
    assert sorted(map(tuple, slots.collect())) == [(1, 0, 3.0), (2, 0, 1.0), (4, 0, 1.0)]
    for df in (found, slots):  # no table of all words of a task
        assert "Aggregate" not in df._jdf.queryExecution().executedPlan().toString()
    assert tfidf.tfidf_matrix(docs.limit(0), "id", "t").collect() == []
