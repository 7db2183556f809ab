"""Queries without result SQL, checked against plain-Python brute force on the tables."""

from __future__ import annotations

import csv
import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from oracle import data_dir
from quarry.plans import artists, patients, reviews, text, vectors


def h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def distinct_reviews(scale):
    rows = pq.read_table(f"{data_dir(scale)}/reviews.parquet").to_pylist()
    return {r["review_id"]: r for r in rows}


def ws_tokens(text_value: str) -> list[str]:
    if text_value == "":
        return [""]
    toks = re.split(r"[ \t\n\r\f\x0b]", text_value.lower())
    while toks and toks[-1] == "":
        toks.pop()
    return toks


def clean(text_value):
    if text_value is None:
        return []
    return [t for t in re.sub(r"[^a-z0-9 ]", "", text_value.lower()).split(" ") if t]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whitespace_tokens(spark, scale):
    revs = distinct_reviews(scale)
    got = defaultdict(dict)
    for r in text.review_tokens_whitespace(spark, data_dir(scale)).collect():
        got[r["review_id"]][r["position"]] = r["token"]
    for rid, r in revs.items():
        if r["review"] is None:
            assert rid not in got
            continue
        want = ws_tokens(r["review"])
        have = [got[rid][i] for i in range(len(got[rid]))] if rid in got else []
        assert have == want, rid


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hashing_tf_and_hashed_tfidf(spark, scale):
    revs = distinct_reviews(scale)
    want_tf = {}
    for rid, r in revs.items():
        if r["review"] is None:
            continue
        for slot, c in Counter(h(t) % 1000 for t in ws_tokens(r["review"])).items():
            want_tf[(rid, slot)] = float(c)
    got_tf = {(r["review_id"], r["slot"]): r["tf"] for r in text.review_hashing_tf(spark, data_dir(scale)).collect()}
    assert got_tf == want_tf

    train = {rid for rid, r in revs.items() if h(f"split:1337:{rid}") < 0.8 * 2**32}
    m = sum(1 for rid in train if revs[rid]["review"] is not None)
    df = Counter(slot for (rid, slot) in want_tf if rid in train)
    idf = {s: math.log((m + 1) / (df.get(s, 0) + 1)) for s in range(1000)}
    got_idf = {r["slot"]: (r["df"], r["idf"]) for r in text.review_hashed_idf_fit(spark, data_dir(scale)).collect()}
    assert set(got_idf) == set(range(1000))
    for s in range(1000):
        assert got_idf[s][0] == df.get(s, 0)
        assert got_idf[s][1] == pytest.approx(idf[s], rel=1e-12)
    got = {(r["review_id"], r["slot"]): (r["split"], r["tfidf"])
           for r in text.review_hashed_tfidf(spark, data_dir(scale)).collect()}
    assert set(got) == set(want_tf)
    for (rid, s), tf in want_tf.items():
        assert got[(rid, s)][0] == ("train" if rid in train else "test")
        assert got[(rid, s)][1] == pytest.approx(tf * idf[s], rel=1e-12)


def test_exact_duplicates(spark):
    revs = distinct_reviews("sf0.01")
    groups = defaultdict(list)
    for rid, r in revs.items():
        if r["review"] is None:
            continue
        norm = re.sub(r"[ \t\n\r\f\x0b]+", " ", r["review"].lower()).strip(" ")
        if norm:
            groups[norm].append(rid)
    want = {rid: (min(g), len(g)) for g in groups.values() if len(g) > 1 for rid in g}
    got = {r["review_id"]: (r["group_id"], r["group_size"])
           for r in reviews.review_exact_duplicates(spark, data_dir("sf0.01")).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_near_duplicates_precision_and_recall(spark, scale):
    revs = distinct_reviews(scale)
    vecs = {rid: Counter(clean(r["review"])) for rid, r in revs.items()}
    vecs = {k: v for k, v in vecs.items() if v}
    norms = {k: math.sqrt(sum(c * c for c in v.values())) for k, v in vecs.items()}
    ids = sorted(vecs)
    want = {}
    for i, a in enumerate(ids):
        va = vecs[a]
        for b in ids[i + 1:]:
            vb = vecs[b]
            small, large = (va, vb) if len(va) <= len(vb) else (vb, va)
            dot = sum(c * large.get(w, 0) for w, c in small.items())
            if dot and dot / (norms[a] * norms[b]) >= 0.9:
                want[(a, b)] = dot / (norms[a] * norms[b])
    got = {(r["review_id_a"], r["review_id_b"]): r["similarity"]
           for r in text.review_near_duplicates(spark, data_dir(scale)).collect()}
    assert set(got) <= set(want)
    for k, v in got.items():
        assert v == pytest.approx(want[k], rel=1e-9)
    assert len(got) >= 0.9 * len(want)


def test_near_duplicates_with_many_equal_reviews(spark, tmp_path):
    # reviews made up for this test: 300 equal ones, one close to them and one without words
    rows = [(i, "clean room near the old harbour") for i in range(300)] + [(300, "clean room near the old harbour today"), (301, "!")]
    spark.createDataFrame(rows, "review_id long, review string").write.parquet(str(tmp_path / "reviews.parquet"))
    got = text.review_near_duplicates(spark, str(tmp_path)).collect()
    assert {(r[0], r[1]) for r in got} == {(a, b) for b in range(301) for a in range(b)} and len(got) == 301 * 150


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_artist_feed_parse_matches_csv_module(spark, scale):
    lines = pq.read_table(f"{data_dir(scale)}/artist_feed.parquet").to_pylist()
    want_ok, want_bad = {}, set()
    for r in lines:
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or line.strip() == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) == 10:
            want_ok[r["line_id"]] = fields
        else:
            want_bad.add(r["line_id"])
    parsed = {r["line_id"]: r for r in artists.artist_feed_parse(spark, data_dir(scale)).collect()}
    bad = {r["line_id"] for r in artists.artist_feed_rejects(spark, data_dir(scale)).collect()}
    assert set(parsed) == set(want_ok) and bad == want_bad
    for lid, f in want_ok.items():
        row = parsed[lid]
        assert row["mbid"] == (f[0] or None) and row["tags_lastfm"] == (f[6] or None)
        count = f[8]
        if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", count) and abs(int(float(count.split(".")[0]))) < 2**63:
            assert row["scrobbles_lastfm"] == int(count.split(".")[0])
        else:
            assert row["scrobbles_lastfm"] is None
        assert row["ambiguous_artist"] == {"true": True, "false": False}.get(f[9].lower())


def test_catalog_load_replaces(spark, tmp_path):
    target = str(tmp_path / "catalog")
    first = artists.artist_catalog_load(spark, data_dir("odd"), target).count()
    second = artists.artist_catalog_load(spark, data_dir("odd"), target).count()
    assert first == second > 0


def test_review_ingest_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "reviews")
    a = reviews.review_ingest_dedup(spark, data_dir("odd"), table).count()
    b = reviews.review_ingest_dedup(spark, data_dir("odd"), table).count()
    c = reviews.review_ingest_dedup(spark, data_dir("sf0.001"), table).count()
    assert a == b == len(distinct_reviews("odd"))
    assert c == len(set(distinct_reviews("odd")) | set(distinct_reviews("sf0.001")))


def _aligned(scale):
    num = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

    def parse(field):
        f = field.strip(" \t\r\n")
        if num.fullmatch(f) and math.isfinite(float(f)):
            return float(f)
        return None

    xs = {}
    for r in pq.read_table(f"{data_dir(scale)}/patient_features.parquet").to_pylist():
        vals = [parse(f) for f in r["line"].split(",")]
        if len(vals) == 10 and all(v is not None for v in vals):
            xs[r["row_no"]] = vals
    ys = {r["row_no"]: parse(r["line"]) for r in pq.read_table(f"{data_dir(scale)}/patient_targets.parquet").to_pylist()}
    rows = sorted((k, xs[k], ys[k]) for k in xs if ys.get(k) is not None)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regression_fit_and_predictions(spark, scale):
    rows = _aligned(scale)
    cut = math.floor(0.8 * len(rows))
    train, test = rows[:cut], rows[cut:]
    X = np.array([r[1] for r in train])
    y = np.array([r[2] for r in train])
    w, b = np.zeros(10), 0.0
    for _ in range(1000):
        r = X @ w + b - y
        gw, gb = (2 / len(y)) * (X.T @ r), (2 / len(y)) * r.sum()
        w, b = w - 0.01 * gw, b - 0.01 * gb
    fit = patients.patient_linreg_fit(spark, data_dir(scale)).first()
    assert fit["weights"] == pytest.approx(list(w), rel=1e-9, abs=1e-9)
    assert fit["bias"] == pytest.approx(b, rel=1e-12)
    preds = {r["row_no"]: r for r in patients.patient_holdout_regression(spark, data_dir(scale)).collect()}
    assert set(preds) == {r[0] for r in test}
    for k, x, label in test:
        assert preds[k]["label"] == label
        assert preds[k]["prediction"] == pytest.approx(float(np.dot(w, x) + b), rel=1e-9)
    summary = patients.patient_holdout_summary(spark, data_dir(scale)).first()
    assert (summary["rows"], summary["columns"], summary["train_rows"], summary["test_rows"]) == \
        (len(rows), 10, len(train), len(test))
    rmse = math.sqrt(sum((lab - (np.dot(w, x) + b)) ** 2 for _, x, lab in test) / len(test))
    assert summary["rmse"] == pytest.approx(rmse, rel=1e-9)


def _rating_vectors(scale):
    revs = [r for r in distinct_reviews(scale).values() if r["review"] is not None and r["rating"] is not None]
    split = {r["review_id"]: h(f"split:1337:{r['review_id']}") < 0.8 * 2**32 for r in revs}
    tf = {r["review_id"]: Counter(h(tok) % 1000 for tok in ws_tokens(r["review"])) for r in revs}
    m = sum(1 for r in revs if split[r["review_id"]])
    df = Counter(s for rid, c in tf.items() if split[rid] for s in c)
    idf = np.array([math.log((m + 1) / (df.get(s, 0) + 1)) for s in range(1000)])
    vec = {}
    for rid, c in tf.items():
        v = np.zeros(1000)
        for s, n in c.items():
            v[s] = n * idf[s]
        if np.any(v != 0):
            vec[rid] = v
    return vec, split, {r["review_id"]: float(r["rating"]) for r in revs}


def _planes(count):
    return np.array([[1.0 if h(f"1337:{p}:{j}") % 2 == 0 else -1.0 for j in range(1000)] for p in range(count)])


def _rating_model_brute(scale, L, t):
    vec, split, label = _rating_vectors(scale)
    planes = _planes(5)
    ids_tr = [k for k in vec if split[k]]
    ids_te = [k for k in vec if not split[k]]
    A = np.array([vec[k] for k in ids_tr])
    B = np.array([vec[k] for k in ids_te])
    bits_a, bits_b = (A @ planes.T) >= 0, (B @ planes.T) >= 0
    sim = (B @ A.T) / np.outer(np.linalg.norm(B, axis=1), np.linalg.norm(A, axis=1))
    d = 1 - sim
    out = {}
    for i, k in enumerate(ids_te):
        agree = (bits_b[i, :L] == bits_a[:, :L]).any(axis=1)
        near = agree & (d[i] < t)
        if near.any():
            w = 1 - d[i][near]
            r = np.array([label[j] for j in np.array(ids_tr)[near]])
            out[k] = (float((w * r).sum() / w.sum()), int(near.sum()))
    return out, ids_te, label


def test_vector_grid_equals_single_settings(spark):
    path = data_dir("sf0.01")
    grid = {(r["num_tables"], r["threshold"]): r for r in vectors.vector_lsh_grid_search(spark, path).collect()}
    for L, t in [(3, 0.7), (5, 0.8)]:
        single = vectors.vector_neighbor_evaluate(spark, path, L, t).first()
        assert grid[(L, t)]["rmse"] == pytest.approx(single["rmse"], rel=1e-12)
        assert grid[(L, t)]["coverage"] == pytest.approx(single["coverage"], rel=1e-12)
        assert grid[(L, t)]["mean_neighbors"] == pytest.approx(single["mean_neighbors"], rel=1e-12)
    assert grid[(3, 0.8)]["coverage"] >= grid[(3, 0.7)]["coverage"]
    assert grid[(5, 0.7)]["coverage"] >= grid[(3, 0.7)]["coverage"]
    best = vectors.vector_best_params(spark, path).first()
    low = min(grid.values(), key=lambda r: (r["rmse"] is None, r["rmse"], r["num_tables"], r["threshold"]))
    assert (best["num_tables"], best["threshold"]) == (low["num_tables"], low["threshold"])


def test_recall_counts_are_consistent(spark):
    path = data_dir("sf0.01")
    row = vectors.vector_lsh_recall(spark, path).first()
    exact = vectors.vector_cosine_pairs_exact(spark, path).count()
    found = vectors.vector_lsh_similarity_join(spark, path).count()
    u = vectors.usable_vectors(spark, path).count()
    assert row["all_pairs"] == u * (u - 1) // 2
    assert (row["exact_pairs"], row["found_pairs"]) == (exact, found)
    assert found <= exact and row["candidate_pairs"] <= row["all_pairs"]
    sigs = [tuple(r["signature"][:3]) for r in vectors.vector_lsh_signatures(spark, path).collect()]
    apart = sum(1 for i, a in enumerate(sigs) for b in sigs[i + 1:] if all(x != y for x, y in zip(a, b)))
    assert row["candidate_pairs"] == row["all_pairs"] - apart
