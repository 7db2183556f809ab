"""Physical-plan checks: no Cartesian products, no nested-loop joins, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from oracle import data_dir
from quarry.plans import artists, patients, prices, reviews, text, vectors

QUERIES = [
    (artists, ["most_scrobbled_artists", "top_lastfm_tag", "top_artists_in_top_tags", "top_artists_for_tag_country",
               "top_tags_trimmed", "artist_tag_popularity", "top_artists_per_tag", "artist_feed_parse"]),
    (reviews, ["review_row_numbers", "review_sample", "hotel_rating_moments", "review_exact_duplicates",
               "late_reviews", "review_corpus_stats"]),
    (text, ["review_tfidf_top_words", "review_tfidf_matrix", "review_hashed_tfidf", "review_near_duplicates",
            "review_word_frequency"]),
    (vectors, ["vector_lsh_signatures", "vector_cosine_pairs_exact", "vector_lsh_similarity_join",
               "vector_lsh_recall", "vector_lsh_nearest", "vector_neighbor_evaluate", "vector_lsh_grid_search"]),
    (prices, ["price_variance_job", "price_partials_merge", "price_partials_merge_by_shop", "price_file_preview"]),
    (patients, ["patient_gradient_at_zero", "patient_holdout_summary", "patient_feature_moments"]),
]
CASES = [(m, n) for m, names in QUERIES for n in names]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_has_no_pairwise_products(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scan_prunes_columns(spark):
    df = artists.top_lastfm_tag(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("artist_mb" not in line and "listeners_lastfm" not in line for line in scans)


def test_per_group_top_k_limits_before_shuffle(spark):
    df = artists.top_artists_per_tag(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan and "Partial" in plan
