"""Every query that has result SQL returns exactly what the SQL returns on the tables."""

from __future__ import annotations

import pytest

from oracle import compare, data_dir
from quarry.plans import artists, patients, prices, reviews, text, vectors

CASES = [
    (artists, "most_scrobbled_artists"),
    (artists, "top_lastfm_tag"),
    (artists, "top_artists_in_top_tags"),
    (artists, "top_artists_for_tag_country"),
    (artists, "top_tags_trimmed"),
    (artists, "top_mb_tags"),
    (artists, "artist_tag_explode"),
    (artists, "artist_country_counts"),
    (artists, "artist_tag_popularity"),
    (artists, "top_artists_per_tag"),
    (artists, "related_tags"),
    (reviews, "review_ingest_dedup"),
    (reviews, "review_row_numbers"),
    (reviews, "review_sample"),
    (reviews, "review_train_test_split"),
    (reviews, "late_reviews"),
    (reviews, "rating_distribution"),
    (reviews, "review_corpus_stats"),
    (reviews, "hotel_rating_moments"),
    (text, "review_word_frequency"),
    (text, "review_tfidf_top_words"),
    (text, "hotel_top_words"),
    (text, "review_tokens_clean"),
    (text, "review_term_frequency"),
    (text, "review_document_frequency"),
    (text, "review_top_vocabulary"),
    (text, "review_idf"),
    (text, "review_tfidf_binary"),
    (vectors, "vector_lsh_fit"),
    (vectors, "vector_lsh_signatures"),
    (vectors, "lsh_model_save_load"),
    (vectors, "vector_cosine_pairs_exact"),
    (vectors, "vector_lsh_similarity_join"),
    (vectors, "vector_lsh_nearest"),
    (vectors, "vector_neighbor_predict"),
    (prices, "price_mean_job"),
    (prices, "price_variance_job"),
    (prices, "price_lines_parse"),
    (prices, "price_lines_rejects"),
    (prices, "price_lines_preview_parsed"),
    (prices, "price_file_moments"),
    (prices, "price_partials_merge"),
    (prices, "price_partials_merge_by_shop"),
    (prices, "price_file_preview"),
    (patients, "patient_feature_parse"),
    (patients, "patient_rows_rejects"),
    (patients, "patient_rows_align"),
    (patients, "patient_ordered_split"),
    (patients, "patient_gradient_at_zero"),
    (patients, "patient_mean_baseline_rmse"),
    (patients, "patient_feature_moments"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_query_matches_sql(spark, module, name, scale):
    path = data_dir(scale)
    compare(getattr(module, name)(spark, path), getattr(module, name.upper() + "_SQL"), path)


# Queries that sort, number or split rows: wrong range bounds only show on larger tables.
ORDERED = ["review_row_numbers", "patient_ordered_split", "patient_gradient_at_zero", "patient_mean_baseline_rmse"]


@pytest.mark.parametrize("module,name", [c for c in CASES if c[1] in ORDERED], ids=ORDERED)
def test_ordered_query_matches_sql_on_more_rows(spark, module, name):
    path = data_dir("sf0.1")
    compare(getattr(module, name)(spark, path), getattr(module, name.upper() + "_SQL"), path)
