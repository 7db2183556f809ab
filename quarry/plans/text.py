"""Review text jobs: clean-word statistics, exact TF-IDF and hashed TF-IDF.

Every job works on the distinct reviews (one row per ``review_id``). The exact job
keeps the 100 words found in the most reviews; the hashed job folds whitespace
tokens into 1,000 slots and learns slot weights on the training split only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import clean_tokens, whitespace_tokens
from quarry.operators import tfidf as tf_ops
from quarry.operators import simhash
from quarry.operators.similarity import verify_pairs
from quarry.operators.rows import top_k_per_group
from quarry.plans.reviews import distinct_reviews, split_reviews
from quarry.session import fresh_dir
from quarry.tables import written

VOCABULARY_SIZE = 100
NUM_SLOTS = 1000


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_reviews(spark, data_dir, ["review"])


def review_tokens_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean word tokens of every review, numbered in text order."""
    return tf_ops.token_positions(_texts(spark, data_dir), "review_id", "review", clean_tokens, "word")


def review_tokens_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of every review with text, punctuation kept."""
    docs = _texts(spark, data_dir).where(F.col("review").isNotNull())
    return tf_ops.token_positions(docs, "review_id", "review", whitespace_tokens, "token")


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw count of each clean word in each review."""
    return tf_ops.term_frequency(_texts(spark, data_dir), "review_id", "review")


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of reviews containing each clean word."""
    return tf_ops.document_frequency(_texts(spark, data_dir), "review_id", "review")


def review_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and containing reviews of every clean word."""
    return tf_ops.word_frequency(_texts(spark, data_dir), "review_id", "review")


def review_top_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 clean words found in the most reviews, ranked."""
    df = tf_ops.document_frequency(_texts(spark, data_dir), "review_id", "review")
    return tf_ops.top_vocabulary(df, VOCABULARY_SIZE)


def review_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed IDF of each vocabulary word; N counts every distinct review."""
    return tf_ops.vocabulary_idf(_texts(spark, data_dir), "review_id", "review", VOCABULARY_SIZE)


def review_tfidf_top_words(spark: SparkSession, data_dir: str, matrix: str | None = None) -> DataFrame:
    """TF-IDF of the vocabulary words in every review: ``review_id, word, tf, tf_idf``.

    Also writes the wide matrix, one column per vocabulary word, to the folder ``matrix``
    (by default a new one in the shared folder).
    """
    docs = _texts(spark, data_dir)
    idf = tf_ops.collected_vocabulary(docs, "review_id", "review", VOCABULARY_SIZE)
    weighted = written(tf_ops.weighted_words(docs, "review_id", "review", idf), "tfidf")
    tf_ops.widen_words(weighted, "review_id", list(idf)).write.parquet(matrix or fresh_dir(spark, "tfidf-matrix"))
    return weighted.select("review_id", F.inline("words"))


def review_tfidf_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF with binary term frequency: the IDF of every vocabulary word present."""
    out = tf_ops.tfidf(_texts(spark, data_dir), "review_id", "review", VOCABULARY_SIZE, mode="binary")
    return out.select("review_id", "word", "tf_idf")


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide TF-IDF matrix: one row per review, one column per vocabulary word, NULL where absent."""
    return tf_ops.tfidf_matrix(_texts(spark, data_dir), "review_id", "review", VOCABULARY_SIZE)


def hotel_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each hotel's reviews apart from those of other hotels.

    All reviews of a hotel are one document. Words are counted per task first, so the
    largest hotel's reviews are counted by many tasks.
    """
    reviews = distinct_reviews(spark, data_dir, ["hotel_id", "review"])
    tf = written(reviews.select("hotel_id", F.explode(clean_tokens(F.col("review"))).alias("word"))
                 .groupBy("hotel_id", "word").agg(F.count(F.lit(1)).alias("tf")), "hotel-words")
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    hotels = reviews.agg(F.count_distinct("hotel_id")).scalar()
    scored = tf.join(df, "word").withColumn("tf_idf", F.col("tf") * F.log((hotels + 1) / (F.col("df") + 1)))
    order = [F.round("tf_idf", 9).desc(), F.col("word").asc()]
    return top_k_per_group(scored, ["hotel_id"], order, k).select("hotel_id", "rank", "word", "tf", "df", "tf_idf")


# ---------------------------------------------------------------- hashed features

def review_hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-token counts of each review hashed into 1,000 slots."""
    return tf_ops.hashing_tf(_texts(spark, data_dir), "review_id", "review", NUM_SLOTS)


def hashed_features(docs: DataFrame, num_slots: int = NUM_SLOTS) -> tuple[DataFrame, DataFrame]:
    """Hashed TF-IDF of split documents ``(review_id, split, review)``.

    Returns ``(tfidf, idf)``: per (review, slot) weights for all documents, and the
    slot IDF fitted on the training documents with text only.
    """
    docs = docs.where(F.col("review").isNotNull())
    tf = split_reviews(tf_ops.hashing_tf(docs, "review_id", "review", num_slots))
    train = docs.where(F.col("split") == "train")
    m = train.agg(F.count(F.lit(1))).scalar()
    idf = tf_ops.fit_slot_idf(tf.where(F.col("split") == "train"), "review_id", m, num_slots)
    weighted = (tf.join(F.broadcast(idf.select("slot", "idf")), "slot")
                .select("review_id", "split", "slot", (F.col("tf") * F.col("idf")).alias("tfidf")))
    return weighted, idf


def review_hashed_idf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed IDF of the 1,000 slots learned from the training reviews only."""
    _, idf = hashed_features(split_reviews(_texts(spark, data_dir)))
    return idf


def review_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed TF-IDF of all reviews with text, IDF fitted on training reviews only."""
    weighted, _ = hashed_features(split_reviews(_texts(spark, data_dir)))
    return weighted


# ---------------------------------------------------------------- near duplicates

# SimHash banding for near-duplicate candidates: 60 bands of 20 hyperplanes each.
NEAR_DUPLICATE_BANDS = 60
NEAR_DUPLICATE_BITS = 20


def same_counts(tf: DataFrame) -> DataFrame:
    """Reviews with equal word counts: ``review_id, first`` (smallest id of its kind) and the ``norm`` of the counts."""
    prints = written(tf.groupBy("review_id").agg(
        F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"),
        F.bit_xor(F.xxhash64("word", "tf")).alias("a"), F.bit_xor(F.xxhash64("tf", "word")).alias("b")), "count-prints")
    firsts = prints.groupBy("a", "b").agg(F.min("review_id").alias("first"))
    return written(prints.join(firsts, ["a", "b"]).select("review_id", "first", "norm"), "same-counts")


def review_near_duplicates(spark: SparkSession, data_dir: str, min_similarity: float = 0.9,
                           bands: int = NEAR_DUPLICATE_BANDS, bits: int = NEAR_DUPLICATE_BITS) -> DataFrame:
    """Pairs of different reviews whose word-count vectors have cosine similarity >= 0.9.

    One review stands for all with the same word counts. Candidates come from
    random-hyperplane banding: reviews whose sign bits agree on a whole band, screened by
    the angle their full signatures imply. Each candidate's exact cosine is then computed
    from the word counts of the candidates alone, so every reported pair is a true pair; at
    60 bands of 20 bits a pair at exactly 0.9 is found with probability about 0.94, and
    closer pairs more often. Reviews without words are left out.
    """
    tf = written(tf_ops.term_frequency(_texts(spark, data_dir), "review_id", "review"), "review-words")
    members = same_counts(tf)
    postings = tf.join(members.where("review_id = first"), "review_id").select(
        F.col("review_id").alias("_id"), F.col("word").alias("_key"), (F.col("tf") / F.col("norm")).alias("_w"))
    candidates = written(simhash.band_candidates(simhash.band_keys(postings, bands, bits), bands * bits, min_similarity), "candidates")
    compared = postings.join(candidates.select(F.explode(F.array("id_a", "id_b")).alias("_id")).distinct(), "_id", "left_semi")
    pairs = verify_pairs(candidates, compared, compared).where(F.col("similarity") >= F.lit(min_similarity))
    copies = members.where("review_id > first").select("first").distinct()
    linked = pairs.select("id_a", "id_b", "similarity").unionAll(copies.select("first", "first", F.lit(1.0)))
    both = (linked.join(members.select(F.col("first").alias("id_a"), F.col("review_id").alias("x")), "id_a")
            .join(members.select(F.col("first").alias("id_b"), F.col("review_id").alias("y")), "id_b")
            .where("id_a <> id_b or x < y"))
    return both.select(F.least("x", "y").alias("review_id_a"), F.greatest("x", "y").alias("review_id_b"), "similarity")


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_CLEAN = r"""(SELECT review_id, list_filter(string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' '),
                                          lambda x: x <> '') AS toks
              FROM (SELECT DISTINCT review_id, review FROM reviews) d)"""

_TF = f"""(SELECT review_id, word, count(*) AS tf FROM (SELECT review_id, unnest(toks) AS word FROM {_CLEAN} c) w
           GROUP BY review_id, word)"""

_DF = f"(SELECT word, count(*) AS df FROM {_TF} t GROUP BY word)"

_VOCAB = f"""(SELECT word, df, ln(((SELECT count(DISTINCT review_id) FROM reviews) + 1.0) / (df + 1.0)) AS idf
              FROM {_DF} d ORDER BY df DESC, word LIMIT 100)"""

REVIEW_TOKENS_CLEAN_SQL = f"""
SELECT review_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS word
FROM {_CLEAN} c
"""

HOTEL_TOP_WORDS_SQL = f"""
WITH tf AS (SELECT hotel_id, word, sum(tf)::BIGINT AS tf FROM {_TF} t
            JOIN (SELECT DISTINCT review_id, hotel_id FROM reviews) r USING (review_id) GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (SELECT *, tf * ln(((SELECT count(DISTINCT hotel_id) FROM reviews) + 1.0) / (df + 1.0)) AS tf_idf
           FROM tf JOIN df USING (word))
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY round(tf_idf, 9) DESC, word) AS INTEGER) AS rank,
       word, tf, df, tf_idf FROM scored QUALIFY rank <= 10
"""

REVIEW_TERM_FREQUENCY_SQL = f"SELECT review_id, word, tf FROM {_TF} t"

REVIEW_DOCUMENT_FREQUENCY_SQL = f"SELECT word, df FROM {_DF} d"

REVIEW_WORD_FREQUENCY_SQL = f"""
SELECT word, CAST(sum(tf) AS BIGINT) AS occurrences, count(*) AS reviews FROM {_TF} t GROUP BY word
"""

REVIEW_TOP_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY df DESC, word) AS INTEGER) AS rank, word, df
FROM {_DF} d ORDER BY df DESC, word LIMIT 100
"""

REVIEW_IDF_SQL = f"SELECT word, df, idf FROM {_VOCAB} v"

REVIEW_TFIDF_TOP_WORDS_SQL = f"""
SELECT t.review_id, t.word, t.tf, t.tf * v.idf AS tf_idf FROM {_TF} t JOIN {_VOCAB} v USING (word)
"""

REVIEW_TFIDF_BINARY_SQL = f"""
SELECT t.review_id, t.word, v.idf AS tf_idf FROM {_TF} t JOIN {_VOCAB} v USING (word)
"""
