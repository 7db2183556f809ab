"""Hotel-review table jobs: ingestion, numbering, sampling, splits and summaries.

The review feed re-delivers some reviews as identical rows, so every job first keeps
one row per ``review_id``. That is one shuffle on the id carrying only the columns
the job reads; per-review work that follows reuses the id partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalise_whitespace
from quarry.operators.rows import distinct_by_key, keyed_sample, keyed_split, with_row_number
from quarry.session import fresh_dir
from quarry.tables import read_table, written

REVIEW_COLUMNS = ["review_id", "hotel_id", "posted_at", "loaded_at", "rating", "review"]
SEED = 1337


def distinct_reviews(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """One row per review id, with the requested columns."""
    cols = cols or REVIEW_COLUMNS
    cols = ["review_id"] + [c for c in cols if c != "review_id"]
    return distinct_by_key(read_table(spark, data_dir, "reviews").select(*cols), ["review_id"])


# ---------------------------------------------------------------- ingestion

def upsert_reviews(feed: DataFrame, table_path: str) -> DataFrame:
    """Insert the feed's reviews that the table at ``table_path`` does not hold yet.

    Rows sharing a review id are identical re-deliveries, so inserting the missing
    ids is an upsert. Re-running with the same input, or any part of it, adds
    nothing. Returns the table after the load.
    """
    spark = feed.sparkSession
    incoming = distinct_by_key(feed.select(*REVIEW_COLUMNS), ["review_id"])
    try:
        existing = spark.read.parquet(table_path).select("review_id")
        fresh = incoming.join(existing, "review_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = incoming
    fresh.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


def review_ingest_dedup(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the review feed into a review table holding each review exactly once."""
    feed = read_table(spark, data_dir, "reviews")
    return upsert_reviews(feed, table_path or fresh_dir(spark, "review_table"))


# ---------------------------------------------------------------- numbering, sampling, splits

def review_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense row numbers of the distinct reviews in (posted_at, review_id) order."""
    reviews = distinct_reviews(spark, data_dir, ["posted_at"])
    return with_row_number(reviews, ["posted_at", "review_id"]).select("review_id", "row_number")


def review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """A repeatable ``fraction`` sample of the distinct reviews, drawn by hashing the id."""
    reviews = distinct_reviews(spark, data_dir, ["hotel_id", "rating", "review"])
    return keyed_sample(reviews, "review_id", fraction, seed).select("review_id", "hotel_id", "rating", "review")


def split_reviews(reviews: DataFrame, seed: int = SEED, train: float = 0.8) -> DataFrame:
    """Add ``split``: 'train' when ``h('split:seed:id') < train * 2^32``, else 'test'."""
    return keyed_split(reviews, "review_id", [train, 1.0 - train], seed)


def review_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 80/20 train and test labels of the distinct reviews."""
    return split_reviews(distinct_reviews(spark, data_dir, ["review_id"])).select("review_id", "split")


def late_reviews(spark: SparkSession, data_dir: str, hours: float = 48.0) -> DataFrame:
    """Reviews that reached the feed more than ``hours`` after they were posted."""
    reviews = distinct_reviews(spark, data_dir, ["hotel_id", "posted_at", "loaded_at"])
    delay = (F.unix_micros("loaded_at") - F.unix_micros("posted_at")) / F.lit(3.6e9)
    return (reviews.withColumn("delay_hours", delay.cast("double"))
            .where(F.col("delay_hours") > hours)
            .select("review_id", "hotel_id", "posted_at", "loaded_at", "delay_hours"))


# ---------------------------------------------------------------- summaries

def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct reviews per star rating; NULL is its own group."""
    reviews = distinct_reviews(spark, data_dir, ["rating"])
    return reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"))


def review_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, texts present, longest and mean text length, and mean rating."""
    reviews = distinct_reviews(spark, data_dir, ["rating", "review"])
    length = F.char_length("review")
    return reviews.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review").alias("with_text"),
        F.max(length).cast("bigint").alias("max_chars"),
        F.avg(length).alias("avg_chars"),
        F.avg("rating").alias("avg_rating"),
    )


def hotel_rating_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel: review count and the mean and population variance of its ratings.

    Built-in aggregates merge per-task partial summaries, so the result does not
    depend on partitioning and the largest hotel is summarised by many tasks.
    """
    reviews = distinct_reviews(spark, data_dir, ["hotel_id", "rating"])
    return (reviews.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.var_pop("rating").alias("var_rating")))


def review_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more reviews whose texts match after normalising case and white space.

    Texts are hashed where they are read, before re-delivered rows are dropped, so the
    shuffles move ``(review_id, digest)`` pairs, never the texts. The groups are written,
    so that adaptive execution can split the join of a text that many reviews share.
    """
    norm = normalise_whitespace(F.col("review"))
    keyed = distinct_by_key(read_table(spark, data_dir, "reviews").select("review_id", norm.alias("_norm"))
                            .where(F.col("_norm").isNotNull() & (F.col("_norm") != ""))
                            .select("review_id", F.sha2(F.col("_norm"), 256).alias("_digest")), ["review_id"])
    groups = (keyed.groupBy("_digest")
              .agg(F.min("review_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(written(groups, "duplicate-texts"), "_digest").select("review_id", "group_id", "group_size")


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM reviews)"
_H = "('0x' || substr(md5({}), 1, 8))::BIGINT"

REVIEW_INGEST_DEDUP_SQL = f"SELECT * FROM {_DISTINCT_REVIEWS} r"

REVIEW_ROW_NUMBERS_SQL = f"""
SELECT review_id, row_number() OVER (ORDER BY posted_at, review_id) AS row_number FROM {_DISTINCT_REVIEWS} r
"""

REVIEW_SAMPLE_SQL = f"""
SELECT review_id, hotel_id, rating, review FROM {_DISTINCT_REVIEWS} r
WHERE {_H.format("'sample:1337:' || review_id::VARCHAR")} < 0.05 * 4294967296
"""

REVIEW_TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, CASE WHEN {_H.format("'split:1337:' || review_id::VARCHAR")} < 0.8 * 4294967296
                       THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM reviews) r
"""

LATE_REVIEWS_SQL = f"""
SELECT review_id, hotel_id, posted_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(posted_at)) / 3600000000.0 AS delay_hours
FROM {_DISTINCT_REVIEWS} r WHERE (epoch_us(loaded_at) - epoch_us(posted_at)) / 3600000000.0 > 48
"""

RATING_DISTRIBUTION_SQL = f"SELECT rating, count(*) AS reviews FROM {_DISTINCT_REVIEWS} r GROUP BY rating"

REVIEW_CORPUS_STATS_SQL = f"""
SELECT count(*) AS reviews, count(review) AS with_text, max(length(review))::BIGINT AS max_chars,
       avg(length(review)) AS avg_chars, avg(rating) AS avg_rating FROM {_DISTINCT_REVIEWS} r
"""

HOTEL_RATING_MOMENTS_SQL = f"""
SELECT hotel_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating,
       var_pop(rating) AS var_rating FROM {_DISTINCT_REVIEWS} r GROUP BY hotel_id
"""
