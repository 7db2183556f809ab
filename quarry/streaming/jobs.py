"""Structured Streaming versions of the ingestion and summary jobs.

Each job reads new Parquet files of a feed folder as a stream, keeps its running
state in Spark's state store and writes to a target table; the checkpoint folder
makes a stop and restart neither lose nor repeat input. Re-delivered reviews and price
summaries are dropped by their id. A feed may be replayed in any order, so no watermark
lets that state expire: it would drop late rows, too. The state holds ids only and lies
on disk (see :func:`quarry.session.build_session`).

Sinks are idempotent per micro-batch: file sinks commit through their own log,
and ``foreachBatch`` sinks write batch-numbered folders (appended rows, or a complete
summary snapshot read back as the newest one), so a re-executed batch rewrites only
its own output.

The ``*_stream`` query functions run a job to completion over the feed
(``availableNow``) and return the target table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import clean_tokens
from quarry.operators.moments import merge_moments
from quarry.plans.artists import parse_artist_feed
from quarry.plans.prices import with_values
from quarry.plans.review_ratings import fit_rating_model, rated_reviews
from quarry.session import fresh_dir
from quarry.streaming.changelog import keep_changes, read_current
from quarry.tables import read_table


def read_feed(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the table ``name`` of ``data_dir``: one Parquet file, or a folder that new files are added to."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # a stream takes a single file only through a pattern, so the name is one with a single choice
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _snapshot(path: str):
    """A micro-batch sink that writes the complete current result as snapshot ``batch=<id>``.

    A batch re-run after a failure rewrites only its own snapshot; readers take the
    newest one (:func:`read_summary`).
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={epoch_id:012d}")
    return write


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete summary written by a snapshot sink."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("batch")).scalar()
    return table.where(F.col("batch") == newest).drop("batch")


# ---------------------------------------------------------------- artist feed

def load_artist_stream(lines: DataFrame, catalog: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append parsed export lines to ``catalog`` and rejected lines to ``quarantine``.

    Every micro-batch writes to ``batch=<id>`` folders in overwrite mode, so a batch
    re-run after a failure replaces its own output and never duplicates lines.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        parsed, rejects = parse_artist_feed(batch)
        parsed.write.mode("overwrite").parquet(f"{catalog}/batch={epoch_id}")
        rejects.write.mode("overwrite").parquet(f"{quarantine}/batch={epoch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def artist_feed_stream_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the artist export lines into the catalogue table, quarantining bad lines."""
    root = target or fresh_dir(spark, "artist_stream")
    _run(load_artist_stream(read_feed(spark, data_dir, "artist_feed"),
                            f"{root}/catalog", f"{root}/quarantine", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/catalog").drop("batch")


# ---------------------------------------------------------------- reviews

def distinct_review_stream(reviews: DataFrame) -> DataFrame:
    """Drop re-delivered reviews across batches, however late a review or its copy arrives."""
    return reviews.dropDuplicates(["review_id"])


def ingest_review_stream(reviews: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each review once to the Parquet table at ``table``."""
    writer = (distinct_review_stream(reviews).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def review_ingest_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the review feed into a table holding each review once."""
    root = target or fresh_dir(spark, "review_stream")
    _run(ingest_review_stream(read_feed(spark, data_dir, "reviews"),
                              f"{root}/table", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/table")


def score_review_stream(reviews: DataFrame, model: PipelineModel, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append the predicted rating of each review with text to ``table``, once, as ``review_id, prediction``."""
    scored = model.transform(distinct_review_stream(reviews).where("review is not null")).select("review_id", "prediction")
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


def review_rating_stream_score(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fit and save the rating regression, then score the review feed as a stream with the loaded model."""
    root = target or fresh_dir(spark, "rating_stream")
    fit_rating_model(rated_reviews(spark, data_dir).where("split = 'train'")).save(f"{root}/model")
    _run(score_review_stream(read_feed(spark, data_dir, "reviews"), PipelineModel.load(f"{root}/model"),
                             f"{root}/table", f"{root}/_checkpoint"))
    return spark.read.parquet(f"{root}/table")


def hotel_summary_stream(reviews: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-hotel counts and rating mean and population variance in ``table``.

    The state holds one partial aggregate per hotel; each batch replaces the small
    summary table with the complete current result.
    """
    summary = distinct_review_stream(reviews).groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"), F.var_pop("rating").alias("var_rating"))
    writer = (summary.writeStream.outputMode("complete").foreachBatch(_snapshot(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hotel_rating_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the review feed into current per-hotel rating summaries."""
    root = target or fresh_dir(spark, "hotel_stream")
    _run(hotel_summary_stream(read_feed(spark, data_dir, "reviews"),
                              f"{root}/table", f"{root}/_checkpoint"))
    return read_summary(spark, f"{root}/table")


def document_frequency_stream(reviews: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the number of distinct reviews containing each clean word in ``table``, a log of changed words."""
    words = distinct_review_stream(reviews).select(
        F.explode(F.array_distinct(clean_tokens(F.col("review")))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(keep_changes(table, ["word"]))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def review_document_frequency_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the review feed into current document frequencies of clean words."""
    root = target or fresh_dir(spark, "df_stream")
    _run(document_frequency_stream(read_feed(spark, data_dir, "reviews"),
                                   f"{root}/table", f"{root}/_checkpoint"))
    return read_current(spark, f"{root}/table", ["word"])


# ---------------------------------------------------------------- prices

def price_moments_running(lines: DataFrame, table: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep per-file count, mean and population variance of numeric price lines in ``table``."""
    summary = with_values(lines).groupBy("file_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    writer = (summary.writeStream.outputMode("complete").foreachBatch(_snapshot(table))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def price_moments_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream price lines into running per-file summaries."""
    root = target or fresh_dir(spark, "price_stream")
    _run(price_moments_running(read_feed(spark, data_dir, "price_lines"),
                               f"{root}/table", f"{root}/_checkpoint"))
    return read_summary(spark, f"{root}/table")


def merged_partials_running(partials: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep one merged ``(n, mean, variance)`` of streamed partial summaries in ``table``.

    Re-sent summaries are dropped by ``chunk_id``, whenever they come. Each batch merges
    its new summaries with the snapshot before it by the centred formula, which stays
    exact for large means; a batch that is run again starts from the same snapshot.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        known = batch.select("n", "mean", "variance")
        if epoch_id:
            known = known.unionByName(batch.sparkSession.read.parquet(f"{table}/batch={epoch_id - 1:012d}"))
        _snapshot(table)(merge_moments(known), epoch_id)
        batch.unpersist()

    writer = (partials.dropDuplicates(["chunk_id"]).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def price_partials_stream_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream partial price summaries into one current merged summary."""
    root = target or fresh_dir(spark, "partials_stream")
    _run(merged_partials_running(read_feed(spark, data_dir, "price_partials"),
                                 f"{root}/table", f"{root}/_checkpoint"))
    return read_summary(spark, f"{root}/table")
