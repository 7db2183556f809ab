"""Streaming jobs over multi-file feeds: copies across batches, restarts, equality with batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from quarry.plans import artists, prices, reviews, text
from quarry.streaming import jobs
from quarry.streaming.changelog import read_current

REVIEW_SCHEMA = "review_id long, hotel_id long, posted_at timestamp, loaded_at timestamp, rating int, review string"


def _review(i, hotel, hours_late, rating, text):
    posted = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
    return (i, hotel, posted, posted + dt.timedelta(hours=hours_late), rating, text)


def _write_batches(spark, folder, batches, schema):
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n:03d}")


def _feed(spark, root, schema):
    """Stream every Parquet file under ``root``, one file per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(root))


def test_review_ingest_across_batches_and_restart(spark, tmp_path):
    # Made-up reviews in arrival order; review 2 is re-delivered in a later batch,
    # review 4 was posted months before it arrived, review 1 comes again after a restart.
    b1 = [_review(1, 10, 3, 5, "good"), _review(2, 10, 5, None, ""), _review(3, 11, 1, 4, None)]
    b2 = [_review(2, 10, 5, None, ""), _review(4, 11, 24 * 120, 2, "late one")]
    b3 = [_review(1, 10, 3, 5, "good"), _review(5, 12, 24 * 130, 3, "  ")]
    feed = str(tmp_path / "feed")
    schema = spark.createDataFrame([], REVIEW_SCHEMA).schema
    _write_batches(spark, feed, [b1, b2], schema)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    jobs._run(jobs.ingest_review_stream(_feed(spark, feed, schema), table, ckpt))
    _write_batches(spark, feed + "/later", [b3], schema)
    jobs._run(jobs.ingest_review_stream(_feed(spark, feed, schema), table, ckpt))
    got = sorted(r["review_id"] for r in spark.read.parquet(table).collect())
    assert got == [1, 2, 3, 4, 5]


def test_hotel_summary_restart_does_not_double_count(spark, tmp_path):
    b1 = [_review(1, 10, 3, 5, "a"), _review(2, 10, 5, 3, "b")]
    b2 = [_review(2, 10, 5, 3, "b"), _review(3, 11, 1, None, "c")]
    feed = str(tmp_path / "feed")
    schema = spark.createDataFrame([], REVIEW_SCHEMA).schema
    _write_batches(spark, feed, [b1], schema)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    jobs._run(jobs.hotel_summary_stream(_feed(spark, feed, schema), table, ckpt))
    _write_batches(spark, feed + "/more", [b2], schema)
    jobs._run(jobs.hotel_summary_stream(_feed(spark, feed, schema), table, ckpt))
    rows = {r["hotel_id"]: r for r in jobs.read_summary(spark, table).collect()}
    assert rows[10]["reviews"] == 2 and rows[10]["rated"] == 2
    assert rows[10]["mean_rating"] == pytest.approx(4.0) and rows[10]["var_rating"] == pytest.approx(1.0)
    assert rows[11]["reviews"] == 1 and rows[11]["rated"] == 0 and rows[11]["mean_rating"] is None


def test_partials_merge_drops_copies_across_batches(spark, tmp_path):
    schema = spark.createDataFrame([], "chunk_id string, n long, mean double, variance double, sent_at timestamp").schema
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    b1 = [("s1/1/1", 1, 0.0, 0.0, t0), ("s1/1/2", 1, 0.0, 0.0, t0)]
    b2 = [("s1/1/2", 1, 0.0, 0.0, t0), ("s2/1/1", 1, 3.0, 0.0, t0), ("s2/1/2", 0, None, None, t0)]
    feed = str(tmp_path / "feed")
    _write_batches(spark, feed, [b1, b2], schema)
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    jobs._run(jobs.merged_partials_running(_feed(spark, feed, schema), table, ckpt))
    row = jobs.read_summary(spark, table).first()
    assert row["n"] == 3 and row["mean"] == pytest.approx(1.0) and row["variance"] == pytest.approx(2.0)


def test_price_moments_stream_equals_batch(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/price_lines.parquet")
    feed = str(tmp_path / "feed")
    for part in range(3):
        lines.where(F.pmod(F.col("line_id"), F.lit(3)) == part).coalesce(1).write.parquet(f"{feed}/p{part}")
    table, ckpt = str(tmp_path / "t"), str(tmp_path / "c")
    jobs._run(jobs.price_moments_running(_feed(spark, feed, lines.schema), table, ckpt))
    got = {r["file_name"]: r for r in jobs.read_summary(spark, table).collect()}
    want = {r["file_name"]: r for r in prices.file_moments(lines).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["n"] == w["n"]
        assert got[k]["mean"] == pytest.approx(w["mean"], rel=1e-9)
        assert got[k]["variance"] == pytest.approx(w["variance"], rel=1e-9)


def test_artist_stream_load_equals_batch_parse(spark, tmp_path):
    path = data_dir("odd")
    lines = spark.read.parquet(f"{path}/artist_feed.parquet")
    feed = str(tmp_path / "feed")
    for part in range(2):
        lines.where(F.pmod(F.col("line_id"), F.lit(2)) == part).coalesce(1).write.parquet(f"{feed}/p{part}")
    root = str(tmp_path / "out")
    jobs._run(jobs.load_artist_stream(_feed(spark, feed, lines.schema), f"{root}/cat", f"{root}/q", f"{root}/c"))
    jobs._run(jobs.load_artist_stream(_feed(spark, feed, lines.schema), f"{root}/cat", f"{root}/q", f"{root}/c"))
    parsed, rejects = artists.parse_artist_feed(lines)
    got = spark.read.parquet(f"{root}/cat").drop("batch")
    assert sorted(got.select(*parsed.columns).collect(), key=str) == sorted(parsed.collect(), key=str)
    got_q = spark.read.parquet(f"{root}/q").drop("batch")
    assert sorted(got_q.collect(), key=str) == sorted(rejects.collect(), key=str)


def test_registered_stream_queries_match_batch(spark):
    path = data_dir("odd")
    a = sorted(jobs.review_ingest_stream(spark, path).collect(), key=lambda r: r["review_id"])
    b = sorted(reviews.review_ingest_dedup(spark, path).collect(), key=lambda r: r["review_id"])
    assert a == b


def test_review_streams_equal_batch_in_any_order(spark, tmp_path):
    path = data_dir("sf0.001")
    table = spark.read.parquet(f"{path}/reviews.parquet")
    feed, counts, ckpt = (str(tmp_path / n) for n in ("feed", "df", "c"))
    for part in (2, 0):  # split by id, so that arrival times are out of order
        table.where(F.pmod("review_id", F.lit(3)) == part).coalesce(1).write.parquet(f"{feed}/p{part}")
    jobs._run(jobs.document_frequency_stream(_feed(spark, feed, table.schema), counts, ckpt))
    table.where(F.pmod("review_id", F.lit(3)) == 1).coalesce(1).write.parquet(f"{feed}/p1")
    jobs._run(jobs.document_frequency_stream(_feed(spark, feed, table.schema), counts, ckpt))
    assert sorted(read_current(spark, counts, ["word"]).collect()) == sorted(text.review_document_frequency(spark, path).collect())


def test_streamed_partials_stay_exact_for_large_means(spark, tmp_path):
    schema = spark.createDataFrame([], "chunk_id string, n long, mean double, variance double, sent_at timestamp").schema
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"s/{i}", 2, 1e9 + i % 3, 1.0, t0) for i in range(12)]  # made-up summaries
    feed, table, ckpt = (str(tmp_path / n) for n in ("feed", "t", "c"))
    _write_batches(spark, feed, [rows[:4], rows[2:9]], schema)
    jobs._run(jobs.merged_partials_running(_feed(spark, feed, schema), table, ckpt))
    _write_batches(spark, feed + "/more", [rows], schema)
    jobs._run(jobs.merged_partials_running(_feed(spark, feed, schema), table, ckpt))
    row = jobs.read_summary(spark, table).first()
    assert (row["n"], row["mean"]) == (24, 1e9 + 1) and row["variance"] == pytest.approx(1 + 2 / 3, abs=1e-6)


def _table_of_files(spark, folder, name, rows, schema):
    """Write a table as a folder with one file for each row."""
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_artist_stream_reads_a_table_of_several_files(spark, tmp_path):
    lines = [(i, "a.csv", i, f"id{i},Name,Name,,,,,1,2,False") for i in (2, 3)]  # made up for the test
    folder = _table_of_files(spark, tmp_path, "artist_feed", lines, "line_id long, file_name string, line_no int, line string")
    assert jobs.artist_feed_stream_load(spark, folder).count() == 2


def test_hotel_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [_review(1, 10, 3, 5, "a"), _review(2, 10, 5, 3, "b")]  # made up for the test
    got = jobs.hotel_rating_stream(spark, _table_of_files(spark, tmp_path, "reviews", rows, REVIEW_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(10, 2, 2, 4.0, 1.0)]


def test_price_stream_reads_a_table_of_several_files(spark, tmp_path):
    lines = [(1, "a.txt", 1, "2.0"), (2, "a.txt", 2, "4.0")]
    folder = _table_of_files(spark, tmp_path, "price_lines", lines, "line_id long, file_name string, line_no int, line string")
    assert [tuple(r) for r in jobs.price_moments_stream(spark, folder).collect()] == [("a.txt", 2, 3.0, 1.0)]


def test_partials_stream_reads_a_table_of_several_files(spark, tmp_path):
    folder = _table_of_files(spark, tmp_path, "price_partials", [(1, 1, 2.0, 0.0), (2, 1, 4.0, 0.0)],
                             "chunk_id long, n long, mean double, variance double")
    assert [tuple(r) for r in jobs.price_partials_stream_merge(spark, folder).collect()] == [(2, 3.0, 1.0)]


def test_document_frequency_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [_review(1, 10, 3, 5, "good room"), _review(2, 10, 5, 3, "good")]  # made up for the test
    got = jobs.review_document_frequency_stream(spark, _table_of_files(spark, tmp_path, "reviews", rows, REVIEW_SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [("good", 2), ("room", 1)]


def test_review_ingest_stream_reads_a_table_of_several_files(spark, tmp_path):
    rows = [_review(1, 10, 3, 5, "a"), _review(2, 10, 5, 3, "b"), _review(2, 10, 5, 3, "b")]  # made up for the test
    got = jobs.review_ingest_stream(spark, _table_of_files(spark, tmp_path, "reviews", rows, REVIEW_SCHEMA)).collect()
    assert sorted(r["review_id"] for r in got) == [1, 2]


def test_rating_stream_scores_a_table_of_several_files(spark, tmp_path):
    rows = [_review(i, 10, 3, 1 + i % 5, f"room {i}") for i in range(6)]  # made up for the test
    got = jobs.review_rating_stream_score(spark, _table_of_files(spark, tmp_path, "reviews", rows, REVIEW_SCHEMA)).collect()
    assert sorted(r["review_id"] for r in got) == list(range(6))
