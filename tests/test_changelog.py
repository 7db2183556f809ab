"""A stream's log of changes: only changed rows are written, and the current table survives restarts and repeats."""

from __future__ import annotations

from collections import Counter

from quarry.streaming import changelog, jobs


def test_newest_rows_after_compaction_repeats_and_a_broken_write(spark, tmp_path):
    path, kind = str(tmp_path / "t"), "word string, n long"
    write = changelog.keep_changes(path, ["word"], compact_every=3)
    current, draws = {}, [{"a": 1, "b": 1}, {"b": 2}, {"c": None, "a": 4}, {"b": 9}, {}, {"d": 1, "c": 5}, {"a": 7}]
    for number, rows in enumerate(draws):
        batch = spark.createDataFrame(list(rows.items()), kind)
        write(batch, number)
        if number in (2, 3):  # run again after a failure
            write(batch, number)
        current |= rows
        assert {r["word"]: r["n"] for r in changelog.read_current(spark, path, ["word"]).collect()} == current
    spark.createDataFrame([("a", 99, 7)], kind + ", _batch long").write.parquet(f"{path}/changes/000000000007-cut")  # without its line in the log
    assert {r["word"]: r["n"] for r in changelog.read_current(spark, path, ["word"]).collect()} == current


def test_document_frequencies_write_only_changed_words(spark, tmp_path):
    schema = "review_id long, review string"
    batches = [[(1, "good room"), (2, "good view")], [(2, "good view"), (3, "bad view")], [(4, None)], [(1, "good room"), (5, "quiet quiet")]]
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    changed = []
    for rows in batches:  # every batch is a restart
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        jobs._run(jobs.document_frequency_stream(stream, table, checkpoint))
        log = sorted(spark.read.parquet(f"{table}/log").collect(), key=lambda r: r["batch"])
        changed.append({r["word"] for r in spark.read.parquet(f"{table}/{log[-1]['place']}").collect()})
    assert changed == [{"good", "room", "view"}, {"bad", "view"}, set(), {"quiet"}]
    reviews = dict(r for rows in batches for r in rows)
    expected = Counter(w for text in reviews.values() for w in set((text or "").split()))
    assert {r["word"]: r["df"] for r in changelog.read_current(spark, table, ["word"]).collect()} == expected
