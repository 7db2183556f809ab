"""File sources and sinks: write small files, read them back, compare with what was written."""

from __future__ import annotations

import pytest
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from quarry.sources import files


def _write(path, name, text):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_text(text, encoding="utf-8")


def test_read_numbers_modes(spark, tmp_path):
    # Made-up price files with one malformed line.
    _write(tmp_path / "p", "a.txt", "12.50\n1.25e+01\n NA \n")
    _write(tmp_path / "p", "b.txt", "3\n")
    skipped = sorted(r["value"] for r in files.read_numbers(spark, str(tmp_path / "p"), "skip").collect())
    assert skipped == [3.0, 12.5, 12.5]
    kept = files.read_numbers(spark, str(tmp_path / "p"), "null").where("value IS NULL").count()
    assert kept == 1
    with pytest.raises(Exception):
        files.read_numbers(spark, str(tmp_path / "p"), "fail").collect()


def test_read_delimited_without_quoting(spark, tmp_path):
    schema = StructType([StructField("name", StringType()), StructField("n", LongType()),
                         StructField("flag", BooleanType())])
    _write(tmp_path / "d", "x.csv", 'name,n,flag\n"x,y",7,true\nplain,8,false\n')
    rows = files.read_delimited(spark, str(tmp_path / "d"), schema).collect()
    assert sorted(tuple(r) for r in rows) == [('"x', None, None), ("plain", 8, False)]
    quoted = files.read_delimited(spark, str(tmp_path / "d"), schema, quote='"').collect()
    assert sorted(tuple(r) for r in quoted) == [("plain", 8, False), ("x,y", 7, True)]


def test_read_csv_inferred(spark, tmp_path):
    _write(tmp_path / "c", "r.csv", 'Review,Rating\n"nice, clean ""room""",5\nok,3\n')
    df = files.read_csv(spark, str(tmp_path / "c"))
    assert dict(df.dtypes)["Rating"] == "int"
    assert sorted(tuple(r) for r in df.collect()) == [('nice, clean "room"', 5), ("ok", 3)]


def test_read_matrix_keeps_line_order_across_files(spark, tmp_path):
    # Two made-up headerless files; lines must be numbered in file then line order.
    _write(tmp_path / "m", "part-0.csv", "1.0e+00,2\n3,4\n")
    _write(tmp_path / "m", "part-1.csv", "5,6.5e-01\n")
    got = [(r["row_id"], r["features"]) for r in files.read_matrix(spark, str(tmp_path / "m")).orderBy("row_id").collect()]
    assert got == [(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [5.0, 0.65])]


def test_attach_labels_rejects_unequal_lengths(spark):
    x = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "row_id long, features array<double>")
    y = spark.createDataFrame([(1, 3.0)], "row_id long, label double")
    with pytest.raises(ValueError):
        files.attach_labels(x, y)
    y2 = spark.createDataFrame([(1, 3.0), (2, 4.0)], "row_id long, label double")
    assert files.attach_labels(x, y2).count() == 2


def test_write_predictions_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0, 2.5), (2, 3.0, 2.75)], "row_no long, label double, prediction double")
    files.write_predictions(df, str(tmp_path / "out"))
    back = spark.read.option("header", True).schema(df.schema).csv(str(tmp_path / "out"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_one_shot_outputs_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([(1, 2.0, 2.5)], "row_no long, label double, prediction double")
    files.write_predictions(df, str(tmp_path / "p"))
    with pytest.raises(Exception):
        files.write_predictions(df, str(tmp_path / "p"))


def test_working_folder_must_be_shared_on_a_cluster():
    from types import SimpleNamespace

    from quarry.session import shared_root
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda *a: None),
                              sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(cluster)


def test_export_inspection_queries(spark, tmp_path):
    from quarry.plans import artists
    # made-up export lines: line 1 is a header; the last three are rejects
    lines = ["h", "m1,A,,,,,,12,3.0,True", 'm2,"B, C",,,,,,n/a,4,false', " ", "m3,short", 'm4,"open', "m5" + "," * 10]
    rows = [(i, "f", i + 1, line) for i, line in enumerate(lines)]
    for name in ("artist_feed", "artist_feed_wrapped"):
        spark.createDataFrame(rows if name == "artist_feed" else rows[:1], "line_id long, file_name string, line_no int, line string") \
            .write.parquet(f"{tmp_path}/{name}.parquet")
    kinds = {r["column_name"]: (r["position"], r["inferred_type"], r["filled"])
             for r in artists.artist_feed_infer_types(spark, str(tmp_path)).collect()}
    assert len(kinds) == 10 and kinds["artist_mb"] == (2, "string", 2) and kinds["country_mb"] == (4, "string", 0)
    assert kinds["listeners_lastfm"] == (8, "string", 2) and kinds["scrobbles_lastfm"] == (9, "double", 2)
    assert kinds["ambiguous_artist"] == (10, "boolean", 2)
    reasons = {r["line_id"]: (r["field_count"], r["open_quote"]) for r in artists.artist_feed_reject_reasons(spark, str(tmp_path)).collect()}
    assert reasons == {4: (2, False), 5: (2, True), 6: (11, False)}
