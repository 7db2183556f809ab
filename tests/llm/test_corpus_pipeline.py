"""The pipeline on documents that the test makes up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_drop_and_change_what_they_should(spark, tmp_path):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(n))
    item, copy = text(20), text(80)
    texts = [copy, copy, copy + " end", f"{text(30)} {item} {text(9)}", text(50), "123 456", None, text(40) + ' password = "made1up2for3test"']
    spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test-stage")
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if "text" in docs.columns:
            last = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept == [{0, 1, 2, 3, 4, 7}, {0, 3, 4, 7}, {0, 4, 7}, {0, 4, 7}, {0, 4, 7}]
    assert last[7].endswith("[secret]\"") and last[0] == copy


def test_rows_delivered_twice_stay_once(spark, tmp_path):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(40)) for _ in range(3)]
    rows = [(0, texts[0]), (1, texts[1]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (3, texts[2]), (None, "no id"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] for r in found.collect()), key=str) == [0, 1, 3, 4, None]


def test_rows_that_share_an_id_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choice("aeioulnrst") for _ in range(5)) for _ in range(40))
    good, item = [text() for _ in range(6)], text()
    rows = [(1, good[0]), (1, None), (1, "123"), (2, good[1]), (2, good[2]), (3, good[2]), (None, good[3]), (None, f"{good[4]} {item}"), (4, good[4]),
            (4, f"{item} {good[5]}"), (-5, good[5]), (6, "Yes " + good[0])]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item), (2, "Yes"), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = lambda df: sorted((str(r["doc_id"]), str(r["text"])) for r in df.collect())
    some = lambda *numbers: sorted((str(rows[i][0]), str(rows[i][1])) for i in numbers)
    first, second, third = (stage for _, stage in corpus_pipeline.STAGES[:3])
    assert texts(first(spark, docs, str(tmp_path))) == some(0, 3, 4, 5, 6, 7, 8, 9, 10, 11)
    assert texts(third(spark, docs, str(tmp_path))) == some(0, 1, 2, 3, 4, 5, 6, 8, 10, 11)
    kept = texts(second(spark, docs, str(tmp_path)))
    assert len(kept) == 10  # one of the copies of good[2] goes, and one of good[0] with a word before it
    assert {t for _, t in kept} >= {str(rows[i][1]) for i in (1, 2, 3, 4, 6, 7, 8, 9, 10)}


def test_empty_tables_pass_through(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
