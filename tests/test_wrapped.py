"""CSV records with line breaks inside quotes, against Python's csv module and a line-by-line reader."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from oracle import data_dir
from quarry.plans import artists
from quarry.sources import wrapped


def made_up_csv(seed: int, records: int) -> str:
    """A CSV text whose fields hold commas, quotes and line breaks."""
    draw = random.Random(seed)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for _ in range(records):
        writer.writerow(["".join(draw.choices('ab",\n é', k=draw.randint(0, 8))) for _ in range(draw.randint(2, 4))])
    return out.getvalue()


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_files_equal_the_csv_module_though_split_between_tasks(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(wrapped, "BLOCK", block)
    texts = [made_up_csv(block, 150), made_up_csv(9, 3), 'a,"never closed\nb,c\n\nd', "", 'a,5" disc,"x" y\n"",""""\n']
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text, newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        assert spark.read.text(str(tmp_path / "0.csv")).rdd.getNumPartitions() > 3
        found = wrapped.read_wrapped_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for i, text in enumerate(texts):
        own = [r["fields"] for r in found if r["file_path"].endswith(f"/{i}.csv")]
        assert sorted(own) == sorted(r for r in csv.reader(io.StringIO(text, newline="")) if r)


def plain_records(lines: list[str], begins) -> list[tuple[int, str, bool]]:
    """(number of the first line, text, whether a quote stays open), read one character after another."""
    records, quoted, at_start, closing = [], False, True, False
    for number, line in enumerate(lines):
        if begins(line) or not quoted:
            records.append([number, line])
            quoted, at_start = False, True
        else:
            records[-1][1] += "\n" + line
        skip = False
        for k, c in enumerate(line):
            if skip:
                skip = False
            elif quoted:
                if c == '"':
                    if line[k + 1:k + 2] == '"':
                        skip = True
                    else:
                        quoted = False
            elif c == '"' and at_start:
                quoted = True
            at_start = c == "," and not quoted
        records[-1].append(quoted)
    return [(r[0], r[1], r[-1]) for r in records]


@pytest.mark.parametrize("block", [2, 7])
def test_records_that_were_cut_short_lose_no_others(spark, monkeypatch, block):
    monkeypatch.setattr(wrapped, "BLOCK", block)
    draw = random.Random(block)
    files = {f: ["".join(draw.choices('x"",,#', k=draw.randint(0, 7))) for _ in range(draw.randint(1, 60))] for f in "abcde"}
    rows = [(f, i, line + "\r" * (f == "c")) for f, lines in files.items() for i, line in enumerate(lines)]
    draw.shuffle(rows)
    lines = spark.createDataFrame([*rows, ("a", 999, None)], "file string, no int, line string")
    found = wrapped.join_wrapped_lines(lines, "file", ["no"], always_begins=lambda text: text.startswith("#")).collect()
    expected = [(f, *r) for f, own in files.items() for r in plain_records(own, lambda line: line.startswith("#"))]
    assert sorted((r["file"], r["no"], r["record"], r["open_quote"]) for r in found) == sorted(expected)


def typed(fields: list[str]) -> tuple:
    """Catalogue values of ten raw fields."""
    text = [f or None for f in fields]
    number = [int(float(f)) if f and re.fullmatch(r"[+-]?\d+(\.0*)?", f) else None for f in text[7:9]]
    return (*text[:7], *number, {"true": True, "false": False}.get((text[9] or "").lower()))


def test_wrapped_exports_and_catalogue(spark):
    path = data_dir("sf0.01")
    rows = sorted(spark.read.parquet(f"{path}/artist_feed_wrapped.parquet").collect(), key=lambda r: (r["file_name"], r["line_no"], r["line_id"]))
    expected = {}
    for file in {r["file_name"] for r in rows}:
        own = [r for r in rows if r["file_name"] == file and r["line_no"] > 1]
        starts = re.compile("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12},").match
        for first, text, is_open in plain_records([r["line"].removesuffix("\r") for r in own], starts):
            fields = next(csv.reader(io.StringIO(text, newline="")), [])
            if len(fields) == 10 and not is_open:
                expected[own[first]["line_id"]] = typed(fields)
    found = artists.artist_feed_wrapped_parse(spark, path).collect()
    assert {r["line_id"]: tuple(r)[3:] for r in found} == expected and len(found) == len(expected) > 100

    catalogue = {r["mbid"]: tuple(r) for r in spark.read.parquet(f"{path}/artists.parquet").collect()}
    plain = artists.artist_feed_parse(spark, path)
    for line_id, row in sorted((r["line_id"], tuple(r)[3:]) for r in plain.collect()) + sorted(expected.items()):
        if row[0] is not None:
            catalogue[row[0]] = row
    merged = artists.artist_catalog_refresh(spark, path)
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, catalogue.values()))
    again = artists.merge_exports(merged, [plain, artists.parse_wrapped_feed(spark.read.parquet(f"{path}/artist_feed_wrapped.parquet"))[0]])
    assert again.exceptAll(merged).isEmpty() and again.count() == merged.count()
