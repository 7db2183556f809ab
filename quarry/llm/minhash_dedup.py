"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is its set of word shingles. Sketching (Dahlgaard, Knudsen and Thorup, Fast
Similarity Sketching, FOCS 2017) places all elements into the coordinates by hash, round
after round; a coordinate keeps the smallest value of the first round that reaches it,
and from round ``COORDINATES`` on each round serves one coordinate with all elements. So
every coordinate fills, however small the set, and the share of equal coordinates
concentrates around the Jaccard similarity.

Documents with equal sets are one from the start. Of those that agree in a band of
coordinates, each is first compared with the smallest only. That joins most of a large
group of copies without listing its pairs. Where several components are left in a band, they
are compared in blocks of bounded size. Every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.tables import keep_keys
from quarry.llm.words import mix, scan_words, split_batches, window_codes
from quarry.tables import written

COORDINATES, BANDS = 128, 32
#: Documents of a bucket that are compared at once.
BLOCK = 1024


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, sorted, and the ``len + 1`` places where those of a text start."""
    words = scan_words(texts, lower=True)
    full = window_codes(words.code, size)
    sets = []
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= size:
            sets.append(np.unique(full[lo:hi - size + 1]))
        else:  # the whole text, told apart from longer shingles by its length
            sets.append(window_codes(words.code[lo:hi], hi - lo) ^ np.uint64(hi - lo) if hi > lo else words.code[:0])
    return (np.concatenate(sets) if sets else words.code[:0]), np.cumsum([0, *map(len, sets)])


def sketch(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` values for each set; zeros for an empty one."""
    count, t = len(first) - 1, COORDINATES
    out = np.zeros((count, t), np.uint64)
    owner = np.repeat(np.arange(count), np.diff(first))
    empty = np.diff(first) == 0
    none = np.uint64(2**64 - 1)
    for i in range(2 * t):
        if not len(codes):
            break
        h = mix(codes + np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64))
        place = (h % np.uint64(t)).astype(np.int64) if i < t else i - t
        fresh = np.full(count * t, none)
        np.minimum.at(fresh, owner * t + place, (h >> np.uint64(1)) | np.uint64(1))
        fresh = fresh.reshape(count, t)
        np.copyto(out, fresh, where=(out == 0) & (fresh != none))
        open_sets = ~(empty | out.all(axis=1))
        if i < 4 or i % 16 == 0 or not open_sets.any():
            stays = open_sets[owner]
            codes, owner = codes[stays], owner[stays]
    return out


def describe(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, 128-bit set print (a, b) and band values of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in split_batches(b)):
            codes, first = shingle_sets(batch.column(1), size)
            values = sketch(codes, first)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(codes ^ np.uint64(s)))]) for s in (11, 23)]
            prints = [pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]
            rows = values.reshape(len(values), BANDS, -1)
            band = np.full(rows.shape[:2], 7, np.uint64) * np.arange(1, BANDS + 1, dtype=np.uint64)
            for i in range(rows.shape[2]):
                band = mix(band ^ rows[:, :, i])
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(np.diff(first)), "a": prints[0], "b": prints[1],
                "bands": pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32),
                                                  pa.array(band.view(np.int64).ravel()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, a long, b long, bands array<long>")


def full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """Shingle sets (doc_id, codes) of the documents in ``ids``, as a written table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in split_batches(b)):
            codes, first = shingle_sets(batch.column(1), size)
            yield pa.record_batch({"doc_id": batch.column(0), "codes": pa.ListArray.from_arrays(
                first.astype(np.int32), pa.array(codes.view(np.int64)))})

    ids = written(ids.select("doc_id").distinct(), "nodes")
    return written(keep_keys(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(
        run, "doc_id long, codes array<long>").dropDuplicates(["doc_id"]), "sets")


def confirm(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets have a Jaccard similarity of ``percent`` or more."""
    pairs = written(pairs, "pairs")
    sets = full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size)
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("codes").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("codes").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def links_between(table: pa.Table, percent: int) -> pa.Table:
    """Links between different components of a pair of blocks, one for each document and component.

    Every such link has an end outside the largest component, so only those documents are
    compared with all others, by marking their shingles.
    """
    ids, part, own = (table[c].to_numpy() for c in ("doc_id", "component", "own"))
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    sets = table["codes"].combine_chunks()
    sizes = np.diff(sets.offsets.to_numpy())
    shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    first = np.concatenate([[0], np.cumsum(sizes)])
    names, counts = np.unique(part, return_counts=True)
    marked = np.zeros(len(shingles), bool)
    links = []
    for x in np.flatnonzero(part != names[counts.argmax()]):
        marked[shingles[first[x]:first[x + 1]]] = True
        shared = np.add.reduceat(marked[shingles], first[:-1], dtype=np.int64)
        marked[shingles[first[x]:first[x + 1]]] = False
        close = (100 * shared >= percent * (sizes + sizes[x] - shared)) & (part != part[x]) & ((own != own[x]) | (i == j))
        links += [(ids[x], ids[y]) for y in np.flatnonzero(close)[np.unique(part[close], return_index=True)[1]]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def leftover_links(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different components that share a bucket (``members``: bucket, doc_id, component).

    Buckets of the same documents are compared once, large ones in pairs of blocks.
    """
    mixed = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"),
                                           F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x <> y").groupBy("who", "n").agg(F.min("bucket").alias("bucket")))
    mixed = written(mixed.select("bucket", F.ceil(F.col("n") / BLOCK).alias("blocks")), "mixed")
    rows = written(members.join(mixed, "bucket"), "members")
    rows = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("bucket", "doc_id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return rows.join(full_sets(docs, rows, size), "doc_id").groupBy("bucket", "i", "j").applyInArrow(
        lambda table: links_between(table, percent), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are similar (Jaccard, in per cent).

    Words are what white space separates, with A-Z in lower case; a document of fewer words
    is a single shingle. Reads columns doc_id and text of ``docs`` and ignores others.
    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links) and
    kept (whether the document is that smallest one), one row per input row. Null, empty
    and blank texts have no shingles and link with nothing.
    """
    facts = written(describe(docs, size), "sketches")
    some = facts.where("n_shingles > 0")
    sets = written(some.groupBy("a", "b").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "distinct")
    buckets = sets.select("doc_id", F.explode("bands").alias("bucket"))
    centres = written(buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1"), "centres")
    shared = written(buckets.join(centres, "bucket").select("bucket", "a", "doc_id"), "buckets")
    stars = shared.where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    links = written(confirm(stars, docs, size, percent), "links")
    groups = connected_components(links)
    members = shared.select("bucket", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    more = written(leftover_links(members, docs, size, percent), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.unionAll(more))
    labels = written(sets.select("a", "b", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select("a", "b", F.coalesce("component", "doc_id").alias("component_id")), "labels")
    found = some.select("doc_id", "n_shingles", "a", "b").join(labels, ["a", "b"]).drop("a", "b").unionAll(
        facts.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
