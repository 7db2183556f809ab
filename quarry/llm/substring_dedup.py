"""Removes passages that an earlier document already has, by fixed-block anchors.

A passage counts from ``WINDOW`` words on. Whatever its place in a document, it covers a
whole block of that document's grid of non-overlapping blocks, so the blocks are an index
of all passages at a fraction of their number:

1. Anchors: all grid blocks are indexed, and every rolling window of block size probes
   them. What travels for this are sorted lists of 32-bit prints, one per batch and bucket.
2. Extension: only windows around an anchor are compared in full. Of equal windows all but
   those of the smallest doc_id are repeats; overlapping ones add up to maximal repeats.
3. The words that repeats cover are cut out of the documents concerned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import BROADCAST_KEYS
from quarry.llm.words import scan_words, split_batches, whole_windows, window_codes
from quarry.tables import written

WINDOW = 13
#: The longest block that any passage of WINDOW words holds one of, wherever it starts.
BLOCK = (WINDOW + 1) // 2
#: So many anchors (8 bytes each) are sent to all executors; more are joined to their documents.
BROADCAST_ANCHORS = 6_000_000
TEXT_BYTES = 12 << 20
_LOW = np.uint64(0xFFFFFFFF)


def grid_blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all whole blocks, and which of them lie on their text's grid."""
    places = whole_windows(first, BLOCK)
    text = np.searchsorted(first, places, "right") - 1
    return places, (places - first[text]) % BLOCK == 0


def find_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """Prints of the grid blocks that occur anywhere else, as column ``print``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in split_batches(b, size=TEXT_BYTES)):
            words = scan_words(batch.column(0))
            places, on_grid = grid_blocks(words.first)
            code = window_codes(words.code, BLOCK)[places]
            code = (code >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | code & _LOW
            blocks, times = np.unique(code[on_grid], return_counts=True)
            sides = np.sort(np.concatenate([blocks, blocks[times > 1]])), np.unique(code[~on_grid])
            edges = [np.searchsorted(s, np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) for s in sides]
            lists = [[(s[a:b] & _LOW).astype(np.uint32).tobytes() for a, b in zip(e[:-1], e[1:])] for s, e in zip(sides, edges)]
            yield pa.record_batch({"bucket": pa.array(np.arange(buckets, dtype=np.int32)), "blocks": pa.array(lists[0], pa.binary()),
                                   "probes": pa.array(lists[1], pa.binary())})

    def probe(table: pa.Table) -> pa.Table:
        blocks, probes = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("blocks", "probes"))
        blocks, times = np.unique(blocks, return_counts=True)
        met = np.zeros(len(blocks), bool)
        for lo in range(0, len(probes) if len(blocks) else 0, 1 << 20):
            part = probes[lo:lo + (1 << 20)]
            at = np.minimum(np.searchsorted(blocks, part), len(blocks) - 1)
            met[at[blocks[at] == part]] = True
        found = blocks[met | (times > 1)].astype(np.int64)
        return pa.table({"print": found + (table["bucket"][0].as_py() << 32)})

    return docs.select("text").mapInArrow(pack, "bucket int, blocks binary, probes binary").groupBy("bucket").applyInArrow(
        probe, "print long")


def anchored_windows(docs: DataFrame, anchors: DataFrame, buckets: int) -> DataFrame:
    """Code and start of all windows whose grid block is an anchor, with doc_id and row."""
    def block_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in split_batches(b)):
            words = scan_words(batch.column(1))
            places, on_grid = grid_blocks(words.first)
            text = np.searchsorted(words.first, places[on_grid], "right") - 1
            yield pa.record_batch({"row": batch.column(0).take(pa.array(text)), "print": pa.array(prints(words.code)[places[on_grid]])})

    def prints(code: np.ndarray) -> np.ndarray:
        code = window_codes(code, BLOCK)
        return ((code >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | code & _LOW).view(np.int64)

    few = anchors.count() <= BROADCAST_ANCHORS
    if few:
        shared = docs.sparkSession.sparkContext.broadcast(np.sort(anchors.toArrow()["print"].to_numpy()))
        docs = docs.select("row", "text", "doc_id")
    else:
        own = docs.select("row", "text").mapInArrow(block_prints, "row long, print long").join(anchors, "print")
        docs = docs.select("row", "text", "doc_id").join(own.groupBy("row").agg(F.collect_set("print").alias("prints")), "row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in split_batches(b)):
            words = scan_words(batch.column(1))
            known = shared.value if few else np.unique(batch.column(3).flatten().to_numpy())
            own, hit = prints(words.code), np.zeros(len(words.code) + WINDOW, bool)
            if len(known):
                places, on_grid = grid_blocks(words.first)
                places = places[on_grid]
                hit[places] = known[np.minimum(np.searchsorted(known, own[places]), len(known) - 1)] == own[places]
            start = whole_windows(words.first, WINDOW)
            text = np.searchsorted(words.first, start, "right") - 1
            offset = start - words.first[text]
            near = hit[start + -offset % BLOCK]
            start, text, offset = start[near], text[near], offset[near]
            yield pa.record_batch({"code": pa.array(window_codes(words.code, WINDOW)[start].view(np.int64)),
                                   "doc_id": batch.column(2).take(pa.array(text)), "row": batch.column(0).take(pa.array(text)),
                                   "start": pa.array(offset.astype(np.int32))})

    return docs.mapInArrow(run, "code long, doc_id long, row long, start int")


def cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words under repeated windows (column 2: their starts, or null) out of the texts."""
    for batch in batches:
        out = []
        for text, starts in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
            kept = words
            if starts.is_valid:
                cover = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(cover, at, 1)
                np.add.at(cover, at + WINDOW, -1)
                kept = list(compress(words, np.cumsum(cover[:-1]) == 0))
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        counts = np.array([o[:2] for o in out], np.int64).reshape(-1, 2)
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(counts[:, 0]), "n_removed": pa.array(counts[:, 1]),
                               "kept": pa.array([o[2] for o in out], pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Texts without the passages that a document of a smaller doc_id has, too.

    Words are what ASCII white space separates, compared as they are. A word goes if it lies
    in a run of ``WINDOW`` words that also starts in a document of a smaller doc_id; runs are
    judged on the input, not on what is left. Reads doc_id and text; other columns are
    ignored. Returns doc_id, n_words, n_removed and kept (the words left, joined by single
    spaces), one row per input row. Null texts have no words. Rows of one doc_id never cut
    each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    buckets = 4 * max(8, docs.rdd.getNumPartitions())
    anchors = written(find_anchors(docs, buckets), "anchors")
    windows = written(anchored_windows(docs, anchors, buckets), "windows")
    earliest = written(windows.groupBy("code").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
                       .where("least < most").select("code", "least"), "earliest")
    repeats = windows.join(earliest, "code").where("least < doc_id").groupBy("row").agg(F.collect_set("start").alias("starts"))
    repeats = written(repeats, "repeats")
    kind = "doc_id long, n_words long, n_removed long, kept string"
    rows = repeats.select("row")
    if repeats.count() <= BROADCAST_KEYS:  # then only texts with repeats are shuffled
        rows = F.broadcast(rows)
        whole = docs.join(rows, "row", "left_anti").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
        cut = docs.join(rows, "row", "left_semi").join(repeats, "row").select("doc_id", "text", "starts")
        return whole.mapInArrow(cut_words, kind).unionAll(cut.mapInArrow(cut_words, kind))
    return docs.join(repeats, "row", "left").select("doc_id", "text", "starts").mapInArrow(cut_words, kind)
