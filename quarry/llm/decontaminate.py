"""Finds benchmark items inside documents, also when they were edited.

Items and documents are compared word by word, without case and punctuation. A passage
counts as an item if at most a quarter of the item's words must be inserted, deleted or
replaced. The search narrows down in three steps:

1. Few edits leave runs of words whole, so a passage shares a known number of word
   q-grams with its item. Windows start where enough such grams line up.
2. The CGK embedding (Chakraborty, Goldenberg and Koucky, STOC 2016) reads a window by a
   random walk that stands still or moves on depending on the word, so that a near item is
   read in step again soon after an edit: edit distance becomes Hamming distance. The items
   are indexed by a few sampled places of each walk; a window looks up the items that agree
   with it in all places of some sample. So the work on a window doesn't grow with the
   number of items that share a common phrase with it.
3. The exact edit distance to the best-fitting passage decides, for many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import ALPHANUMERIC, Words, mix, scan_words, split_batches, whole_windows, window_codes

#: Five places tell most windows with just a common phrase apart from edited items; so many samples find 98 % of the
#: items that were edited as much as allowed, in scattered places or in one.
WALKS, SAMPLES, SAMPLE_PLACES = 16, 32, 5
#: A walk takes about two steps a word; samples leave out the last ones, which some walks don't reach.
STEPS_PER_WORD = 1.8
EDITS_PER_WORD = 0.25
#: Words of benchmark text sent to the executors at once; a larger benchmark takes several passes over the documents.
WORDS_PER_PASS = 2_000_000
#: An item's samples take up as much memory as the search data of this many words.
SAMPLES_AS_WORDS = 250
CELLS_AT_ONCE = 1 << 18


@dataclass
class Band:
    """Items of about the same size: their samples by key, and how windows for them are found."""

    steps: int
    edits: int
    least_grams: int
    keys: np.ndarray
    item: np.ndarray
    sieve: np.ndarray


@dataclass
class Items:
    """Benchmark items as word codes; for each gram size, the sorted grams with the bands and offsets they occur at."""

    ids: np.ndarray
    first: np.ndarray
    code: np.ndarray
    edits: np.ndarray
    bands: list[Band]
    grams: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def sieve_of(codes: np.ndarray) -> np.ndarray:
    """Marks the low bits of ``codes``, to rule out most others quickly."""
    sieve = np.zeros(1 << 20, bool)
    sieve[codes & np.uint64(len(sieve) - 1)] = True
    return sieve


def matches(codes: np.ndarray, sieve: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``wanted``, place in the sorted ``codes``) of equal values."""
    at = np.flatnonzero(sieve[wanted & np.uint64(len(sieve) - 1)])
    lo, hi = np.searchsorted(codes, wanted[at], "left"), np.searchsorted(codes, wanted[at], "right")
    many = hi - lo
    return np.repeat(at, many), np.repeat(lo - np.cumsum(many) + many, many) + np.arange(many.sum())


def prepare_items(ids: np.ndarray, texts: pa.Array) -> Items:
    """Index the items. An item of n words has grams of the longest size that floor(n / 4) edits must spare, 3 at most."""
    words = scan_words(texts, lower=True, inside=ALPHANUMERIC)
    size = np.diff(words.first)
    edits = (size * EDITS_PER_WORD).astype(np.int64)
    gram = np.clip(-(-(size - edits) // (edits + 1)), 1, 3)
    least = np.maximum(1, size - gram + 1 - edits * gram)
    kind = np.where(size > 0, gram * 1000 + (4 * np.log2(np.maximum(size, 1))).astype(np.int64), -1)
    bands, grams = [], {}
    kinds = np.unique(kind[kind >= 0])
    for k in kinds.tolist():
        own = np.flatnonzero(kind == k)
        steps = max(SAMPLE_PLACES, int(STEPS_PER_WORD * size[own].min()))
        keys, item = [], []
        for walk in range(WALKS):
            usable, key = sample_keys(words.code, words.first[own], words.first[own + 1], steps, walk)
            keys.append(key[usable])
            item.append(np.broadcast_to(own, usable.shape)[usable])
        keys, item = np.concatenate(keys), np.concatenate(item)
        order = np.argsort(keys, kind="stable")
        bands.append(Band(steps, int(edits[own].max()), int(least[own].min()), keys[order], item[order].astype(np.int32), sieve_of(keys)))
    for q in np.unique(gram[size > 0]).tolist():
        places = whole_windows(words.first, q)
        item = words.text_of_word[places]
        places, item = places[gram[item] == q], item[gram[item] == q]
        found = np.unique(np.rec.fromarrays([window_codes(words.code, q)[places], np.searchsorted(kinds, kind[item]), places - words.first[item]],
                                            names="code,band,offset"))
        grams[q] = (found.code.copy(), found.band.copy(), found.offset.copy(), sieve_of(found.code))
    return Items(ids, words.first, words.code, edits, bands, grams)


def embed(code: np.ndarray, begin: np.ndarray, end: np.ndarray, steps: int, walk: int) -> np.ndarray:
    """CGK embedding of the windows from ``begin`` to ``end`` in ``code``: one row per step, 0 after the end."""
    out = np.zeros((steps, len(begin)), np.uint64)
    at = begin.copy()
    turns = mix(np.arange(walk * 100_003 + 1, walk * 100_003 + steps + 1, dtype=np.uint64)) | np.uint64(1)
    for step in range(steps):
        inside = at < end
        word = np.where(inside, code[np.minimum(at, len(code) - 1)], np.uint64(0))
        out[step] = word
        at += (word * turns[step] >> np.uint64(63)).astype(np.int64) & inside
    return out


def sample_keys(code: np.ndarray, begin: np.ndarray, end: np.ndarray, steps: int, walk: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sample of a walk and each window, whether all sampled places hold words, and a key of these words."""
    numbers = np.arange(1, SAMPLES * SAMPLE_PLACES + 1, dtype=np.uint64) + np.uint64(walk << 20)
    places = (mix(numbers) / 2.0**64 * steps).astype(np.int64).reshape(SAMPLES, SAMPLE_PLACES)
    read = embed(code, begin, end, int(places.max()) + 1, walk)
    usable, key = np.ones((SAMPLES, len(begin)), bool), np.repeat(mix(numbers[:SAMPLES])[:, None], len(begin), axis=1)
    for place in places.T:
        usable &= read[place] != 0
        key = mix(key + read[place])
    return usable, key


def likely_items(code: np.ndarray, begin: np.ndarray, end: np.ndarray, band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (window, item) that agree in all places of at least one sample."""
    found = [np.zeros(0, np.int64)]
    together = max(1, CELLS_AT_ONCE // band.steps)
    for lo in range(0, len(begin), together):
        for walk in range(WALKS):
            usable, key = sample_keys(code, begin[lo:lo + together], end[lo:lo + together], band.steps, walk)
            window = np.broadcast_to(np.arange(lo, lo + usable.shape[1]), usable.shape)[usable]
            at, posting = matches(band.keys, band.sieve, key[usable])
            found.append(np.unique(window[at] << 32 | band.item[posting]))
    pairs = np.unique(np.concatenate(found))
    return pairs >> 32, pairs & 0xFFFFFFFF


def passage_distances(items: np.ndarray, texts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows where up to ``most`` edits turn a passage of ``texts`` into ``items``, the fewest edits, and where that passage ends."""
    left = np.arange(len(texts))
    steps = np.arange(texts.shape[1] + 1, dtype=np.int16 if texts.shape[1] < 1 << 14 else np.int32)
    row = np.zeros((len(texts), len(steps)), steps.dtype)
    for i in range(items.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i, None]), out=new[:, 1:])
        row = np.minimum.accumulate(new - steps, axis=1) + steps
        if i >= most:  # the fewest edits so far only grow with further words
            close = row.min(axis=1) <= most
            if 4 * close.sum() < 3 * len(close):
                left, row, items, texts = left[close], row[close], items[close], texts[close]
    end = row.argmin(axis=1)
    edits = row[np.arange(len(row)), end]
    close = edits <= most
    return left[close], edits[close], end[close]


def windows(words: Words, items: Items) -> Iterator[tuple[Band, np.ndarray, np.ndarray]]:
    """For each band, the texts and places where enough grams of its items line up."""
    hits = [np.zeros((0, 3), np.int64)]
    for q, (codes, band, offset, sieve) in items.grams.items():
        at, posting = matches(codes, sieve, window_codes(words.code, q))
        text = np.searchsorted(words.first, at, "right") - 1
        hits.append(np.stack([band[posting], text, at - offset[posting]], axis=1)[at + q <= words.first[text + 1]])
    hits = np.concatenate(hits)
    for number, band in enumerate(items.bands):
        _, text, begin = hits[hits[:, 0] == number].T
        # edits shift the grams of a passage against each other by no more places than there are edits
        order = np.argsort(begin, kind="stable")
        text, begin = text[order], begin[order]
        near = np.searchsorted(begin, begin + band.edits, "right") - np.searchsorted(begin, begin - band.edits, "left")
        some = near >= band.least_grams
        found = np.unique(np.stack([text[some], np.maximum(begin[some], words.first[text[some]])]), axis=1)
        if found.size:
            yield band, *found


def search(texts: pa.Array, items: Items) -> tuple[np.ndarray, ...]:
    """(text number, item number, last word of the passage, edits) for each item found in each text, the best passage only."""
    words = scan_words(texts, lower=True, inside=ALPHANUMERIC)
    found = [np.zeros((4, 0), np.int64)]
    for band, text, begin in windows(words, items):
        window, item = likely_items(words.code, begin, words.first[text + 1], band)
        size = np.diff(items.first)[item]
        for n in np.unique(size).tolist():
            own, slack = np.flatnonzero(size == n), int(n * EDITS_PER_WORD)
            together = max(1, CELLS_AT_ONCE // (n + 2 * slack))
            for lo in range(0, len(own), together):
                some = own[lo:lo + together]
                t, i, start = text[window[some]], item[some], begin[window[some]] - slack
                place = start[:, None] + np.arange(n + 2 * slack)
                inside = (place >= words.first[t][:, None]) & (place < words.first[t + 1][:, None])
                passage = np.where(inside, words.code[np.clip(place, 0, len(words.code) - 1)], np.uint64(0))
                close, edits, last = passage_distances(items.code[items.first[i][:, None] + np.arange(n)], passage, slack)
                found.append(np.stack([t[close], i[close], start[close] + last - words.first[t[close]], edits]))
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], rows[3], rows[1], rows[0]))]
    best = np.ones(rows.shape[1], bool)
    best[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return tuple(rows[:, best])


def item_passes(benchmark: DataFrame, least_words: int) -> Iterator[Items]:
    """The items of ``benchmark`` with ``least_words`` words or more, ready for a pass over the documents each."""
    texts = benchmark.where("text is not null").select("item_id", "text").withColumn(
        "words", F.size(F.split("text", " ")).cast("long"))
    passes = int((texts.agg(F.sum(F.col("words") + SAMPLES_AS_WORDS)).first()[0] or 0) // WORDS_PER_PASS) + 1
    for number in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        long = np.diff(scan_words(part["text"].combine_chunks(), lower=True, inside=ALPHANUMERIC).first) >= least_words
        part = part.filter(pa.array(long))
        yield prepare_items(part["item_id"].to_numpy(), part["text"].combine_chunks())


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """Benchmark items that occur in documents with at most a quarter of their words edited.

    Reads doc_id and text of ``docs`` and item_id and text of ``benchmark``; other columns
    are ignored. Items of fewer than ``least_words`` words, such as "Yes", are left out, as
    ordinary text holds them. Returns doc_id, item_id, edits, end_word (1-based number of the
    passage's last word) and similarity (1 - edits / words of the item): one row for each document
    and item, for the best passage. Null texts, empty ones and items without a word match
    nothing; nor does an empty table.
    """
    spark = docs.sparkSession
    docs = docs.where("text is not null").select("doc_id", "text")
    found = None
    for items in item_passes(benchmark, least_words):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in (p for b in batches for p in split_batches(b)):
                text, item, last, edits = search(batch.column(1), known)
                yield pa.record_batch({
                    "doc_id": batch.column(0).take(pa.array(text)), "item_id": pa.array(known.ids[item]),
                    "edits": pa.array(edits.astype(np.int32)), "end_word": pa.array(last.astype(np.int32)),
                    "similarity": pa.array(1 - edits / np.maximum(np.diff(known.first)[item], 1))})

        rows = docs.mapInArrow(run, "doc_id long, item_id long, edits int, end_word int, similarity double")
        found = rows if found is None else found.unionAll(rows)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """Those rows of ``docs``, with all columns, that hold no item by :func:`find_leaks`.

    Each row is judged by itself, so ids may be missing or repeated.
    """
    for items in item_passes(benchmark, least_words):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in split_batches(b)):
                clean = np.ones(part.num_rows, bool)
                clean[search(part.column(part.schema.get_field_index("text")), shared.value)[0]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
