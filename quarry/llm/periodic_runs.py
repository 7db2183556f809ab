"""Finds stretches of a text that repeat a few words over and over, and collapses them.

A run is a stretch of words with a period (words that far apart are equal) that can't be
extended on either side. Every run ends in one square, a passage and its copy right behind
it, after which the text goes on differently. In suffix order, the starts of passage and
copy meet in one LCP interval, whose depth is the period, and on different sides of a
boundary. So for each boundary the suffixes of its smaller side are shifted by the depth
either way, and the inverse suffix array tells whether they land on the other side
(Abouelhoda, Kurtz and Ohlebusch, Replacing Suffix Trees with Enhanced Suffix Arrays, 2004).
No tree is built. Turning a square to the left as long as it stays a square gives its run.

Texts of a batch share one suffix array. Only texts in which some words recur as often as a
run needs are looked at, which leaves out most prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.words import Words, mix, scan_words, split_batches, whole_windows, window_codes

#: Bytes of text worked on at once, or one longer text.
TEXT_BYTES = 1 << 20
#: Suffixes shifted at once.
SHIFTED = 1 << 20


def repetitive_texts(words: Words, length: int, exponent: int) -> np.ndarray:
    """Which texts hold some sequence of words twice that is as long as two starts in a run must share."""
    shared = min(max(length - period, (exponent - 1) * period) for period in range(1, length + 1))
    at = whole_windows(words.first, shared)
    text = words.text_of_word[at]
    codes = mix(window_codes(words.code, shared)[at] ^ mix(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(codes)
    again = codes[order[1:]] == codes[order[:-1]]
    found = np.zeros(len(words.first) - 1, bool)
    found[text[order[1:][again]]] = True
    return found


def block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Numbers in sorted order for the 1, 2, 4, ... symbols from each place on, until no two places are equal.

    The last one is the inverse suffix array. Each has one more place, for the end.
    """
    n = len(symbols)
    ranks = [np.append(np.unique(symbols, return_inverse=True)[1], -1).astype(np.int32)]
    while ranks[-1].max() + 1 < n:
        own, step = ranks[-1][:n].astype(np.int64), 1 << len(ranks) - 1
        behind = np.append(own[step:], np.full(min(step, n), -1))
        ranks.append(np.append(np.unique(own * (n + 1) + behind, return_inverse=True)[1], -1).astype(np.int32))
    return ranks


def boundary_sides(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each boundary in suffix order, the first place of its left side and the end of its right side.

    They reach as far as the suffixes share ``lcp`` symbols; of equal boundaries, the first
    one parts the others. ``lcp[0]`` must be the smallest.
    """
    left, right, rising = [0] * len(lcp), [len(lcp)] * len(lcp), [0]
    for k in range(1, len(lcp)):
        shared = lcp[k]
        while lcp[rising[-1]] > shared:
            right[rising.pop()] = k
        left[k] = rising[-1]
        rising.append(k)
    return np.array(left), np.array(right)


def branching_squares(ranks: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that ends where its run ends, from LCP intervals of ``least`` suffixes or more."""
    inverse = ranks[-1][:-1].astype(np.int64)
    n = len(inverse)
    order = np.empty(n, np.int64)
    order[inverse] = np.arange(n)
    shared = np.zeros(n - 1, np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        shared += (ranks[k][order[:-1] + shared] == ranks[k][order[1:] + shared]).astype(np.int64) << k
    lcp = np.append(-1, shared)
    left, right = boundary_sides(lcp.tolist())
    nodes = np.flatnonzero((lcp > 0) & (right - left >= least))
    left, right, depth = left[nodes], right[nodes], lcp[nodes]
    small_left = nodes - left <= right - nodes
    size = np.minimum(nodes - left, right - nodes)
    begin = np.where(small_left, left, nodes)
    low, high = np.where(small_left, nodes, left), np.where(small_left, right, nodes)  # the other side
    ends, found = np.cumsum(size), [np.zeros((2, 0), np.int64)]
    lo = 0
    while lo < len(nodes):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - size[lo] + SHIFTED, "right")))
        node = np.repeat(np.arange(lo, hi), size[lo:hi])
        place = order[np.arange(len(node)) - (ends - size)[node] + (ends - size)[lo] + begin[node]]
        for other in (place + depth[node], place - depth[node]):
            at = np.where((other >= 0) & (other < n), inverse[np.clip(other, 0, n - 1)], -1)
            hit = (low[node] <= at) & (at < high[node])
            found.append(np.stack([np.minimum(place, other)[hit], depth[node][hit]]))
        lo = hi
    return tuple(np.concatenate(found, axis=1))


def find_runs(symbols: np.ndarray, length: int, exponent: int) -> np.ndarray:
    """Rows (start, length, period) of all runs of ``length`` symbols and ``exponent`` periods or more, by start and period."""
    if len(symbols) < length:
        return np.zeros((0, 3), np.int64)
    ranks = block_ranks(symbols)
    start, period = branching_squares(ranks, exponent)
    turns = np.zeros(len(start), np.int64)
    for k in range(len(ranks) - 1, -1, -1):  # turn all squares to the left, in steps of a power of two
        at = start - turns - (1 << k)
        turns += ((at >= 0) & (ranks[k][np.maximum(at, 0)] == ranks[k][np.maximum(at, 0) + period])).astype(np.int64) << k
    rows = np.stack([start - turns, turns + 2 * period, period], axis=1)
    rows = rows[(rows[:, 1] >= length) & (rows[:, 1] >= exponent * period)]
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    first = np.ones(len(rows), bool)  # a run has its multiples as periods, too
    first[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[first]
    return rows[np.lexsort(rows.T[[2, 0]])]


def text_runs(words: Words, length: int, exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts as rows (start in the text, length, period), and the ``len + 1`` places where those of a text begin."""
    count = np.diff(words.first)
    chosen = np.repeat(repetitive_texts(words, length, exponent), count)
    place = np.flatnonzero(chosen)
    text = words.text_of_word[place]
    rows = find_runs(mix(words.code[place] ^ mix(text.astype(np.uint64) + np.uint64(1))), length, exponent)
    owner = text[rows[:, 0]]
    rows[:, 0] = place[rows[:, 0]] - words.first[owner]
    return rows, np.searchsorted(owner, np.arange(len(count) + 1))


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text joined by single spaces, without those that lie in a run behind its first period."""
    words = text.split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = compress(words, (np.cumsum(change) == 0).tolist())
    return b" ".join(words)


def periodic_runs(docs: DataFrame, length: int = 6, exponent: int = 4) -> DataFrame:
    """Runs of every text in ``docs`` that have ``length`` words and ``exponent`` periods or more.

    Reads columns doc_id and text; others are ignored. Words are what white space separates.
    Returns doc_id, runs (start, counted from 0, length and smallest period in words, by
    start, then period) and collapsed: the words with single spaces between them, where each
    run is cut down to its first period. One row per input row; a null text has no runs and
    collapses to an empty one, as does a blank one. An empty table gives an empty one. A
    worker holds one text at a time if it is longer than a megabyte, with four bytes a word
    for each doubling up to its longest repeat.
    """
    if length < 2 or exponent < 2:
        raise ValueError("a run has two words and two periods at least")
    fields = ("start", "length", "period")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in split_batches(b, size=TEXT_BYTES)):
            texts = batch.column(1)
            rows, first = text_runs(scan_words(texts), length, exponent)
            lists = pa.ListArray.from_arrays(first.astype(np.int32), pa.StructArray.from_arrays(
                [pa.array(rows[:, i]) for i in range(3)], names=fields))
            collapsed = [collapse(t or b"", rows[lo:hi]) for t, lo, hi in
                         zip(texts.cast(pa.binary()).to_pylist(), first[:-1].tolist(), first[1:].tolist())]
            yield pa.record_batch({"doc_id": batch.column(0), "runs": lists, "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
