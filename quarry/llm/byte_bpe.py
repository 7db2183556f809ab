"""Byte-level BPE: texts to token identifiers and back to bytes.

A pattern splits a text into words. A distinct word is encoded once in a task: a
fold over its bytes joins the adjacent pair of the lowest rank, the leftmost on ties, until
no pair has a rank. The new words of a batch are folded together, as rows of one array.
Identifiers are kept packed as little-endian unsigned 32-bit integers,
the form in which training jobs map them into memory. Decoding joins the identifiers'
byte strings, so it returns every text exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, filterfalse
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quarry.llm.words import byte_view, split_batches

#: Contractions, words, numbers and other signs, each with a space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII only, which the standard engine splits in half the time.
ASCII_PATTERN = r"'(?:s|t|re|ve|m|ll|d)| ?(?:[A-Za-z]+|[0-9]+|[^\t-\r A-Za-z0-9]+)|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
#: Distinct words remembered in a task; a full memory is emptied, never trusted to be complete.
REMEMBERED_WORDS = 1 << 20
#: Words of so many bytes are encoded one by one, shorter ones so many at a time.
LONG_WORD, WORDS_TOGETHER = 64, 8192
NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file with one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


@dataclass
class Merges:
    """Which two identifiers join to which third one, sorted by ``pair`` (first * 2^32 + second)."""

    byte: np.ndarray
    pair: np.ndarray
    joined: np.ndarray

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """What each two identifiers join to, ``NEVER`` if nothing."""
        wanted = (first << 32) + second
        place = np.searchsorted(self.pair, wanted)
        return np.where(self.pair[place] == wanted, self.joined[place], NEVER)


def merges_of(ranks: dict[bytes, int]) -> Merges:
    """Every way to put a piece of the vocabulary together from two others."""
    rows = [((first << 32) + second, rank) for piece, rank in ranks.items() for i in range(1, len(piece))
            if (first := ranks.get(piece[:i])) is not None and (second := ranks.get(piece[i:])) is not None]
    pair, joined = np.array(sorted(rows) + [(np.iinfo(np.int64).max, NEVER)], np.int64).T.copy()
    return Merges(np.array([ranks[bytes([i])] for i in range(256)], np.int64), pair, joined)


def merge_words(words: list[bytes], merges: Merges) -> Iterator[bytes]:
    """Packed identifiers of words of similar length, all folded together: each step joins the best pair of every word."""
    size = np.array([len(w) for w in words])
    symbols = np.full((len(words), size.max() + 1), -1, np.int64)
    symbols[np.arange(symbols.shape[1]) < size[:, None]] = merges.byte[np.frombuffer(b"".join(words), np.uint8)]
    joined = merges.find(symbols[:, :-1], symbols[:, 1:])
    word, codes = np.arange(len(words)), [b""] * len(words)
    while len(word):
        at = joined.argmin(axis=1)
        best = joined[np.arange(len(word)), at]
        done = best == NEVER
        if done.any():
            left = symbols[done]
            packed, stop = left[left >= 0].astype("<u4").tobytes(), 4 * np.cumsum((left >= 0).sum(axis=1))
            for i, lo, hi in zip(word[done].tolist(), [0, *stop.tolist()], stop.tolist()):
                codes[i] = packed[lo:hi]
            word, symbols, joined, at, best = (x[~done] for x in (word, symbols, joined, at, best))
        row, behind = np.arange(len(word)), np.arange(joined.shape[1]) > at[:, None]
        symbols = np.where(behind, symbols[:, 1:], symbols[:, :-1])
        symbols[row, at] = best
        joined = np.where(behind[:, :-1], joined[:, 1:], joined[:, :-1])
        inner = at < joined.shape[1]
        joined[row[inner], at[inner]] = merges.find(best[inner], symbols[row[inner], at[inner] + 1])
        inner = at > 0
        joined[row[inner], at[inner] - 1] = merges.find(symbols[row[inner], at[inner] - 1], best[inner])
    return iter(codes)


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Pieces of one word, with the pairs in a heap: n log n steps for words such as a long ruled line."""
    from heapq import heapify, heappop, heappush

    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, stop = heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[left], end[middle] = stop, 0
        if stop < n:
            before[stop] = left
        for i in (before[left], left):
            if i >= 0 and (j := end[i]) < n and (rank := ranks.get(word[i:end[j]])) is not None:
                heappush(heap, (rank, i, end[j]))
    return [word[i:e] for i, e in enumerate(end) if e]


class WordCodes(dict):
    """Packed identifiers of the words seen so far."""

    def __init__(self, ranks: dict[bytes, int], merges: Merges):
        import regex

        self.ranks, self.merges = ranks, merges
        self.split, self.split_ascii = regex.compile(SPLIT_PATTERN).findall, re.compile(ASCII_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        """Long words are encoded one at a time and not remembered."""
        raw = word.encode()
        pieces = [raw] if raw in self.ranks else merge_long_word(raw, self.ranks)
        return pack(f"<{len(pieces)}I", *map(self.ranks.__getitem__, pieces))

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the new words of ``texts``, other than long ones."""
        words = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        if len(self) + len(words) > REMEMBERED_WORDS:
            self.clear()
            words = set(chain.from_iterable(texts))
        new = []
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                self[word] = pack("<I", self.ranks[raw])
            elif len(raw) < LONG_WORD:
                new.append((len(raw), raw, word))
        new.sort()
        for i in range(0, len(new), WORDS_TOGETHER):
            _, raws, names = zip(*new[i:i + WORDS_TOGETHER])
            self.update(zip(names, merge_words(raws, self.merges)))

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Packed identifiers of each text."""
        split = [(self.split_ascii if t.isascii() else self.split)(t) if t else [] for t in texts.to_pylist()]
        self.learn(split)
        return [b"".join(map(self.__getitem__, words)) for words in split]


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token identifiers of every text in ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id and ids, packed as little-endian unsigned 32-bit integers, one row per
    input row. Null and empty texts have no identifiers. Strings that look like special
    tokens are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merges_of(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes(*shared.value)  # ends with the task, so that an idle worker holds no words
        for batch in (part for b in batches for part in split_batches(b)):
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.array(known.of_texts(batch.column(1)), pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def join_pieces(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """The bytes that each row of packed identifiers stands for: all pieces in a row, cut where a text ends."""
    data, ends = byte_view(ids)
    found = pieces.take(pa.array(data[ends[0]:ends[-1]].copy().view("<u4")))
    places = np.frombuffer(found.buffers()[1], np.int64)[(ends - ends[0]) // 4] if len(found) else np.zeros(len(ends), np.int64)
    texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(places), found.buffers()[2]])
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.binary())


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id and packed ids) with the UTF-8 bytes that the identifiers stand for, as column ``decoded``.

    Null ids give null.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [b""] * (max(shared.value.values(), default=-1) + 1)
        for piece, rank in shared.value.items():
            pieces[rank] = piece
        pieces = pa.array(pieces, pa.large_binary())
        for batch in (part for b in batches for part in split_batches(b, "ids")):
            yield pa.record_batch({"doc_id": batch.column(0), "ids": batch.column(1), "decoded": join_pieces(batch.column(1), pieces)})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
