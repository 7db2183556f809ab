"""Vectorised word scanning: splits and hashes the words of Arrow text columns with numpy.

Hashing every word of a corpus one Python string at a time costs more than most
operators built on top of it. Here a word's 64-bit code is the difference of two prefix
sums over the raw UTF-8 bytes, so a batch of texts takes a fixed number of array passes.
Codes are equal in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PART_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z have those of a-z."""
    b = np.arange(256, dtype=np.uint64)
    if lower:
        b[65:91] += np.uint64(32)
    return mix((b + np.uint64(1)) * _BASE)


_VALUES = {lower: byte_values(lower) for lower in (False, True)}
#: Bytes of words when only white space (space, tab to carriage return) separates them.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words when ASCII punctuation separates them, too.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[:128] = [chr(i).isalnum() for i in range(128)]


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(PART_BYTES, 1 << max(0, n - 1).bit_length())
    if size not in _powers:
        steps = [np.full(size, b, np.uint64) for b in (_BASE, _BASE_INVERSE)]
        for s in steps:
            s[0] = 1
        if size > PART_BYTES:
            return tuple(np.multiply.accumulate(s) for s in steps)
        _powers[size] = tuple(np.multiply.accumulate(s) for s in steps)
    return _powers[size]


@dataclass
class Words:
    """Words of consecutive texts: text i has words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``len + 1`` offsets of its rows; null counts as empty."""
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset: flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def split_batches(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch so that each part holds about ``size`` bytes of text, or one longer text."""
    _, offsets = byte_view(batch.column(batch.schema.get_field_index(column)))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi


def scan_words(texts: pa.Array, lower: bool = False, inside: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash all words of ``texts``; long texts are worked off in parts cut between words."""
    data, offsets = byte_view(texts)
    low, high = int(offsets[0]), int(offsets[-1])
    starts, ends, codes = [], [], []
    while low < high:
        stop = min(high, low + PART_BYTES)
        if stop < high:  # end the part before a word that it would cut
            gaps = np.flatnonzero(~inside[data[low:stop]])
            while not len(gaps) and stop < high:
                stop = min(high, stop + PART_BYTES)
                gaps = np.flatnonzero(~inside[data[stop - PART_BYTES: stop]]) + (stop - PART_BYTES - low)
            stop = low + int(gaps[-1]) + 1 if len(gaps) else high
        part = data[low:stop]
        word = inside[part]
        edges = offsets[np.searchsorted(offsets, low): np.searchsorted(offsets, stop)] - low
        before, after = np.empty_like(word), np.empty_like(word)
        before[1:], before[0] = word[:-1], False
        after[:-1], after[-1] = word[1:], False
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        s, e = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        power, inverse = _base_powers(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[lower][part] * power[: len(part)], out=sums[1:])
        codes.append(mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64)))
        starts.append(s + low)
        ends.append(e + low)
        low = stop
    start, end, code = (np.concatenate(x) if x else np.zeros(0, t)
                        for x, t in ((starts, np.int64), (ends, np.int64), (codes, np.uint64)))
    return Words(data, offsets, np.searchsorted(start, offsets), start, end, code)


def window_codes(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive codes, wherever it starts (also across texts)."""
    n = max(0, len(code) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * _BASE + code[i: i + n]
    return mix(out)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Positions where a run of ``size`` words starts and ends inside one text."""
    room = np.maximum(np.diff(first) - size + 1, 0)
    total = int(room.sum())
    skip = np.repeat(first[:-1] - (np.cumsum(room) - room), room)
    return np.arange(total) + skip


def lockstep(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order for walking through many texts word by word at once.

    Returns the texts' numbers, longest first, and for each step how many of them still
    have a word.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(int(lengths.max(initial=0)))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), steps, "right")
