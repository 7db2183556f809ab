"""Language of texts and of the spans inside them.

Each word gets a score for every learned language: the log-probability of its byte
trigrams in that language's profile. The scripts of its letters narrow the candidates
first. Viterbi decoding with a penalty for each switch then turns noisy word scores into
a few spans, so that a quotation in another language is told apart from a strange word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import PART_BYTES, Words, lockstep, scan_words, split_batches

SLOTS = 1 << 15
UNKNOWN = "und"
#: Log-probability that a change of language inside a text costs.
SWITCH_PENALTY = 12.0
#: First bytes of the UTF-8 form of letters, by script.
SCRIPTS = {"latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)], "greek": [0xCE, 0xCF],
           "cyrillic": range(0xD0, 0xD4), "hebrew_armenian": [0xD5, 0xD6, 0xD7], "arabic": range(0xD8, 0xDC),
           "south_asian": [0xE0], "other": [0xE1], "kana": [0xE3], "han": range(0xE4, 0xEA), "hangul": range(0xEA, 0xEE)}
_SCRIPT = np.zeros(256, np.uint8)
for _i, _bytes in enumerate(SCRIPTS.values(), 1):
    _SCRIPT[list(_bytes)] = _i
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(0x09, 0x0E)]] = 32
TEXT_BYTES = 8 << 20
SPAN = pa.struct([("lang", pa.string()), ("word", pa.int32()), ("words", pa.int32())])


@dataclass
class Profiles:
    """What is known of each language: log-probability of each trigram slot, and its scripts."""

    langs: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """Slot of the trigram around each byte; the text is taken to stand between spaces."""
    b = np.empty(len(data) + 2, np.uint32)
    b[0] = b[-1] = 32
    b[1:-1] = _LOWER[data]
    h = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def fit_profiles(docs: DataFrame) -> Profiles:
    """Learn a profile for each value of ``lang`` from all rows of ``docs`` with a text and a language.

    Each task adds up its own counts, so what is shuffled doesn't grow with the texts. The
    driver receives ``SLOTS`` counts for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                if len(data):
                    own = sums.setdefault(lang.as_py(), np.zeros(SLOTS + 256, np.int64))
                    own[:SLOTS] += np.bincount(trigram_slots(data), minlength=SLOTS)
                    own[SLOTS:] += np.bincount(_SCRIPT[data], minlength=256)
        for lang, own in sums.items():
            slots = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([lang] * len(slots), pa.string()), "slot": pa.array(slots.astype(np.int32)),
                                   "n": pa.array(own[slots])})

    rows = (docs.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((SLOTS + 256, len(langs)))
    counts[rows["slot"], np.searchsorted(langs, rows["lang"])] = rows["n"]
    grams, scripts = counts[:SLOTS] + 0.5, counts[SLOTS + 1:]
    return Profiles(langs, np.log(grams / grams.sum(axis=0)).astype(np.float32) if langs else grams,
                    np.vstack([np.ones(len(langs), bool), scripts > 0.01 * scripts.sum(axis=0)]))


def decode(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word (rows of ``scores``), all texts walked through together."""
    order, active = lockstep(first)
    begin = first[:-1][order]
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for step, k in enumerate(active.tolist()):
        word, own = begin[:k] + step, value[:k]
        if step:
            best = own.argmax(axis=1)
            jump = own[np.arange(k), best][:, None] - penalty
            source[word] = best
            switched[word] = own < jump
            np.maximum(own, jump, out=own)
        own += scores[word]
    label = np.zeros(len(scores), np.int16)
    state = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        word = begin[:active[step]] + step
        now = state[:len(word)]
        label[word] = now
        if step:
            state[:len(word)] = np.where(switched[word, now], source[word], now)
    return label


def word_scores(words: Words, known: Profiles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score of every word for every language, its number of letters and whether one of them is in ASCII.

    Goes through the words by ``PART_BYTES`` of text, as each byte needs many more in between.
    """
    count = len(words.start)
    scores, letters, plain = np.empty((count, len(known.langs)), np.float32), np.empty(count, np.int32), np.empty(count, bool)
    lo = 0
    while lo < count:
        hi = max(lo + 1, int(np.searchsorted(words.end, words.start[lo] + PART_BYTES, "right")))
        part = slice(lo, hi)
        start, end = words.start[part] - words.start[lo], words.end[part] - words.start[lo]
        data = words.data[words.start[lo]:words.end[hi - 1]]
        within = lambda values: (sums := np.append(0, np.cumsum(values)))[end] - sums[start]
        slots, script = trigram_slots(data), _SCRIPT[data]
        for i in range(len(known.langs)):
            scores[part, i] = within(known.trigrams[:, i][slots].astype(np.float64))
        letters[part], plain[part] = within(script > 0), within((data | 32) - np.uint8(97) < 26) > 0
        allowed = known.scripts[np.maximum.reduceat(script, start)]
        scores[part][~allowed & allowed.any(axis=1)[:, None]] -= 1000
        lo = hi
    scores[letters == 0] = 0
    return scores, letters, plain


def label(texts: pa.Array, known: Profiles, penalty: float) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of each text's language (-1: none), its share of the letters, and the spans of all texts."""
    words = scan_words(texts)
    scores, letters, plain = word_scores(words, known)
    best, text = decode(scores, words.first, penalty), words.text_of_word
    share = np.zeros((len(texts), len(known.langs)))
    np.add.at(share, (text, best), np.maximum(letters, 1))
    real = np.bincount(text[plain], minlength=len(texts)) > 0
    for i in np.flatnonzero(~real & (np.diff(words.first) > 0)):  # a text without ASCII letters is rare enough to look closely
        real[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    changes = np.ones(len(best), bool)
    changes[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(changes & real[text])
    long = np.diff(np.append(np.flatnonzero(changes), len(best)))[real[text[changes]]]
    spans = pa.StructArray.from_arrays(
        [pa.array(known.langs, pa.string()).take(pa.array(best[at])), pa.array((at - words.first[text[at]]).astype(np.int32)),
         pa.array(long.astype(np.int32))], fields=list(SPAN))
    lists = pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), spans)
    top = share.argmax(axis=1)
    score = share[np.arange(len(texts)), top] / np.maximum(share.sum(axis=1), 1)
    return np.where(real, top, -1), np.where(real, score, 0.0), lists


def labelled(batch: pa.RecordBatch, known: Profiles, penalty: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]]:
    """Parts of a record batch, each with the result of :func:`label` for its column text; no language, if none was learned."""
    for part in split_batches(batch, size=TEXT_BYTES):
        texts, n = part.column(part.schema.get_field_index("text")), part.num_rows
        yield part, *(label(texts, known, penalty) if known.langs else (np.full(n, -1), np.zeros(n), pa.array([[]] * n, pa.list_(SPAN))))


def identify(docs: DataFrame, profiles: Profiles, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of every text in ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id, lang_pred (the language of most of the text), score (its share of the
    letters, 0 to 1) and spans (language, number of the first word, number of words). A text
    that is null or has no letter gets ``und``, score 0 and no spans, as do all if no
    language was learned. An empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.langs, UNKNOWN], pa.string())
        for part, lang, score, spans in (x for b in batches for x in labelled(b, shared.value, penalty)):
            yield pa.record_batch({"doc_id": part.column(0), "lang_pred": names.take(pa.array(lang % len(names))),
                                   "score": pa.array(score), "spans": spans})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,word:int,words:int>>")


def keep_identified(docs: DataFrame, profiles: Profiles, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Those rows of ``docs``, with all columns, whose text has a language by :func:`identify`.

    Each row is judged by itself, so ids may be missing or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, lang, _, _ in (x for b in batches for x in labelled(b, shared.value, penalty)):
            yield part.filter(pa.array(lang >= 0))

    return docs.mapInArrow(run, docs.schema)
