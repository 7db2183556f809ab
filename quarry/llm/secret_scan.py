"""Finds credentials in texts: known forms by pattern, unknown ones by their randomness.

Three patterns catch assignments (``token = ...``), access key identifiers and long hex
strings. Every other long run of key characters faces a battery of tests on the symbols
of its inferred encoding (hex, base32, alphanumeric or base64):

* chi-squared uniformity: is the run more even than ordinary identifiers of its length
  would be? The null distribution is the non-central chi-squared one of a peaked
  alphabet, so a short run cannot look random by chance;
* a runs test around the middle of the alphabet and a lag-one serial correlation, which
  reject counters, repeated groups and sorted sequences.

The Benjamini-Hochberg procedure then bounds the share of ordinary identifiers among those
reported. It goes over the tested runs of similar length in one text, as many short names,
which the tests can hardly tell from keys, would else hide a long key.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{32,}")
#: An equals sign belongs to a run only as padding at its end; elsewhere it parts a name from its value.
_LONG = re.compile("[A-Za-z0-9+/_-]{18,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

#: Encodings from the narrowest: their symbols in order, and how much more often than in
#: random strings two symbols of an ordinary identifier are equal.
_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (("hex", _DIGITS + "abcdef", 1.6), ("hex", _DIGITS + "ABCDEF", 1.6), ("base32", _UPPER + "234567", 2.0),
             ("alphanumeric", _UPPER + _UPPER.lower() + _DIGITS, 3.0),
             ("base64", _UPPER + _UPPER.lower() + _DIGITS + "+/", 3.0),
             ("base64url", _UPPER + _UPPER.lower() + _DIGITS + "-_", 3.0))
_INDEX = [(name, {c: i for i, c in enumerate(symbols)}, peak) for name, symbols, peak in ENCODINGS]


def _normal_tail(z: float) -> float:
    """Probability that a standard normal value is below z."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def plainness(run: str) -> float | None:
    """P-value of the claim that ``run`` is an ordinary identifier; small for random strings.

    None if there is nothing to test, as no encoding fits or the run has no letters or nothing
    else; 1.0 if the runs test or the serial correlation shows an order that random strings lack.
    """
    run = run.rstrip("=")
    fitting = next(((index, peak) for _, index, peak in _INDEX if all(c in index for c in run)), None)
    if fitting is None or run.isalpha() or run.lower() == run.upper():
        return None
    index, peak = fitting
    n, size = len(run), len(index)
    expected = n / size
    chi = sum(c * c for c in Counter(run).values()) / expected - n
    free, shift = size - 1, n * (peak - 1)
    p = _normal_tail((chi - free - shift) / math.sqrt(2 * (free + 2 * shift)))
    x = [index[c] - (size - 1) / 2 for c in run]
    high = [v > 0 for v in x]
    above = sum(high)
    below = n - above
    if not above or not below:
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * above * below / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    centre = sum(x) / n
    energy = sum((v - centre) ** 2 for v in x)
    serial = sum((a - centre) * (b - centre) for a, b in zip(x, x[1:])) / energy * math.sqrt(n) if energy else 9.0
    return p if abs(runs - mean) / spread < 3.3 and abs(serial) < 3.3 else 1.0


def discoveries(p_values: list[float], rate: float) -> list[bool]:
    """Benjamini-Hochberg: which of the tests to believe at a false-discovery rate."""
    ranked = sorted(p_values)
    cut = max((p for i, p in enumerate(ranked, 1) if p <= rate * i / len(ranked)), default=-1.0)
    return [p <= cut for p in p_values]


def secret_spans(text: str | None, rate: float = 0.01) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets of a text in code points, by start and then by kind."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    runs = [r for r in _LONG.finditer(text) if len(r[0]) >= 20]
    found += [(m.start(), 2, m.end()) for r in runs for m in _HEX.finditer(text, r.start(), r.end())]
    runs = [r for r in runs if not any(s < r.end() and r.start() < e for s, _, e in found)]
    alike: dict[int, list[tuple[float, int, int]]] = {}
    for r in runs:
        if (p := plainness(r[0])) is not None:
            alike.setdefault(int(2 * math.log2(len(r[0]))), []).append((p, r.start(), r.end()))
    for tests in alike.values():
        found += [(s, 3, e) for (_, s, e), real in zip(tests, discoveries([p for p, _, _ in tests], rate)) if real]
    return [(s, KINDS[k], e) for s, k, e in sorted(found)]


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Secrets of every text in ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id and ``spans``, an array of kind, start and end (code points, end
    exclusive), one row per input row. Null and empty texts have none. Spans of different
    kinds may overlap, but a ``random`` one never overlaps another.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [[{"kind": k, "start": s, "end": e} for s, k, e in secret_spans(t.as_py(), rate)]
                     for t in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, kind)})

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS_TYPE}")


def redact(text: str | None, rate: float = 0.01) -> str | None:
    """The text with each secret replaced by ``[secret]``; overlapping ones by a single mark."""
    out, done, open_end = [], 0, -1
    for start, _, end in secret_spans(text, rate):
        if start >= open_end:
            out += [text[done:start], "[secret]"]
        done = open_end = max(open_end, end)
    return "".join([*out, text[done:]]) if out else text


def redact_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``docs`` with the secrets in column text replaced; all rows and columns stay."""
    @F.pandas_udf("string")
    def clean(text):
        return text.map(lambda t: redact(t, rate), na_action="ignore")

    return docs.withColumn("text", clean("text"))
