"""Token counts of texts under a byte-fallback BPE vocabulary, without producing identifiers.

A text is a row of characters that are merged pairwise: the adjacent pair whose joined
piece ranks lowest goes first, the leftmost on ties. The pairs wait in a heap and the
symbols in a linked list, so n characters cost O(n log n) even without any space. The
count is the number of initial symbols minus the merges made; a character outside the
vocabulary counts one token for each of its UTF-8 bytes.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPACE = "▁"
#: Distinct words remembered by a Python worker; a full memory is emptied, never trusted to be complete.
REMEMBERED_WORDS = 1 << 20
_SEGMENTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def piece_ranks(model_path: str) -> dict[str, int]:
    """Rank of every mergeable piece of a sentencepiece BPE model, best first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [(-model.get_score(i), model.id_to_piece(i)) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: rank for rank, (_, piece) in enumerate(sorted(pieces))}


def merge_count(text: str, ranks: dict[str, int]) -> int:
    """Tokens of ``text`` (spaces already written as ``SPACE``)."""
    n = len(text)
    end = list(range(1, n + 1))      # where the symbol that starts here ends; 0 once it is swallowed
    before = list(range(-1, n - 1))  # start of the symbol to the left
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(text[i:i + 2])) is not None]
    heapify(heap)
    merges = 0
    while heap:
        _, left, stop = heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two symbols has changed since
        merges += 1
        end[left], end[middle] = stop, 0
        if stop < n:
            before[stop] = left
            if (rank := ranks.get(text[left:end[stop]])) is not None:
                heappush(heap, (rank, left, end[stop]))
        if (prior := before[left]) >= 0 and (rank := ranks.get(text[prior:stop])) is not None:
            heappush(heap, (rank, prior, stop))
    unknown = 0 if text.isascii() else sum(len(c.encode()) - 1 for c in text if c not in ranks)
    return n - merges + unknown


class WordCounts(dict):
    """Remembers the token counts of words, which repeat far more often than they are new.

    A key is what stands between two spaces; its count includes the space before it.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        #: Merges stay inside a word if no piece has a space after another character.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in ranks)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = merge_count(SPACE + word, self.ranks)
        if len(word) < 100:
            self[word] = count
        return count

    def of_text(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word:
            return merge_count(SPACE + text.replace(" ", SPACE), self.ranks)
        if SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return sum(map(self.__getitem__, text.split(" ")))
        segments = _SEGMENTS.findall(SPACE + text.replace(" ", SPACE))
        return sum(self[s[1:]] if s[0] == SPACE else merge_count(s, self.ranks) for s in segments)


_known: dict[str, WordCounts] = {}


def remembered(ranks: dict[str, int], name: str) -> WordCounts:
    """The memory of this Python worker for one vocabulary, kept from task to task."""
    if name not in _known:
        _known.clear()
        _known[name] = WordCounts(ranks)
    return _known[name]


def count_tokens(docs: DataFrame, ranks: dict[str, int], token_limit: int = 4096) -> DataFrame:
    """Token count of every text in ``docs`` (columns doc_id and text; others are ignored).

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``token_limit``
    tokens), one row per input row. A null or empty text has no bytes and no tokens; an
    empty table gives an empty result.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = remembered(shared.value, name)
        for batch in batches:
            text = batch.column(1)
            tokens = [known.of_text(t.as_py()) for t in text]
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_bytes": pc.fill_null(pc.cast(pc.binary_length(text), pa.int64()), 0),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([t > token_limit for t in tokens], pa.bool_())})

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
