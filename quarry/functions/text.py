"""Text normalisation and the two tokenizers.

Two tokenizers exist on purpose:

* **clean tokens** feed the exact-vocabulary TF-IDF job: lower-case, delete every
  character outside ``[a-z0-9 ]`` (accents, punctuation, tabs and line breaks vanish,
  so words around a line break fuse), split at each space, drop empty pieces;
* **whitespace tokens** feed the hashed features of the rating model: lower-case and
  split at every single ASCII white-space character, keeping punctuation and inner
  empty tokens but dropping trailing ones.

Lower-casing uses the JVM's full Unicode case mapping (``İ`` becomes ``i`` plus a
combining dot, a final ``Σ`` becomes ``ς``). All of it stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted by the clean tokenizer: everything outside a-z, 0-9 and space.
CLEAN_STRIP_PATTERN = "[^a-z0-9 ]"

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
ASCII_WHITESPACE_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def clean_tokens(text: Column, strip_pattern: str = CLEAN_STRIP_PATTERN) -> Column:
    """Array of clean tokens of ``text``; NULL text gives NULL (no tokens)."""
    cleaned = F.regexp_replace(F.lower(text), strip_pattern, "")
    return F.filter(F.split(cleaned, " ", -1), lambda t: t != "")


def whitespace_tokens(text: Column) -> Column:
    """Array of lower-cased whitespace tokens, as a ``String.split`` on ``\\s`` gives them.

    Runs of white space give empty tokens between them, trailing empty tokens are
    dropped and an empty text gives one empty token. NULL text gives NULL.
    """
    low = F.lower(text)
    trimmed = F.regexp_replace(low, ASCII_WHITESPACE_CLASS + "+$", "")
    return (F.when(low == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ASCII_WHITESPACE_CLASS, -1)))


def counted(items: Column) -> Column:
    """Each different item of an array with how often it is there, as ``array<struct<item, count>>`` in the order of the items.

    Counts inside the row: in the sorted array equal items stand together, and a count is the
    way from the end of one run to the next. NULL gives NULL; the items must not be NULL.
    """
    # a lambda's argument is computed once, an expression that is repeated inside another lambda once for each item
    once = lambda value, use: F.get(F.transform(F.array(value), use), 0)
    ends = lambda run: F.filter(F.transform(run, lambda item, i: F.struct(item.alias("item"), i.alias("at"))),
                                lambda e: ~e["item"].eqNullSafe(F.get(run, e["at"] + 1)))
    counts = lambda found: F.transform(found, lambda e, i: F.struct(
        e["item"].alias("item"), (e["at"] - F.coalesce(F.get(found, i - 1)["at"], F.lit(-1))).cast("bigint").alias("count")))
    return once(F.sort_array(items), lambda run: once(ends(run), counts))


def normalise_whitespace(text: Column) -> Column:
    """Lower-case, collapse each run of white space to one space and trim the ends."""
    collapsed = F.regexp_replace(F.lower(text), ASCII_WHITESPACE_CLASS + "+", " ")
    return F.btrim(collapsed, F.lit(" "))


def split_list(text: Column, sep: str = ";", trim: bool = False, drop_empty: bool = False) -> Column:
    """Split a delimited list field into an array, optionally trimming and dropping empties.

    ``sep`` is a literal separator. Trimming removes spaces at both ends of each piece.
    """
    pieces = F.split(text, _regex_literal(sep), -1)
    if trim:
        pieces = F.transform(pieces, lambda t: F.btrim(t, F.lit(" ")))
    if drop_empty:
        pieces = F.filter(pieces, lambda t: t != "")
    return pieces


def smooth_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    return F.log((n_docs.cast("double") + 1.0) / (doc_freq.cast("double") + 1.0))


def _regex_literal(sep: str) -> str:
    specials = set("\\^$.|?*+()[]{}")
    return "".join("\\" + c if c in specials else c for c in sep)
