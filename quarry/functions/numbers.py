"""Strict parsing of numbers written as text.

A number is an optional sign, then digits with an optional fraction (or a bare
fraction), then an optional exponent; it must be finite. Anything else, such as
``NA``, ``1,299.00``, ``$15.00`` or ``12..5``, is not a number and yields NULL, so
callers can route it to a quarantine table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal literal accepted as a number: sign, digits[.digits] or .digits, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Integer count, optionally written with a zero fraction such as 123.0.
COUNT_PATTERN = r"^[+-]?[0-9]+$"
COUNT_WITH_ZERO_FRACTION_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"

# Characters stripped from both ends of a number field.
EDGE_BLANKS = " \t\r"


def strip_edges(col: Column, chars: str = EDGE_BLANKS) -> Column:
    """Remove the given characters from both ends of a string."""
    return F.btrim(col, F.lit(chars))


def parse_number(text: Column, strip: str = EDGE_BLANKS) -> Column:
    """The double value of ``text`` when it is a finite number, else NULL."""
    s = strip_edges(text, strip)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(is_finite(value), value)


def is_finite(value: Column) -> Column:
    """True for a non-NULL double that is neither NaN nor infinite."""
    return (value.isNotNull() & ~F.isnan(value)
            & (value < F.lit(float("inf"))) & (value > F.lit(float("-inf"))))


def parse_count(text: Column, allow_zero_fraction: bool = False) -> Column:
    """A bigint count written as sign and digits (optionally ``.0``), else NULL."""
    pattern = COUNT_WITH_ZERO_FRACTION_PATTERN if allow_zero_fraction else COUNT_PATTERN
    digits = F.regexp_replace(text, r"\.0*$", "") if allow_zero_fraction else text
    return F.when(text.rlike(pattern), digits.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """``true`` or ``false`` in any letter case, else NULL."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
