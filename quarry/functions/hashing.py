"""Portable, repeatable randomness derived from MD5.

``h(s)`` is the integer value of the first 8 hex digits of MD5 of the UTF-8 string
``s``: a uniform 32-bit number that any engine can recompute, so samples, splits,
feature slots and hyperplanes are reproducible everywhere and independent of
partitioning.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def h32(s: Column | str) -> Column:
    """h(s) as a bigint column."""
    col = F.col(s) if isinstance(s, str) else s
    return F.conv(F.substring(F.md5(col.cast("string")), 1, 8), 16, 10).cast("bigint")


def h32_py(s: str) -> int:
    """h(s) computed in Python, for model-sized values built on the driver."""
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def keyed_fraction(salt: str, seed: int, key: Column | str, fraction: float) -> Column:
    """True when ``h(salt:seed:key) < fraction * 2^32``: a repeatable Bernoulli draw per key."""
    col = F.col(key) if isinstance(key, str) else key
    label = F.concat(F.lit(f"{salt}:{seed}:"), col.cast("string"))
    return h32(label) < F.lit(fraction * TWO_POW_32)


def slot(token: Column, num_slots: int) -> Column:
    """Feature slot of a token: ``h(token) mod num_slots`` as an int."""
    return F.pmod(h32(token), F.lit(num_slots)).cast("int")
