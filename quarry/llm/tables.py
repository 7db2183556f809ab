"""Joins with small tables that are broadcast up to a measured size, and ids that tell all rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.tables import written

#: A key column of so many rows is small enough to send to every executor (about 16 MB).
BROADCAST_KEYS = 1_000_000


def small_side(table: DataFrame, rows: int = BROADCAST_KEYS) -> DataFrame:
    """``table``, a written one, to be broadcast in a join if it has at most so many rows."""
    return F.broadcast(table) if table.count() <= rows else table


def keep_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``keys``, a written table of distinct keys.

    Few keys are broadcast, so that ``df`` isn't shuffled; beyond ``BROADCAST_KEYS`` both
    sides are.
    """
    return df.join(small_side(keys), column, "left_semi")


def drop_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` doesn't occur in ``keys``; as ``keep_keys``."""
    return df.join(small_side(keys), column, "left_anti")


def with_distinct_ids(docs: DataFrame) -> tuple[DataFrame, bool]:
    """``docs`` with a column ``row_id``: its doc_id, or a number made from doc_id and text where that is missing or repeated.

    So only rows equal in both share a ``row_id``. Also returns whether there are any such
    rows. The number is negative and always the same for a row.
    """
    again = written(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_again")), "repeated-ids")
    if again.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id")), False
    marked = docs.join(small_side(again), docs["doc_id"].eqNullSafe(F.col("_again")), "left_semi")
    others = docs.join(small_side(again), docs["doc_id"].eqNullSafe(F.col("_again")), "left_anti")
    made = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-1 << 63))
    return others.withColumn("row_id", F.col("doc_id")).unionAll(marked.withColumn("row_id", made)), True
