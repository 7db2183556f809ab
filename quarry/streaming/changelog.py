"""A table of current rows by key, kept as a log of changes by a stream.

Every micro-batch writes only the rows that it changed. From time to time the log is
compacted: the newest row of each key goes into one new table, and older entries are no longer
read. An entry counts once its line in the log is there, which is written after its rows; so an
interrupted write is never seen, and a batch that runs again just adds another entry of the
same rows. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _add(rows: DataFrame, path: str, kind: str, batch: int) -> None:
    place = f"{kind}/{batch:012d}-{uuid.uuid4().hex[:8]}"
    rows.withColumn("_batch", F.lit(batch).cast("long")).write.parquet(f"{path}/{place}")
    rows.sparkSession.createDataFrame([(kind, batch, place)], "kind string, batch long, place string").coalesce(1).write.mode("append").parquet(f"{path}/log")


def _newest_rows(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """The newest row of each key, with ``_batch``; only of batches up to ``before``, if given."""
    log = [r for r in spark.read.parquet(f"{path}/log").collect() if before is None or r["batch"] <= before]  # one row per batch
    start = max((r["batch"] for r in log if r["kind"] == "compacted"), default=-1)
    entries = {(r["kind"], r["batch"]): r["place"] for r in log
               if r["batch"] > start or r["batch"] == start and r["kind"] == "compacted"}
    rows = spark.read.parquet(*(f"{path}/{place}" for place in entries.values()))
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*(c for c in rows.columns if c not in keys)), "_batch").alias("_row")).select(*keys, "_row.*")


def keep_changes(path: str, keys: Sequence[str], compact_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A sink for ``foreachBatch`` of a stream in update mode, whose rows replace earlier ones of equal ``keys`` (never null)."""
    def write(batch: DataFrame, number: int) -> None:
        _add(batch, path, "changes", number)
        if (number + 1) % compact_every == 0:
            _add(_newest_rows(batch.sparkSession, path, keys, number).drop("_batch"), path, "compacted", number)
    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table that :func:`keep_changes` keeps at ``path``, one row for each of the ``keys``."""
    return _newest_rows(spark, path, keys).drop("_batch")
