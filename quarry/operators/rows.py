"""Row-level operators: deduplication, dense row numbers, keyed samples and splits, top-k.

None of these sends data rows through one task or the driver. Row numbers use a
range-partitioned sort plus per-partition offsets; samples and splits are hash
draws per key, so they do not depend on partitioning or file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import TWO_POW_32, h32, keyed_fraction
from quarry.tables import written


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are identical copies.

    Shuffles on the key only once; later aggregations keyed by a superset of ``keys``
    reuse the resulting hash partitioning without another exchange.
    """
    return df.dropDuplicates(list(keys))


def with_row_number(df: DataFrame, order_by: Sequence[str], name: str = "row_number",
                    partitions: int | None = None) -> DataFrame:
    """Add dense, repeatable 1-based row numbers in the order of ``order_by``.

    ``order_by`` must be a total order (unique). The rows are range-partitioned, sorted
    and written once; each row's number is its partition's offset (the row counts of all
    earlier partitions) plus its position inside the partition. Counting and numbering
    read that one table. Two plans of the same exchange would each sample range bounds of
    their own and disagree. Only the per-partition counts meet in one small window.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = written(df.repartitionByRange(n, *order_by)
                      .sortWithinPartitions(*order_by)
                      .withColumn("_part", F.spark_partition_id())
                      .withColumn("_mono", F.monotonically_increasing_id()), "ordered-rows")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                          F.min("_mono").alias("_first"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(running), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
    return (numbered
            .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_mono", "_offset", "_first"))


def ordered_split(df: DataFrame, order_by: Sequence[str], fraction: float = 0.8,
                  name: str = "split") -> DataFrame:
    """Label the first ``floor(fraction * n)`` rows in ``order_by`` order 'train', the rest 'test'."""
    numbered = with_row_number(df, order_by, "_rn")
    cut = F.floor(F.lit(fraction) * numbered.agg(F.count(F.lit(1))).scalar())
    return (numbered
            .withColumn(name, F.when(F.col("_rn") <= cut, F.lit("train")).otherwise(F.lit("test")))
            .drop("_rn"))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int, salt: str = "sample") -> DataFrame:
    """Rows whose ``h(salt:seed:key)`` falls below ``fraction * 2^32``: a repeatable sample."""
    return df.where(keyed_fraction(salt, seed, key, fraction))


def keyed_split(df: DataFrame, key: str, weights: Sequence[float], seed: int,
                labels: Sequence[str] = ("train", "test"), salt: str = "split",
                name: str = "split") -> DataFrame:
    """Label each row by which cumulative weight range its ``h(salt:seed:key)`` falls in.

    Parts are disjoint and together hold every row, whatever the partitioning.
    """
    total = float(sum(weights))
    label = F.concat(F.lit(f"{salt}:{seed}:"), F.col(key).cast("string"))
    hv = h32(label)
    expr = None
    acc = 0.0
    for w, lab in zip(weights[:-1], labels[:-1]):
        acc += w / total
        cond = hv < F.lit(acc * TWO_POW_32)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    last = F.lit(labels[len(weights) - 1])
    return df.withColumn(name, last if expr is None else expr.otherwise(last))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which should be total), numbered from 1.

    Sort and limit stay adjacent so Spark plans a partial top-k per task
    (``TakeOrderedAndProject``) instead of a global sort.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # At most k rows remain, so numbering them in one window is cheap.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark insert a partial per-task group limit
    before the shuffle, so a hot group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def head_tail(df: DataFrame, group: Sequence[str], order: Sequence[str], n: int,
              position_col: str = "position") -> DataFrame:
    """First ``n`` and last ``n`` rows of every group, labelled 'head' and 'tail'."""
    asc = [F.col(c).asc() for c in order]
    desc = [F.col(c).desc() for c in order]
    head = top_k_per_group(df, group, asc, n, "_r").drop("_r").withColumn(position_col, F.lit("head"))
    tail = top_k_per_group(df, group, desc, n, "_r").drop("_r").withColumn(position_col, F.lit("tail"))
    return head.unionByName(tail)
