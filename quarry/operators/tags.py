"""Popularity queries over a table whose rows carry a delimited list of tags.

Column names are parameters, so the operators fit any tagged catalogue. Tag lists
are split with built-in expressions and exploded; counts aggregate partially per
task, so a tag carried by a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_list
from quarry.operators.rows import top_k, top_k_per_group


def explode_tags(df: DataFrame, tags: str, keep: list[str], sep: str = ";", trim: bool = False,
                 drop_empty: bool = True, distinct_per_row: bool = False,
                 with_position: bool = False) -> DataFrame:
    """One row per tag of each row, beside the ``keep`` columns. A NULL list gives no row."""
    arr = split_list(F.col(tags), sep, trim=trim, drop_empty=drop_empty)
    if distinct_per_row:
        arr = F.array_distinct(arr)
    if with_position:
        return df.select(*keep, F.posexplode(arr).alias("position", "tag")) \
                 .withColumn("position", F.col("position").cast("int"))
    return df.select(*keep, F.explode(arr).alias("tag"))


def tag_counts(df: DataFrame, tags: str, sep: str = ";", trim: bool = False) -> DataFrame:
    """Occurrences of every non-empty tag over all rows: ``tag, tag_count``."""
    exploded = explode_tags(df, tags, [], sep=sep, trim=trim, drop_empty=True)
    return exploded.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"))


def top_tags(df: DataFrame, tags: str, k: int = 10, sep: str = ";", trim: bool = False) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag ascending: ``rank, tag, tag_count``."""
    counts = tag_counts(df, tags, sep, trim)
    ranked = top_k(counts, [F.col("tag_count").desc(), F.col("tag").asc()], k)
    return ranked.select("rank", "tag", "tag_count")


def rows_at_max(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals its largest non-NULL value; ties all kept."""
    top = df.agg(F.max(metric).alias("_top"))
    return df.where(F.col(metric) == top.scalar())


def items_with_any_tag(df: DataFrame, tags: str, chosen: DataFrame, sep: str = ";",
                       trim: bool = False) -> DataFrame:
    """Rows carrying at least one tag listed in ``chosen`` (column ``tag``), each once.

    ``chosen`` is a short list (a top-k result); it enters the filter as a scalar
    subquery holding its tags, so the catalogue is scanned once and never shuffled.
    """
    wanted = chosen.agg(F.collect_list("tag")).scalar()
    arr = split_list(F.col(tags), sep, trim=trim, drop_empty=True)
    return df.where(F.arrays_overlap(arr, wanted))


def tag_popularity(df: DataFrame, tags: str, item: str, metrics: list[str], sep: str = ";") -> DataFrame:
    """Per trimmed, non-empty tag: distinct items carrying it and the sums of ``metrics``.

    ``df`` must hold one row per item. A tag listed twice for one item counts once
    (duplicates are removed inside each row, so no extra shuffle is needed).
    """
    exploded = explode_tags(df, tags, [item] + metrics, sep=sep, trim=True,
                            drop_empty=True, distinct_per_row=True)
    aggs = [F.count(F.lit(1)).alias("items")]
    aggs += [F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(f"total_{m}") for m in metrics]
    return exploded.groupBy("tag").agg(*aggs)


def top_items_per_tag(df: DataFrame, tags: str, item: str, keep: list[str], metric: str, k: int = 3,
                      sep: str = ";") -> DataFrame:
    """For every trimmed, non-empty tag, the ``k`` items with the largest non-NULL ``metric``.

    Ties go to the smaller item key. ``df`` must hold one row per item.
    """
    exploded = explode_tags(df.where(F.col(metric).isNotNull()), tags, [item] + keep + [metric],
                            sep=sep, trim=True, drop_empty=True, distinct_per_row=True)
    return top_k_per_group(exploded, ["tag"], [F.col(metric).desc(), F.col(item).asc()], k)


def related_tags(df: DataFrame, tags: str, sep: str = ";") -> DataFrame:
    """For every two trimmed, non-empty tags that a row carries together, how similar their sets of rows are.

    Returns ``tag_a, tag_b, items_a, items_b, items_both`` and the cosine ``similarity``,
    with ``tag_a`` before ``tag_b``. ``df`` must hold one row per item. Equal tag lists are
    counted before they are taken apart, so common ones give their pairs once.
    """
    arr = F.array_sort(F.array_distinct(split_list(F.col(tags), sep, trim=True, drop_empty=True)))
    lists = df.where(F.col(tags).isNotNull()).groupBy(arr.alias("tags")).agg(F.count(F.lit(1)).alias("n"))
    items = lists.select(F.explode("tags").alias("tag"), "n").groupBy("tag").agg(F.sum("n").alias("items"))
    pairs = (lists.select("n", "tags", F.posexplode("tags").alias("at", "tag_a"))
             .select("n", "tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
             .groupBy("tag_a", "tag_b").agg(F.sum("n").alias("items_both")))
    return (pairs.join(items.select(F.col("tag").alias("tag_a"), F.col("items").alias("items_a")), "tag_a")
            .join(items.select(F.col("tag").alias("tag_b"), F.col("items").alias("items_b")), "tag_b")
            .select("tag_a", "tag_b", "items_a", "items_b", "items_both",
                    (F.col("items_both") / F.sqrt(F.col("items_a").cast("double") * F.col("items_b"))).alias("similarity")))
