"""Connected components of a link table, by alternating star contractions.

Each pass moves the links of every node to the smallest node that it sees (Kiveris et
al., Connected Components in MapReduce and Beyond, SoCC 2014). The number of links never
grows, and a chain shortens geometrically, so few passes are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.tables import written


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("hi", "lo"), F.lit(1 << 31)))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (long columns a and b; direction and repeats don't matter).

    Returns node and component, the smallest node reachable. Nodes linked only with
    themselves are left out; no links give an empty result.
    """
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                    .distinct(), "links")
    state = _state(stars)
    while state[0]:
        both = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
        large = large.distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")),
                              F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("x")).select("x.*")
        stars = written(small.where("hi <> lo").distinct(), "links")
        if (now := _state(stars)) == state:
            break
        state = now
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        stars.select("lo", "lo").distinct().toDF("node", "component"))
