"""Mixes the documents of several sources by weight, each source repeated a few times at most.

The sources share the corpus's words by capped water-filling: a source whose share would
repeat it too often is clamped at that many epochs, and what it leaves over is dealt to the
others by weight, until no source is above its cap. A source then gives whole repetitions
of all its documents and, for the fraction that remains, a seeded part of them: those whose
random draw lies below a cut. The cut is found digit by digit from sums per range of draws,
so no source is ever sorted or gathered, however large it is. The one document on the cut is
taken in part, which brings every source to its target within a word.

Everything runs on DataFrame functions, and sums are whole numbers, so the same input gives
the same mix on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import small_side
from quarry.tables import written

WORD = r"[^\x20\x09-\x0D]+"
#: Bits of a document's random draw, and how many of them one pass settles.
DRAW_BITS, PASS_BITS = 60, 10
#: Sources whose plan is sent to every executor (about 20 MB); more are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def measure(docs: DataFrame, seed: int = 1337) -> DataFrame:
    """doc_id, source and text of ``docs`` with ``size``, the number of words, and a random ``draw`` that hangs on doc_id and seed.

    A null text has no words; other columns are left out.
    """
    return docs.select(
        "doc_id", "source", "text", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS).alias("draw"))


def with_plan(rows: DataFrame, plan: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` beside the row of ``plan`` for their source; null is a source like any other."""
    plan = plan.withColumnRenamed("source", "_source")
    return rows.join(small_side(plan, BROADCAST_SOURCES), rows["source"].eqNullSafe(F.col("_source")), how).drop("_source")


def water_level(sources: DataFrame, epochs: int) -> float:
    """Words per unit of weight at which the targets add up to all words (``sources``: source_size and weight).

    Each pass clamps the sources that the level of the last one lifts above their cap; it
    is infinite if all are clamped.
    """
    level = 0.0
    while True:
        cap = F.col("source_size") * epochs
        clamped = cap <= F.col("weight") * level
        total, fixed, weight = sources.agg(F.sum("source_size"), F.sum(F.when(clamped, cap).otherwise(0)),
                                           F.sum(F.when(~clamped, F.col("weight")).otherwise(0))).first()
        if not weight:
            return float("inf")
        if (higher := (total - fixed) / weight) <= level:
            return level
        level = higher


def plan_sources(rows: DataFrame, weights: DataFrame, epochs: int = 3) -> DataFrame:
    """What the mix takes of each source, as a written table.

    ``rows`` has the columns source, size and draw of :func:`measure`, best as a written
    table, and ``weights`` a whole number ``weight`` for each source (0 where it is missing).
    Returns source, source_size, target (words), epochs_whole (repetitions of all documents),
    and for one more repetition of some: documents with a draw below ``cut`` are taken whole,
    those up to ``cut_end`` share ``cut_words`` of their ``cut_size`` words. Sources without a
    word have nulls there.
    """
    sizes = written(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    sources = written(with_plan(sizes, written(weights.select("source", "weight"), "weights"), "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0)).cast("long")), "sources")
    level = F.lit(water_level(sources, epochs))
    cap = F.col("source_size") * epochs
    target = F.when(F.col("weight") == 0, 0.0).otherwise(F.least(cap.cast("double"), F.col("weight") * level))
    goal = F.least(F.round("target").cast("long"), cap)
    sources = sources.withColumn("target", target).withColumn("goal", goal)
    full = sources.where("source_size > 0").select("source", F.expr("goal % nullif(source_size, 0)").alias("cut_words"))
    cuts = written(full.withColumn("range", F.lit(0).cast("long")), "cuts")
    for shift in range(DRAW_BITS - PASS_BITS, -1, -PASS_BITS):
        inside = with_plan(rows.select("source", "size", "draw"), cuts).where(F.shiftright("draw", shift + PASS_BITS) == F.col("range"))
        ranges = inside.groupBy("source", "cut_words", F.shiftright("draw", shift).alias("range")).agg(
            F.sum("size").alias("cut_size"), F.min("draw").alias("cut"), F.max("draw").alias("cut_end"))
        before = F.coalesce(F.sum("cut_size").over(  # of at most 2^PASS_BITS rows
            Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.col("cut_words") - F.col("before")
        cuts = written(ranges.withColumn("before", before).where((rest >= 0) & (rest < F.col("cut_size")))
                       .withColumn("cut_words", rest).drop("before"), "cuts")
        if cuts.where("cut < cut_end").isEmpty():
            break
    return written(with_plan(sources, cuts.drop("range"), "left").select(
        "source", "source_size", "target", F.expr("goal div nullif(source_size, 0)").alias("epochs_whole"), "cut", "cut_end", "cut_words", "cut_size"), "plan")


def take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of :func:`measure` with source_size and target of their source and ``taken``, the words that the mix takes of them.

    ``taken`` counts repetitions; all of a source add up to its target, rounded, up to one word for each
    row on the cut. A row without words gives none.
    """
    some = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(
        F.col("draw") <= F.col("cut_end"), F.expr("size * cut_words div cut_size")).otherwise(0)
    taken = F.coalesce(F.col("size") * F.col("epochs_whole") + some, F.lit(0)).cast("long")
    return with_plan(rows, plan, "left").withColumn("taken", taken).drop("epochs_whole", "cut", "cut_end", "cut_words", "cut_size")


def mixed_texts(docs: DataFrame, plan: DataFrame, seed: int = 1337) -> DataFrame:
    """The mix itself: doc_id, source, epoch (from 1) and text, a row for each repetition of a document.

    The document on a source's cut ends after the words that are taken of it. ``seed`` must be
    that of the rows from which ``plan`` was made. Documents without words are left out.
    """
    rows = take(measure(docs, seed), plan).where("taken > 0")
    epochs = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("epoch") - 1) * F.col("size")
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), left.cast("int")), "")
    return epochs.select("doc_id", "source", "epoch", F.when(left < F.col("size"), head).otherwise(F.col("text")).alias("text"))
