"""Joins the lines of CSV files whose quoted fields hold line breaks, without reading a file in one task.

Whether a line begins a record depends on all quotes before it. But what a line does to that
state is known from the line alone: it settles the state, keeps it or flips it. Such steps can
be put together in any grouping, so the lines of a file are dealt into blocks, each block is
summed up as one step, and running over the few blocks tells every block in which state it
begins. A record that goes on into the next block finds its first line the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.rows import with_row_number
from quarry.sources.delimited import ends_in_quotes, quoted_fields, strip_one_cr
from quarry.tables import written

#: Lines in a block.
BLOCK = 50_000


def run_steps(steps: DataFrame, group: Sequence[str], order: str) -> DataFrame:
    """Add the steps up to each row, in ``order`` within its group, as ``known`` and ``odd``.

    A row settles the state to ``settled`` or, where that is null, flips it if ``flip`` is 1.
    ``known`` is the state behind the row if any row settled it, else null; then ``odd`` tells
    whether the state before the group is flipped.
    """
    upto = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("_flips", F.sum("flip").over(upto))
    last = F.last(F.when(F.col("settled").isNotNull(), F.struct("settled", "_flips")), ignorenulls=True).over(upto)
    steps = steps.withColumn("_last", last)
    since = (F.col("_flips") - F.coalesce("_last._flips", F.lit(0))) % 2 == 1
    return steps.withColumn("known", F.col("_last.settled") != since).withColumn("odd", since).drop("_flips", "_last")


def join_wrapped_lines(lines: DataFrame, file: str, order: Sequence[str], line: str = "line",
                       always_begins: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per CSV record: the columns of its first line, ``record`` (its lines joined by line feeds) and ``open_quote``.

    ``order`` sorts the lines of a ``file`` and has no ties. One trailing carriage return of each line
    is removed. A record ends at the first line end outside quotes. ``always_begins`` may name
    lines that start a record anyway, so that one whose quote was never closed loses no
    others; ``open_quote`` tells that a record ended inside quotes. Null lines are left out.
    """
    text = F.col("_text")
    staged = lines.where(F.col(line).isNotNull()).withColumn("_text", strip_one_cr(F.col(line)))
    begins = F.coalesce(always_begins(text), F.lit(False)) if always_begins else F.lit(False)
    outside, inside = ends_in_quotes(text), ends_in_quotes(F.concat(F.lit('"'), text))
    staged = staged.withColumn("_begins", begins).withColumn("_outside", outside).withColumn("_inside", inside)
    staged = staged.withColumn("settled", F.when(F.col("_begins") | (F.col("_outside") == F.col("_inside")), F.col("_outside")))
    staged = staged.withColumn("flip", (F.col("settled").isNull() & F.col("_outside")).cast("int")).drop("_outside", "_inside")
    rows = with_row_number(staged, [file, *order], "_row").withColumn("_block", F.expr(f"_row div {BLOCK}"))
    rows = run_steps(rows, [file, "_block"], "_row").drop("settled", "flip")

    blocks = rows.groupBy(file, "_block").agg(F.max_by(F.struct("known", "odd"), "_row").alias("s"))
    blocks = run_steps(blocks.select(file, "_block", F.col("s.known").alias("settled"), F.col("s.odd").cast("int").alias("flip")), [file], "_block")
    before = Window.partitionBy(file).orderBy("_block")
    blocks = written(blocks.select(file, "_block", F.lag(F.coalesce("known", "odd"), 1, False).over(before).alias("_state")), "block-states")

    within = Window.partitionBy(file, "_block").orderBy("_row")
    state = F.coalesce(F.lag("known").over(within), F.col("_state") != F.lag("odd", 1, False).over(within))
    rows = rows.join(blocks, [file, "_block"]).withColumn("_first", F.when(F.col("_begins") | ~state, F.col("_row")))
    rows = written(rows.drop("known", "odd", "_state", "_begins"), "record-starts")
    firsts = rows.groupBy(file, "_block").agg(F.max("_first").alias("_first"))
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(firsts.select(file, "_block", F.last("_first", ignorenulls=True).over(earlier).alias("_earlier")), "block-records")

    rows = rows.withColumn("_next", F.lead("_first").over(within))
    rows = rows.withColumn("_first", F.last("_first", ignorenulls=True).over(within))
    alone = (F.col("_first") == F.col("_row")) & F.col("_next").isNotNull()
    kept = [c for c in lines.columns]
    single = rows.where(alone).select(*kept, F.col("_text").alias("record"))
    several = rows.where(~F.coalesce(alone, F.lit(False))).join(firsts, [file, "_block"]).withColumn("_first", F.coalesce("_first", "_earlier"))
    joined = several.groupBy("_first").agg(
        F.min_by(F.struct(*kept), "_row").alias("_line"), F.array_sort(F.collect_list(F.struct("_row", "_text"))).alias("_parts"))
    joined = joined.select("_line.*", F.array_join("_parts._text", "\n").alias("record"))
    return single.unionAll(joined).withColumn("open_quote", ends_in_quotes(F.col("record")))


def read_wrapped_csv(spark: SparkSession, path: str) -> DataFrame:
    """Records of CSV files with line breaks inside quotes: ``file_path`` and ``fields``, an array of strings.

    Large files are split between tasks, which a reader that follows the quotes from the
    start can't do. A header is a record like any other, and blank lines are left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("number"), F.col("value").alias("line"))
    records = join_wrapped_lines(lines, "file_path", ["start", "number"])
    return records.where("record <> ''").select("file_path", quoted_fields(F.col("record")).alias("fields"))
