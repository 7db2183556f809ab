"""Price-list jobs: parse one price per line, summarise per file, merge summaries.

The mean and variance jobs follow the map/reduce shape of mergeable statistics:
every file is summarised as ``(n, mean, variance)`` and the summaries are merged
without the raw values. Built-in aggregates compute each file summary with partial
aggregation, so a huge file is still summarised by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_number
from quarry.operators.moments import merge_moments, moments
from quarry.operators.rows import distinct_by_key, head_tail, with_row_number
from quarry.session import fresh_dir
from quarry.tables import read_table

LINE_KEYS = ["line_id", "file_name", "line_no"]


def with_values(lines: DataFrame) -> DataFrame:
    """Add ``value``: the line's number, or NULL when the line is not a number."""
    return lines.withColumn("value", parse_number(F.col("line")))


def price_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line that is a number: position columns and the parsed value."""
    parsed = with_values(read_table(spark, data_dir, "price_lines"))
    return parsed.where(F.col("value").isNotNull()).select(*LINE_KEYS, "value")


def price_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line that is not a number, blank lines included, as stored."""
    parsed = with_values(read_table(spark, data_dir, "price_lines"))
    return parsed.where(F.col("value").isNull()).select(*LINE_KEYS, "line")


def file_moments(lines: DataFrame) -> DataFrame:
    """Per file: count, mean and population variance of its numeric lines."""
    return moments(with_values(lines), "value", ["file_name"])


def price_file_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial summary of every price file; a file without numbers has n 0."""
    return file_moments(read_table(spark, data_dir, "price_lines"))


def _write_result(df: DataFrame, out: str | None, name: str) -> DataFrame:
    spark = df.sparkSession
    path = out or fresh_dir(spark, name)
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def price_mean_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Mean of all prices from per-file ``(n, mean)`` summaries, written to ``out``.

    The per-file summaries are the map side; the merge weighs each file's mean by its
    count. The one-row result is written to an output folder and read back from it.
    """
    per_file = file_moments(read_table(spark, data_dir, "price_lines")).select("n", "mean")
    merged = per_file.agg(
        F.sum("n").cast("bigint").alias("n"),
        F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean"),
    ).select(F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean")
    return _write_result(merged, out, "price_mean")


def price_variance_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Population variance of all prices merged from per-file summaries, written to ``out``."""
    per_file = file_moments(read_table(spark, data_dir, "price_lines"))
    merged = merge_moments(per_file)
    return _write_result(merged, out, "price_variance")


def price_partials_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overall ``(n, mean, variance)`` merged from the shops' partial summaries."""
    partials = distinct_by_key(read_table(spark, data_dir, "price_partials"), ["chunk_id"])
    return merge_moments(partials)


def price_partials_merge_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shop (the chunk name up to its first '/'), the merged ``(n, mean, variance)``."""
    partials = distinct_by_key(read_table(spark, data_dir, "price_partials"), ["chunk_id"])
    partials = partials.withColumn("shop", F.substring_index("chunk_id", "/", 1))
    return merge_moments(partials, ["shop"]).select("shop", "n", "mean", "variance")


def price_file_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """First and last ``n`` raw lines of every price file, by line number then line id."""
    lines = read_table(spark, data_dir, "price_lines")
    preview = head_tail(lines, ["file_name"], ["line_no", "line_id"], n)
    return preview.select("position", "line_id", "file_name", "line_no", "line")


def price_lines_preview_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price line with its value and its place from either end of the file.

    Shows quarantined lines (without a value) in context. All lines are numbered in one
    order over many tasks; a file's first and last number then give the places in it.
    """
    lines = with_row_number(with_values(read_table(spark, data_dir, "price_lines")), ["file_name", "line_no", "line_id"], "row")
    files = lines.groupBy("file_name").agg(F.min("row").alias("first"), F.max("row").alias("last"))
    return lines.join(files, "file_name").select(
        "line_id", "file_name", "line_no", "line", "value", (F.col("row") - F.col("first") + 1).alias("from_start"),
        (F.col("last") - F.col("row") + 1).alias("from_end"))


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_PRICE_VALUES = r"""(SELECT line_id, file_name, line_no, line,
    CASE WHEN regexp_full_match(trim(line, ' ' || chr(9) || chr(13)),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(line, ' ' || chr(9) || chr(13)) AS DOUBLE))
         THEN TRY_CAST(trim(line, ' ' || chr(9) || chr(13)) AS DOUBLE) END AS value
  FROM price_lines)"""

PRICE_LINES_PREVIEW_PARSED_SQL = f"""
SELECT line_id, file_name, line_no, line, value,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS from_start,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC, line_id DESC) AS from_end
FROM {_PRICE_VALUES} p
"""

PRICE_LINES_PARSE_SQL = f"""
SELECT line_id, file_name, line_no, value FROM {_PRICE_VALUES} p WHERE value IS NOT NULL
"""

PRICE_LINES_REJECTS_SQL = f"""
SELECT line_id, file_name, line_no, line FROM {_PRICE_VALUES} p WHERE value IS NULL
"""

PRICE_FILE_MOMENTS_SQL = f"""
SELECT file_name, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance
FROM {_PRICE_VALUES} p GROUP BY file_name
"""

PRICE_MEAN_JOB_SQL = f"""
SELECT count(value) AS n, avg(value) AS mean FROM {_PRICE_VALUES} p
"""

PRICE_VARIANCE_JOB_SQL = f"""
SELECT count(value) AS n, avg(value) AS mean, var_pop(value) AS variance FROM {_PRICE_VALUES} p
"""

_VALID_PARTIALS = """(SELECT DISTINCT * FROM price_partials)"""

PRICE_PARTIALS_MERGE_SQL = f"""
WITH p AS (SELECT * FROM {_VALID_PARTIALS} d WHERE n > 0 AND mean IS NOT NULL AND variance IS NOT NULL),
m AS (SELECT sum(n) AS nn, sum(n * mean) / sum(n) AS mm FROM p)
SELECT CAST(coalesce((SELECT nn FROM m), 0) AS BIGINT) AS n, (SELECT mm FROM m) AS mean,
       (SELECT sum(n * (variance + (mean - (SELECT mm FROM m)) ^ 2)) FROM p) / (SELECT nn FROM m) AS variance
"""

PRICE_PARTIALS_MERGE_BY_SHOP_SQL = f"""
WITH d AS (SELECT split_part(chunk_id, '/', 1) AS shop, * FROM {_VALID_PARTIALS} x),
p AS (SELECT * FROM d WHERE n > 0 AND mean IS NOT NULL AND variance IS NOT NULL),
m AS (SELECT shop, sum(n) AS nn, sum(n * mean) / sum(n) AS mm FROM p GROUP BY shop),
v AS (SELECT p.shop, sum(n * (variance + (mean - mm) ^ 2)) / any_value(nn) AS vv FROM p JOIN m USING (shop) GROUP BY p.shop)
SELECT s.shop, CAST(coalesce(m.nn, 0) AS BIGINT) AS n, m.mm AS mean, v.vv AS variance
FROM (SELECT DISTINCT shop FROM d) s LEFT JOIN m USING (shop) LEFT JOIN v USING (shop)
"""

PRICE_FILE_PREVIEW_SQL = """
SELECT position, line_id, file_name, line_no, line FROM (
  SELECT 'head' AS position, *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS r FROM price_lines
  UNION ALL
  SELECT 'tail' AS position, *, row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC, line_id DESC) AS r FROM price_lines
) x WHERE r <= 3
"""
