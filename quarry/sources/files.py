"""File sources and sinks: numeric line files, delimited text, CSV, numeric matrices.

All readers are Spark file scans, so they split large files across tasks. Where a
row's position in its file matters (a headerless matrix paired with a target file
by line), the position is rebuilt from the file path, the split's start offset and
the order of rows inside the split, then turned into dense row numbers without
gathering the rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.numbers import parse_number
from quarry.operators.rows import with_row_number


def read_numbers(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """One double per text line: ``file_path, value``.

    ``on_error``: ``"fail"`` stops the job at the first line that is not a number,
    ``"skip"`` drops such lines, ``"null"`` keeps them with a NULL value.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), "value")
    parsed = lines.select("file_path", F.col("value").alias("_line"), parse_number(F.col("value")).alias("value"))
    if on_error == "skip":
        return parsed.where(F.col("value").isNotNull()).drop("_line")
    if on_error == "null":
        return parsed.drop("_line")
    if on_error == "fail":
        checked = F.when(F.col("value").isNotNull(), F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("not a number: "), F.col("_line"))))
        return parsed.select("file_path", checked.alias("value"))
    raise ValueError(f"unknown on_error mode: {on_error}")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",", header: bool = True,
                   quote: str = "") -> DataFrame:
    """Delimited text read against a declared schema.

    With ``quote=""`` quotes are ordinary characters (a quoted field holding the
    separator shifts later columns); malformed typed fields become NULL.
    """
    return (spark.read.schema(schema).option("header", header).option("sep", sep)
            .option("quote", quote).option("mode", "PERMISSIVE").csv(path))


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A quoted CSV with a header, types inferred from the data."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("multiLine", multiline).option("escape", '"').csv(path))


def read_matrix(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless numeric rows as ``row_id`` (1-based line order across files) and ``features``.

    Fields may use scientific notation; a field that is not a number becomes NULL.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"), "value")
    numbered = with_row_number(lines, ["_file", "_start", "_seq"], "row_id")
    features = F.transform(F.split(F.col("value"), sep, -1), lambda f: parse_number(f, " \t\r\n"))
    return numbered.select("row_id", features.alias("features"))


def attach_labels(features: DataFrame, targets: DataFrame, key: str = "row_id") -> DataFrame:
    """Pair feature rows with target rows by position; unequal row counts are an error."""
    nx, ny = features.count(), targets.count()
    if nx != ny:
        raise ValueError(f"feature and target files differ in length ({nx} and {ny} rows)")
    return features.join(targets, key)


def write_predictions(df: DataFrame, path: str) -> None:
    """Write one keyed prediction row per line as CSV with a header, into a new folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)
