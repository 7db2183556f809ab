"""Patient regression jobs: parse two headerless numeric files, align rows by line
position, split in file order, fit a linear model by gradient descent and score it.

Lines carry their position (``row_no``), so aligning the two files is an equi-join
on it and the ordered 80/20 split uses distributed dense row numbers; no step
relies on the order rows happen to arrive in.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from quarry.functions.numbers import parse_number
from quarry.operators import linreg
from quarry.operators.moments import rmse
from quarry.operators.rows import ordered_split
from quarry.session import fresh_dir
from quarry.sources import files
from quarry.tables import read_table

NUM_FEATURES = 10
FIELD_BLANKS = " \t\r\n"
STEPS = 1000
LEARNING_RATE = 0.01

log = logging.getLogger(__name__)


# One feature field: a number with optional blanks around it.
_FIELD = r"[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*"
# A valid feature line: exactly ten such fields separated by commas.
FEATURE_LINE_PATTERN = "^" + _FIELD + "(," + _FIELD + "){" + str(NUM_FEATURES - 1) + "}$"


def parse_feature_line(line: Column) -> Column:
    """The line's numbers as ``array<double>`` when it holds exactly 10 of them, else NULL.

    One anchored regular expression validates the whole line; the fields are then
    known to be numbers and are cast directly, with a check that none overflowed.
    """
    fields = F.split(line, ",", -1)
    values = [F.btrim(F.get(fields, j), F.lit(FIELD_BLANKS)).cast("double") for j in range(NUM_FEATURES)]
    finite = None
    for v in values:
        ok = F.abs(v) < F.lit(float("inf"))
        finite = ok if finite is None else (finite & ok)
    return F.when(line.rlike(FEATURE_LINE_PATTERN), F.when(finite, F.array(*values)))


def parsed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "patient_features")
    return lines.select("row_no", "line", parse_feature_line(F.col("line")).alias("features"))


def parsed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "patient_targets")
    return lines.select("row_no", "line", parse_number(F.col("line"), FIELD_BLANKS).alias("label"))


def patient_feature_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feature lines as arrays of ten doubles, keyed by line position."""
    return parsed_features(spark, data_dir).where(F.col("features").isNotNull()).select("row_no", "features")


def patient_rows_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature and target lines that are not valid, with their source and position."""
    bad_x = (parsed_features(spark, data_dir).where(F.col("features").isNull())
             .select(F.lit("features").alias("source"), "row_no", "line"))
    bad_y = (parsed_targets(spark, data_dir).where(F.col("label").isNull())
             .select(F.lit("targets").alias("source"), "row_no", "line"))
    return bad_x.unionByName(bad_y)


def aligned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a valid line in both files: ``row_no, features, label``."""
    x = parsed_features(spark, data_dir).where(F.col("features").isNotNull()).select("row_no", "features")
    y = parsed_targets(spark, data_dir).where(F.col("label").isNotNull()).select("row_no", "label")
    return x.join(y, "row_no")


def patient_rows_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's features paired with its target by line position."""
    return aligned_rows(spark, data_dir)


def split_rows(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """Aligned rows labelled 'train' (first ``floor(fraction * n)`` by row_no) or 'test'."""
    return ordered_split(aligned_rows(spark, data_dir), ["row_no"], fraction)


def patient_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test label of every aligned row, in file order."""
    return split_rows(spark, data_dir).select("row_no", "split")


def patient_gradient_at_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch MSE gradient at zero weights and bias on the training rows."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    return linreg.gradient(train, "features", "label", [0.0] * NUM_FEATURES, 0.0)


def fit_patients(spark: SparkSession, data_dir: str, steps: int = STEPS, lr: float = LEARNING_RATE):
    """Split once, fit on the training rows; returns ``(split rows, weights, bias)``."""
    rows = split_rows(spark, data_dir)
    stats = linreg.sufficient_stats(rows.where(F.col("split") == "train"), "features", "label", NUM_FEATURES)
    weights, bias = linreg.fit_descent(stats, steps, lr)
    return rows, [float(w) for w in weights], bias


def _model_frame(spark: SparkSession, weights: list[float], bias: float) -> DataFrame:
    schema = StructType([StructField("weights", ArrayType(DoubleType())), StructField("bias", DoubleType())])
    return spark.createDataFrame([(weights, bias)], schema)


def patient_linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and bias after 1,000 descent steps at rate 0.01 on the training rows."""
    _, weights, bias = fit_patients(spark, data_dir)
    return _model_frame(spark, weights, bias)


def predictions(rows: DataFrame, weights: list[float], bias: float) -> DataFrame:
    """Test rows with ``prediction = w . x + b``."""
    test = rows.where(F.col("split") == "test")
    return test.select("row_no", "label", linreg.predict(F.col("features"), weights, bias).alias("prediction"))


def save_predictions(df: DataFrame, path: str) -> DataFrame:
    """Write predictions as CSV with a header, one keyed row each, and read them back."""
    files.write_predictions(df, path)
    schema = "row_no BIGINT, label DOUBLE, prediction DOUBLE"
    return df.sparkSession.read.option("header", True).schema(schema).csv(path)


def patient_holdout_regression(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Fit on the first 80% of patients, predict the rest, save the predictions as CSV.

    Also logs the run report (shape, split sizes, coefficients, test RMSE).
    """
    rows, weights, bias = fit_patients(spark, data_dir)
    preds = predictions(rows, weights, bias)
    saved = save_predictions(preds, out or fresh_dir(spark, "patient_predictions"))
    report = holdout_report(rows, preds, weights, bias).first()
    log.info("regression report: %s", report.asDict() if report else None)
    return saved


def holdout_report(rows: DataFrame, preds: DataFrame, weights: list[float], bias: float) -> DataFrame:
    """One row: data shape, split sizes, coefficients and test RMSE."""
    counts = rows.agg(F.count(F.lit(1)).alias("rows"),
                      F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
                      F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"))
    score = preds.agg(rmse(F.col("label"), F.col("prediction")).alias("rmse"))
    return counts.select(
        "rows", F.lit(NUM_FEATURES).alias("columns"), "train_rows", "test_rows",
        F.array(*[F.lit(w) for w in weights]).alias("weights"), F.lit(bias).alias("bias"),
        score.scalar().alias("rmse"))


def patient_holdout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the regression run: shape, split sizes, coefficients and test RMSE."""
    rows, weights, bias = fit_patients(spark, data_dir)
    return holdout_report(rows, predictions(rows, weights, bias), weights, bias)


def patient_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of always predicting the training mean label."""
    rows = split_rows(spark, data_dir)
    train_mean = (rows.where(F.col("split") == "train").agg(F.avg("label").alias("train_mean"))
                  .withColumn("_k", F.lit(0)))
    # The training mean is one row, broadcast beside every test row.
    test = rows.where(F.col("split") == "test").withColumn("_k", F.lit(0))
    scored = train_mean.join(test.join(F.broadcast(train_mean), "_k")
                             .groupBy("_k").agg(rmse(F.col("label"), F.col("train_mean")).alias("rmse")),
                             "_k", "left")
    return scored.select("train_mean", "rmse")


def patient_feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of each feature over the aligned rows."""
    rows = aligned_rows(spark, data_dir)
    values = rows.select(F.posexplode("features").alias("feature", "value"))
    stats = values.groupBy("feature").agg(F.avg("value").alias("mean"), F.var_pop("value").alias("variance"))
    n = rows.agg(F.count(F.lit(1))).scalar()
    features = spark.range(NUM_FEATURES).select(F.col("id").cast("int").alias("feature"))
    return (features.join(F.broadcast(stats), "feature", "left")
            .select("feature", n.alias("n"), "mean", "variance"))


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_NUM = r"regexp_full_match({f}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST({f} AS DOUBLE))"
_T = "trim({}, ' ' || chr(9) || chr(13) || chr(10))"

_X = f"""(SELECT row_no, line, list_transform(string_split(line, ','), lambda f: {_T.format('f')}) AS fs FROM patient_features)"""
_XV = f"""(SELECT row_no, list_transform(fs, lambda f: TRY_CAST(f AS DOUBLE)) AS features FROM {_X} x
          WHERE len(fs) = 10 AND len(list_filter(fs, lambda f: {_NUM.format(f='f')})) = 10)"""
_YV = f"""(SELECT row_no, TRY_CAST({_T.format('line')} AS DOUBLE) AS label FROM patient_targets
          WHERE {_NUM.format(f=_T.format('line'))})"""
_ALIGNED = f"(SELECT x.row_no, x.features, y.label FROM {_XV} x JOIN {_YV} y USING (row_no))"
_SPLIT = f"""(SELECT *, CASE WHEN row_number() OVER (ORDER BY row_no) <= floor(0.8 * count(*) OVER ()) THEN 'train'
             ELSE 'test' END AS split FROM {_ALIGNED} a)"""

PATIENT_FEATURE_PARSE_SQL = f"SELECT row_no, features FROM {_XV} x"

PATIENT_ROWS_REJECTS_SQL = f"""
SELECT 'features' AS source, row_no, line FROM patient_features WHERE row_no NOT IN (SELECT row_no FROM {_XV} x)
UNION ALL
SELECT 'targets' AS source, row_no, line FROM patient_targets WHERE row_no NOT IN (SELECT row_no FROM {_YV} y)
"""

PATIENT_ROWS_ALIGN_SQL = f"SELECT row_no, features, label FROM {_ALIGNED} a"

PATIENT_ORDERED_SPLIT_SQL = f"SELECT row_no, split FROM {_SPLIT} s"

PATIENT_GRADIENT_AT_ZERO_SQL = f"""
SELECT [ {", ".join(f"2.0 / count(*) * sum(-label * features[{j + 1}])" for j in range(10))} ] AS grad_weights,
       2.0 / count(*) * sum(-label) AS grad_bias
FROM {_SPLIT} s WHERE split = 'train'
"""

PATIENT_MEAN_BASELINE_RMSE_SQL = f"""
SELECT (SELECT avg(label) FROM {_SPLIT} s WHERE split = 'train') AS train_mean,
       (SELECT sqrt(avg((label - (SELECT avg(label) FROM {_SPLIT} s2 WHERE split = 'train')) ^ 2))
        FROM {_SPLIT} s3 WHERE split = 'test') AS rmse
"""

PATIENT_FEATURE_MOMENTS_SQL = f"""
SELECT CAST(f.i AS INTEGER) AS feature, (SELECT count(*) FROM {_ALIGNED} a0) AS n,
       avg(a.features[f.i + 1]) AS mean, var_pop(a.features[f.i + 1]) AS variance
FROM range(10) f(i) LEFT JOIN {_ALIGNED} a ON true GROUP BY f.i
"""
