"""Feature-vector jobs: cosine LSH model, exact and hashed similarity joins,
nearest neighbours, and neighbour rating prediction with a parameter grid.

Only *usable* vectors count: not NULL and not all zeros. Close pairs are found by
regions around pivots, and hashing then acts as the bucket filter the queries define.
Neighbour prediction compares blocks of rows and keeps sums for each test row, not pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.vectors import to_sparse
from quarry.operators import neighbors as nb
from quarry.operators.lsh import CosineLSH, CosineLSHModel, shares_bucket, usable
from quarry.operators.metric_join import close_vectors, count_close_vectors
from quarry.operators.rows import keyed_split, top_k
from quarry.session import fresh_dir
from quarry.tables import read_table

SEED = 1337
MODEL_TABLES = 5
JOIN_TABLES = 3
PAIR_DISTANCE = 0.1
GRID_TABLES = (3, 5)
GRID_THRESHOLDS = (0.7, 0.8)


def usable_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable feature vectors: ``vec_id, features, rating``."""
    fv = read_table(spark, data_dir, "feature_vectors")
    return fv.where(usable(F.col("features")))


def fit_model(vectors: DataFrame, tables: int = MODEL_TABLES, seed: int = SEED) -> CosineLSHModel:
    """Seeded one-bit-per-table cosine LSH over the vectors' common dimension."""
    return CosineLSH(inputCol="features", outputCol="signature", numHashTables=tables,
                     bitsPerTable=1, seed=seed).fit(vectors)


def hashed(vectors: DataFrame, model: CosineLSHModel) -> DataFrame:
    """Vectors with ``signature``, packed ``mask`` and sparse ``sparse`` columns."""
    return model.with_mask(vectors).withColumn("sparse", to_sparse(F.col("features")))


def vector_lsh_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five seeded ±1 hyperplanes, one table of one bit each."""
    return fit_model(usable_vectors(spark, data_dir)).planes_frame(spark)


def vector_lsh_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-bit signature of every usable vector."""
    vectors = usable_vectors(spark, data_dir)
    return fit_model(vectors).transform(vectors).select("vec_id", "signature")


def lsh_model_save_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit, save to a model folder, load it back and hash with the loaded model."""
    vectors = usable_vectors(spark, data_dir)
    model = fit_model(vectors)
    folder = path or fresh_dir(spark, "cosine_lsh_model")
    model.save(folder)
    loaded = CosineLSHModel.load(folder)
    if loaded.planes != model.planes:
        raise ValueError("reloaded hyperplanes differ from the saved ones")
    return loaded.transform(vectors).select("vec_id", "signature")


def close_pairs(vectors: DataFrame, max_distance: float) -> DataFrame:
    """Exact pairs of usable vectors within cosine distance ``< max_distance``."""
    pairs = close_vectors(vectors, None, "vec_id", "features", 1.0 - max_distance)
    return (pairs.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"),
                         (F.lit(1.0) - F.col("similarity")).alias("distance"))
            .where(F.col("distance") < F.lit(max_distance)))


def vector_cosine_pairs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of usable vectors within cosine distance 0.1 (exact ground truth)."""
    return close_pairs(usable_vectors(spark, data_dir), PAIR_DISTANCE)


def lsh_similarity_join(vectors: DataFrame, model: CosineLSHModel, num_tables: int,
                        max_distance: float) -> DataFrame:
    """Close pairs that also share a bucket in at least one of the first ``num_tables`` tables."""
    pairs = model.similarity_join(vectors, None, max_distance, "vec_id", num_tables)
    return pairs.select(F.col("id_a").alias("vec_id_a"), F.col("id_b").alias("vec_id_b"),
                        "distance", "signature_distance")


def vector_lsh_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within distance 0.1 sharing a bucket in any of three one-bit tables."""
    vectors = usable_vectors(spark, data_dir)
    return lsh_similarity_join(vectors, fit_model(vectors, JOIN_TABLES), JOIN_TABLES, PAIR_DISTANCE)


def candidate_pair_count(masks: DataFrame, num_tables: int) -> DataFrame:
    """Number of pairs sharing a bucket in any of ``num_tables`` one-bit tables.

    Pairs that share no bucket are exactly those whose signatures are complements,
    so counting vectors per signature (at most ``2^num_tables`` groups) suffices: no
    pair is ever formed.
    """
    full = (1 << num_tables) - 1
    per_sig = masks.select(F.col("mask").bitwiseAND(F.lit(full)).alias("sig")) \
        .groupBy("sig").agg(F.count(F.lit(1)).alias("c"))
    comp = per_sig.select(F.bitwise_not(F.col("sig")).bitwiseAND(F.lit(full)).alias("sig"),
                          F.col("c").alias("c_comp"))
    # "div" keeps whole numbers: a double is inexact beyond 2^53 pairs
    apart = per_sig.join(comp, "sig").agg(F.expr("sum(c * c_comp) div 2").alias("apart"))
    total = masks.agg(F.expr("count(*) * (count(*) - 1) div 2").alias("all_pairs"))
    return total.select("all_pairs", (F.col("all_pairs") - F.coalesce(apart.scalar(), F.lit(0))).alias("candidate_pairs"))


def vector_lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of exact close pairs the three-table join finds, and share of pairs it compares.

    Close pairs are counted by the signatures of their two vectors where they are found. These
    counts give all pairs and those that also share a bucket (the hashed join's answer).
    """
    vectors = usable_vectors(spark, data_dir)
    masks = fit_model(vectors, JOIN_TABLES).with_mask(vectors)
    counts = candidate_pair_count(masks.select("vec_id", "mask"), JOIN_TABLES)
    # The candidate counts are one cheap row, read as a struct-valued scalar.
    cp = counts.select(F.struct("all_pairs", "candidate_pairs").alias("c")).scalar()
    total = lambda pairs: F.coalesce(F.sum(pairs), F.lit(0)).cast("bigint")
    found = count_close_vectors(masks, "vec_id", "features", PAIR_DISTANCE, "mask").agg(
        total(F.col("pairs")).alias("exact_pairs"),
        total(F.when(shares_bucket(F.col("by_a"), F.col("by_b"), JOIN_TABLES), F.col("pairs"))).alias("found_pairs"),
    )
    both = found.select(cp.getField("all_pairs").alias("all_pairs"),
                        cp.getField("candidate_pairs").alias("candidate_pairs"), "exact_pairs", "found_pairs")
    return both.select(
        "all_pairs", "candidate_pairs", "exact_pairs", "found_pairs",
        F.try_divide(F.col("found_pairs").cast("double"), F.col("exact_pairs")).alias("recall"),
        F.try_divide(F.col("candidate_pairs").cast("double"), F.col("all_pairs")).alias("candidate_share"))


def vector_lsh_nearest(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors to the key vector among those sharing a bucket with it.

    The key is the usable vector with the smallest id; candidates share a bucket with
    it in one of three one-bit tables. The key (one vector) is fetched once and
    inlined as a literal; one scan with a per-task top-k answers the query.
    """
    vectors = usable_vectors(spark, data_dir)
    model = fit_model(vectors, JOIN_TABLES)
    key_row = top_k(vectors, [F.col("vec_id").asc()], 1, rank_col=None).select("features").first()
    return model.nearest(vectors, list(key_row["features"]), k, "vec_id")


def vector_nearest_probed(spark: SparkSession, data_dir: str, k: int = 10, candidates: int = 1000) -> DataFrame:
    """The ``k`` vectors nearest to the one with the smallest id, itself included, from small buckets next to its own.

    With eight bits per table a bucket holds few rows, so neighbouring ones are opened until
    they hold ``candidates`` rows.
    """
    vectors = usable_vectors(spark, data_dir)
    model = CosineLSH(numHashTables=JOIN_TABLES, bitsPerTable=8, seed=SEED).fit(vectors)
    key = top_k(vectors, [F.col("vec_id").asc()], 1, rank_col=None).select("features").first()
    return model.nearest_probed(vectors, list(key["features"]), k, "vec_id", candidates)


# ---------------------------------------------------------------- neighbour prediction

def split_vectors(spark: SparkSession, data_dir: str, tables: int = max(GRID_TABLES)) -> tuple[DataFrame, DataFrame]:
    """Hashed ``(train, test)`` usable vectors; train rows need a rating."""
    vectors = usable_vectors(spark, data_dir)
    model = fit_model(vectors, tables)
    signed = keyed_split(hashed(vectors, model), "vec_id", [0.8, 0.2], SEED)
    train = signed.where((F.col("split") == "train") & F.col("rating").isNotNull())
    test = signed.where(F.col("split") == "test")
    return train, test


def vector_neighbor_predict(spark: SparkSession, data_dir: str, num_tables: int = 3,
                            threshold: float = 0.7) -> DataFrame:
    """Similarity-weighted mean rating of each test vector's hashed training neighbours."""
    train, test = split_vectors(spark, data_dir)
    preds = nb.predict(test, train, "vec_id", "sparse", [num_tables], [threshold])
    return preds.select(F.col("test_id").alias("vec_id"), "prediction", "neighbors")


def vector_neighbor_evaluate(spark: SparkSession, data_dir: str, num_tables: int = 3,
                             threshold: float = 0.7) -> DataFrame:
    """RMSE, mean neighbour count and coverage of the predictions over rated test vectors."""
    train, test = split_vectors(spark, data_dir)
    return nb.evaluate(test, nb.predict(test, train, "vec_id", "sparse", [num_tables], [threshold]), "vec_id")


def vector_lsh_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores for every (tables, threshold) in {3, 5} x {0.7, 0.8}, from one comparison."""
    train, test = split_vectors(spark, data_dir, max(GRID_TABLES))
    preds = nb.predict(test, train, "vec_id", "sparse", GRID_TABLES, GRID_THRESHOLDS)
    return nb.grid_search(preds, test, "vec_id", GRID_TABLES, GRID_THRESHOLDS)


def vector_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid setting with the lowest RMSE."""
    best = nb.best_setting(vector_lsh_grid_search(spark, data_dir))
    return best.select("num_tables", "threshold", "rmse", "coverage")


# ---------------------------------------------------------------- result SQL (DuckDB), checked by the tests

_H = "('0x' || substr(md5({}), 1, 8))::BIGINT"


def _dot(a: str, b: str) -> str:
    return f"list_sum(list_transform(range(1, len({a}) + 1), lambda i: {a}[i] * {b}[i]))"


_USABLE = "(SELECT * FROM feature_vectors WHERE features IS NOT NULL AND len(list_filter(features, lambda x: x <> 0)) > 0)"
_PLANE = "(SELECT p, list(CASE WHEN " + _H.format("'1337:' || p || ':' || j") + \
    " % 2 = 0 THEN 1.0 ELSE -1.0 END ORDER BY j) AS plane FROM range(5) a(p), range(128) b(j) GROUP BY p)"
_SIGNED = f"""(SELECT v.vec_id, v.features, v.rating,
      list(CASE WHEN {_dot("v.features", "pl.plane")} >= 0 THEN 1 ELSE -1 END ORDER BY pl.p) AS signature
  FROM {_USABLE} v, {_PLANE} pl GROUP BY v.vec_id, v.features, v.rating)"""
_DIST = (f"1 - {_dot('a.features', 'b.features')} / "
         f"(sqrt({_dot('a.features', 'a.features')}) * sqrt({_dot('b.features', 'b.features')}))")
_AGREE3 = "(a.signature[1] = b.signature[1] OR a.signature[2] = b.signature[2] OR a.signature[3] = b.signature[3])"

VECTOR_LSH_FIT_SQL = f"SELECT CAST(p AS INTEGER) AS table_id, 0 AS bit, plane FROM {_PLANE} pl"

VECTOR_LSH_SIGNATURES_SQL = f"SELECT vec_id, signature FROM {_SIGNED} s"

LSH_MODEL_SAVE_LOAD_SQL = VECTOR_LSH_SIGNATURES_SQL

VECTOR_COSINE_PAIRS_EXACT_SQL = f"""
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, {_DIST} AS distance
FROM {_USABLE} a JOIN {_USABLE} b ON a.vec_id < b.vec_id WHERE {_DIST} < 0.1
"""

VECTOR_LSH_SIMILARITY_JOIN_SQL = f"""
SELECT a.vec_id AS vec_id_a, b.vec_id AS vec_id_b, {_DIST} AS distance,
       ((a.signature[1] <> b.signature[1])::INT + (a.signature[2] <> b.signature[2])::INT
        + (a.signature[3] <> b.signature[3])::INT) / 3.0 AS signature_distance
FROM {_SIGNED} a JOIN {_SIGNED} b ON a.vec_id < b.vec_id WHERE {_DIST} < 0.1 AND {_AGREE3}
"""

VECTOR_LSH_NEAREST_SQL = f"""
WITH s AS {_SIGNED}, k AS (SELECT * FROM s ORDER BY vec_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY {_DIST.replace('a.', 'b.', 0)}, b.vec_id) AS INTEGER) AS rank, b.vec_id,
       {_DIST} AS distance
FROM k a, s b WHERE {_AGREE3} ORDER BY distance, b.vec_id LIMIT 10
"""

_SPLIT = f"""(SELECT *, {_H.format("'split:1337:' || vec_id::VARCHAR")} < 0.8 * 4294967296 AS is_train FROM {_SIGNED} s)"""

VECTOR_NEIGHBOR_PREDICT_SQL = f"""
WITH s AS {_SPLIT}
SELECT a.vec_id, sum((1 - {_DIST}) * b.rating) / sum(1 - {_DIST}) AS prediction, count(*) AS neighbors
FROM s a JOIN s b ON NOT a.is_train AND b.is_train AND b.rating IS NOT NULL
WHERE {_AGREE3} AND {_DIST} < 0.7 GROUP BY a.vec_id
"""
