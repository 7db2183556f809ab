"""Random-hyperplane locality-sensitive hashing for cosine distance.

Method: Charikar, *Similarity Estimation Techniques from Rounding Algorithms*
(STOC 2002). Each hyperplane has entries +1 or -1; a vector's bit for a plane is +1
when ``x . plane >= 0`` and -1 otherwise, so a positive scaling never changes a
signature. ``numHashTables`` tables of ``bitsPerTable`` planes each; two vectors
share a bucket in a table when all of that table's bits agree.

Plane entries are drawn from MD5 rather than a JVM random generator, so any engine
can recompute them: entry ``j`` of plane ``p`` is +1 when ``h('seed:p:j')`` is even.
Planes are model-sized (planes x dimension) and are built on the driver; hashing
runs as built-in expressions with the planes inlined. The model takes dense arrays or
Spark ML vectors and saves like any Spark ML stage, by itself or inside a pipeline; beside
the parameters it writes one Parquet row per plane.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from quarry.functions.hashing import h32_py
from quarry.functions.vectors import vector_entries, weighted_sum
from quarry.tables import written


class _CosineLSHParams(HasInputCol, HasOutputCol, HasSeed):
    numHashTables = Param(Params._dummy(), "numHashTables", "number of hash tables (>= 1)",
                          typeConverter=TypeConverters.toInt)
    bitsPerTable = Param(Params._dummy(), "bitsPerTable", "hyperplanes per hash table (>= 1)",
                         typeConverter=TypeConverters.toInt)
    tolerance = Param(Params._dummy(), "tolerance", "how far below a hyperplane a vector still counts as on it",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numHashTables=1, bitsPerTable=1, seed=1337, inputCol="features", outputCol="signature", tolerance=0.0)

    def getNumHashTables(self) -> int:
        return self.getOrDefault(self.numHashTables)

    def getBitsPerTable(self) -> int:
        return self.getOrDefault(self.bitsPerTable)


def usable(vec: Column) -> Column:
    """A vector that can be hashed: not NULL and not all zeros (stops at the first non-zero)."""
    return vec.isNotNull() & F.exists(vec, lambda x: x != 0.0)


def dense(dataset: DataFrame, name: str) -> Column:
    """The column ``name`` as an array, also if it holds Spark ML vectors."""
    is_vector = isinstance(dataset.schema[name].dataType, VectorUDT)
    return vector_to_array(name) if is_vector else F.col(name)


def draw_planes(seed: int, num_planes: int, dim: int) -> list[list[float]]:
    """The ±1 hyperplanes: entry ``j`` of plane ``p`` is +1 when ``h('seed:p:j')`` is even."""
    return [[1.0 if h32_py(f"{seed}:{p}:{j}") % 2 == 0 else -1.0 for j in range(dim)]
            for p in range(num_planes)]


class CosineLSH(Estimator, _CosineLSHParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of a cosine LSH model; fitting only reads the vectors' common dimension."""

    def __init__(self, inputCol: str = "features", outputCol: str = "signature", numHashTables: int = 1,
                 bitsPerTable: int = 1, seed: int = 1337, tolerance: float = 0.0) -> None:
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, numHashTables=numHashTables,
                  bitsPerTable=bitsPerTable, seed=seed, tolerance=tolerance)

    def _fit(self, dataset: DataFrame) -> "CosineLSHModel":
        if self.getNumHashTables() < 1 or self.getBitsPerTable() < 1:
            raise ValueError("numHashTables and bitsPerTable must be at least 1")
        vec = dense(dataset, self.getInputCol())
        declared = dataset.schema[self.getInputCol()].metadata.get("ml_attr", {}).get("num_attrs")
        if declared and not dataset.where(usable(vec)).isEmpty():  # earlier stages set the length of all vectors
            return self.model_for_dimension(declared)
        sizes = dataset.where(usable(vec)).agg(F.min(F.size(vec)).alias("lo"), F.max(F.size(vec)).alias("hi")).first()
        if sizes["lo"] is None:
            raise ValueError("no usable (non-NULL, non-zero) vector to fit on")
        if sizes["lo"] != sizes["hi"]:
            raise ValueError(f"vectors have unequal lengths ({sizes['lo']} to {sizes['hi']})")
        return self.model_for_dimension(int(sizes["lo"]))

    def model_for_dimension(self, dim: int) -> "CosineLSHModel":
        n = self.getNumHashTables() * self.getBitsPerTable()
        model = CosineLSHModel(draw_planes(self.getOrDefault(self.seed), n, dim))
        return self._copyValues(model)


class CosineLSHModel(Model, _CosineLSHParams, MLReadable, MLWritable):
    """Fitted cosine LSH: hyperplanes plus the estimator's parameters."""

    def __init__(self, planes: list[list[float]] | None = None) -> None:
        super().__init__()
        self.planes = planes or []

    @property
    def dimension(self) -> int:
        return len(self.planes[0]) if self.planes else 0

    @property
    def num_planes(self) -> int:
        return len(self.planes)

    def plane_dots(self, vec: str) -> list[Column]:
        """``x . plane`` for every plane over the dense vector column named ``vec``.

        With ±1 entries the product is a signed sum; it is written out per position as
        one SQL expression per plane, so it compiles to straight-line code.
        """
        return [F.expr(_signed_sum_sql(vec, plane)) for plane in self.planes]

    def sparse_plane_dots(self, vec: Column) -> list[Column]:
        """``x . plane`` for every plane over a sparse ``map<int, double>`` column."""
        def signed_sum(signs: Column):
            return lambda acc, e: acc + e["value"] * F.element_at(signs, e["key"] + 1)

        out = []
        for plane in self.planes:
            signs = F.expr("array(" + ", ".join("1D" if s > 0 else "-1D" for s in plane) + ")")
            out.append(F.aggregate(F.map_entries(vec), F.lit(0.0), signed_sum(signs)))
        return out

    def signature_of_dots(self, dots: list[Column]) -> Column:
        """``array<int>`` of ±1 bits from the plane dot products."""
        return F.array(*[F.when(d >= -self.getOrDefault(self.tolerance), F.lit(1)).otherwise(F.lit(-1)) for d in dots])

    def signature(self, vec: str) -> Column:
        """``array<int>`` of ±1 bits in plane order, for the dense vector column named ``vec``."""
        return self.signature_of_dots(self.plane_dots(vec))

    def signature_mask(self, signature: Column) -> Column:
        """The signature packed into an int: bit ``p`` set when plane ``p`` gave +1."""
        total = F.lit(0)
        for p in range(self.num_planes):
            total = total + F.when(F.element_at(signature, p + 1) > 0, F.lit(1 << p)).otherwise(F.lit(0))
        return total.cast("int")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vec = F.col(self.getInputCol())
        fail = F.raise_error(F.lit("cosine LSH cannot hash a NULL or all-zero vector"))
        if isinstance(dataset.schema[self.getInputCol()].dataType, VectorUDT):
            signature = self.signature_of_dots([weighted_sum(vec, F.lit(np.array(plane))) for plane in self.planes])
            return dataset.withColumn(self.getOutputCol(), F.when(usable(dense(dataset, self.getInputCol())), signature).otherwise(fail))
        checked = F.when(usable(vec), vec).otherwise(fail)
        staged = dataset.withColumn("_checked_vec", checked)
        return staged.withColumn(self.getOutputCol(), self.signature("_checked_vec")).drop("_checked_vec")

    def hash_usable(self, dataset: DataFrame) -> DataFrame:
        """Signatures of the usable rows only; NULL and all-zero vectors are skipped."""
        if isinstance(dataset.schema[self.getInputCol()].dataType, VectorUDT):
            # a filter would compute the vector again, with all stages before it; exploding no array drops the row, too
            vec = F.col(self.getInputCol())
            signature = self.signature_of_dots([weighted_sum(vec, F.lit(np.array(plane))) for plane in self.planes])
            return dataset.withColumn(self.getOutputCol(), F.explode(F.when(usable(vector_entries(vec)[1]), F.array(signature))))
        return self.transform(dataset.where(usable(dense(dataset, self.getInputCol()))))

    def planes_frame(self, spark: SparkSession) -> DataFrame:
        """One row per plane: ``table_id, bit, plane``."""
        b = self.getBitsPerTable()
        rows = [(p // b, p % b, plane) for p, plane in enumerate(self.planes)]
        schema = StructType([StructField("table_id", IntegerType()), StructField("bit", IntegerType()),
                             StructField("plane", ArrayType(DoubleType()))])
        return spark.createDataFrame(rows, schema)

    # ------------------------------------------------------------ joins

    def with_mask(self, dataset: DataFrame, mask_col: str = "mask") -> DataFrame:
        """Hash the usable rows and add the signature packed into an int column."""
        vec = self.getInputCol()
        signed = dataset.where(usable(F.col(vec))).withColumn(self.getOutputCol(), self.signature(vec))
        return signed.withColumn(mask_col, self.signature_mask(F.col(self.getOutputCol())))

    def similarity_join(self, left: DataFrame, right: DataFrame | None, threshold: float, id_col: str,
                        num_tables: int | None = None) -> DataFrame:
        """Pairs sharing a bucket in any of the first ``num_tables`` tables with cosine distance
        strictly below ``threshold``: ``id_a, id_b, distance, signature_distance``.

        Close pairs come from an exact join over regions of the space and the bucket
        condition filters them, so no bucket is expanded into all of its pairs. With
        ``right=None`` it is a self-join returning each pair once (``id_a < id_b``).
        """
        from quarry.operators.metric_join import close_vectors

        tables = num_tables or self.getNumHashTables()
        a = self.with_mask(left)
        b = a if right is None else self.with_mask(right)
        pairs = close_vectors(a, None if right is None else b, id_col, self.getInputCol(), 1.0 - threshold)
        pairs = pairs.select("id_a", "id_b", (F.lit(1.0) - F.col("similarity")).alias("distance")) \
                     .where(F.col("distance") < F.lit(threshold))
        ma = a.select(F.col(id_col).alias("id_a"), F.col("mask").alias("_ma"))
        mb = b.select(F.col(id_col).alias("id_b"), F.col("mask").alias("_mb"))
        joined = pairs.join(ma, "id_a").join(mb, "id_b")
        bits = tables * self.getBitsPerTable()
        return (joined.where(shares_bucket(F.col("_ma"), F.col("_mb"), tables, self.getBitsPerTable()))
                .select("id_a", "id_b", "distance",
                        signature_distance(F.col("_ma"), F.col("_mb"), bits).alias("signature_distance")))

    def nearest(self, dataset: DataFrame, key: list[float], k: int, id_col: str,
                num_tables: int | None = None) -> DataFrame:
        """Up to ``k`` rows closest to the ``key`` vector among those sharing a bucket with it.

        The key is one vector, inlined as a literal; its bucket bits are computed on
        the driver from the planes. One scan and a per-task top-k: ``rank, id, distance``.
        """
        from quarry.functions.vectors import cosine_distance
        from quarry.operators.rows import top_k

        if len(key) != self.dimension:
            raise ValueError(f"key has {len(key)} values, the model expects {self.dimension}")
        tables = num_tables or self.getNumHashTables()
        key_mask = 0
        for p, plane in enumerate(self.planes):
            if sum(x * s for x, s in zip(key, plane)) >= 0:
                key_mask |= 1 << p
        key_vec = F.expr("array(" + ", ".join(f"CAST({float(x)!r} AS DOUBLE)" for x in key) + ")")
        signed = self.with_mask(dataset)
        cands = signed.where(shares_bucket(F.col("mask"), F.lit(key_mask), tables, self.getBitsPerTable()))
        dist = cands.select(F.col(id_col), cosine_distance(F.col(self.getInputCol()), key_vec).alias("distance"))
        return top_k(dist, [F.col("distance").asc(), F.col(id_col).asc()], k).select("rank", id_col, "distance")

    def nearest_probed(self, dataset: DataFrame, key: list[float], k: int, id_col: str, candidates: int) -> DataFrame:
        """The ``k`` rows closest to the ``key`` vector among about ``candidates`` from the buckets next to its own.

        Buckets are opened in the order of their distance from the key (Lv et al., Multi-Probe
        LSH, VLDB 2007): how far, squared and summed, the key lies from the planes that part
        it from the bucket. They go on until they hold ``candidates`` rows, so k rows come back
        also where the key's own buckets are empty, if there are as many: ``rank, id, distance``.
        More tables and more candidates find more of the true neighbours.
        """
        from quarry.functions.vectors import cosine_distance
        from quarry.operators.rows import top_k

        if len(key) != self.dimension:
            raise ValueError(f"key has {len(key)} values, the model expects {self.dimension}")
        gaps = [sum(x * s for x, s in zip(key, plane)) for plane in self.planes]
        bits = self.getBitsPerTable()
        apart = [F.when(F.get(self.getOutputCol(), p) != (1 if gap >= -self.getOrDefault(self.tolerance) else -1), gap * gap).otherwise(0.0)
                 for p, gap in enumerate(gaps)]
        tables = [sum(apart[t + 1:t + bits], apart[t]) for t in range(0, len(apart), bits)]
        probe = F.least(*tables) if len(tables) > 1 else tables[0]
        hashed = written(self.hash_usable(dataset).select(id_col, self.getInputCol(), self.getOutputCol()), "hashed-vectors")
        scored = hashed.withColumn("_probe", probe)
        # one row per distinct distance, at most 2^bits for each table; only as many as there are candidates count
        sizes = scored.groupBy("_probe").agg(F.count(F.lit(1)).alias("_rows")).orderBy("_probe").limit(max(candidates, k))
        before = F.sum("_rows").over(Window.orderBy("_probe").rowsBetween(Window.unboundedPreceding, -1))
        last = sizes.withColumn("_before", F.coalesce(before, F.lit(0))).where(F.col("_before") < max(candidates, k)).agg(F.max("_probe")).scalar()
        near = scored.where(F.col("_probe") <= last)
        dist = near.select(F.col(id_col), cosine_distance(dense(near, self.getInputCol()), F.lit(np.array(key, float))).alias("distance"))
        return top_k(dist, [F.col("distance").asc(), F.col(id_col).asc()], k).select("rank", id_col, "distance")

    # ------------------------------------------------------------ persistence

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    """Writes the parameters in Spark ML's own form and the planes as a Parquet table, under a new path."""

    def __init__(self, model: CosineLSHModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.planes_frame(self.sparkSession).coalesce(1).write.parquet(f"{path}/planes")


class _ModelReader(MLReader):
    def load(self, path: str) -> CosineLSHModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/planes").orderBy("table_id", "bit").collect()  # one row per plane
        model = CosineLSHModel([list(r["plane"]) for r in rows])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        if model.num_planes != model.getNumHashTables() * model.getBitsPerTable():
            raise ValueError(f"model files under {path} are inconsistent")
        return model


def shares_bucket(mask_a: Column, mask_b: Column, num_tables: int, bits_per_table: int = 1) -> Column:
    """True when two packed signatures agree on every bit of at least one of the first tables."""
    diff = mask_a.bitwiseXOR(mask_b)
    table = (1 << bits_per_table) - 1
    cond = None
    for t in range(num_tables):
        agree = F.shiftright(diff, t * bits_per_table).bitwiseAND(F.lit(table)) == 0
        cond = agree if cond is None else (cond | agree)
    return cond


def signature_distance(mask_a: Column, mask_b: Column, num_bits: int) -> Column:
    """Share of the first ``num_bits`` signature bits that differ, in [0, 1]."""
    diff = mask_a.bitwiseXOR(mask_b).bitwiseAND(F.lit((1 << num_bits) - 1))
    return F.bit_count(diff).cast("double") / F.lit(float(num_bits))


def _signed_sum_sql(vec: str, plane: list[float]) -> str:
    """``sum(sign_j * x[j])`` unrolled into one SQL expression over a dense vector column."""
    name = "`" + vec.replace("`", "``") + "`"
    terms = "".join(f" {'+' if sign > 0 else '-'} {name}[{j}]" for j, sign in enumerate(plane))
    return f"(0D{terms})"
