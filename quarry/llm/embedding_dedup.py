"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals unit vectors to inverted lists; what it leaves of a vector is cut
into subspaces and kept as one code byte each (Jegou, Douze and Schmid, Product
Quantization for Nearest Neighbor Search, PAMI 2011). Every vector then probes its own
list and all lists whose border is within the distance of a link, so no link is missed.
Table lookups give its distance from each coded vector; as a vector's coding error is
known, a lookup can rule out a link but never miss one. The exact cosine in double
precision decides.

The codebooks are fitted on at most ``SAMPLE`` vectors; all vectors are indexed. Equal
vectors count as one with a weight. Small lists are probed together as a region, so that a
vector is sent once to all of them, and each pair of regions meets once. Regions and
probes are worked off in blocks, which return sums and a spanning set of links instead of
all pairs. Where vectors point evenly in many directions, most lists are within reach of
each other, and the work grows with the square of the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.tables import written

SAMPLE, MOST_LISTS, SUBSPACES, CODES = 65_536, 4096, 8, 256
REGION_BLOCK, PROBE_BLOCK = 4096, 4096
#: Added to distances, so that rounding never rules out a link.
ROUNDING = 1e-6


@dataclass
class Codebooks:
    centres: np.ndarray
    regions: np.ndarray
    parts: list[np.ndarray]
    places: list[np.ndarray]


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows from all centres, and the nearest centre of each."""
    squares = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
    return squares, squares.argmin(axis=1)


def cluster(x: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means from evenly spread rows; an empty cluster keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        own = np.concatenate([nearest(x[i:i + 4096], centres)[1] for i in range(0, len(x), 4096)])
        sizes = np.bincount(own, minlength=count)
        sums = np.stack([np.bincount(own, weights=x[:, d], minlength=count) for d in range(x.shape[1])], axis=1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0][:, None]
    return centres


def fit_codebooks(x: np.ndarray, total: int) -> Codebooks:
    """Codebooks for ``total`` vectors from a sample of them."""
    lists = max(1, min(MOST_LISTS, int(2 * total**0.5), len(x) // 8))
    centres = cluster(x, lists)
    centres = centres[np.argsort(nearest(centres, cluster(centres, -(-lists // 8)))[1], kind="stable")]  # neighbours together
    own = np.concatenate([nearest(x[i:i + 4096], centres)[1] for i in range(0, len(x), 4096)])
    regions = np.cumsum(np.bincount(own, minlength=lists)) * total // (len(x) * REGION_BLOCK)
    rest = x - centres[own]
    places = np.array_split(np.arange(x.shape[1]), min(SUBSPACES, x.shape[1]))
    return Codebooks(centres, regions, [cluster(rest[:16_384, p], min(CODES, len(rest))) for p in places], places)


def encode(x: np.ndarray, books: Codebooks, reach: float) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """List and codes of each vector, and the regions from its own on with a list whose border is within ``reach``."""
    squares, own = nearest(x, books.centres)
    rest = x - books.centres[own]
    codes = np.stack([nearest(rest[:, p], part)[1] for p, part in zip(books.places, books.parts)], axis=1).astype(np.uint8)
    borders = np.sqrt(np.maximum(nearest(books.centres, books.centres)[0], 0))[own]
    near = squares - squares[np.arange(len(x)), own][:, None] <= 2 * reach * borders + ROUNDING
    near &= books.regions >= books.regions[own][:, None]
    return own, codes, [np.unique(books.regions[n]) for n in near]


def link_blocks(ids: np.ndarray, x: np.ndarray, cells: np.ndarray, codes: np.ndarray, weight: np.ndarray, asking: np.ndarray, q: np.ndarray,
                inside: np.ndarray, copies: np.ndarray, length: np.ndarray, asked_length: np.ndarray, books: Codebooks, cosine: float) -> tuple[np.ndarray, ...]:
    """Links of the vectors ``asking`` with those of one region: ids, weights linked and smallest id connected inside the block.

    Vectors ``inside`` the region also stand among ``ids``; the smaller id of two then asks.
    """
    coded = books.centres[cells] + np.concatenate([part[codes[:, i]] for i, part in enumerate(books.parts)], axis=1)
    most = (np.sqrt(2 - 2 * cosine) + np.linalg.norm(x - coded, axis=1) + ROUNDING) ** 2 - (coded**2).sum(axis=1) - 1
    lists, cell = np.unique(cells, return_inverse=True)
    pairs = [np.zeros((2, 0), np.int64)]
    for lo in range(0, len(q), 256):
        some = q[lo:lo + 256]
        products = (some @ books.centres[lists].T)[:, cell]
        for i, (part, place) in enumerate(zip(books.parts, books.places)):
            products += (some[:, place] @ part.T)[:, codes[:, i]]
        a, b = np.nonzero(-2 * products <= most)
        for k in range(0, len(a), 65_536):
            c, d = a[k:k + 65_536] + lo, b[k:k + 65_536]
            keep = (np.einsum("ij,ij->i", q[c], x[d]) >= cosine) & (~inside[c] | (asking[c] < ids[d])) & (asked_length[c] == length[d])
            pairs.append(np.stack([c[keep], d[keep]]))
    a, b = np.concatenate(pairs, axis=1)
    least, other = asking.copy(), ids.copy()
    while True:  # smallest id within the links of this block
        before = least.sum() + other.sum()
        np.minimum.at(other, b, least[a])
        np.minimum.at(least, a, other[b])
        if least.sum() + other.sum() == before:
            break
    linked = np.bincount(a, weights=weight[b], minlength=len(asking)).astype(np.int64)
    back = np.bincount(b, weights=copies[a], minlength=len(ids)).astype(np.int64)
    some, met = linked > 0, back > 0
    return np.append(asking[some], ids[met]), np.append(linked[some], back[met]), np.append(least[some], other[met])


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, and as ``unit`` the packed unit vector in double precision; null if it has no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.column(1):
                x = np.array([np.nan], float) if row.as_py() is None else np.array(row.as_py(), float)
                top = np.abs(x).max(initial=0)
                x = x / top if np.isfinite(top) and top > 0 else x[:0]  # first by the largest, so that squares stay finite
                out.append((x / np.linalg.norm(x)).tobytes() if len(x) else None)
            yield pa.record_batch({"vec_id": batch.column(0), "unit": pa.array(out, pa.binary())})

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, unit binary")


def matrix(units: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Packed vectors as rows of ``size`` columns, shorter ones filled up with zeros."""
    return np.frombuffer(b"".join(u.ljust(8 * size, b"\0") for u in units.to_pylist())).reshape(len(units), size)


def vector_links(sets: DataFrame, cosine: float) -> DataFrame:
    """Links within ``sets`` (vec_id, copies, unit, print), which must not be empty: vec_id, links (copies linked) and least, an id it is connected with."""
    total, size = sets.agg(F.count("*"), F.max(F.length("unit")) / 8).first()
    size = int(size)
    sample = sets.select("unit").orderBy(F.xxhash64("print")).limit(SAMPLE).toArrow()["unit"]
    shared = sets.sparkSession.sparkContext.broadcast(fit_codebooks(matrix(sample, size), total))
    reach = (2 - 2 * cosine) ** 0.5

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            own, codes, probes = encode(matrix(batch["unit"], size), shared.value, reach)
            yield pa.record_batch({
                "vec_id": batch["vec_id"], "copies": batch["copies"], "unit": batch["unit"], "cell": pa.array(own.astype(np.int32)),
                "region": pa.array(shared.value.regions[own].astype(np.int32)), "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                "probes": pa.array([p.astype(np.int32) for p in probes], pa.list_(pa.int32()))})

    lists = written(sets.select("vec_id", "copies", "unit").mapInArrow(
        index, "vec_id long, copies long, unit binary, cell int, region int, codes binary, probes array<int>"), "inverted-lists")
    probes = lists.select(F.explode("probes").alias("region"), "vec_id", "copies", "unit", F.col("region").alias("home"))
    blocks = lists.groupBy("region").agg(F.ceil(F.count("*") / REGION_BLOCK).alias("lists")).join(
        lists.select(F.explode("probes").alias("region")).groupBy("region").agg(F.ceil(F.count("*") / PROBE_BLOCK).alias("asks")), "region")
    blocks = F.broadcast(written(blocks, "blocks"))  # one row for each of MOST_LISTS lists at most
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    some = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    left = lists.drop("probes").join(blocks, "region").withColumn("i", some("lists")).withColumn("j", every("asks"))
    right = probes.join(blocks, "region").withColumn("j", some("asks")).withColumn("i", every("lists"))

    lengths = lambda table: pc.binary_length(table["unit"]).to_numpy()

    def link(own: pa.Table, asking: pa.Table) -> pa.Table:
        if not own.num_rows or not asking.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "links", "least")})
        codes = np.frombuffer(b"".join(own["codes"].to_pylist()), np.uint8).reshape(own.num_rows, -1)
        found = link_blocks(own["vec_id"].to_numpy(), matrix(own["unit"], size), own["cell"].to_numpy(), codes, own["copies"].to_numpy(),
                            asking["vec_id"].to_numpy(), matrix(asking["unit"], size), asking["home"].to_numpy() == asking["region"].to_numpy(),
                            asking["copies"].to_numpy(), lengths(own), lengths(asking), shared.value, cosine)
        return pa.table(dict(zip(("vec_id", "links", "least"), found)))

    key, sent = ["region", "i", "j"], ["vec_id", "copies", "unit", "home"]
    right = right.select(*key, *sent).toDF(*key, *sent)  # columns of their own, as both sides come from one table
    return written(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        link, "vec_id long, links long, least long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between vectors of a cosine similarity of ``cosine`` or more, and the groups that they form.

    Reads vec_id and embedding; other columns are ignored. Returns vec_id, n_links (other
    vectors linked directly), component_id (smallest vec_id reachable, itself included) and
    kept (whether it is that smallest one), one row per input row. Vectors that are null,
    zero or hold null or non-finite components link with nothing. Vectors of several lengths
    may be mixed and link with those of their own length only; up to twice as long ones share
    an index. An empty table gives an empty one.
    """
    all_rows = written(unit_vectors(vectors).withColumn("print", F.md5("unit")), "units")
    sets = written(all_rows.where("unit is not null").groupBy("print").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")), "distinct-units")
    scale = F.floor(F.log2(F.length("unit")))
    scales = [r[0] for r in sets.select(scale).distinct().collect()]  # 31 at most
    if not scales:
        return all_rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = reduce(DataFrame.unionAll, [vector_links(sets.where(scale == s), cosine) for s in sorted(scales)])
    groups = connected_components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    labels = written(sets.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id")), "labels")
    found = all_rows.where("unit is not null").join(labels, "print").select("vec_id", "n_links", "component_id").unionAll(
        all_rows.where("unit is null").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
