"""Groups of near-equal embeddings, found through binary codes.

A fixed random rotation turns each vector into signs.  Runs of signs are the vector's
addresses in several tables, and near vectors share an address in at least one of them
(at cosine 0.93 in 99 of 100 cases, above 0.96 practically always).  Vectors that share one
are compared by code: the signs, with a stored factor that corrects for what they lose,
give an unbiased estimate of the inner product and a bound on its error.  Only pairs
whose bound reaches the threshold are computed exactly, in double precision.

Equal vectors are one from the start.  An address with many vectors is split into blocks,
and each pair of blocks is a piece of work of its own.  Pieces return counts and
a few links for each vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm.blocks import pieces_of_work, sides, whole_pieces
from cargoledger.llm.components import components
from cargoledger.session import scratch_path
from cargoledger.sources.tables import read_table

TABLES, SIGNS = 20, 12
#: The bound holds for all but about one of 10,000 estimates.
CERTAINTY = 3.9


@cache
def rotation(size: int, turns: int) -> np.ndarray:
    """``turns`` random orthogonal matrices, side by side."""
    rng = np.random.default_rng(size)
    return np.concatenate([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(turns)], 1)


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of length 1; all have the same number of components."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def addresses(units: np.ndarray) -> np.ndarray:
    """The vector's address in each table."""
    size = units.shape[1]
    signs = units @ rotation(size, -(-TABLES * SIGNS // size)) > 0
    return signs[:, : TABLES * SIGNS].reshape(-1, TABLES, SIGNS) @ (1 << np.arange(SIGNS))


def near_pairs(one: np.ndarray, other: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of unit vectors with an inner product of ``least`` or more."""
    size = one.shape[1]
    turned = one @ rotation(size, 1)
    codes = np.where(turned > 0, 1.0, -1.0) / np.sqrt(size)
    factor = (codes * turned).sum(1)
    estimate = codes.astype(np.float32) @ (other @ rotation(size, 1)).T.astype(np.float32) / factor[:, None]
    error = CERTAINTY * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / np.sqrt(max(size - 1, 1))
    a, b = np.nonzero(estimate + error[:, None] >= least - 1e-5)
    good = np.zeros(len(a), bool)
    for part in range(0, len(a), 1 << 17):
        at = slice(part, part + (1 << 17))
        good[at] = np.einsum("ij,ij->i", one[a[at]], other[b[at]]) >= least
    return a[good], b[good]


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``count`` nodes reaches by the links."""
    roots = np.arange(count)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def compare(rows: pa.Table, bounds: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """Links and a local root for each vector of each piece of work."""
    ids, copies, table = (rows.column(x).to_numpy() for x in ("rep", "copies", "table"))
    first = rows.column("first").to_numpy(zero_copy_only=False).astype(bool)
    crossed = rows.column("crossed").to_numpy(zero_copy_only=False).astype(bool)
    vectors = rows.column("embedding").combine_chunks()
    vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
    found = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        if high - low < 2:
            continue
        units = unit_vectors(vectors.slice(low, high - low))
        one, other = sides(first[low:high], crossed[low])
        a, b = near_pairs(units[one], units[other], least)
        a, b = one[a], other[b]
        if not crossed[low]:
            a, b = a[a < b], b[a < b]
        if len(a) and table[low]:  # pairs that met in an earlier table have been counted there
            places = addresses(units)[:, : table[low]]
            new = np.concatenate([(places[a[k : k + 65536]] != places[b[k : k + 65536]]).all(1) for k in range(0, len(a), 65536)])
            a, b = a[new], b[new]
        if len(a):
            n = high - low
            links = np.bincount(a, copies[low:high][b], n) + np.bincount(b, copies[low:high][a], n)
            linked = np.flatnonzero(links)
            found.append((ids[low:high][linked], links[linked].astype(np.int64), ids[low:high][local_roots(n, a, b)[linked]]))
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["rep", "links", "root"])


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is ``least`` or more.  Vectors
    without a label, null, empty or zero ones, and those with a component that is null or not finite
    link with nothing.  Vectors of different lengths don't link either.
    """
    spark = vectors.sparkSession
    stored = scratch_path(spark, "vectors")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{stored}/{name}")
        return spark.read.parquet(f"{stored}/{name}")

    vectors = vectors.select("vec_id", "embedding", "label")
    fine = F.expr("""vec_id is not null and label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    classes = vectors.where(fine).groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    classes = keep(classes, "classes")

    @F.arrow_udf("array<int>")
    def places(column: pa.Array) -> pa.Array:
        found = np.zeros((len(column), TABLES), np.int32)
        sizes = column.value_lengths().to_numpy()
        for n in np.unique(sizes):
            own = np.flatnonzero(sizes == n)
            found[own] = addresses(unit_vectors(column.take(pa.array(own))))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * TABLES, pa.array(found.ravel()))

    placed = classes.select("label", F.size("embedding").alias("size"), "rep", F.posexplode(places("embedding")).alias("table", "place"))
    address = F.xxhash64("label", "size", "table", "place")
    placed = keep(placed.select("rep", "table", address.alias("address")), "addresses")
    pieces = pieces_of_work(placed, "address", "rep").join(classes.select("rep", "copies", "embedding"), "rep")
    pieces = pieces.repartition("work").sortWithinPartitions("work")
    pieces = pieces.select("work", "rep", "copies", "table", "first", "crossed", "embedding")
    found = keep(pieces.mapInArrow(lambda x: whole_pieces(x, lambda rows, bounds: compare(rows, bounds, least)), "rep long, links long, root long"), "links")

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    classes = classes.join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    classes = classes.select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "rep").alias("component_id"))
    known = vectors.withColumn("fine", fine).join(classes.withColumn("fine", F.lit(True)), ["fine", "label", "embedding"], "left")
    known = known.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
    return known.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
