"""Groups of near-copies among texts, by a multi-index join of MinHash signatures.

A text is the set of its word shingles.  Its signature has 48 symbols of 8 bits; for two
sets of similarity s each symbol agrees with probability s, and a little by chance.  The
signature is cut into 8 chunks of 6 symbols.  If two signatures differ in fewer than 16
symbols, some chunk differs in at most one (pigeonhole).  So each chunk is entered in
the index six times, each time without one of its symbols, which lists every way to have
one error.  All pairs up to that distance meet in a bucket; at similarity 0.8, 9,998 of
10,000 pairs do.

Equal sets are one class from the start.  Buckets then give candidate pairs in two
rounds, each confirmed on the full sets.  First every text meets one partner, the text with
the most company among those in its buckets, which in a group of copies is close to them
all: n copies cost n comparisons, not n squared.  Then come pairs that still share a bucket
but lie in different groups; tasks compare these and return only which groups to join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from cargoledger.llm import text as tx
from cargoledger.llm.blocks import pieces_of_work, sides, whole_pieces
from cargoledger.llm.components import components
from cargoledger.session import scratch_path, small_batches
from cargoledger.sources.tables import read_table

CHUNKS, SYMBOLS = 8, 6
#: Signatures of sets with similarity 0.8 differ in more symbols 3 times in 10,000 pairs.
FARTHEST = 19
FACTORS = np.random.default_rng(11).integers(0, 2**32, (2, CHUNKS * SYMBOLS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a shorter text is one shingle, an empty one has none."""
    hashes, first = tx.word_hashes(data, offsets)
    size = np.diff(first)
    whole = {0: np.zeros(0, np.uint64)}
    rolled = hashes
    for n in range(1, words):
        whole[n] = rolled
        rolled = tx.pair_hash(rolled[:-1], hashes[n:]) if len(hashes) > n else rolled[:0]
    return [np.unique(rolled[a : a + n - words + 1]) if n >= words else whole[n][a : a + 1] if n else whole[0] for a, n in zip(first, size, strict=False)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 8-bit symbols for each set that isn't empty."""
    sets = [s for s in sets if len(s)]
    if not sets:
        return np.zeros((0, CHUNKS * SYMBOLS), np.uint8)
    first = np.cumsum([0, *map(len, sets[:-1])])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = [np.minimum.reduceat((values ^ flip) * factor, first) for flip, factor in FACTORS.T]
    return (tx.mix(np.stack(least, 1).astype(np.uint64)) & np.uint64(255)).astype(np.uint8)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature, the keys of all its chunks with each symbol left out in turn."""
    chunks = symbols.reshape(-1, CHUNKS, 1, SYMBOLS).astype(np.uint64)
    places = np.arange(SYMBOLS, dtype=np.uint64) * np.uint64(8)
    kept = ~np.eye(SYMBOLS, dtype=bool)
    packed = ((chunks << places) * kept).sum(3, dtype=np.uint64)
    which = np.arange(CHUNKS * SYMBOLS, dtype=np.uint64).reshape(CHUNKS, SYMBOLS) << np.uint64(48)
    return tx.mix(packed | which).reshape(len(symbols), -1)


def describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit hash and the signature of each text's set."""
    for batch in batches:
        for first, last, data, offsets in tx.pieces(batch.column(1)):
            sets = shingle_sets(data, offsets, words)
            found = iter(signatures(sets))
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[first:last],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([[s.sum(), tx.mix(s).sum()] for s in sets], np.uint64).view("V16").ravel().tolist(), pa.binary()),
                pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_hash", "signature"])


@F.arrow_udf(ArrayType(LongType()))
def bucket_keys(signature: pa.Array) -> pa.Array:
    symbols = np.array([np.frombuffer(x, np.uint8) for x in signature.to_pylist()], np.uint8).reshape(len(signature), -1)
    keys = index_keys(symbols) if len(symbols) else np.zeros((0, 1), np.uint64)
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.view(np.int64).ravel()))


def join_groups(rows: pa.Table, bounds: np.ndarray, words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of groups (a, b) that a text of each joins, for each piece of work.

    A pair of texts counts where it first shares a key, and only while its groups are apart.
    """
    roots, keys = rows.column("root").to_numpy().copy(), rows.column("key").to_numpy().view(np.uint64)
    first, crossed = (rows.column(x).to_numpy(zero_copy_only=False).astype(bool) for x in ("first", "crossed"))
    symbols = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(roots), -1)
    texts = rows.column("text")
    found = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        own, group, entered = symbols[low:high], roots[low:high], index_keys(symbols[low:high])
        if (group == group[0]).all():
            continue
        column = texts.slice(low, high - low)
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        sets = [s for _, _, data, offsets in tx.pieces(column) for s in shingle_sets(data, offsets, words)]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        known, shingles = np.unique(np.concatenate(sets), return_inverse=True)
        place = int(np.argmax(entered[0] == keys[low]))
        one, other = sides(first[low:high], crossed[low])
        here = np.zeros(len(known), bool)
        for x in one:
            near = other[(group[other] != group[x]) & (100 * np.minimum(sizes[other], sizes[x]) >= percent * np.maximum(sizes[other], sizes[x]))]
            near = near[(own[near] != own[x]).sum(1) <= FARTHEST]
            near = near[~(entered[near, :place] == entered[x, :place]).any(1)]
            if len(near):
                mine = shingles[starts[x] : starts[x] + sizes[x]]
                here[mine] = True
                both = np.add.reduceat(here[shingles], starts, dtype=np.int64)[near]
                here[mine] = False
                for root in np.unique(group[near[100 * both >= percent * (sizes[x] + sizes[near] - both)]]):
                    found.append((group[x], root))
                    group[group == root] = group[x]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(found).T], ["a", "b"])


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole shingle sets have a similarity of ``percent`` or more."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            good = []
            for i, a in enumerate(batch.column(0).to_pylist()):
                if a != last:
                    last, known = a, one_set(batch.column(2)[i : i + 1], words)
                other = one_set(batch.column(3)[i : i + 1], words)
                both = len(np.intersect1d(known, other, assume_unique=True))
                good.append(100 * both >= percent * (len(known) + len(other) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])

    found = pairs.hint("merge").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    found = found.hint("merge").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return found.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def one_set(text: pa.Array, words: int) -> np.ndarray:
    (_, _, data, offsets), = tx.pieces(text)
    return shingle_sets(data, offsets, words)[0]


def near_copies(docs: DataFrame, words: int, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id among the texts that confirmed links join, kept
    marks that text.  Null and empty texts, and rows without an id, link with nothing and
    are kept.  Of rows that repeat an id and its text, all are returned and marked alike.

    All joins are by sorting, as both sides grow with the texts.
    """
    spark, texts = docs.sparkSession, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    stored = scratch_path(spark, "near-copies")

    def keep(df: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{stored}/{name}")
        return spark.read.parquet(f"{stored}/{name}")

    sets = keep(texts.mapInArrow(lambda x: describe(x, words), "doc_id long, n_shingles long, set_hash binary, signature binary"), "sets")
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    classes = linked.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("class"), F.min_by("signature", "doc_id").alias("signature"))
    classes = keep(classes, "classes")

    entries = classes.select(F.col("class").alias("doc"), F.explode(bucket_keys("signature")).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = keep(entries.join(shared.hint("merge"), "key"), "buckets")
    company = buckets.groupBy("doc").agg(F.sum("n").alias("company"))
    hubs = buckets.join(company.hint("merge"), "doc").groupBy("key").agg(F.max(F.struct("company", -F.col("doc"))).alias("hub"))
    partners = buckets.join(hubs.select("key", (-F.col("hub")["col2"]).alias("hub")).hint("merge"), "key").where("doc <> hub")
    partners = partners.groupBy("doc", "hub").agg(F.count("*").alias("n"))
    partners = keep(partners.groupBy("doc").agg(F.max_by("hub", F.struct("n", -F.col("hub"))).alias("a")), "partners")
    involved = texts.join(buckets.select(F.col("doc").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
    involved = keep(involved.dropDuplicates(["doc_id"]), "texts")

    links = keep(confirm(partners.select("a", F.col("doc").alias("b")), involved, words, percent), "links")
    groups = components(links)
    grouped = buckets.join(groups.hint("merge"), F.col("doc") == F.col("node"), "left").select("key", "doc", F.coalesce("root", "doc").alias("root"))
    mixed = grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    work = pieces_of_work(keep(grouped.join(mixed.hint("merge"), "key"), "mixed"), "key", "doc")
    work = work.join(classes.select(F.col("class").alias("doc"), "signature").hint("merge"), "doc")
    work = work.join(involved.withColumnRenamed("doc_id", "doc").hint("merge"), "doc")
    work = work.repartition("work").sortWithinPartitions("work")
    more = keep(work.mapInArrow(lambda x: whole_pieces(x, lambda rows, bounds: join_groups(rows, bounds, words, percent)), "a long, b long"), "more-links")
    groups = components(links.union(more))

    members = sets.join(classes.drop("signature").hint("merge"), ["n_shingles", "set_hash"], "left")
    members = members.join(groups.hint("merge"), F.col("class") == F.col("node"), "left")
    found = F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.coalesce("root", "class"))
    members = members.select("doc_id", "n_shingles", F.coalesce(found, "doc_id").alias("component_id"))
    return members.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_copies(read_table(spark, data_dir, "documents"), words=2)
