"""Pick the documents that look most like good text, by importance resampling.

Two generative models count hashed words and word pairs: one over all texts, one over
labelled good ones.  The log ratio of a text's probabilities under the two, per word, is how
much it resembles good text; divided by a temperature, it is the log of its importance weight.  Adding
Gumbel noise and keeping the k largest values draws k texts without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import text as tx
from cargoledger.session import scratch_path
from cargoledger.sources.tables import read_table

BUCKETS = 1 << 16
SMOOTHING = 1.0
#: A text that is likelier by this much per word (on a natural log scale) than another has e times its weight.  Whole-text
#: ratios would differ by hundreds, and leave nothing to the draw.
TEMPERATURE = 0.02


def bucketed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of the pair that it ends (a text's first word pairs with itself), and each text's first word."""
    words, first = tx.word_hashes(data, offsets)
    before = np.concatenate([words[:1], words[:-1]])
    opens = first[:-1][first[:-1] < len(words)]
    before[opens] = words[opens]
    return np.stack([words, tx.pair_hash(before, words)], 1) & np.uint64(BUCKETS - 1), first


def importance(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's frequency in good texts to that in all texts.

    docs: doc_id, text; good: doc_id of labelled good texts, a bounded sample, as it is
    broadcast.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in tx.pieces(batch.column(0)):
                found, first = bucketed(data, offsets)
                totals[0] += np.bincount(found.ravel().astype(np.int64), minlength=BUCKETS)
                own = np.repeat(chosen[low:high].astype(bool), np.diff(first))
                totals[1] += np.bincount(found[own].ravel().astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (seen, totals[0, seen], totals[1, seen])], ["bucket", "all", "good"])

    good = F.broadcast(good.select("doc_id", F.lit(True).alias("good")).distinct())
    marked = docs.join(good, "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    sums = marked.mapInArrow(count, "bucket long, all long, good long").groupBy("bucket").agg(F.sum("all"), F.sum("good")).toArrow()
    counts = np.full((2, BUCKETS), SMOOTHING)
    counts[:, sums.column(0).to_numpy()] += np.stack([sums.column(1).to_numpy(), sums.column(2).to_numpy()])
    rates = np.log(counts / counts.sum(1, keepdims=True))
    return rates[1] - rates[0]


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """A text's log importance weight: its log ratio per word over ``TEMPERATURE``; null where it has no word."""
    @F.arrow_udf("double")
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out, blank = np.zeros(len(column)), np.ones(len(column), bool)
            for low, high, data, offsets in tx.pieces(column):
                found, first = bucketed(data, offsets)
                out[low:high] = tx.sums_by_text(ratios[found].sum(1), first) / np.maximum(np.diff(first), 1) / TEMPERATURE
                blank[low:high] = np.diff(first) == 0
            yield pa.array(out, mask=blank)

    return weigh(text)


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 1024) -> float:
    """The k-th largest value, by counting ever finer ranges; the driver sees ``bins`` counts a round."""
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if not 0 < k <= n:
        return float("-inf") if k > n else float("inf")
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
        for r in sorted(inside.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect(), reverse=True):
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def draw(weights: DataFrame, share: float, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, kept): a draw of ``share`` of the rows with a weight, without replacement."""
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**40)) + 0.5) / 2**40
    stored = scratch_path(weights.sparkSession, "weights")
    noise = -F.log(-F.log(chance))
    weights.select("doc_id", "log_weight", (F.col("log_weight") + noise).alias("drawn_by")).write.parquet(stored)
    noisy = weights.sparkSession.read.parquet(stored)
    least = kth_largest(noisy, "drawn_by", round(noisy.where("drawn_by is not null").count() * share))
    return noisy.select("doc_id", "log_weight", F.coalesce(F.col("drawn_by") >= least, F.lit(False)).alias("kept"))


def resample(docs: DataFrame, labels: DataFrame, labelled: int = 20_000, seed: int = 1) -> DataFrame:
    """(doc_id, log_weight, kept): the draw keeps the share of texts that is good among the labelled.

    docs: doc_id, text; labels: doc_id, good (boolean).  About ``labelled`` labels are used,
    picked by a hash of the id.  Texts without a word are never drawn.  Equal rows share
    their noise and so their fate.  Without labels everything with a word is kept.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.where("doc_id is not null and good is not null").select("doc_id", "good").distinct()
    share = min(1.0, labelled / max(1, labels.count()))
    used = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rate = used.agg(F.avg(F.col("good").cast("int"))).first()[0]
    ratios = importance(docs, used.where("good")) if rate else np.zeros(BUCKETS)
    weights = docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
    return draw(weights, 1.0 if rate is None else rate, seed)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of the documents that resemble those labelled as of good quality and not toxic."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.expr("quality = 1 and toxic = 0").alias("good"))
    return resample(read_table(spark, data_dir, "documents"), labels)
