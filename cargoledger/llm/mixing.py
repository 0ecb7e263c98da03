"""Weight documents so that the mix of domains meets a target.

A classifier trained on labelled texts gives each document a probability for every
domain, so a document can count for several.  Then each gets a rate, the expected number
of its copies in the mix, such that the expected tokens per domain meet the targets.

Of all rates that meet the targets, those nearest to one copy each are taken, by least
squares over the tokens.  Such a rate is one less a weighted sum of the document's
probabilities, or zero where that is negative, so one weight per domain is all that a task
needs to work out any rate.  Newton's method finds the weights; a round over the documents
tries several lengths of a step at once and sums a few numbers for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import text as tx
from cargoledger.session import scratch_path
from cargoledger.sources.tables import read_table

BUCKETS = 1 << 15
#: Shares of tokens wanted from texts of each kind.
TARGETS = {"good": 0.90, "good toxic": 0.02, "poor": 0.07, "poor toxic": 0.01}
#: Lengths of a Newton step that are tried; the best is taken, and none when no length helps.
LENGTHS = np.array([0, *(4 * 0.5 ** np.arange(14))])


def scaled(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over each text's words, divided by the root of their number."""
    return tx.sums_by_text(values, first) / np.sqrt(np.maximum(np.diff(first), 1))[:, None]


def chances(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(1, keepdims=True))
    return out / out.sum(1, keepdims=True)


def train(texts: list[str], domains: list[int], count: int, steps: int = 80, decay: float = 1e-4) -> np.ndarray:
    """Weights (BUCKETS + 1 x domains) of hashed words and a constant, by multinomial logistic regression."""
    parts = [(tx.word_hashes(data, offsets)) for _, _, data, offsets in tx.pieces(pa.array(texts, pa.string()))]
    weights = np.zeros((BUCKETS + 1, count))
    if not parts:
        return weights
    words = np.concatenate([w for w, _ in parts]) & np.uint64(BUCKETS - 1)
    sizes = np.concatenate([np.diff(f) for _, f in parts])
    first = np.concatenate([[0], np.cumsum(sizes)])
    used, at = np.unique(words.astype(np.int64), return_inverse=True)
    aims, own = np.eye(count)[domains], np.zeros((len(used) + 1, count))
    mean, square = np.zeros_like(own), np.zeros_like(own)
    for i in range(1, steps + 1):
        miss = (aims - chances(scaled(own[at], first) + own[-1])) / len(texts)
        spread = np.repeat(miss / np.sqrt(np.maximum(sizes, 1))[:, None], sizes, axis=0)
        slope = np.stack([np.append(np.bincount(at, spread[:, k], len(used)), miss[:, k].sum()) for k in range(count)], 1) - decay * own
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
        own += 0.05 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    weights[used], weights[-1] = own[:-1], own[-1]
    return weights


def domain_chances(text: Column, weights: np.ndarray) -> Column:
    """struct(n_tokens, chances) of a text; without words, only the constant speaks."""
    @F.arrow_udf("struct<n_tokens: long, chances: array<double>>")
    def classify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            sizes, found = [np.zeros(0, np.int64)], [np.zeros((0, weights.shape[1]))]
            for _, _, data, offsets in tx.pieces(column):
                words, first = tx.word_hashes(data, offsets)
                sizes.append(np.diff(first))
                found.append(chances(scaled(weights[words & np.uint64(BUCKETS - 1)], first) + weights[-1]))
            found = np.concatenate(found)
            rows = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * weights.shape[1], pa.array(found.ravel()))
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(sizes).astype(np.int64)), rows], ["n_tokens", "chances"])

    return classify(text)


def rates(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after the steps: one copy each at first, never below none."""
    return np.maximum(1 - shares @ np.sum([np.zeros(shares.shape[1]), *steps], axis=0), 0)


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_rates(known: DataFrame, targets: np.ndarray, close: float = 1e-3) -> list[np.ndarray]:
    """Steps to rates whose expected tokens of every domain are within ``close`` of all target tokens.

    known: n_tokens, chances.  What is made small is the distance from one copy each, plus the
    squared gap to the targets over twice the ``slack``.  Less slack brings the targets nearer
    for more copies of fewer documents.  It is cut to a tenth until the targets are met, or,
    if no nonnegative rates can meet them, until that brings them no nearer by ``close``.
    """
    width, whole = len(targets), targets.sum()
    aims = targets / whole

    def measure(tried: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row of weights: half the squared rates, tokens per domain, and products of chances where rates aren't zero."""
        size = 1 + width + width * width

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(tried), size))
            for batch in batches:
                tokens, shares = batch.column(0).to_numpy(), rows_of(batch.column(1), width)
                products = (shares[:, :, None] * shares[:, None, :]).reshape(len(shares), -1)
                for row, weights in zip(sums, tried, strict=True):
                    now = rates(shares, [weights])
                    row += np.concatenate([[tokens @ now**2 / 2], (tokens * now) @ shares, (tokens * (now > 0)) @ products])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

        summed = known.select("n_tokens", "chances").mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value"))
        out = np.zeros(len(tried) * size)
        for place, value in summed.collect():
            out[place] = value / whole
        out = out.reshape(-1, size)
        return out[:, 0], out[:, 1 : 1 + width], out[:, 1 + width :].reshape(-1, width, width)

    steps, at, slack, before = [], np.zeros(width), 1e-2, np.inf
    _, (totals,), (products,) = measure(at[None])
    while True:
        # The sum to make small is convex in the weights; its slope is zero where the gap equals slack times weights.
        while np.abs(slope := slack * at - (totals - aims)).max() > close / 10:
            ways = -LENGTHS[:, None] * np.linalg.solve(products + slack * np.eye(width), slope)
            squares, sums, curves = measure(at + ways)
            best = (squares + (at + ways) @ aims + slack / 2 * ((at + ways) ** 2).sum(1)).argmin()
            if not LENGTHS[best]:  # as low as rounding lets it get
                break
            steps.append(ways[best])
            at, totals, products = at + ways[best], sums[best], curves[best]
        gap = np.abs(totals - aims).max()
        if gap <= close or before - gap < close:
            return steps
        before, slack = gap, slack / 10


@dataclass
class Mix:
    """domains in the order of their chances, the classifier's weights, the steps that make rates, and where chances lie."""

    domains: list[str]
    weights: np.ndarray
    steps: list[np.ndarray]
    stored: str

    def rate(self, shares: Column) -> Column:
        """Expected copies of a document, from its chances of each domain."""
        steps, width = self.steps, len(self.domains)

        @F.arrow_udf("double")
        def work_out(column: pa.Array) -> pa.Array:
            return pa.array(rates(rows_of(column, width), steps))

        return work_out(shares)


def learn_mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float], labelled: int = 2_000) -> Mix:
    """Fit the classifier and the rates of docs (doc_id, text).

    labels: doc_id, domain; targets: share of tokens by domain.  About ``labelled`` texts of
    those domains are learned from, picked by a hash of the id.  A domain without labels can't
    be recognised, so its target is shared out among the others; without any labels all rates
    are 1.  The mix has as many tokens as the documents.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    labels = labels.where(F.col("domain").isin(list(targets))).select("doc_id", "domain").distinct()
    sizes = {r["domain"]: r["count"] for r in labels.groupBy("domain").count().collect()}
    targets = {k: v for k, v in targets.items() if k in sizes} or {"any": 1.0}
    names, share = list(targets), min(1.0, labelled / max(1, sum(sizes.values())))
    used = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = sorted(docs.where("text is not null").join(F.broadcast(used), "doc_id").select("domain", "text").collect())
    weights = train([r["text"] for r in rows], [names.index(r["domain"]) for r in rows], len(names))

    stored = scratch_path(spark, "chances")
    docs.select("doc_id", domain_chances(F.col("text"), weights).alias("d")).select("doc_id", "d.n_tokens", "d.chances").write.parquet(stored)
    known = spark.read.parquet(stored)
    total = known.agg(F.sum("n_tokens")).first()[0] or 0
    wanted = np.array(list(targets.values())) / sum(targets.values()) * total
    return Mix(names, weights, fit_rates(known, wanted) if total else [], stored)


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, n_tokens, chances, rate) for each row of docs; chances are in the order of the labelled targets.

    A text without words, null ones included, gets a rate too, but adds no tokens.
    """
    found = learn_mix(docs, labels, targets)
    return docs.sparkSession.read.parquet(found.stored).withColumn("rate", found.rate(F.col("chances")))


def label_domains(labels: DataFrame) -> DataFrame:
    """Labels (doc_id, quality, toxic) as domains: good or poor, toxic or not."""
    name = F.concat(F.when(F.col("quality") == 1, "good").otherwise("poor"), F.when(F.col("toxic") == 1, " toxic").otherwise(""))
    return labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", name.alias("domain"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for all documents that bring good, harmless text to nine tenths of the tokens."""
    return mix(read_table(spark, data_dir, "documents"), label_domains(read_table(spark, data_dir, "labels")), TARGETS)
