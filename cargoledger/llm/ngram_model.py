"""How likely is a text?  A word-pair language model with modified Kneser-Ney smoothing.

Counting is three passes of numpy inside Spark tasks with a shuffle between each:

1. words: every batch sends its distinct word hashes and counts to the task that owns
   their range of hashes.  Each range becomes one sorted array; a word's id is its
   position in the arrays laid end to end.
2. pairs: batches send distinct (word id, next word id) pairs, spread by a hash of the
   pair, so that no word, however common, gathers in one task.  Each share becomes one
   sorted array with counts.
3. per word: how many pairs it begins and ends, summed by range of ids.

Shuffled rows are whole arrays, one for each batch and target, which Spark moves and
compresses as blobs.  All arrays lie in the shared folder.  Tasks that score texts map
them into memory, so a worker holds only the pages that it touches.

Ids take 32 bits; a corpus with more distinct words is refused with an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import store
from cargoledger.llm import text as tx
from cargoledger.session import scratch_path
from cargoledger.sources.tables import read_table

END = np.uint64(0x5EED_0F_7E87)
BLOBS = "share int, keys binary, counts binary"
LEAST_CUT = 0.1


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text's last word, and each text's first index."""
    words, first = tx.word_hashes(data, offsets)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first, axis=0)


def planes(values: np.ndarray) -> bytes:
    """The bytes of integers by significance: in sorted arrays the high ones compress to almost nothing."""
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(raw: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def dealt(keys: np.ndarray, counts: np.ndarray, shares: np.ndarray) -> pa.RecordBatch:
    """One row for each share with the keys and counts that go there; keys stay in order."""
    order = np.argsort(shares, kind="stable")
    found, first = np.unique(shares[order], return_index=True)
    parts = np.split(order, first[1:]) if len(found) else []
    return pa.RecordBatch.from_arrays([
        pa.array(found.astype(np.int32)),
        pa.array([planes(keys[p]) for p in parts], pa.binary()),
        pa.array([planes(counts[p].ravel()) for p in parts], pa.binary()),
    ], ["share", "keys", "counts"])


def gathered(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sum up the arrays that a task receives for each share, merging whenever they have doubled."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    size: dict[int, int] = {}
    def merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
        return counted(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
    for batch in batches:
        for share, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts = held.setdefault(share, [])
            parts.append((from_planes(keys, np.uint64), from_planes(counts, np.int64).reshape(-1, width)))
            if len(parts) > 1 and sum(len(k) for k, _ in parts[1:]) > size.get(share, 1 << 20):
                held[share] = [merge(parts)]
                size[share] = max(1 << 20, len(held[share][0][0]))
    for share in list(held):
        yield share, *merge(held.pop(share))


def discounts(tally: np.ndarray) -> np.ndarray:
    """What to take off counts 0, 1, 2 and 3 or more; tally: how many keys have count 1, 2, 3 and 4.

    Never less than ``LEAST_CUT``: where repeated texts leave few keys with low counts, the estimates fall to 0,
    and nothing would be left for what wasn't seen.
    """
    n1, n2, n3, n4 = np.maximum(tally, 1).astype(float)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, *[LEAST_CUT] * 3], [0, 0.99, 1.99, 2.99])


def tally(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


@dataclass
class PairModel:
    """Where the arrays lie, and the few numbers that every score needs."""

    folder: str
    shares: int
    ids: np.ndarray  # id of each range's first word, then their number V
    total: int = 0  # tokens
    pairs: int = 0  # distinct pairs
    cut: np.ndarray | None = None  # discounts of pairs
    cut_below: np.ndarray | None = None  # discounts of the number of words seen before a word
    left_below: float = 0.0  # probability that these leave for unseen words

    @property
    def distinct(self) -> int:
        return int(self.ids[-1])

    def open(self, name: str, dtype: type, width: int = 0) -> Callable[[int], np.ndarray]:
        kept: dict[int, np.ndarray] = {}
        def part(share: int) -> np.ndarray:
            if share not in kept:
                found = store.map_array(self.folder, f"{name}-{share}", dtype)
                kept[share] = found.reshape(-1, width) if width else found
            return kept[share]
        return part

    def share_of_word(self, words: np.ndarray) -> np.ndarray:
        return ((words >> np.uint64(32)) * np.uint64(self.shares) >> np.uint64(32)).astype(np.int64)

    def look_up(self, part: Callable, keys: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """Position of each key in its share's sorted array, or -1."""
        at = np.full(len(keys), -1)
        order = np.argsort(shares, kind="stable")
        found, first = np.unique(shares[order], return_index=True)
        for share, rows in zip(found, np.split(order, first[1:]) if len(found) else [], strict=True):
            held = part(int(share))
            if len(held):
                spot = np.minimum(np.searchsorted(held, keys[rows]), len(held) - 1)
                at[rows] = np.where(held[spot] == keys[rows], spot, -1)
        return at

    def word_ids(self, part: Callable, words: np.ndarray) -> np.ndarray:
        """Ids of sorted word hashes; unknown words get V + 1 (V stands for the start of a text)."""
        shares = self.share_of_word(words)
        at = self.look_up(part, words, shares)
        return np.where(at < 0, self.distinct + 1, self.ids[shares] + at)

    def batches(self, column: pa.Array, part: Callable) -> Iterator[tuple]:
        """(first row, end row, first token of each text, ids of tokens, distinct pairs, position of each token's pair)."""
        for first, last, data, offsets in tx.pieces(column, 1 << 21):
            words, at = tokens(data, offsets)
            known, back = np.unique(words, return_inverse=True)
            ids = self.word_ids(part, known)[back]
            before = np.concatenate([[0], ids[:-1]])
            before[at[:-1]] = self.distinct
            pairs, back = np.unique(before.astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64), return_inverse=True)
            yield first, last, at, ids, pairs, back

    def share_of_pair(self, pairs: np.ndarray) -> np.ndarray:
        return (tx.mix(pairs) % np.uint64(self.shares)).astype(np.int64)


def count_pairs(texts: DataFrame) -> PairModel:
    """Count the words and word pairs of the column ``text``; a null counts as empty."""
    spark = texts.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    model = PairModel(scratch_path(spark, "pairs"), shares, np.zeros(shares + 1, np.int64))
    texts = texts.select("text")

    def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(data, offsets)[0], return_counts=True) for _, _, data, offsets in tx.pieces(batch.column(0))]
            if found:
                words, counts = counted(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield dealt(words, counts, model.share_of_word(words))

    def keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for share, words, counts in gathered(batches, 1):
            store.write_array(model.folder, f"words-{share}", words)
            store.write_array(model.folder, f"word_counts-{share}", counts.ravel())
            yield pa.RecordBatch.from_pylist([{"share": share, "words": len(words), "tokens": int(counts.sum())}])

    sent = texts.mapInArrow(send_words, BLOBS).repartitionById(shares, F.col("share"))
    sizes = sent.mapInArrow(keep_words, "share long, words long, tokens long").collect()
    for r in sizes:
        model.ids[r["share"] + 1] = r["words"]
        model.total += r["tokens"]
    model.ids = np.cumsum(model.ids)
    if model.distinct >= 2**32 - 2:
        raise ValueError(f"{model.distinct} distinct words; ids take 32 bits")

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = model.open("words", np.uint64)
        for batch in batches:
            found = [(pairs, np.bincount(back, minlength=len(pairs))) for *_, pairs, back in model.batches(batch.column(0), part)]
            if found:
                pairs, counts = counted(*(np.concatenate(x) for x in zip(*found, strict=True)))
                yield dealt(pairs, counts, model.share_of_pair(pairs))

    def keep_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Also send on, per word: occurrences as first word, pairs seen once, twice and more often, pairs that it ends."""
        for share, pairs, counts in gathered(batches, 1):
            counts = counts.ravel()
            store.write_array(model.folder, f"pairs-{share}", pairs)
            store.write_array(model.folder, f"pair_counts-{share}", counts.astype(np.float32))
            store.write_array(model.folder, f"tally-{share}", tally(counts))
            begins = np.stack([counts, counts == 1, counts == 2, counts > 2, np.zeros_like(counts)], 1).astype(np.int64)
            first, begins = counted(pairs >> np.uint64(32), begins)
            last, ends = np.unique(pairs & np.uint64(2**32 - 1), return_counts=True)
            rows = np.zeros((len(last), 5), np.int64)
            rows[:, 4] = ends
            words, rows = counted(np.concatenate([first, last]), np.concatenate([begins, rows]))
            yield dealt(words, rows, np.minimum(np.searchsorted(model.ids, words, "right") - 1, shares - 1))

    def keep_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per id of the range; the last range also holds the start of a text."""
        for share, words, rows in gathered(batches, 5):
            size = model.ids[share + 1] - model.ids[share] + (share == shares - 1)
            table = np.zeros((size, 5), np.int64)
            table[words.astype(np.int64) - model.ids[share]] = rows
            store.write_array(model.folder, f"contexts-{share}", table)
            ended = rows[:, 4]
            yield pa.RecordBatch.from_pylist([{"pairs": int(ended.sum()), "below": tally(ended).tolist(), "many": int((ended > 2).sum())}])

    sent = texts.mapInArrow(send_pairs, BLOBS).repartitionById(shares, F.col("share"))
    sent = sent.mapInArrow(keep_pairs, BLOBS).repartitionById(shares, F.col("share"))
    rows = sent.mapInArrow(keep_contexts, "pairs long, below array<long>, many long").collect()
    model.pairs = sum(r["pairs"] for r in rows)
    found = [x for k in range(shares) if len(x := store.map_array(model.folder, f"tally-{k}", np.int64))]
    model.cut = discounts(np.sum([np.zeros(4, np.int64), *found], axis=0))
    below = np.sum([np.zeros(4, np.int64), *(r["below"] for r in rows)], axis=0)
    model.cut_below = discounts(below)
    model.left_below = float(model.cut_below[1:] @ [*below[:2], sum(r["many"] for r in rows)]) / max(1, model.pairs)
    return model


def log_likelihood(text: Column, model: PairModel) -> Column:
    """struct(n_tokens, n_known, base, score): sums over the text's words and its end.

    base: log10 of add-one word frequencies; score: log10 probability under the model.
    A null text counts as empty: its end alone is scored.  With an empty corpus, every
    word is equally unlikely.
    """

    @F.arrow_udf("struct<n_tokens: long, n_known: long, base: double, score: double>")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, counts = model.open("words", np.uint64), model.open("word_counts", np.int64)
        pairs_of, pair_counts = model.open("pairs", np.uint64), model.open("pair_counts", np.float32)
        contexts = model.open("contexts", np.int64, 5)
        v = model.distinct

        def rows_of(ids: np.ndarray, part: Callable, width: int) -> np.ndarray:
            """Rows of sorted ids; zeros for unknown words."""
            out = np.zeros((len(ids), width), np.int64)
            share = np.minimum(np.searchsorted(model.ids, ids, "right") - 1, model.shares - 1)
            for k in np.unique(share[ids <= v]):
                own = (share == k) & (ids <= v)
                at, held = ids[own] - model.ids[k], part(int(k)).reshape(-1, width)
                out[own] = np.where((at < len(held))[:, None], held[np.minimum(at, len(held) - 1)], 0) if len(held) else 0
            return out

        for column in columns:
            out = np.zeros((len(column), 4))
            for first, last, at, ids, pairs, back in model.batches(column, words):
                seen, where = np.unique(ids, return_inverse=True)
                raw = np.where(seen < v, rows_of(seen, counts, 1)[:, 0], 0)
                base = np.log10((raw + 1) / (model.total + v + 1))
                if model.pairs:
                    begun = rows_of(seen, contexts, 5)[:, 4]
                    below = (np.maximum(begun - model.cut_below[np.minimum(begun, 3)], 0) / model.pairs) + model.left_below / (v + 1)
                    share = model.share_of_pair(pairs)
                    spot = model.look_up(pairs_of, pairs, share)
                    count = np.zeros(len(pairs))
                    for k in np.unique(share[spot >= 0]):
                        own = (share == k) & (spot >= 0)
                        count[own] = pair_counts(int(k))[spot[own]]
                    before, of = np.unique((pairs >> np.uint64(32)).astype(np.int64), return_inverse=True)
                    context = rows_of(before, contexts, 5)
                    total = np.maximum(context[:, 0], 1)
                    left = np.where(context[:, 0] > 0, context[:, 1:4] @ model.cut[1:] / total, 1.0)
                    last_word = np.searchsorted(seen, (pairs & np.uint64(2**32 - 1)).astype(np.int64))
                    chance = np.maximum(count - model.cut[np.minimum(count, 3).astype(int)], 0) / total[of] + left[of] * below[last_word]
                else:
                    chance = np.full(len(pairs), 1 / (v + 1))
                values = np.stack([np.ones(len(ids)), (raw > 0)[where], base[where], np.log10(chance)[back]], 1)
                out[first:last] = tx.sums_by_text(values, at)
            yield pa.StructArray.from_arrays(
                [pa.array(out[:, 0].astype(np.int64)), pa.array(out[:, 1].astype(np.int64)), pa.array(out[:, 2]), pa.array(out[:, 3])],
                ["n_tokens", "n_known", "base", "score"])

    return score(text)


def held_out_seventh(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them.

    ``held_out`` marks the others.  base_score is the add-one word-frequency score, a
    yardstick for the model; n_known counts tokens seen in training.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = count_pairs(docs.where(~held_out_seventh()))
    scored = docs.select("doc_id", held_out_seventh().alias("held_out"), log_likelihood(F.col("text"), model).alias("s"))
    return scored.select(
        "doc_id", "held_out", F.col("s.n_tokens").alias("n_tokens"), F.col("s.n_known").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), F.col("s.base").alias("base_score"), F.col("s.score").alias("score"))
