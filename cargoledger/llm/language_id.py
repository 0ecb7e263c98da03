"""Which language is a text in?  A bidirectional gated recurrent network over its bytes.

The network reads each word forwards and backwards and labels every byte position with
a probability per language.  A text's probability pools the positions: the mean log
probability within a word, summed over its words.  State starts afresh at each word,
so equal words are read once and their labels reused, which leaves about a tenth of
the bytes of running text to compute.

Training is backpropagation through time in numpy, on a bounded sample of labelled
texts: about ``per_language`` of each language, picked by a hash of the text's id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.llm import text as tx
from cargoledger.sources.tables import read_table

UNDETERMINED = "und"
#: Longer runs without a space are read in parts of this many bytes.
LONGEST = 24
HIDDEN = 16
KEPT_WORDS = 300_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ByteNetwork:
    """languages; per direction: input table (256 x 3H), recurrent weights (H x 3H); output (2H x K), bias (K)."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> ByteNetwork:
        rng, h = np.random.default_rng(seed), HIDDEN
        w = {f"in{d}": rng.normal(0, 0.3, (256, 3 * h)) for d in "fb"}
        w |= {f"re{d}": rng.normal(0, 0.25, (h, 3 * h)) for d in "fb"}
        w |= {"out": rng.normal(0, 0.3, (2 * h, len(languages))), "bias": np.zeros(len(languages))}
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def states(self, codes: np.ndarray, live: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """Hidden state after each byte; ``live[t]`` words, longest first, have a byte t."""
        h, table, back = HIDDEN, self.weights[f"in{way}"], self.weights[f"re{way}"]
        out = np.zeros((codes.shape[1], len(codes), h), np.float32)
        state = np.zeros((len(codes), h), np.float32)
        for t, m in enumerate(live):
            was, x = state[:m], table[codes[:m, t]]
            gates = sigmoid(x[:, : 2 * h] + was @ back[:, : 2 * h])
            new = np.tanh(x[:, 2 * h :] + (gates[:, h:] * was) @ back[:, 2 * h :])
            if trace is not None:
                trace.append((was.copy(), gates, new))
            out[t, :m] = state[:m] = was + gates[:, :h] * (new - was)
        return out

    def labels(self, codes: np.ndarray, lengths: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, ...]:
        """Log probabilities (position, word, language) and what training needs; longest words first."""
        live = (lengths[:, None] > np.arange(codes.shape[1])).sum(0)
        mirror = np.maximum(lengths[:, None] - 1 - np.arange(codes.shape[1]), 0)
        rows = np.arange(len(codes))
        ahead = self.states(codes, live, "f", None if traces is None else traces.setdefault("f", []))
        behind = self.states(np.take_along_axis(codes, mirror, 1), live, "b", None if traces is None else traces.setdefault("b", []))
        both = np.concatenate([ahead, behind[mirror.T, rows]], axis=2)
        logits = both @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(2, keepdims=True)
        logits -= np.log(np.exp(logits).sum(2, keepdims=True))
        return logits, both, live, mirror

    def votes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean log probability over the positions of each word."""
        order = np.argsort(starts - ends, kind="stable")
        out = np.zeros((len(starts), len(self.languages)), np.float32)
        for part in np.array_split(order, max(1, len(order) // 4096)):
            if len(part):
                codes, lengths = word_codes(data, starts[part], ends[part])
                logits = self.labels(codes, lengths)[0]
                there = np.arange(codes.shape[1])[:, None] < lengths
                out[part] = (logits * there[:, :, None]).sum(0) / lengths[:, None]
        return out

    def step(self, codes: np.ndarray, lengths: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross entropy over all positions, through time."""
        h, traces = HIDDEN, {}
        logits, both, live, mirror = self.labels(codes, lengths, traces)
        there = (np.arange(codes.shape[1])[:, None] < lengths)[:, :, None]
        error = np.exp(logits)
        error[:, np.arange(len(codes)), truth] -= 1
        error *= there / lengths.sum()
        grads = {"out": np.einsum("tnh,tnk->hk", both, error, optimize=True), "bias": error.sum((0, 1))}
        to_both = error @ self.weights["out"].T
        rows = np.arange(len(codes))
        for way, below in (("f", to_both[:, :, :h]), ("b", to_both[mirror.T, rows][:, :, h:] * there)):
            table, back = np.zeros((256, 3 * h), np.float32), self.weights[f"re{way}"]
            d_back, carry = np.zeros_like(back), np.zeros((len(codes), h), np.float32)
            read = codes if way == "f" else np.take_along_axis(codes, mirror, 1)
            for t in range(len(live) - 1, -1, -1):
                m = live[t]
                was, gates, new = traces[way][t]
                update, reset = gates[:, :h], gates[:, h:]
                d = carry[:m] + below[t, :m]
                d_new = d * update * (1 - new * new)
                d_kept = d_new @ back[:, 2 * h :].T
                d_gates = np.concatenate([d * (new - was), d_kept * was], 1) * gates * (1 - gates)
                d_back[:, : 2 * h] += was.T @ d_gates
                d_back[:, 2 * h :] += (reset * was).T @ d_new
                np.add.at(table, read[:m, t], np.concatenate([d_gates, d_new], 1))
                carry[:m] = d * (1 - update) + d_kept * reset + d_gates @ back[:, : 2 * h].T
            grads |= {f"in{way}": table, f"re{way}": d_back}
        return grads


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words' lower-cased bytes as rows, padded with zeros."""
    lengths = ends - starts
    at = starts[:, None] + np.arange(lengths.max())
    return np.where(at < ends[:, None], tx.LOWER[data[np.minimum(at, len(data) - 1)]], 0), lengths


def read_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the words, long ones in parts."""
    starts, ends = tx.word_bounds(data, offsets)
    parts = -(-(ends - starts) // LONGEST)
    if parts.size and parts.max() > 1:
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, ends = np.repeat(starts, parts) + nth * LONGEST, np.repeat(ends, parts)
        ends = np.minimum(ends, starts + LONGEST)
    return starts, ends


def fit(texts: list[str], languages: list[str], steps: int = 500, batch: int = 384, seed: int = 7) -> ByteNetwork:
    """Train by Adam on words drawn evenly from the languages."""
    names = sorted(set(languages))
    net, rng = ByteNetwork.untrained(names, seed), np.random.default_rng(seed)
    column = pa.array(texts, pa.string())
    words = []
    for name in names:
        (_, _, data, offsets), = tx.pieces(column.filter(pa.array([x == name for x in languages])), 1 << 40)
        words.append((data, *read_parts(data, offsets)))
    classes = [k for k, x in enumerate(words) if len(x[1])]
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for i in range(1, steps + 1 if len(classes) > 1 else 1):
        drawn = [(words[k], rng.integers(0, len(words[k][1]), max(1, batch // len(classes)))) for k in classes]
        codes = np.zeros((sum(len(x) for _, x in drawn), LONGEST), np.uint8)
        lengths, row = np.zeros(len(codes), int), 0
        for (data, starts, ends), chosen in drawn:
            own, long = word_codes(data, starts[chosen], ends[chosen])
            codes[row : row + len(own), : own.shape[1]] = own
            lengths[row : row + len(own)] = long
            row += len(own)
        truth = np.repeat(classes, [len(x) for _, x in drawn])
        order = np.argsort(-lengths, kind="stable")
        grads = net.step(codes[order, : lengths.max()], lengths[order], truth[order])
        rate = 0.02 * min(1, 2 * (1 - i / (steps + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.weights[k] -= (rate * (mean[k] / (1 - 0.9**i)) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)).astype(np.float32)
    return net


def learn_languages(labelled: DataFrame, per_language: int = 300) -> ByteNetwork | None:
    """Fit on about ``per_language`` texts of each language of ``labelled`` (doc_id, text, lang).

    None when no text has a language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003
    rows = sorted(labelled.where(drawn).select("lang", "text").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def language(text: Column, net: ByteNetwork | None) -> Column:
    """struct(lang, score): the likeliest language and its probability.

    ``und`` and 0 where the text is null or has no letter, or nothing could be learned.
    """
    names = np.array([*(net.languages if net else []), UNDETERMINED])

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[int, int] = {}
        votes = np.zeros((KEPT_WORDS, len(names) - 1), np.float32)
        for column in columns:
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            for first, last, data, offsets in tx.pieces(column) if net else ():
                starts, ends = read_parts(data, offsets)
                words, at, back = np.unique(tx.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
                if len(seen) + len(words) > len(votes):
                    seen.clear()
                if len(words) > len(votes):
                    votes = np.zeros((len(words), votes.shape[1]), np.float32)
                keys = words.tolist()
                new = np.array([k not in seen for k in keys], bool)
                if new.any():
                    slots = len(seen) + np.arange(new.sum())
                    votes[slots] = net.votes(data, starts[at[new]], ends[at[new]])
                    seen.update(zip(words[new].tolist(), slots.tolist(), strict=True))
                rows = np.array([seen[k] for k in keys], int)
                total = tx.sums_by_text(votes[rows[back]].astype(float), np.searchsorted(starts, offsets))
                total = np.exp(total - total.max(1, keepdims=True))
                total /= total.sum(1, keepdims=True)
                ascii_letters = np.zeros(len(data) + 1, np.int64)
                np.cumsum((tx.LOWER[data] - np.uint8(97)) < 26, out=ascii_letters[1:])
                plain = np.diff(ascii_letters[offsets]) > 0
                has = [bool(p) or any(map(str.isalpha, column[first + i].as_py() or "")) for i, p in enumerate(plain)]
                best[first:last] = np.where(has, total.argmax(1), len(names) - 1)
                score[first:last] = np.where(has, total.max(1), 0)
            yield pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(score)], ["lang", "score"])

    return predict(text)


def held_out_third(doc_id: str = "doc_id") -> Column:
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score (0 to 1).

    The network learns from two thirds of the documents; ``held_out`` marks the rest,
    on which its accuracy can be judged.
    """
    docs = read_table(spark, data_dir, "documents")
    net = learn_languages(docs.where(~F.coalesce(held_out_third(), F.lit(True))))
    found = docs.select("doc_id", F.coalesce(held_out_third(), F.lit(False)).alias("held_out"), language(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
