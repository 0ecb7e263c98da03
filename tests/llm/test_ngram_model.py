"""The word-pair model against a dictionary version of the same smoothing, and on held-out text."""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cargoledger.llm import ngram_model as ng

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = ["the cat sat on the mat", "The cat ran", "a dog sat on the cat the cat sat", "", None, "É\tthe  the\nthe", "x" * 5000] * 2 + [
    f"the {w} sat on a {v} mat" for w in "abcdefgh" for v in "pqrs"]


def plain_tokens(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*WORD.findall(lower), None]


def cuts(counts):
    n = [max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    raw = [0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return [min(max(r, low), top) for r, low, top in zip(raw, (0, 0.1, 0.1, 0.1), (0, 0.99, 1.99, 2.99), strict=True)]


def plain_model(texts):
    words, pairs, ends, begins = Counter(), Counter(), Counter(), defaultdict(Counter)
    for t in texts:
        tokens = plain_tokens(t)
        words.update(tokens)
        pairs.update(zip(["start", *tokens], tokens, strict=False))
    for (a, b), n in pairs.items():
        ends[b] += 1
        begins[a][b] = n
    cut, low = cuts(pairs.values()), cuts(ends.values())
    free = sum(low[min(n, 3)] for n in ends.values()) / len(pairs)

    def chance(a, b):
        below = max(ends[b] - low[min(ends[b], 3)], 0) / len(pairs) + free / (len(words) + 1)
        if a not in begins:
            return below
        total = sum(begins[a].values())
        left = sum(cut[min(n, 3)] for n in begins[a].values()) / total
        n = begins[a][b]
        return max(n - cut[min(n, 3)], 0) / total + left * below

    return words, chance


def test_scores_equal_the_plain_model(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    model = ng.count_pairs(docs)
    words, chance = plain_model(TEXTS)
    assert (model.distinct, model.total) == (len(words), sum(words.values()))
    new = [*TEXTS[:7], "unseen words and the cat", "mat the"]
    got = spark.createDataFrame(list(enumerate(new)), "doc_id long, text string").select("doc_id", ng.log_likelihood(F.col("text"), model).alias("s"))
    for r in got.collect():
        tokens = plain_tokens(new[r.doc_id])
        assert r.s.n_tokens == len(tokens)
        assert r.s.n_known == sum(t in words for t in tokens)
        want = sum(math.log10(chance(a, b)) for a, b in zip(["start", *tokens], tokens, strict=False))
        assert math.isclose(r.s.score, want, rel_tol=1e-6)
        want = sum(math.log10((words[t] + 1) / (sum(words.values()) + len(words) + 1)) for t in tokens)
        assert math.isclose(r.s.base, want, rel_tol=1e-9)


def test_repeated_texts_leave_room_for_unseen_pairs(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["alpha beta", "gamma delta", "beta gamma alpha"] * 4)], "doc_id long, text string")
    model = ng.count_pairs(docs)
    got = spark.createDataFrame([("alpha gamma",), ("new",), ("alpha beta",)], "text string").select(ng.log_likelihood(F.col("text"), model).alias("s")).collect()
    assert all(math.isfinite(r.s.score) and r.s.score < 0 for r in got)
    assert got[2].s.score > got[0].s.score


def test_no_text_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = ng.count_pairs(empty)
    assert model.total == 0
    got = spark.createDataFrame([(1, "a b")], "doc_id long, text string").select(ng.log_likelihood(F.col("text"), model).alias("s")).first().s
    assert (got.n_tokens, got.n_known, got.score) == (3, 0, 0.0)


def test_held_out_documents_beat_word_frequencies(spark, sf001):
    rows = ng.document_likelihoods(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert rows[2] > 50
    assert rows[0] > rows[1]
