"""The whole pipeline on a small made-up corpus with every kind of odd row."""

import math
import random

import corpus_pipeline
import numpy as np
from cargoledger.llm.mixing import TARGETS, fit_rates, mix, rates
from cargoledger.llm.resampling import draw, kth_largest, resample
from cargoledger.llm.language_id import language, learn_languages
from pyspark.sql import functions as F

ITEM = "which of these seven rivers runs through the old town where the painter was born and later died in winter"
KEY = "AKIA" + "Z3" * 8  # made up for the test
SYLLABLES = {"xx": ["lo", "ra", "mi", "qua", "eno"], "yy": ["scht", "erk", "ung", "ü", "zw"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def tables(spark, folder):
    rng = random.Random(5)
    docs = [(i, prose(rng, lang, rng.choice([3, 60, 400])), lang) for i, lang in enumerate(["xx", "yy"] * 40)]
    docs += [(100, docs[3][1], "yy"), (101, docs[5][1] + " end", "yy"), (102, f"{docs[9][1]} {ITEM}", None), (103, f"{docs[11][1][::-1]} {KEY} more", "yy"),
             (104, None, "xx"), (105, "", None), (106, "12 34 !!", "xx"), (107, "a" * 40000, None), (None, "lora mira without an id", None)]
    docs.append(docs[0])
    table = spark.createDataFrame([(i, t, k, len(t or ""), "x") for i, t, k in docs], "doc_id long, text string, lang string, n_chars long, rate string")
    table.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 5 > 0), int(i % 7 == 0)) for i in range(60)] + [(None, 1, 1), (61, None, 0), (1, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_pipeline(spark, tmp_path):
    tables(spark, str(tmp_path))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = sorted(r.doc_id for r in got if r.doc_id is not None)
    assert len(got) == len(ids) + 1
    assert not {100, 102, 104, 105, 106} & set(ids)
    assert {103, 107} <= set(ids)
    assert sum(i < 100 for i in ids) >= 78
    secret = next(r for r in got if r.doc_id == 103)
    assert KEY not in secret.text and "[secret]" in secret.text and secret.n_chars == len(secret.text)
    assert all(r.rate >= 0 for r in got)


def test_texts_stay_when_no_language_is_given(spark, tmp_path):
    docs = spark.createDataFrame([(1, "lora mira", None), (2, "12 !?", None), (3, None, None), (4, "é", None), (5, "\n日本", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == {1, 4, 5}


def test_texts_between_languages_are_dropped(spark, tmp_path):
    rng = random.Random(4)
    texts = [(i, " ".join(rng.choices(["lora", "mira", "quano"], k=30)), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 40)]
    texts += [(200 + i, prose(rng, "yy", 30), "vv") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()}
    assert set(range(200, 240)) <= kept and len(kept) < 140


def test_stages_on_an_empty_table(spark, tmp_path):
    tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).collect() == []


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    docs = [(i, prose(rng, lang, rng.choice([5, 50, 300]))) for i, lang in enumerate(["xx", "xx", "xx", "yy"] * 60)]
    frame = spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, ["xx", "xx", "xx", "yy"][i % 4]) for i in range(120)], "doc_id long, domain string")
    got = mix(frame, labels, {"xx": 0.4, "yy": 0.6, "unlabelled": 0.2}).collect()
    total = sum(r.n_tokens for r in got)
    shares = [sum(r.rate * r.n_tokens * r.chances[k] for r in got) / total for k in (0, 1)]
    assert len(got) == len(docs) + 2
    assert abs(shares[0] - 0.4) < 0.01 and abs(shares[1] - 0.6) < 0.01
    assert min(r.rate for r in got) >= 0
    assert list(rates(__import__("numpy").ones((2, 1)), [])) == [1, 1]


def fitted(spark, shares, targets):
    """(rates, largest gap to the targets as a share of all tokens) of documents with these chances."""
    tokens = np.random.default_rng(2).integers(1, 2000, len(shares))
    known = spark.createDataFrame([(int(n), [float(x) for x in row]) for n, row in zip(tokens, shares)], "n_tokens long, chances array<double>")
    found = rates(shares, fit_rates(known, np.array(targets) * tokens.sum()))
    return found, np.abs((tokens * found) @ shares / tokens.sum() - targets).max()


def test_mix_of_unsure_chances(spark):
    rng = np.random.default_rng(1)
    found, gap = fitted(spark, rng.dirichlet([0.3, 0.05, 0.3, 0.05], 3000), list(TARGETS.values()))
    assert gap <= 1e-3 and (found > 0).mean() > 0.3 and found.max() < 5
    assert fitted(spark, rng.dirichlet([5, 1, 4, 1], 3000), list(TARGETS.values()))[1] < 0.03


def test_targets_out_of_reach_are_approached(spark):
    first = np.random.default_rng(3).uniform(0.1, 0.6, 2000)
    first[:20] = 0.6
    found, gap = fitted(spark, np.stack([first, 1 - first], 1), [0.9, 0.1])
    # The nearest totals have a share of 0.6 and lie at a right angle to what is missing.
    nearest = np.array([0.6, 0.4]) * (0.9 * 0.6 + 0.1 * 0.4) / (0.6**2 + 0.4**2)
    assert abs(gap - np.abs(nearest - [0.9, 0.1]).max()) < 0.01
    assert (found >= 0).all()


def test_resampling_prefers_good_texts(spark):
    rng = random.Random(7)
    docs = [(i, prose(rng, "xx" if i % 4 else "yy", 80)) for i in range(400)]
    frame = spark.createDataFrame([*docs, (900, None), (901, " ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 4 > 0) for i in range(200)] + [(None, True), (3, None)], "doc_id long, good boolean")
    got = {r.doc_id: r.kept for r in resample(frame, labels).collect()}
    assert sum(got.values()) == 300
    assert sum(got[i] for i in range(400) if i % 4) >= 295
    assert not got[900] and not got[901]


def test_draws_follow_the_weights(spark):
    # 4,000 rows each of weight 1 and 3, and 40 that are certain to be drawn; few of the others are.
    rows = [(i, [0.0, math.log(3)][i % 2]) for i in range(8000)] + [(9000 + i, 30.0) for i in range(40)] + [(9999, None)]
    frame = spark.createDataFrame(rows, "doc_id long, log_weight double")
    drawn = [{r.doc_id for r in draw(frame, 640 / 8040, seed).where("kept").collect()} for seed in (1, 2, 3)]
    for kept in drawn:
        assert len(kept) == 640 and {9000 + i for i in range(40)} <= kept
    light, heavy = (sum(i < 9000 and i % 2 == k for kept in drawn for i in kept) for k in (0, 1))
    assert 2.5 < heavy / light < 3.5
    assert len(drawn[0] & drawn[1]) < 200


def test_kth_largest(spark):
    rng = random.Random(8)
    values = [rng.choice([rng.gauss(0, 1e-3), rng.gauss(0, 1e6), 5.0]) for _ in range(700)]
    frame = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    for k in (1, 2, 300, 700):
        assert kth_largest(frame, "v", k, bins=16) == sorted(values, reverse=True)[k - 1]


def test_language_on_held_out_texts(spark):
    rng = random.Random(9)
    docs = [(i, prose(rng, lang, rng.choice([2, 40])), lang) for i, lang in enumerate(["xx", "yy"] * 150)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    net = learn_languages(frame.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, "und"), (901, "", "und"), (902, "12 !?", "und"), (903, "–", "und"), (904, "ung" * 9999, "yy")], frame.schema)
    got = frame.where("doc_id >= 200").union(odd).select("lang", language(F.col("text"), net).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in got) >= 0.97 * len(got)
    assert all(0 <= r.f.score <= 1 for r in got)
    assert learn_languages(frame.where("false")) is None
