"""Fingerprints against sets of hashes made in plain Python from the same hash function."""

import random

import pytest
from pyspark.sql import functions as F

from cargoledger.llm.fingerprints import as_text, contained, fingerprint, likeness, merged


def fingerprints(spark, texts, **options):
    rows = spark.createDataFrame([(k, x, 0) for k, x in enumerate(texts)], "doc_id long, text string, found int")
    return [r.f for r in rows.select("doc_id", fingerprint(F.col("text"), **options).alias("f")).orderBy("doc_id").collect()]


def words(n, seed, start=""):
    rng = random.Random(seed)
    return start + " ".join(rng.choice("abcdefghij") + rng.choice("aeiou") * rng.randrange(1, 9) + str(rng.randrange(99)) for _ in range(n))


def test_keeps_every_hash_below_the_share(spark):
    texts = [words(400, 1), words(5, 2), words(3, 3), "", None, " \t\n", "x", "Ähnlich 東京 " * 50, words(5000, 4)]
    every = fingerprints(spark, texts, share=1.0)
    some = fingerprints(spark, texts)
    for text, all_of, kept in zip(texts, every, some, strict=True):
        split = (text or "").lower().split()
        runs = {tuple(split[k : k + 5]) for k in range(max(1, len(split) - 4))} if split else set()
        assert len(all_of) == len(set(all_of)) == len(runs)
        low = [x for x in all_of if x < -(2**63) + 2**61]
        assert kept == (low or all_of[:1])
    assert len(some[8]) == pytest.approx(5000 / 8, rel=0.2)


def test_equal_texts_and_case_and_space(spark):
    a, b, c = fingerprints(spark, ["The cat  sat on the\nmat today", " the CAT sat on the mat today ", "the cat sat on a mat today"])
    assert a == b != c


def test_merged_is_that_of_both_texts(spark):
    one, other = [words(n, n) for n in (60, 4)], [words(n, -n) for n in (300, 2)]
    rows = spark.createDataFrame(list(zip(one, other, strict=True)), "one string, other string")
    one, other = fingerprint(F.col("one")), fingerprint(F.col("other"))
    runs = F.array_sort(F.array_distinct(F.concat(fingerprint(F.col("one"), share=1.0), fingerprint(F.col("other"), share=1.0))))
    for r in rows.select(merged(one, other).alias("both"), runs.alias("runs")).collect():
        low = [x for x in r.runs if x < -(2**63) + 2**61]
        assert r.both == (low or r.runs[:1])


def test_containment_of_unequal_texts(spark):
    part = words(800, 5)
    rows = spark.createDataFrame([(part, words(9000, 6, part + " ")), (part, words(9000, 7)), ("", None), ("", part)], "part string, whole string")
    one, other = fingerprint(F.col("part")), fingerprint(F.col("whole"))
    got = rows.select(contained(one, other), likeness(other, one), contained(other, one), as_text(one)).collect()
    assert [tuple(r)[:2] for r in got] == [(1.0, 1.0), (0.0, 0.0), (1.0, 1.0), (0.0, 0.0)]
    assert got[0][2] == pytest.approx(800 / 9800, rel=0.4)
    assert len(got[0][3]) % 16 == 0 and got[2][3] == ""
