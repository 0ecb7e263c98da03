"""Counts that follow edits equal those of encoding the whole text again."""

import os
import random

import pytest
from pyspark.sql import functions as F

from cargoledger.llm.token_counts import LEAF, TokenTree, counter, edited, token_tree

PARTS = ["word", " ", "  ", "\n", " the", "'s", "1234", "é", "中文字", ".", " - ", "\t", " x", "🙂", " another longer piece of plain text", "a" * 700]


@pytest.fixture(scope="module")
def ranks_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def some_text(rng, most):
    return "".join(rng.choices(PARTS, k=rng.randrange(most + 1)))


def test_random_edits(ranks_file):
    count, rng = counter(ranks_file), random.Random(6)
    for _ in range(150):
        text = some_text(rng, 300)
        tree = TokenTree.of(text, count)
        assert tree.tokens[1] == count(text)
        for _ in range(4):
            a, b = sorted(rng.randrange(len(text) + 1) for _ in "ab")
            b, new = min(b, a + rng.choice([0, 1, 30, 3000])), some_text(rng, 6)
            tree.edit([(a, b, new)])
            text = text[:a] + new + text[b:]
            assert "".join(tree.leaves) == text
            assert (tree.lengths[1], tree.tokens[1]) == (len(text), count(text))


def test_one_edit_of_a_long_text_encodes_little(ranks_file):
    tree = TokenTree.of("some plain words " * 20000, counter(ranks_file))
    tree.encoded = 0
    tree.edit([(150_000, 150_004, "other")])
    assert 0 < tree.encoded < 3 * LEAF


def test_columns(spark, ranks_file):
    rows = [(1, "one two three", [(4, 7, "2"), (0, 3, "1"), (5, 9, "")]), (2, None, None), (3, "", [(0, 5, "new")]), (4, "same", [(None, 1, "x"), None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start: int, stop: int, new: string>>")
    tree = docs.withColumn("tree", token_tree(F.col("text"), ranks_file))
    got = {r.doc_id: r.e for r in tree.select("doc_id", edited(F.col("text"), F.col("tree"), F.col("edits"), ranks_file).alias("e")).collect()}
    assert {k: v.text for k, v in got.items()} == {1: "1 2hree", 2: "", 3: "new", 4: "same"}
    count = counter(ranks_file)
    assert all(v.tree.tokens[1] == count(v.text) for v in got.values())
