"""The tree of conversations against one built from dictionaries."""

import hashlib
import random

import pytest

from cargoledger.llm import conversation_trie
from cargoledger.llm.conversation_trie import conversation_tree, numbered_turns, prefix_tree, with_last_turn

TURNS = "extra int, conv_id long, depth int, turn long, role string, text string"


def plain(said: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node, by listing the openings of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    below = {node: [x for x in members if x[: len(node)] == node] for node in members}
    rows = set()
    for node, convs in members.items():
        children = [x for x in below[node] if len(x) == len(node) + 1]
        leaves = [x for x in below[node] if not any(len(y) > len(x) for y in below[x])]
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in below[node] if x)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(said[c]) == len(node)))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(said):
    return [(0, conv, 7, k, role, text) for conv, turns in said.items() for k, (role, text) in enumerate(turns)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_plain_tree(spark, monkeypatch, shards):
    rng = random.Random(shards)
    monkeypatch.setattr(conversation_trie, "PIECE_IDS", 7)
    monkeypatch.setattr(conversation_trie, "BATCH_ROWS", 11)
    # Chat turns made up for this test: few different ones, so that many openings are shared.
    said = {c * 3 - 50: [(rng.choice("ua"), rng.choice(["hi", "Grüße", "", "no"])) for _ in range(rng.randrange(1, 6))] for c in range(150)}
    said |= {1000 + c: [("u", "hot"), ("a", "same")] for c in range(120)}
    said |= {2000 + c: [("u", "long")] * (60 + c // 2) for c in range(4)}
    turns = numbered_turns(spark.createDataFrame(rows_of(said), TURNS).repartition(5))
    empty = {5001: [], 5002: []}
    got = prefix_tree(turns, spark.createDataFrame([(c,) for c in [*empty, 1000]], "conv_id long"), shards).collect()
    assert len(got) == len({tuple(x) for x in got})
    assert {tuple(x) for x in got} == plain(said | empty)


def test_order_nulls_and_repeats(spark):
    rows = [(0, 1, 7, 2, "u", "b"), (0, 1, 7, None, None, "z"), (0, 1, 7, 2, "u", "a"), (0, 1, 7, 3, "u", None), (0, 1, 7, 3, "u", None),
            (0, None, 7, 1, "u", "nobody's")]
    table = spark.createDataFrame(rows, TURNS)
    nodes = conversation_tree(table)
    said = {1: [("", "z"), ("u", "a"), ("u", "b"), ("u", ""), ("u", "")]}
    assert {tuple(x) for x in nodes.collect()} == plain(said)
    texts = {x.depth: x.text for x in with_last_turn(nodes, table.drop("depth")).collect()}
    assert texts == {0: None, 1: "z", 2: "a", 3: "b", 4: None, 5: None}


def test_no_conversations(spark):
    assert conversation_tree(spark.createDataFrame([], TURNS)).collect() == []
