"""Groups of near-copies against all pairs compared in plain Python."""

import random
import re

from cargoledger.llm import near_dedup
from cargoledger.llm.components import components
from cargoledger.llm.near_dedup import near_copies


def plain_sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_groups(docs, words):
    sets = {i: plain_sets(t, words) for i, t in docs if i is not None}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def varied_texts(seed=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(25):
        text = rng.choices(vocabulary, k=rng.choice([1, 4, 30, 80, 200]))
        for _ in range(rng.choice([1, 2, 6])):
            docs.append(" ".join(text))
            text = [rng.choice(vocabulary) if rng.random() < 0.04 else w for w in text]
    docs += [None, "", " \t\n", "one", "One", "two words", "two  WORDS", "É é", " ".join(["again"] * 3000), " ".join(["again"] * 9)]
    return list(enumerate(docs, 5))


def test_equal_to_all_pairs(spark):
    for words in (2, 5):
        docs = varied_texts(words)
        frame = spark.createDataFrame([(t, i, "x") for i, t in docs], "text string, doc_id long, kept string").repartition(3)
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(frame, words).collect()}
        assert got == plain_groups(docs, words)


def test_odd_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c"), (3, None)]
    got = sorted(near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect(), key=str)
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert near_copies(spark.createDataFrame([], "doc_id long, text string"), 2).collect() == []


def test_tables_that_grow_are_not_broadcast(spark):
    docs = spark.createDataFrame([(i, "a b c d" if i % 2 else f"text {i}") for i in range(20)], "doc_id long, text string")
    assert "Broadcast" not in near_copies(docs, 2)._jdf.queryExecution().executedPlan().toString()


def test_components(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    root = {x: x for e in edges for x in e}
    for a, b in edges:
        low, high = sorted((root[a], root[b]))
        root = {k: low if v == high else v for k, v in root.items()}
    alone = {a for a, b in edges if a == b} - {x for a, b in edges if a != b for x in (a, b)}
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: v for k, v in root.items() if k not in alone}


def test_tasks_hold_few_texts_at_a_time(spark, monkeypatch):
    describe = near_dedup.describe

    def watched(batches, words):
        for batch in batches:
            assert batch.num_rows <= 1_000
            yield from describe(iter([batch]), words)

    monkeypatch.setattr(near_dedup, "describe", watched)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.range(0, 2_500, 1, 1).selectExpr("id as doc_id", "concat('text number ', id) as text")
    assert near_copies(docs, words=2).where("kept").count() == 2_500
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
