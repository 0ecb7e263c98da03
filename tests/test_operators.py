"""Skew-safe joins, global row numbers, container-sharing groups and code suggestions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cargoledger.operators import classify as CL
from cargoledger.operators import graph as G
from cargoledger.operators.skew import hot_keys, split_hot_join


def test_split_hot_join_equals_plain_join(spark):
    # One key holds most rows; NULL keys and unmatched keys are present too.
    left = spark.createDataFrame(
        [("hot", i) for i in range(300)] + [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3), ("zz", 4)],
        "k string, v int",
    )
    right = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B")], "rk string, label string")
    plain = left.join(right, left["k"] == right["rk"], "left").select("k", "v", "rk", "label")
    salted = split_hot_join(left, F.col("k"), right, "rk", how="left", buckets=4)
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    inner = split_hot_join(left, F.col("k"), right, "rk", how="inner", buckets=4)
    assert inner.count() == 303
    hot = {r["k"]: r["_parts"] for r in hot_keys(left.select("k").where("k is not null"), "k", 4).collect()}
    assert hot == {"hot": 4}


def brute_force_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_container = {}
    for job, container in edges:
        find(job)
        by_container.setdefault(container, []).append(job)
    for jobs in by_container.values():
        for other in jobs[1:]:
            a, b = find(jobs[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for job in parent:
        groups.setdefault(find(job), []).append(job)
    return {job: (min(members), len(members)) for members in groups.values() for job in members}


def test_connected_components_match_union_find(spark):
    # A long chain J00-J01-...-J39 through shared containers, a star, a loner and repeats.
    edges = [(f"J{i:02d}", f"C{i}") for i in range(40)] + [(f"J{i + 1:02d}", f"C{i}") for i in range(39)]
    edges += [("K1", "HUB"), ("K2", "HUB"), ("K3", "HUB"), ("K3", "HUB"), ("L1", "ALONE")]
    table = spark.createDataFrame(edges + [("M1", "(no container listed)")], "job string, container string")
    got = {r["job"]: (r["group_id"], r["group_size"]) for r in G.shared_container_groups(table).collect()}
    assert got == brute_force_components(edges)


def test_groups_are_not_broadcast(spark):
    table = spark.createDataFrame([("J1", "C1"), ("J2", "C1"), ("J3", "C2")], "job string, container string")
    assert "Broadcast" not in G.shared_container_groups(table)._jdf.queryExecution().executedPlan().toString()


def test_charge_code_model_held_out(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "charge_lines.parquet"))
    held = (F.col("source_row") % 10) == 0
    model = CL.train_code_model(lines.where(~held))
    acc = CL.holdout_accuracy(model, lines.where(held)).first()
    assert acc["lines"] > 1000
    assert acc["accuracy"] >= 0.9


def test_code_prediction_ignores_case_and_edge_spaces(spark):
    coded = spark.createDataFrame(
        [("f", 1, "FRT", "Sea Freight"), ("f", 2, "frt ", "Ocean Freight"), ("f", 3, "DOC", "Document Fee"),
         ("f", 4, "DOC", "Docs Handling Fee")],
        "source_file string, source_row bigint, charge_code string, description string",
    )
    model = CL.train_code_model(coded)
    targets = spark.createDataFrame(
        [("t", 1, None, " SEA FREIGHT "), ("t", 2, None, "sea freight"), ("t", 3, None, "Freight by sea"),
         ("t", 4, None, "fee for documents"), ("t", 5, None, None)],
        "source_file string, source_row bigint, charge_code string, description string",
    )
    got = {r["source_row"]: r["predicted_code"] for r in CL.predict_codes(model, targets).collect()}
    assert got == {1: "FRT", 2: "FRT", 3: "FRT", 4: "DOC"}
