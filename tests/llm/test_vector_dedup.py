"""Groups of near-equal vectors against all pairs."""

import numpy as np

from cargoledger.llm import blocks
from cargoledger.llm.vector_dedup import near_vectors


def plain(rows, least=0.93):
    fine = {i: np.array(v, float) for i, v, k in rows if v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v) and k is not None}
    labels = {i: k for i, _, k in rows}
    links, root = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    for a in fine:
        for b in fine:
            if a < b and labels[a] == labels[b] and len(fine[a]) == len(fine[b]):
                if fine[a] @ fine[b] / np.linalg.norm(fine[a]) / np.linalg.norm(fine[b]) >= least:
                    links[a], links[b] = links[a] + 1, links[b] + 1
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in links}


def test_equal_to_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=32)
        for _ in range(rng.integers(1, 9)):
            rows.append((len(rows), [float(x) for x in centre + rng.normal(size=32) * 0.12], int(rng.integers(0, 3)) if rng.random() < 0.3 else 1))
    many = rng.normal(size=32)
    rows += [(len(rows) + k, [float(x) for x in many + rng.normal(size=32) * 0.03], 2) for k in range(60)]
    rows += [(len(rows) + k, rows[3][1], rows[3][2]) for k in range(5)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [1e-30] * 32, [1e30] * 32]
    rows += [(1000 + k, v, 1) for k, v in enumerate(odd)] + [(1100, rows[0][1], None), (1101, rows[0][1], None)]
    frame = spark.createDataFrame([(k, v, i, 5) for i, v, k in rows], "label int, embedding array<double>, vec_id long, n_links int").repartition(3)
    monkeypatch.setattr(blocks, "BLOCK", 20)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(frame).collect()}
    want = plain(rows)
    assert {k: v for k, v in got.items() if k >= 1000} == {k: v for k, v in want.items() if k >= 1000}
    found, there = sum(v[0] for v in got.values()), sum(v[0] for v in want.values())
    assert 0.99 * there <= found <= there
    assert sum(got[k] == want[k] for k in want) > 0.97 * len(want)


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
