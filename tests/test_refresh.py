"""The refreshed charge detail equals the one computed at once, whatever the order of arrival."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cargoledger.operators import allocation as A
from cargoledger.operators import listing as L
from cargoledger.sources import pieces, tables
from cargoledger.streaming.refresh import current_detail, current_unmatched, refresh
from tests.helpers import diff, spark_rows


def parts(df, n, seed, folder):
    """The rows dealt into ``n`` parts; repeated rows may go to different ones."""
    df.withColumn("part", F.floor(F.rand(seed) * n)).write.partitionBy("part").parquet(folder)
    return [df.sparkSession.read.schema(df.schema).parquet(f"{folder}/part={k}") for k in range(n)]


def test_any_order_replay_and_failure(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "FAN", 2)
    monkeypatch.setattr(pieces, "BUCKET_ROWS", 300)
    lines, listing = tables.charge_lines(spark, sf0001), tables.container_listing(spark, sf0001)
    root = str(tmp_path / "store")
    some, rows = parts(lines, 3, 1, str(tmp_path / "lines")), parts(listing, 3, 2, str(tmp_path / "listing"))
    refresh(spark, root, 0, some[0], rows[2])
    refresh(spark, root, 1, some[1], rows[1])
    so_far = spark_rows(current_detail(spark, root))
    want = spark_rows(A.allocate_charges(some[0].union(some[1]), L.container_shipments(rows[2].union(rows[1]))))
    assert so_far == want, diff(so_far, want)
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):  # a step that dies leaves the store as it was
        broken.setattr(pieces.PieceStore, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        refresh(spark, root, 2, some[2], rows[0])
    assert spark_rows(current_detail(spark, root)) == so_far
    for _ in range(2):
        refresh(spark, root, 2, some[2], rows[0])

    shipments = L.container_shipments(listing)
    have, want = spark_rows(current_detail(spark, root)), spark_rows(A.allocate_charges(lines, shipments))
    assert have == want, diff(have, want)
    have, want = spark_rows(current_unmatched(spark, root, lines.schema)), spark_rows(A.unmatched_charges(lines, shipments))
    assert have == want, diff(have, want)
    store = pieces.PieceStore(spark, root)
    assert {p.level for p in store.pieces if p.table == "lines"} == {0, 1} and max(p.buckets for p in store.pieces) > 1


def test_even_rows_are_stored_without_a_shuffle(spark, tmp_path):
    store = pieces.PieceStore(spark, str(tmp_path / "store"))
    store.add("detail", spark.range(30, numPartitions=3), even=True)
    assert len(list((tmp_path / "store" / "detail").glob("*/part-*.parquet"))) == 3
