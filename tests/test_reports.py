"""Report bundles, published tables, workbook bursts and dimension upserts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cargoledger.operators import container_report as R
from cargoledger.operators import listing as L
from cargoledger.plans import billing_report as BR
from cargoledger.plans import dimension as D
from cargoledger.plans import reports as RP
from cargoledger.sources import sinks, tables
from tests.helpers import diff, spark_rows


def test_billing_bundle(spark, sf0001, tmp_path):
    out = str(tmp_path / "billing")
    manifest = RP.billing_report_bundle(spark, sf0001, out).orderBy("position").collect()
    assert [r["table_name"] for r in manifest] == list(RP.BILLING_TABLES)
    for r in manifest:
        written = spark.read.parquet(sinks.table_path(out, r["position"], r["table_name"]))
        assert written.count() == r["rows"]
    summary = spark.read.parquet(sinks.table_path(out, 3, "Billing Summary"))
    assert summary.columns[:2] == ["Shipment Job", "Supplier Name"]
    assert "Local Total (AUD)" in summary.columns


def test_container_bundle(spark, sf0001, tmp_path):
    out = str(tmp_path / "container")
    manifest = RP.container_report_bundle(spark, sf0001, out).orderBy("position").collect()
    assert [r["position"] for r in manifest] == sorted(r["position"] for r in manifest)
    for r in manifest:
        assert r["rows"] > 0
        assert spark.read.parquet(sinks.table_path(out, r["position"], r["table_name"])).count() == r["rows"]
    detail = spark.read.parquet(sinks.table_path(out, 2, "Charge Detail"))
    assert "Allocated Local Amount" in detail.columns


def test_container_tables_equal_those_made_from_the_detail(spark, sf0001, tmp_path):
    out = str(tmp_path / "containers")
    lines, shipments = tables.charge_lines(spark, sf0001), L.container_shipments(tables.container_listing(spark, sf0001))
    _, detail, unmatched = RP.write_container_bundle(lines, shipments, out)
    detail = detail.cache()
    for position, name, kind, want in [
        (1, "KPIs", "kpis", R.container_kpis(detail, shipments, unmatched)),
        (3, "Container Matrix", "container_matrix", sinks.with_headers(R.container_matrix(detail), "container_matrix")),
        (4, "Container Summary", "container_summary", R.container_summary(detail, shipments)),
        (5, "Shipment Summary", "job_cost_summary", R.job_cost_summary(detail, shipments)),
        (6, "Charge Code Summary", "charge_code_summary", R.charge_code_summary(detail)),
        (8, "Lane Summary", "spend_summary", R.lane_summary(detail)),
        (9, "Monthly Summary", "spend_summary", R.monthly_summary(detail)),
    ]:
        got = spark.read.parquet(sinks.table_path(out, position, name))
        got = got if kind == "container_matrix" else sinks.from_headers(got, kind)
        a, b = spark_rows(got.select(*[f"`{c}`" for c in want.columns])), spark_rows(want)
        assert a == b, f"{name}: {diff(a, b)}"
    # A second run without any line leaves no table of the first one standing.
    manifest, *_ = RP.write_container_bundle(lines.where("false"), shipments, out)
    assert [r["table_name"] for r in manifest.collect()] == ["KPIs"]
    assert spark.read.parquet(sinks.table_path(out, 4, "Container Summary")).count() == 0


def test_publish_replaces_whole_table(spark, tmp_path):
    root = str(tmp_path / "table")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    RP.publish_table(first, root, partition_by=["v"])
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    again = RP.publish_table(second, root, partition_by=["v"])
    assert sorted(r["id"] for r in again.collect()) == [3]
    assert sorted(r["id"] for r in RP.read_published(spark, root).collect()) == [3]
    assert sorted(r["number"] for r in spark.read.parquet(f"{root}/_versions").collect()) == [1, 2]


def test_dimension_upsert_matches_first_rows(spark, sf001, tmp_path):
    listing = tables.shipment_listing(spark, sf001)
    table_dir = str(tmp_path / "dimension")
    half = F.pmod(F.xxhash64(*listing.columns), F.lit(3))
    for part in (2, 0, 1, 0):
        D.upsert_listing_batch(spark, listing.where(half == part), table_dir)
    got = sorted(map(tuple, D.read_dimension(spark, table_dir).collect()), key=str)
    want = sorted(map(tuple, L.first_shipments(listing).collect()), key=str)
    assert got == want


def test_saved_view_bundles(spark, sf0001, tmp_path):
    out = str(tmp_path / "views")
    manifest = RP.saved_view_reports(spark, sf0001, out).collect()
    views = tables.report_views(spark, sf0001)
    assert len(manifest) == views.count() * len(RP.BILLING_TABLES)
    rows = {(r["view_id"], r["position"]): r["rows"] for r in manifest}

    def read(view: int, position: int):
        return spark.read.parquet(sinks.table_path(f"{out}/view_id={view}", position, RP.BILLING_TABLES[position - 1]))

    # A view that keeps nothing still has five tables, its metrics zero; another one has the jobs worked out here.
    report = {r["shipment_job"]: r for r in BR.billing_summary(spark, sf0001).collect()}
    kept = defaultdict(set)
    for r in BR.cross_filter(spark, sf0001).collect():
        kept[r["view_id"]].add(r["shipment_job"])
    empty = next(v["view_id"] for v in views.collect() if v["view_id"] not in kept)
    assert [read(empty, p).count() for p in range(1, 6)] == [0, 0, 0, 0, 5] == [rows[empty, p] for p in range(1, 6)]
    assert {r["Value"] for r in read(empty, 5).collect()} == {0}
    some = min((v for v in kept if len(kept[v]) < len(report)), key=lambda v: (-len(kept[v]), v))
    assert [read(some, p).count() for p in range(1, 6)] == [rows[some, p] for p in range(1, 6)]
    assert {r["Shipment Job"] for r in read(some, 1).collect()} == kept[some]
    billed = {r["metric"]: r["value"] for r in read(some, 5).where("`Section No` = 1").selectExpr("Label metric", "Value value").collect()}
    assert billed["Total Shipments"] == len(kept[some])
    assert billed["Total Billed (AUD)"] == sum(report[job]["local_total"] for job in kept[some])
    # A view without filters keeps every report job: its detail equals the unfiltered one.
    open_views = [v["view_id"] for v in views.collect()
                  if not any(v[c] for c in ("suppliers", "loading_ports", "destination_ports", "incoterms",
                                            "modes", "months"))]
    if open_views:
        full = RP.billing_report_bundle(spark, sf0001, str(tmp_path / "full")).collect()
        detail_rows = {r["table_name"]: r["rows"] for r in full}["Billing Detail"]
        assert rows[(open_views[0], 1)] == detail_rows


def test_adhoc_report(spark, sf0001, tmp_path):
    jobs = [r for r in BR.report_inputs(spark, sf0001).jobs.where("in_report").collect()]
    want = {r["shipment_job"] for r in jobs if r["mode"] == "FCL"}
    out = str(tmp_path / "fcl")
    assert {r["shipment_job"] for r in RP.adhoc_report_export(spark, sf0001, out, {"modes": ["FCL"]}).collect()} == want
    assert [r["table_name"] for r in spark.read.parquet(f"{out}/_manifest").orderBy("position").collect()] == list(RP.BILLING_TABLES)
    nothing = str(tmp_path / "nothing")
    assert RP.adhoc_report_export(spark, sf0001, nothing, {"suppliers": ["no such supplier"]}).count() == 0
    assert [r["rows"] for r in spark.read.parquet(f"{nothing}/_manifest").orderBy("position").collect()] == [0, 0, 0, 0, 5]


def test_view_tables_are_moved_where_nothing_stands(spark, sf0001, tmp_path):
    out = str(tmp_path / "views")
    first = sorted(RP.saved_view_reports(spark, sf0001, out).collect())
    # Written once: no view's part is left where all views' rows were stored together.
    stages = os.listdir(f"{out}/_work")
    assert len(stages) == 1 and not [f for _, folders, _ in os.walk(f"{out}/_work/{stages[0]}") for f in folders if f.startswith("view_id=")]
    # The second run takes the place of the first.
    assert sorted(RP.saved_view_reports(spark, sf0001, out).collect()) == first
    for view, position, name, rows in first[:5]:
        assert spark.read.parquet(sinks.table_path(f"{out}/view_id={view}", position, name)).count() == rows
