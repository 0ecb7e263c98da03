"""A worked container breakdown: shares, KPIs, summaries and reconciliation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.operators import allocation as A
from cargoledger.operators import container_report as R
from cargoledger.operators import listing as L

LISTING_COLUMNS = [f for f in [
    "source_file", "source_row", "job", "container_list", "consignor", "origin", "destination", "discharge_port",
    "vessel", "shipping_line", "mode", "incoterms", "etd", "eta", "ata", "container_count", "teu", "weight",
    "entry_ref", "order_reference",
]]
LINE_SCHEMA = (
    "source_file string, source_row bigint, job string, charge_code string, description string, currency string, "
    "amount decimal(18,4), tax decimal(18,4), total decimal(18,4), local_amount decimal(18,4), "
    "local_total decimal(18,4), exchange_rate decimal(18,6), tax_date timestamp_ntz"
)


def listing_row(row, job, containers, consignor, etd):
    values = dict.fromkeys(LISTING_COLUMNS)
    values.update(source_file="sheet", source_row=row, job=job, container_list=containers, consignor=consignor,
                  origin="CNSHA", destination="NZAKL", etd=etd)
    return tuple(values[c] for c in LISTING_COLUMNS)


@pytest.fixture(scope="module")
def case(spark):
    # Invented shipments and charges for the worked example.
    listing = spark.createDataFrame(
        [
            listing_row(1, "S0000001", "BBBU0000002 (40HC), AAAU0000001 (20GP); CCCU0000003", "Acme", "2024-01-15"),
            listing_row(2, "S0000002", None, "Acme", "2024-02-03"),
            listing_row(3, "S0000003", "AAAU0000001 (20GP)", None, "TBA"),
            listing_row(4, "S0000004", "DDDU0000004 (40HC)", "Birch", "2024-04-01"),
            listing_row(5, "S0000001", "ZZZU9999999 (40HC)", "Acme", "2024-01-15"),
        ],
        ", ".join(f"{c} {'bigint' if c == 'source_row' else 'string'}" for c in LISTING_COLUMNS),
    )

    def line(row, job, code, amount, total):
        return ("export.csv", row, job, code, "Freight", "NZD", None, None, None, D(amount), D(total), None, None)

    lines = spark.createDataFrame(
        [
            line(1, "S0000001", "frt ", "100.00", "115.00"),
            line(2, " S0000001", "THC", "-0.05", "-0.06"),
            line(3, "S0000002", "DOC", "50.00", "57.50"),
            line(4, "S0000003", "FRT", "200.00", "230.00"),
            line(5, "S0000009", "FRT", "30.00", "34.50"),
        ],
        LINE_SCHEMA,
    )
    shipments = L.container_shipments(listing)
    matched = A.match_lines(lines, shipments, buckets=4)
    return lines, shipments, A.allocate_matched(matched), A.unmatched_from(matched, lines.columns)


def test_first_row_wins_and_typing(case):
    _, shipments, _, _ = case
    rows = {r["job"]: r for r in shipments.collect()}
    assert sorted(rows) == ["S0000001", "S0000002", "S0000003", "S0000004"]
    assert rows["S0000001"]["source_row"] == 1
    assert rows["S0000003"]["etd"] is None
    assert rows["S0000001"]["etd"] == dt.datetime(2024, 1, 15)


def test_shares(case):
    _, _, detail, unmatched = case
    got = {(r["job"], r["container"], r["charge_code"]): (r["allocated_local_amount"], r["allocated_local_total"])
           for r in detail.collect()}
    assert got == {
        ("S0000001", "BBBU0000002", "FRT"): (D("33.34"), D("38.34")),
        ("S0000001", "AAAU0000001", "FRT"): (D("33.33"), D("38.33")),
        ("S0000001", "CCCU0000003", "FRT"): (D("33.33"), D("38.33")),
        ("S0000001", "BBBU0000002", "THC"): (D("-0.02"), D("-0.02")),
        ("S0000001", "AAAU0000001", "THC"): (D("-0.02"), D("-0.02")),
        ("S0000001", "CCCU0000003", "THC"): (D("-0.01"), D("-0.02")),
        ("S0000002", config.NO_CONTAINER, "DOC"): (D("50.00"), D("57.50")),
        ("S0000003", "AAAU0000001", "FRT"): (D("200.00"), D("230.00")),
    }
    assert [r["job"] for r in unmatched.collect()] == ["S0000009"]


def test_kpis(case):
    _, shipments, detail, unmatched = case
    kpis = {r["metric"]: r["value"] for r in R.container_kpis(detail, shipments, unmatched).collect()}
    assert kpis == {
        "Shipments billed": D(3),
        "Shipments in listing": D(4),
        "Containers": D(4),
        "Charge lines allocated": D(8),
        "Charge codes": D(3),
        "Total ex tax (NZD)": D("349.95"),
        "Total inc tax (NZD)": D("402.44"),
        "Average per container (NZD)": D("87.49"),
        "Unmatched charges excluded (NZD)": D("30.00"),
    }


def test_reconciliation_balances(case):
    lines, _, detail, unmatched = case
    r = A.reconcile(detail, unmatched, lines).first()
    assert (r["allocated_local_amount"], r["unmatched_local_amount"], r["source_local_amount"]) == (
        D("349.95"), D("30.0000"), D("379.9500"))
    assert r["difference"] == D("0.00") and r["balanced"]
    per_file = A.reconcile_by_file(detail, unmatched, lines).first()
    assert per_file["lines"] == 5 and per_file["balanced"]


def test_summaries(case):
    _, shipments, detail, _ = case
    codes = {r["charge_code"]: tuple(r)[1:] for r in R.charge_code_summary(detail).collect()}
    assert codes == {
        "FRT": (2, 3, 4, D("300.00"), D("100.00"), D("85.73")),
        "DOC": (1, 1, 1, D("50.00"), D("50.00"), D("14.29")),
        "THC": (1, 3, 3, D("-0.05"), D("-0.02"), D("-0.01")),
    }
    consignors = [tuple(r) for r in R.consignor_summary(detail).collect()]
    assert consignors == [("Acme", 2, 4, D("149.95"), D("37.49"))]
    months = [(r["month"], r["total_ex_tax"]) for r in R.monthly_summary(detail).orderBy("month_start").collect()]
    assert months == [("Jan 2024", D("99.95")), ("Feb 2024", D("50.00"))]
    per_container = R.container_summary(detail, shipments).where(F.col("container") == "AAAU0000001")
    assert sorted((r["job"], r["charge_lines"], r["total_ex_tax"]) for r in per_container.collect()) == [
        ("S0000001", 2, D("33.31")), ("S0000003", 1, D("200.00"))]


def test_diagnostics(case):
    lines, shipments, _, unmatched = case
    assert [tuple(r) for r in A.unmatched_jobs(unmatched).collect()] == [("S0000009", 1, D("30.0000"))]
    assert [tuple(r) for r in A.jobs_without_containers(lines, shipments).collect()] == [("S0000002", 1)]


def test_matrix_sums_before_it_is_wide(case):
    _, _, detail, _ = case
    plan = R.container_matrix(detail, [f"CODE{i}" for i in range(40)])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("partial_sum") < 10


def test_matrix_and_runs(case):
    _, _, detail, _ = case
    matrix = {(r["job"], r["container"]): r for r in R.container_matrix(detail).collect()}
    row = matrix[("S0000001", "BBBU0000002")]
    assert (row["code_FRT"], row["code_THC"], row["code_DOC"], row["total"]) == (D("33.34"), D("-0.02"), None, D("33.32"))
    runs = R.group_runs(detail).orderBy("run_id").collect()
    assert [r["run_id"] for r in runs] == list(range(1, len(runs) + 1))
    assert [r["band"] for r in runs] == [(i % 2) for i in range(len(runs))]
    assert [(r["job"], r["container"]) for r in runs] == sorted((r["job"], r["container"]) for r in runs)


def test_result_survives_repartition(case):
    lines, shipments, detail, _ = case
    again = A.allocate_charges(lines.repartition(7), shipments.repartition(3), buckets=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, detail.collect()))


def test_summaries_from_lines_equal_detail_based(spark, case):
    lines, shipments, detail, unmatched = case
    matched = A.match_lines(lines, shipments, buckets=4)
    jc = A.shipment_containers(shipments).select("job", "containers")
    totals = A.match_totals(lines, shipments)
    values = R.matched_values(totals)
    pairs = [
        (R.container_summary_from_lines(matched, R.matched_values(totals), jc, shipments), R.container_summary(detail, shipments)),
        (R.charge_code_summary_from_lines(values, jc), R.charge_code_summary(detail)),
        (R.job_cost_summary_from_lines(values, jc, shipments), R.job_cost_summary(detail, shipments)),
        (R.spend_by_from_lines(values, jc, ["consignor"]), R.consignor_summary(detail)),
        (R.container_kpis_from_lines(totals, jc, shipments), R.container_kpis(detail, shipments, unmatched)),
        (R.group_runs_from_lines(matched, jc), R.group_runs(detail)),
        (R.container_matrix_from_lines(matched, jc, ["DOC", "FRT", "THC"]), R.container_matrix(detail, ["DOC", "FRT", "THC"])),
        (R.container_size_cost_from_lines(matched, jc, shipments), R.container_size_cost(detail)),
    ]
    for fast, slow in pairs:
        assert sorted(map(tuple, fast.collect()), key=str) == sorted(map(tuple, slow.collect()), key=str)
