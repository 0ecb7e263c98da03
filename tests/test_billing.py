"""A worked billing report: summary, KPIs, supplier tables, months and saved views."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from cargoledger.operators import billing_report as B
from cargoledger.operators import filters as FL
from cargoledger.operators import listing as L
from cargoledger.plans.billing_report import report_inputs_from

LISTING_SCHEMA = (
    "source_file string, source_row bigint, shipment_job string, supplier_name string, order_reference string, "
    "incoterms string, mode string, loading_port string, destination_port string, booking_ref string, "
    "vessel_voyage string, container_count string, containers string, etd string, eta string, atd string, ata string"
)
LINE_SCHEMA = (
    "source_file string, source_row bigint, job string, charge_code string, description string, currency string, "
    "amount decimal(18,4), tax decimal(18,4), total decimal(18,4), local_amount decimal(18,4), "
    "local_total decimal(18,4), exchange_rate decimal(18,6), tax_date timestamp_ntz"
)
VIEW_SCHEMA = (
    "view_id bigint, view_name string, owner string, created_at timestamp_ntz, suppliers array<string>, "
    "loading_ports array<string>, destination_ports array<string>, incoterms array<string>, modes array<string>, "
    "months array<string>"
)


@pytest.fixture(scope="module")
def report(spark):
    # Invented shipments and charge lines for the worked example.
    def ship(row, job, supplier, inco, mode, etd, count):
        return ("list.xlsx", row, job, supplier, None, inco, mode, "CNSHA", "NZAKL", None, None, count, None, etd,
                None, None, None)

    listing = spark.createDataFrame(
        [
            ship(1, "S1", "Acme", "FOB", "FCL", "2024-01-15", "2"),
            ship(2, "S2", "Acme", "CIF", "LCL", "2024-02-03", "tbc"),
            ship(3, "S3", "Birch", "FOB", "FCL", "2024-02-20", "1"),
            ship(4, "S4", "Acme", "FOB", "FCL", "2024-04-01", "5"),
            ship(5, "Grand total", None, None, None, None, None),
        ],
        LISTING_SCHEMA,
    )

    def line(row, job, desc, cur, total, local):
        return ("bill.csv", row, job, None, desc, cur, None, None, D(total), None, D(local), None, None)

    lines = spark.createDataFrame(
        [
            line(1, "S1", "Freight", "USD", "100", "150"),
            line(2, "S1", "Handling", "AUD", "55", "55"),
            line(3, "S1", "Duty", "EUR", "10", "16"),
            line(4, "S2", "Freight", "USD", "200", "300"),
            line(5, "S3", "Freight", "EUR", "50", "80"),
            line(6, "S9", "Freight", "AUD", "70", "70"),
        ],
        LINE_SCHEMA,
    )
    return report_inputs_from(lines, L.shipment_listing_clean(listing))


def test_billing_summary(report):
    got = {r["shipment_job"]: (r["aud"], r["usd"], r["local_total"]) for r in B.billing_summary(report.jobs).collect()}
    assert got == {"S1": (D(55), D(100), D(221)), "S2": (D(0), D(200), D(300))}


def test_enrich_keeps_every_line(report):
    rows = report.enriched.collect()
    assert len(rows) == 6
    assert [r["shipment_job"] for r in rows if r["job"] == "S9"] == [None]


def test_kpis(report):
    got = {r["metric"]: r["value"] for r in B.billing_kpis(report.jobs).collect()}
    assert got == {"Total Shipments": D(2), "Total Containers": D(2), "AUD Charges": D(55), "USD Charges": D(300),
                   "Total Billed (AUD)": D(521)}


def test_supplier_summary_unscoped(report):
    got = {r["supplier_name"]: tuple(r)[1:] for r in B.supplier_summary(report.jobs, report.first).collect()}
    assert got == {"Acme": (2, 4, D(521), 7), "Birch": (1, 1, D(80), 1)}


def test_month_by_currency(report):
    rows = B.monthly_by_currency(report.by_currency, report.jobs).orderBy("month_start").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 1), "Jan 2024", D(55), D(16), D(150)),
        (dt.date(2024, 2, 1), "Feb 2024", D(0), D(0), D(300)),
    ]


def test_analysis_sections(report):
    rows = B.analysis_sections(report.jobs, report.by_currency, report.by_description).collect()
    by_section = {}
    for r in rows:
        by_section.setdefault(r["section"], []).append((r["position"], r["label"], r["measure"], r["value"]))
    assert sorted(by_section["supplier"]) == [(1, "Acme", "Local Total (AUD)", D(521))]
    assert sorted(by_section["monthly"]) == [
        (1, "Jan 2024", "AUD", D(55)), (2, "Jan 2024", "EUR", D(16)), (3, "Jan 2024", "USD", D(150)),
        (4, "Feb 2024", "AUD", D(0)), (5, "Feb 2024", "EUR", D(0)), (6, "Feb 2024", "USD", D(300)),
    ]
    assert sorted(by_section["top10"]) == [(1, "Freight", "Local Total (AUD)", D(450)),
                                           (2, "Handling", "Local Total (AUD)", D(55)),
                                           (3, "Duty", "Local Total (AUD)", D(16))]
    assert [p for p, *_ in sorted(by_section["kpis"])] == [1, 2, 3, 4, 5]


def test_saved_views(spark, report):
    created = dt.datetime(2024, 5, 1)
    views = spark.createDataFrame(
        [
            (1, "all", "me", created, None, [], None, None, None, None),
            (2, "acme fob", "me", created, ["Acme"], None, None, ["FOB"], None, None),
            (3, "feb lcl", "me", created, None, None, None, None, ["LCL"], ["Feb 2024"]),
            (4, "nothing", "me", created, ["Nobody"], None, None, None, None, None),
        ],
        VIEW_SCHEMA,
    )
    kept = FL.cross_filter(views, report.jobs)
    assert sorted(map(tuple, kept.collect())) == [(1, "S1"), (1, "S2"), (2, "S1"), (3, "S2")]
    supplier = sorted(map(tuple, FL.view_supplier_summary(kept, report.jobs).collect()))
    assert supplier == [(1, "Acme", 2, 4, D(521), 2), (2, "Acme", 1, 3, D(221), 2), (3, "Acme", 1, 1, D(300), 0)]
    totals = {r["view_id"]: tuple(r)[1:] for r in FL.report_totals(views, kept, report.jobs).collect()}
    assert totals[4] == (0, 2, 0, 0, 0, D(0), D(0), D(0))
    assert totals[2] == (1, 2, 1, 3, 2, D(55), D(100), D(221))


def test_facets(report):
    billed = FL.billed_shipments(report.first, report.lines)
    assert sorted(r["shipment_job"] for r in billed.collect()) == ["S1", "S2", "S3"]
    facets = sorted(map(tuple, FL.facet_values(billed).collect()))
    assert ("incoterms", "CIF") in facets and ("supplier_name", "Birch") in facets


def test_ad_hoc_facet_filter(report):
    kept = FL.facet_filter(report.jobs, suppliers=["Acme"], months=["Jan 2024", "Feb 2024"], modes=None)
    assert sorted(r["shipment_job"] for r in kept.collect()) == ["S1", "S2"]
    assert sorted(r["shipment_job"] for r in FL.facet_filter(report.jobs, incoterms=["CIF"]).collect()) == ["S2"]
