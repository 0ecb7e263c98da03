"""Each query agrees with its independent DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from cargoledger.plans import billing_report as billing
from cargoledger.plans import billing_report_sql as billing_sql
from cargoledger.plans import container_breakdown as breakdown
from cargoledger.plans import container_breakdown_sql as breakdown_sql
from cargoledger.plans import ingest
from cargoledger.plans import ingest_sql
from tests.helpers import diff, duckdb_rows, spark_rows

CASES = {
    "container_shipments": (breakdown.container_shipments, breakdown_sql.CONTAINER_SHIPMENTS_SQL),
    "container_table": (breakdown.container_table, breakdown_sql.CONTAINER_TABLE_SQL),
    "allocate_charges": (breakdown.allocate_charges, breakdown_sql.ALLOCATE_CHARGES_SQL),
    "unmatched_charges": (breakdown.unmatched_charges, breakdown_sql.UNMATCHED_CHARGES_SQL),
    "reconcile": (breakdown.reconcile, breakdown_sql.RECONCILE_SQL),
    "container_summary": (breakdown.container_summary, breakdown_sql.CONTAINER_SUMMARY_SQL),
    "charge_code_summary": (breakdown.charge_code_summary, breakdown_sql.CHARGE_CODE_SUMMARY_SQL),
    "container_kpis": (breakdown.container_kpis, breakdown_sql.CONTAINER_KPIS_SQL),
    "keep_first": (billing.keep_first, billing_sql.KEEP_FIRST_SQL),
    "enrich_billing": (billing.enrich_billing, billing_sql.ENRICH_BILLING_SQL),
    "billing_summary": (billing.billing_summary, billing_sql.BILLING_SUMMARY_SQL),
    "supplier_summary": (billing.supplier_summary, billing_sql.SUPPLIER_SUMMARY_SQL),
    "billing_kpis": (billing.billing_kpis, billing_sql.BILLING_KPIS_SQL),
    "cross_filter": (billing.cross_filter, billing_sql.CROSS_FILTER_SQL),
    "top_charge_types": (billing.top_charge_types, billing_sql.TOP_CHARGE_TYPES_SQL),
    "filter_key_strict": (breakdown.filter_key_strict, breakdown_sql.FILTER_KEY_STRICT_SQL),
    "parse_containers": (breakdown.parse_containers, breakdown_sql.PARSE_CONTAINERS_SQL),
    "match_containers": (breakdown.match_containers, breakdown_sql.MATCH_CONTAINERS_SQL),
    "unmatched_jobs": (breakdown.unmatched_jobs, breakdown_sql.UNMATCHED_JOBS_SQL),
    "jobs_without_containers": (breakdown.jobs_without_containers, breakdown_sql.JOBS_WITHOUT_CONTAINERS_SQL),
    "reconcile_by_file": (breakdown.reconcile_by_file, breakdown_sql.RECONCILE_BY_FILE_SQL),
    "job_cost_summary": (breakdown.job_cost_summary, breakdown_sql.JOB_COST_SUMMARY_SQL),
    "consignor_summary": (breakdown.consignor_summary, breakdown_sql.CONSIGNOR_SUMMARY_SQL),
    "lane_summary": (breakdown.lane_summary, breakdown_sql.LANE_SUMMARY_SQL),
    "monthly_summary": (breakdown.monthly_summary, breakdown_sql.MONTHLY_SUMMARY_SQL),
    "lane_monthly_cost": (breakdown.lane_monthly_cost, breakdown_sql.LANE_MONTHLY_COST_SQL),
    "top_charge_codes": (breakdown.top_charge_codes, breakdown_sql.TOP_CHARGE_CODES_SQL),
    "group_runs": (breakdown.group_runs, breakdown_sql.GROUP_RUNS_SQL),
    "reused_containers": (breakdown.reused_containers, breakdown_sql.REUSED_CONTAINERS_SQL),
    "shipment_listing_clean": (billing.shipment_listing_clean, billing_sql.SHIPMENT_LISTING_CLEAN_SQL),
    "filter_key_prefix": (billing.filter_key_prefix, billing_sql.FILTER_KEY_PREFIX_SQL),
    "shipment_summary": (billing.shipment_summary, billing_sql.SHIPMENT_SUMMARY_SQL),
    "duplicate_listing_jobs": (billing.duplicate_listing_jobs, billing_sql.DUPLICATE_LISTING_JOBS_SQL),
    "billing_detail": (billing.billing_detail, billing_sql.BILLING_DETAIL_SQL),
    "add_month": (billing.add_month, billing_sql.ADD_MONTH_SQL),
    "month_options": (billing.month_options, billing_sql.MONTH_OPTIONS_SQL),
    "spend_by_supplier": (billing.spend_by_supplier, billing_sql.SPEND_BY_SUPPLIER_SQL),
    "spend_by_incoterm": (billing.spend_by_incoterm, billing_sql.SPEND_BY_INCOTERM_SQL),
    "shipments_by_incoterm": (billing.shipments_by_incoterm, billing_sql.SHIPMENTS_BY_INCOTERM_SQL),
    "monthly_by_incoterm": (billing.monthly_by_incoterm, billing_sql.MONTHLY_BY_INCOTERM_SQL),
    "top_charge_types_by_currency": (billing.top_charge_types_by_currency, billing_sql.TOP_CHARGE_TYPES_BY_CURRENCY_SQL),
    "supplier_monthly_spend": (billing.supplier_monthly_spend, billing_sql.SUPPLIER_MONTHLY_SPEND_SQL),
    "billed_shipments": (billing.billed_shipments, billing_sql.BILLED_SHIPMENTS_SQL),
    "facet_values": (billing.facet_values, billing_sql.FACET_VALUES_SQL),
    "view_supplier_summary": (billing.view_supplier_summary, billing_sql.VIEW_SUPPLIER_SUMMARY_SQL),
    "report_totals": (billing.report_totals, billing_sql.REPORT_TOTALS_SQL),
    "repeated_charge_lines": (billing.repeated_charge_lines, billing_sql.REPEATED_CHARGE_LINES_SQL),
    "split_amount": (breakdown.split_amount, breakdown_sql.SPLIT_AMOUNT_SQL),
    "header_by_key": (ingest.header_by_key, ingest_sql.HEADER_BY_KEY_SQL),
    "header_by_markers": (ingest.header_by_markers, ingest_sql.HEADER_BY_MARKERS_SQL),
    "unparsed_listing_dates": (billing.unparsed_listing_dates, ingest_sql.UNPARSED_LISTING_DATES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, data_dir))
    want = duckdb_rows(sql, data_dir)
    assert got == want, diff(got, want)
