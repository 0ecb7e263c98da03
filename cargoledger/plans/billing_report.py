"""Billing-report tables computed from the stored freight tables.

Each function takes ``(spark, data_dir)`` and reads ``charge_lines`` and
``shipment_listing`` (and ``report_views`` for saved views) from ``data_dir``.
:func:`report_inputs` builds the enriched lines and the per-job rollup that the
report tables share.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cargoledger.operators import billing_report as B
from cargoledger.operators import filters as FL
from cargoledger.operators import listing as L
from cargoledger.sources import tables


@dataclass
class ReportInputs:
    """Charge lines, the first listing row per job, and the lines enriched with it.

    With ``other_currencies`` the report also holds jobs that were billed in neither of its two currencies.
    """

    lines: DataFrame
    first: DataFrame
    other_currencies: bool = False

    @cached_property
    def enriched(self) -> DataFrame:
        return B.enrich_billing(self.lines, self.first)

    @cached_property
    def jobs(self) -> DataFrame:
        return B.job_rollup(self.lines, self.first, self.other_currencies)

    @cached_property
    def by_currency(self) -> DataFrame:
        return B.line_rollup(self.lines, self.first, ["currency"])

    @cached_property
    def by_description(self) -> DataFrame:
        return B.line_rollup(self.lines, self.first, ["description", "currency"])


def report_inputs_from(lines: DataFrame, listing_rows: DataFrame) -> ReportInputs:
    """Inputs from charge lines and clean (typed) listing rows."""
    return ReportInputs(lines, L.keep_first(listing_rows, "shipment_job"))


def report_inputs(spark: SparkSession, data_dir: str) -> ReportInputs:
    listing = L.shipment_listing_clean(tables.shipment_listing(spark, data_dir))
    return report_inputs_from(tables.charge_lines(spark, data_dir), listing)


def shipment_listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.shipment_listing_clean(tables.shipment_listing(spark, data_dir))


def filter_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.filter_key_prefix(tables.shipment_listing(spark, data_dir))


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.first_shipments(tables.shipment_listing(spark, data_dir))


def duplicate_listing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_listing_jobs(tables.shipment_listing(spark, data_dir))


def shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.shipment_summary(keep_first(spark, data_dir))


def unparsed_listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.unparsed_listing_dates(
        tables.shipment_listing(spark, data_dir), tables.container_listing(spark, data_dir)
    )


def enrich_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_inputs(spark, data_dir).enriched


def billing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.billing_detail(enrich_billing(spark, data_dir))


def billing_summary(spark: SparkSession, data_dir: str, include_other_currencies: bool = False) -> DataFrame:
    """Totals per job billed in the base or the secondary currency, or in any with ``include_other_currencies``."""
    r = replace(report_inputs(spark, data_dir), other_currencies=include_other_currencies)
    return B.billing_summary(r.jobs)


def supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.supplier_summary(r.jobs, r.first)


def billing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.billing_kpis(report_inputs(spark, data_dir).jobs)


def spend_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.spend_by_supplier(report_inputs(spark, data_dir).jobs)


def spend_by_incoterm(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.spend_by_incoterm(report_inputs(spark, data_dir).jobs)


def shipments_by_incoterm(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.shipments_by_incoterm(report_inputs(spark, data_dir).jobs)


def monthly_by_incoterm(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.monthly_by_incoterm(report_inputs(spark, data_dir).jobs)


def monthly_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.monthly_by_currency(r.by_currency, r.jobs)


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.supplier_monthly_spend(r.by_currency, r.jobs)


def add_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.add_month(enrich_billing(spark, data_dir))


def month_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.month_options(report_inputs(spark, data_dir).jobs)


def top_charge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.top_charge_types(r.by_description, r.jobs)


def top_charge_types_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.top_charge_types_by_currency(r.by_description, r.jobs)


def analysis_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return B.analysis_sections(r.jobs, r.by_currency, r.by_description)


def repeated_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.repeated_charge_lines(tables.charge_lines(spark, data_dir))


def billed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return FL.billed_shipments(r.first, r.lines)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.facet_values(billed_shipments(spark, data_dir))


def cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    return FL.cross_filter(tables.report_views(spark, data_dir), r.jobs)


def view_supplier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    kept = FL.cross_filter(tables.report_views(spark, data_dir), r.jobs)
    return FL.view_supplier_summary(kept, r.jobs)


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    r = report_inputs(spark, data_dir)
    views = tables.report_views(spark, data_dir)
    return FL.report_totals(views, FL.cross_filter(views, r.jobs), r.jobs)


def view_monthly_by_incoterm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive local totals per ETD month and Incoterm for each saved view's kept jobs."""
    r = report_inputs(spark, data_dir)
    kept = FL.cross_filter(tables.report_views(spark, data_dir), r.jobs)
    return B.monthly_by_incoterm(kept.join(r.jobs, "shipment_job", "inner"), scope=("view_id",))
