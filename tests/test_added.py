"""Late invoices, cost per container size and per-view month tables, against pandas."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd

from cargoledger import config
from cargoledger.plans import billing_report as billing
from cargoledger.plans import container_breakdown as breakdown


def test_container_size_cost_matches_pandas(spark, sf0001):
    detail = breakdown.allocate_charges(spark, sf0001).toPandas()
    rows = detail[(detail.container != config.NO_CONTAINER) & (detail.container_size != "")
                  & detail.origin.notna() & detail.destination.notna()]
    want = rows.groupby(["origin", "destination", "container_size"]).agg(
        shipments=("job", "nunique"), containers=("container", "nunique"),
        total=("allocated_local_amount", "sum"))
    got = breakdown.container_size_cost(spark, sf0001).toPandas().set_index(
        ["origin", "destination", "container_size"])
    assert len(got) == len(want)
    for key, w in want.iterrows():
        g = got.loc[key]
        assert (g.shipments, g.containers, Decimal(g.total_ex_tax)) == (w.shipments, w.containers, Decimal(w.total))


def test_late_invoices_match_pandas(spark, sf0001):
    detail = breakdown.allocate_charges(spark, sf0001).toPandas()
    # Every matched line has exactly one row at position 1, repeats included.
    lines = detail[(detail.position == 1) & detail.charge_date.notna() & detail.etd.notna()
                   & detail.consignor.notna()].copy()
    lines["days"] = (pd.to_datetime(lines.charge_date).dt.normalize()
                     - pd.to_datetime(lines.etd).dt.normalize()).dt.days
    lines["month"] = pd.to_datetime(lines.etd).dt.to_period("M").dt.start_time.dt.date
    lines["late"] = lines.days > 30
    lines["late_amount"] = lines.line_total_ex_tax.where(lines.late, Decimal(0))
    want = lines.groupby(["consignor", "month"]).agg(
        lines=("job", "size"), late_lines=("late", "sum"), late=("late_amount", "sum"), max_days=("days", "max"))
    want = want[want.late_lines > 0]
    got = breakdown.late_invoices(spark, sf0001).toPandas().set_index(["consignor", "month_start"])
    assert len(got) == len(want)
    for (consignor, month), w in want.iterrows():
        g = got.loc[(consignor, month)]
        assert (g.lines, g.late_lines, Decimal(g.late_local_amount), g.max_days_late) == (
            w.lines, w.late_lines, Decimal(w.late), w.max_days)


def test_view_months_are_positive_and_in_views(spark, sf0001):
    got = billing.view_monthly_by_incoterm(spark, sf0001).collect()
    kept_views = {r["view_id"] for r in billing.cross_filter(spark, sf0001).collect()}
    assert all(r["local_total"] > 0 for r in got)
    assert {r["view_id"] for r in got} <= kept_views
