"""Posting, accruals, report changes and container trips, each against a plain Python version."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

import pytest

from cargoledger import config
from cargoledger.operators import allocation, trips
from cargoledger.plans import audit, month_end, reports
from cargoledger.plans import container_breakdown as breakdown
from cargoledger.sources import tables

CENT = Decimal("0.01")


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, sf0001, odd_dir):
    return odd_dir if request.param == "odd" else sf0001


def half_even(value: Fraction) -> Decimal:
    return Decimal(round(value * 100)) / 100


def test_keyed_charges_are_posted_once(spark, data, tmp_path):
    shipments = breakdown.container_shipments(spark, data)
    listed = {r.job for r in shipments.collect()}
    off = {(r.source_file, r.source_row) for r in audit.exchange_rate_outliers(spark, data).collect()}
    keyed = tables.read_table(spark, data, "keyed_charges").collect()
    for _ in range(2):
        got = month_end.keyed_charges_posting(spark, data, str(tmp_path)).collect()
        assert Counter((r.source_file, r.source_row, r.job) for r in got) == Counter((r.source_file, r.source_row, r.job) for r in keyed)
        for r in got:
            want = "not_listed" if (r.job or "").strip() not in listed else "rate" if (r.source_file, r.source_row) in off else "posted"
            assert r.outcome == want
            whole = (r.local_amount or Decimal(0)).quantize(CENT, ROUND_HALF_EVEN)
            assert r.allocated_local_amount == (whole if want == "posted" else 0)
        posted = {(r.source_file, r.source_row) for r in got if r.outcome == "posted"}
        mine = spark.createDataFrame([r for r in keyed if (r.source_file, r.source_row) in posted], tables.charge_lines(spark, data).schema)
        whole = allocation.allocate_charges(tables.charge_lines(spark, data).unionByName(mine), shipments)
        stored = reports.read_published(spark, f"{tmp_path}/charge_detail").drop("entry")
        assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
        held = reports.read_published(spark, f"{tmp_path}/quarantine").collect()
        assert Counter(tuple(r)[:-1] for r in held) == Counter(tuple(r) for r in keyed if (r.source_file, r.source_row) not in posted)
    assert {r.outcome for r in got} >= {"posted", "rate"}


def test_accruals(spark, data):
    billed = {r.job.strip().upper() for r in tables.charge_lines(spark, data).select("job").distinct().collect() if r.job}
    names, shipments = defaultdict(set), {r.job: r for r in breakdown.container_shipments(spark, data).collect()}
    for r in breakdown.container_table(spark, data).collect():
        names[r.job].add(r.container)
    lanes = defaultdict(lambda: [Fraction(0), 0])
    for r in breakdown.job_cost_summary(spark, data).collect():
        for key in ("all", (r.origin, r.destination, r.mode)):
            lanes[key][0] += Fraction(r.total_ex_tax)
            lanes[key][1] += r.containers
    want = {}
    for job, r in shipments.items():
        if job.upper() not in billed:
            lane = (r.origin, r.destination, r.mode)
            basis = "lane" if None not in lane and lane in lanes else "all"
            money, held = lanes[lane if basis == "lane" else "all"]
            want[job] = (r.consignor, *lane, r.etd, len(names[job]), basis, half_even(len(names[job]) * money / held))
    got = month_end.unbilled_job_accruals(spark, data).collect()
    assert {r.job: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_accruals_without_billed_jobs(spark, sf0001):
    b = breakdown.breakdown_inputs(spark, sf0001)
    rows = month_end.accruals(b.lines.limit(0), b.shipments, breakdown.job_cost_summary(spark, sf0001).limit(0)).collect()
    assert len(rows) == b.shipments.count() and {(r.basis, r.estimated_ex_tax) for r in rows} == {("all", None)}


def test_report_changes(spark, sf0001):
    times = sorted(r.modified_at for r in tables.export_files(spark, sf0001).select("modified_at").collect())
    middle, end = times[len(times) // 2], times[-1]
    assert month_end.billing_report_changes(spark, sf0001, end, end).isEmpty()
    with pytest.raises(ValueError):
        month_end.billing_report_changes(spark, sf0001, end, middle)
    early = {r.shipment_job: r for r in month_end.billing_report_changes(spark, sf0001, datetime(1990, 1, 1), middle).collect()}
    late = {r.shipment_job: r for r in reports.billing_report_job(spark, sf0001).collect()}
    figures = lambda r, end="": (r[f"aud{end}"], r[f"usd{end}"], r[f"local_total{end}"])
    assert {r.change for r in early.values()} == {"new"}
    want = {}
    for job, r in late.items():
        before = figures(early[job], "_after") if job in early else (0, 0, 0)
        if job not in early or before != figures(r):
            want[job] = ("changed" if job in early else "new", before, figures(r))
    got = month_end.billing_report_changes(spark, sf0001, middle, end).collect()
    assert {r.shipment_job: (r.change, figures(r, "_before"), figures(r, "_after")) for r in got} == want and want


def plain_trips(periods):
    """Trips of one container's jobs, {job: (etd, eta)}, by joining groups that meet until none do."""
    groups = []
    for job, (start, end) in periods.items():
        if start is None or end is None or end < start:
            groups.append([{job}, None, None])
            continue
        own = [{job}, start, end]
        for g in [g for g in groups if g[1] is not None and g[1] <= end and start <= g[2]]:
            groups.remove(g)
            own = [own[0] | g[0], min(own[1], g[1]), max(own[2], g[2])]
        groups.append(own)
        start, end = own[1:]
    return groups


def test_container_trips(spark, data):
    money = defaultdict(Decimal)
    for r in breakdown.allocate_charges(spark, data).select("job", "container", "allocated_local_amount").collect():
        money[r.container, r.job] += r.allocated_local_amount
    periods = defaultdict(dict)
    for r in breakdown.container_table(spark, data).collect():
        if r.container != config.NO_CONTAINER:
            periods[r.container][r.job] = (r.etd, r.eta)
    want = {(c, min(jobs)): (len(jobs), start, end, sum(money[c, j] for j in jobs))
            for c, held in periods.items() for jobs, start, end in plain_trips(held)}
    got = breakdown.container_trips(spark, data).select("container", "first_job", "jobs", "trip_start", "trip_end", "total_ex_tax").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_trips_join_through_other_jobs(spark):
    day = lambda n: datetime(2024, 1, n)
    # Made up: A and C meet only through B, D follows later, E has no arrival and F arrives before it leaves.
    periods = {"A": (day(1), day(3)), "C": (day(5), day(9)), "B": (day(3), day(5)), "D": (day(10), day(10)), "E": (day(2), None), "F": (day(4), day(2))}
    rows = spark.createDataFrame([(j, a, b, "X1 (20GP), X1") for j, (a, b) in periods.items()], "job string, etd timestamp_ntz, eta timestamp_ntz, container_list string")
    money = spark.createDataFrame([("B", "X1", Decimal(5))], "job string, container string, _ex decimal(38,2)")
    got = {r.first_job: (r.jobs, r.trip_start, r.trip_end, r.total_ex_tax) for r in trips.container_trips(rows, money).collect()}
    assert got == {"A": (3, day(1), day(9), 5), "D": (1, day(10), day(10), 0), "E": (1, None, None, 0), "F": (1, None, None, 0)}
