"""Data checks against plain Python versions, names that clash, and reads that fail."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cargoledger.functions import columns as C
from cargoledger.operators import billing_report as B
from cargoledger.operators import container_report as R
from cargoledger.plans import audit, billing_report, dimension
from cargoledger.sources import sinks, tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rate_outliers(spark, sf0001, odd_dir, folder):
    data = odd_dir if folder == "odd" else sf0001
    lines = [r for t in ("charge_lines", "keyed_charges") for r in tables.read_table(spark, data, t).collect()]
    groups = defaultdict(list)
    for r in lines:
        if None not in (r.currency, r.exchange_rate, r.tax_date):
            groups[r.currency, r.tax_date.date().replace(day=1)].append(r)
    want = Counter()
    for (currency, month), rows in groups.items():
        median = statistics.median(r.exchange_rate for r in rows)
        want.update((r.source_file, r.source_row, currency, month, median) for r in rows if 10 * abs(r.exchange_rate - median) > median)
    got = Counter((r.source_file, r.source_row, r.currency, r.month_start, r.median_rate) for r in audit.exchange_rate_outliers(spark, data).collect())
    assert got == want and want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeated_files(spark, sf0001, odd_dir, folder):
    data = odd_dir if folder == "odd" else sf0001
    files = defaultdict(Counter)
    for r in tables.charge_lines(spark, data).collect():
        files[r.source_file][tuple(r)] += 1
    place = tables.charge_lines(spark, data).columns.index("local_total")
    want = set()
    for name, rows in files.items():
        n = math.gcd(*rows.values())
        if n > 1:
            size = rows.total() // n
            want.add((name, n, size, size * (n - 1), sum((r[place] or 0) * k for r, k in rows.items()) * (n - 1) / n))
    assert {tuple(r) for r in audit.duplicate_export_files(spark, data).collect()} == want


def test_every_line_has_an_outcome(spark, sf001):
    rows = {r.outcome: r for r in audit.billing_report_reconcile(spark, sf001).collect()}
    lines = tables.charge_lines(spark, sf001).agg(F.count("*"), F.sum("local_total")).first()
    assert list(sorted(rows)) == sorted(audit.OUTCOMES)
    assert (sum(r.lines for r in rows.values()), sum(r.local_total for r in rows.values())) == tuple(lines)
    reported = billing_report.billing_summary(spark, sf001).agg(F.sum("local_total")).first()[0]
    assert rows["reported"].local_total == reported


def test_shares_are_rounded_once(spark):
    rows = spark.createDataFrame([(Decimal("1234500000.03"), Decimal("10000000000.00")), (Decimal("0.01"), Decimal("0.00")), (Decimal("-1.00"), Decimal("3.00")),
                                  (Decimal("0.25"), Decimal("1000.00")), (Decimal("0.75"), Decimal("1000.00"))], "a decimal(38,2), b decimal(38,2)")
    got = [r[0] for r in rows.select(C.percent("a", "b")).collect()]
    assert got == [Decimal("12.35"), None, Decimal("-33.33"), Decimal("0.02"), Decimal("0.08")]


def test_columns_named_by_data_can_be_written(spark, tmp_path):
    codes = ["AUD", "aud", " AUD", "TOTAL", "JOB", "a`b", "month", "code_x"]
    detail = spark.createDataFrame([("J1", "C1", "20GP", c, Decimal(k + 1)) for k, c in enumerate(codes)],
                                   f"job string, container string, container_size string, charge_code string, {R.EX_TAX} decimal(18,2)")
    matrix = sinks.with_headers(R.container_matrix(detail), "container_matrix")
    sinks.write_table(matrix, str(tmp_path / "matrix"))
    row = spark.read.parquet(str(tmp_path / "matrix")).first()
    assert sorted(x for x in row if isinstance(x, Decimal)) == sorted([*map(Decimal, range(1, 9)), Decimal(36)])
    jobs = spark.createDataFrame([("J1", True)], "shipment_job string, in_report boolean").withColumn("etd", F.lit("2024-03-05").cast("timestamp_ntz"))
    totals = spark.createDataFrame([("J1", c, 1, Decimal(k + 1)) for k, c in enumerate(codes)], "shipment_job string, currency string, lines long, local_total decimal(18,4)")
    B.monthly_by_currency(totals, jobs).write.parquet(str(tmp_path / "months"))
    row = spark.read.parquet(str(tmp_path / "months")).first()
    assert sorted(x for x in row if isinstance(x, Decimal)) == list(map(Decimal, range(1, 9)))


def test_small_lanes_are_counted_exactly(spark):
    rows = [(f"L{n}", "X", f"C{n}-{k}", Decimal(1)) for n in range(5, 21) for k in range(n)]
    detail = spark.createDataFrame(rows, f"origin string, destination string, container string, {R.EX_TAX} decimal(18,2)")
    assert all(round(r.containers_estimate) == int(r.origin[1:]) for r in R.approx_distinct_containers_by_lane(detail).collect())


def test_a_failed_read_keeps_the_stored_shipments(spark, sf0001, tmp_path):
    listing = tables.shipment_listing(spark, sf0001)
    table = tmp_path / "dimension"
    dimension.upsert_listing_batch(spark, listing, str(table))
    # An upsert reads what is stored from the snapshot, not the rows themselves.
    stored = {p: p.read_bytes() for p in table.rglob("*.json") if not p.name.startswith(".")}
    rows = set(table.rglob("*.parquet"))
    assert stored and rows
    for p in stored:
        p.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        dimension.upsert_listing_batch(spark, listing, str(table))
    assert set(table.rglob("*.parquet")) == rows
