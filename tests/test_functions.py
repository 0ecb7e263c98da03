"""Column functions: cent splitting, container lists, key shapes, lenient parsing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cargoledger.functions import columns as C

D = Decimal


def shares(spark, amount, n):
    df = spark.createDataFrame([(amount, n)], "amount decimal(18,4), n int")
    return df.select(C.split_shares("amount", F.col("n")).alias("s")).first()["s"]


def test_split_examples(spark):
    assert shares(spark, D("218.00"), 11) == [D("19.82")] * 9 + [D("19.81")] * 2
    assert shares(spark, D("-0.05"), 3) == [D("-0.02"), D("-0.02"), D("-0.01")]
    assert shares(spark, D("0.01"), 3) == [D("0.01"), D("0.00"), D("0.00")]
    assert shares(spark, D("0.125"), 1) == [D("0.12")]
    assert shares(spark, D("0.375"), 1) == [D("0.38")]
    assert shares(spark, None, 2) == [D("0.00"), D("0.00")]


def test_share_bounds_match_split_shares(spark):
    rows = [(D("100.00"), 3), (D("-0.05"), 3), (D("7.77"), 7), (D("-123.4567"), 4), (None, 2), (D("0"), 5)]
    df = spark.createDataFrame(rows, "amount decimal(18,4), n int")
    got = df.select(
        F.transform(F.sequence(F.lit(1), F.col("n")), lambda p: C.pick_share(C.share_bounds("amount", F.col("n")), p)),
        C.split_shares("amount", F.col("n")),
    ).collect()
    for a, b in got:
        assert a == b


@settings(max_examples=25, deadline=None)
@given(
    cents=st.integers(min_value=-10**12, max_value=10**12),
    parts=st.integers(min_value=1, max_value=40),
)
def test_split_properties(spark, cents, parts):
    amount = D(cents) / 100
    s = shares(spark, amount, parts)
    assert len(s) == parts
    assert sum(s) == amount
    assert max(s) - min(s) <= D("0.01")
    mags = [abs(x) for x in s]
    assert mags == sorted(mags, reverse=True)
    assert shares(spark, -amount, parts) == [-x for x in s]


def parsed(spark, text):
    df = spark.createDataFrame([(text,)], "c string")
    out = df.select(C.container_pairs("c").alias("p")).first()["p"]
    return None if out is None else [(r["container"], r["container_size"]) for r in out]


def test_container_lists(spark):
    assert parsed(spark, "XKLU1112223 (40HC), PQRU4445556 (40HC)") == [("XKLU1112223", "40HC"), ("PQRU4445556", "40HC")]
    assert parsed(spark, "A;; NaN ,B( 20GP ) x") == [("A", ""), ("B", "20GP")]
    assert parsed(spark, "A (40HC") == [("A", "40HC")]
    assert parsed(spark, "A (40,HC)") == [("A", "40"), ("HC)", "")]
    assert parsed(spark, "A, A") == [("A", ""), ("A", "")]
    assert parsed(spark, "(40HC)") == []
    assert parsed(spark, "") == []
    assert parsed(spark, "nan") == []
    assert parsed(spark, None) is None
    # A tab and a no-break space around a token are trimmed like spaces.
    assert parsed(spark, "\tZZZU1 (20GP) ,") == [("ZZZU1", "20GP")]


def test_key_shapes(spark):
    loose = ["S1", "ABC12", "S1 subtotal", "S000000123 "]
    not_loose = [" S1", "ABCD1", "123", "Grand total", None]
    df = spark.createDataFrame([(k,) for k in loose + not_loose], "k string")
    kept = {r["k"] for r in df.where(C.loose_job_key("k")).collect()}
    assert kept == set(loose)

    strict = spark.createDataFrame(
        [(k,) for k in ["S123456", " s123456 ", "\tS1234567", "S12345", "AB123456", "S123456x", "TOTAL", None]],
        "k string",
    )
    got = [r["j"] for r in strict.select(C.strict_job_key("k").alias("j")).collect()]
    assert got == ["S123456", "s123456", "S1234567", None, None, None, None, None]


def test_lenient_parsing(spark):
    df = spark.createDataFrame(
        [(" 2024-01-05 ", "3"), ("2023-02-04 06:50:00", "3.0"), ("01/18/2023", "2.9"), ("TBA", "tbc"),
         ("2024-02-30", "18,250.50"), ("", ""), (None, None)],
        "d string, n string",
    )
    rows = df.select(C.lenient_timestamp("d").alias("t"), C.truncated_count("n").alias("c"),
                     C.plain_double("n").alias("x")).collect()
    assert [r["t"] for r in rows] == [
        dt.datetime(2024, 1, 5), dt.datetime(2023, 2, 4, 6, 50), dt.datetime(2023, 1, 18), None, None, None, None
    ]
    assert [r["c"] for r in rows] == [3, 3, 2, 0, 0, 0, 0]
    assert [r["x"] for r in rows] == [3.0, 3.0, 2.9, None, None, None, None]


def test_month_label_and_code(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 4, 30, 23, 0), " frt "), (dt.datetime(2024, 1, 1), None)],
                               "t timestamp_ntz, c string")
    rows = df.select(C.month_start("t"), C.month_label("t"), C.normalized_code("c")).collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 4, 1), "Apr 2024", "FRT"), (dt.date(2024, 1, 1), "Jan 2024", "NAN")]


def test_money_text(spark):
    df = spark.createDataFrame([(D("1234.5"), False), (D("0"), True)], "d decimal(18,4), ok boolean")
    rows = df.select(C.format_money("d"), C.reconcile_message("d", "ok")).collect()
    assert [tuple(r) for r in rows] == [
        ("1,234.50", "Out of balance by 1,234.50"),
        ("0.00", "Balanced: allocated plus unmatched equals the source"),
    ]
