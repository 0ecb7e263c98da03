"""Month-end work on the charges: posting hand-keyed ones, estimating missing ones, and what moved since a report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions import columns as C
from cargoledger.operators import allocation as A
from cargoledger.operators import billing_report as B
from cargoledger.operators import listing as L
from cargoledger.plans import audit
from cargoledger.plans.container_breakdown import breakdown_inputs, job_cost_summary
from cargoledger.plans.reports import materialize, publish_table
from cargoledger.session import scratch_path
from cargoledger.sources import exports as X
from cargoledger.sources import sheets as S
from cargoledger.sources import tables

NOT_LISTED, RATE, POSTED = "not_listed", "rate", "posted"


def judge_keyed(keyed: DataFrame, lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Hand-keyed charges with their ``outcome``: their job isn't listed, their rate is far off, or they can be posted.

    A rate is judged by the month's median over exported and keyed charges together.
    """
    medians = audit.median_rates(lines.unionByName(keyed))
    listed = shipments.select(F.col("job").alias("_job"))
    found = audit.rate_month(keyed).join(medians, audit.RATE_GROUP, "left").join(listed, C.strip("job") == F.col("_job"), "left")
    outcome = F.when(F.col("_job").isNull(), NOT_LISTED).when(audit.far_from_median(), RATE).otherwise(POSTED)
    return found.select(*keyed.columns, outcome.alias("outcome"))


def keyed_charges_posting(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Post hand-keyed charges to the stored container charge detail; returns what became of each of them.

    Under ``table_dir``, ``charge_detail`` holds the detail of exported and posted charges, told apart by ``entry``,
    and ``quarantine`` the charges held back, with the reason.  Each run publishes both tables whole, so running it
    again posts nothing twice.
    """
    out = table_dir or scratch_path(spark, "keyed-charges")
    b = breakdown_inputs(spark, data_dir)
    keyed = tables.read_table(spark, data_dir, "keyed_charges")
    judged = materialize(judge_keyed(keyed, b.lines, b.shipments), scratch_path(spark, "judged-charges"))
    posted = judged.where(F.col("outcome") == POSTED).drop("outcome")
    detail = b.detail.withColumn("entry", F.lit("export")).unionByName(
        A.allocate_charges(posted, b.shipments).withColumn("entry", F.lit("keyed")))
    stored = publish_table(detail, f"{out}/charge_detail")
    publish_table(judged.where(F.col("outcome") != POSTED), f"{out}/quarantine")
    shares = stored.where(F.col("entry") == "keyed").groupBy("source_file", "source_row").agg(F.sum("allocated_local_amount").alias("_sum"))
    return judged.join(shares, ["source_file", "source_row"], "left").select(
        "source_file", "source_row", "job", "local_amount", "outcome",
        F.coalesce("_sum", F.lit(0)).cast("decimal(38,2)").alias("allocated_local_amount"))


def accruals(lines: DataFrame, shipments: DataFrame, costs: DataFrame) -> DataFrame:
    """Listed jobs that no line bills, with an estimate of their charges.

    The estimate is the job's containers times the cost per container of the billed jobs in ``costs`` with the same
    lane and mode, or of all of them where there is none.  It is NULL if no job is billed.
    """
    lane = ["origin", "destination", "mode"]
    folded = F.upper(C.strip("job"))
    billed = lines.select(folded.alias("_key")).distinct()
    waiting = A.shipment_containers(shipments).withColumn("_key", folded).join(billed, "_key", "left_anti").select(
        "job", "consignor", *lane, "etd", F.size(F.array_distinct(F.col("containers")["container"])).cast("long").alias("containers"))
    sums = costs.groupBy(*lane).agg(F.sum("total_ex_tax").alias("_money"), F.sum("containers").alias("_held"))
    every = sums.agg(F.sum("_money").alias("_all_money"), F.sum("_held").alias("_all_held"))
    joined = waiting.join(sums, lane, "left").join(F.broadcast(every), how="cross")  # one row of totals
    known = F.col("_held").isNotNull()
    money, held = (F.when(known, F.col(c)).otherwise(F.col(f"_all{c}")) for c in ("_money", "_held"))
    return joined.select(
        "job", "consignor", *lane, "etd", "containers", F.when(known, "lane").otherwise("all").alias("basis"),
        C.quotient(F.col("containers").cast("decimal(10,0)") * money.cast("decimal(27,2)"), held).alias("estimated_ex_tax"))


def unbilled_job_accruals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated charges still to come for listed shipments that nobody has billed yet."""
    b = breakdown_inputs(spark, data_dir)
    return accruals(b.lines, b.shipments, job_cost_summary(spark, data_dir))


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Jobs of the later billing summary that the earlier one lacks or shows with other figures."""
    figures = ("aud", "usd", "local_total")
    old = before.select(F.col("shipment_job").alias("_job"), *[F.col(c).alias(f"{c}_before") for c in figures])
    joined = after.join(old, F.col("shipment_job") == F.col("_job"), "left")
    new = F.col("_job").isNull()
    moved = F.lit(False)
    for c in figures:
        moved = moved | (F.col(c) != F.col(f"{c}_before"))
    pairs = [x for c in figures for x in (F.coalesce(f"{c}_before", F.lit(0)).cast(B.M4).alias(f"{c}_before"), F.col(c).alias(f"{c}_after"))]
    return joined.where(new | moved).select("shipment_job", "supplier_name", F.when(new, "new").otherwise("changed").alias("change"), *pairs)


def billing_report_changes(spark: SparkSession, data_dir: str, earlier: datetime = datetime(2026, 1, 1),
                           later: datetime = datetime(2027, 1, 1)) -> DataFrame:
    """Jobs whose figures moved in the billing report between two times, because further exports had landed.

    The report of a time covers the exports that had landed by then.  Each file is decoded once: the later report's
    lines are those of the earlier one and of the files that came between.
    """
    if earlier > later:
        raise ValueError(f"the earlier time, {earlier}, is after the later one, {later}")
    files, landed = tables.export_files(spark, data_dir), F.col("modified_at")
    until = lambda time: landed <= F.lit(str(time)).cast("timestamp_ntz")
    work = scratch_path(spark, "report-changes")
    known = materialize(X.ingest_exports(files.where(until(earlier))), f"{work}/known")
    further = materialize(X.ingest_exports(files.where(until(later) & ~until(earlier))), f"{work}/further")
    first = materialize(L.keep_first(S.normalize_shipments(tables.listing_sheets(spark, data_dir)), "shipment_job"), f"{work}/first")
    before, after = (B.billing_summary(B.job_rollup(x, first)) for x in (known, known.unionByName(further)))
    return report_changes(before, after)
