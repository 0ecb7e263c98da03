"""Checks of the billing data itself: mis-keyed rates, files loaded twice, money left out of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C
from cargoledger.operators import listing as L
from cargoledger.sources import tables

OUTCOMES = ("reported", "other_currency", "no_job", "job_spelling", "not_listed")


RATE_GROUP = ["currency", "month_start"]


def rate_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("month_start", F.trunc(F.col("tax_date").cast("date"), "month"))


def median_rates(lines: DataFrame) -> DataFrame:
    """The median exchange rate of each currency and month.

    Medians come from counts per distinct rate, so a currency that most lines use never
    gathers in one task.
    """
    dated = rate_month(lines.where("currency is not null and exchange_rate is not null and tax_date is not null"))
    rates = dated.groupBy(*RATE_GROUP, "exchange_rate").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*RATE_GROUP).orderBy("exchange_rate"))
    rates = rates.withColumns({"upto": upto, "all": F.sum("n").over(Window.partitionBy(*RATE_GROUP))})
    lower = F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("exchange_rate")))
    upper = F.min(F.when(2 * F.col("upto") > F.col("all"), F.col("exchange_rate")))
    return rates.groupBy(*RATE_GROUP).agg(((lower + upper) / 2).cast("decimal(19,7)").alias("median_rate"))


def far_from_median() -> Column:
    """Is the exchange rate over 10 % off the median?  NULL if one of them is missing."""
    return 10 * F.abs(F.col("exchange_rate") - F.col("median_rate")) > F.abs("median_rate")


def rate_outliers(lines: DataFrame) -> DataFrame:
    """Lines whose exchange rate is over 10 % off the month's median for their currency."""
    return rate_month(lines).join(median_rates(lines), RATE_GROUP).where(far_from_median()).select(
        "source_file", "source_row", "job", "description", "currency", "local_amount", "exchange_rate", "tax_date", "month_start", "median_rate")


def common_divisor(numbers: Column) -> Column:
    """The largest whole number that divides every element; Euclid's algorithm needs at most 92 steps for 64 bits."""
    def divide(a: Column, b: Column) -> Column:
        step = lambda s, _: F.when(s["b"] == 0, s).otherwise(F.struct(s["b"].alias("a"), F.try_mod(s["a"], s["b"]).alias("b")))
        return F.aggregate(F.sequence(F.lit(1), F.lit(92)), F.struct(a.alias("a"), b.alias("b")), step)["a"]

    return F.aggregate(numbers, F.lit(0).cast("long"), divide)


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose rows split into two or more identical sets, with what the further sets add."""
    rows = lines.groupBy(*lines.columns).agg(F.count("*").alias("copies"))
    files = rows.groupBy("source_file").agg(
        common_divisor(F.collect_set("copies")).alias("landings"), F.sum("copies").alias("all"),
        C.sum0(F.col("copies") * F.col("local_total")).cast("decimal(38,4)").alias("money"))
    one = F.col("all") / F.col("landings")
    return files.where("landings > 1").select(
        "source_file", "landings", one.cast("long").alias("lines"), (F.col("all") - one).cast("long").alias("extra_lines"),
        (F.col("money") - (F.col("money") / F.col("landings")).cast("decimal(38,4)")).cast("decimal(38,4)").alias("extra_local_total"))


def report_outcomes(lines: DataFrame, first: DataFrame) -> DataFrame:
    """What became of every charge line in the billing report: lines and money of each of the five outcomes.

    Lines are summed per job before they meet the listing.
    """
    shown = F.coalesce(F.col("currency").isin(config.BASE_CURRENCY, config.SECONDARY_CURRENCY), F.lit(False))
    jobs = lines.groupBy("job").agg(F.count("*").alias("n"), C.sum0("local_total").alias("money"), F.bool_or(shown).alias("shown"))
    folded = lambda c: F.upper(C.strip(c))
    jobs = jobs.withColumn("folded", folded("job"))
    exact = first.select(F.col("shipment_job").alias("listed"))
    alike = first.select(folded("shipment_job").alias("folded")).distinct().withColumn("alike", F.lit(True))
    jobs = jobs.join(exact, F.col("job") == F.col("listed"), "left").join(alike, "folded", "left")
    outcome = (
        F.when(F.col("listed").isNotNull() & F.col("shown"), OUTCOMES[0]).when(F.col("listed").isNotNull(), OUTCOMES[1])
        .when(F.coalesce("folded", F.lit("")) == "", OUTCOMES[2]).when(F.col("alike"), OUTCOMES[3]).otherwise(OUTCOMES[4]))
    sums = jobs.groupBy(outcome.alias("outcome")).agg(F.sum("n").alias("n"), F.sum("money").alias("money"))
    every = lines.sparkSession.createDataFrame([(x,) for x in OUTCOMES], "outcome string")
    return every.join(sums, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("long").alias("lines"), F.coalesce("money", F.lit(0)).cast("decimal(38,4)").alias("local_total"))


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_outliers(tables.charge_lines(spark, data_dir).unionByName(tables.read_table(spark, data_dir, "keyed_charges")))


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_files(tables.charge_lines(spark, data_dir))


def billing_report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = L.shipment_listing_clean(tables.shipment_listing(spark, data_dir))
    return report_outcomes(tables.charge_lines(spark, data_dir), L.keep_first(listing, "shipment_job"))
