"""Billing report: charge lines enriched with the listing, per-job totals and analyses.

Report tables are built from a per-job rollup wherever the grain allows it: lines
are combined per job (and per description or currency where needed) with
map-side partial aggregation, and later steps work on those much smaller tables
instead of re-joining the lines.  A job is in the report when it is listed and
has at least one line in the base or secondary currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoledger import config
from cargoledger.functions import columns as C
from cargoledger.operators.ranking import row_number_within
from cargoledger.operators.skew import split_hot_join

LISTING_FIELDS = (
    "shipment_job",
    "supplier_name",
    "loading_port",
    "destination_port",
    "order_reference",
    "incoterms",
    "containers",
    "container_count",
    "mode",
    "etd",
)

SUMMARY_CONTEXT = (
    "supplier_name",
    "loading_port",
    "destination_port",
    "order_reference",
    "incoterms",
    "containers",
)

DETAIL_COLUMNS = (
    "source_file",
    "source_row",
    "shipment_job",
    "order_reference",
    "supplier_name",
    "loading_port",
    "destination_port",
    "incoterms",
    "containers",
    "description",
    "currency",
    "amount",
    "tax",
    "total",
    "local_total",
    "exchange_rate",
)

LOCAL_TOTAL_LABEL = f"Local Total ({config.BASE_CURRENCY})"
M4 = "decimal(38,4)"


def enrich_billing(lines: DataFrame, first: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every charge line with its shipment (exact job match), unmatched lines kept."""
    right = first.select(*LISTING_FIELDS)
    return split_hot_join(lines, F.col("job"), right, "shipment_job", how="left", buckets=buckets)


def billing_detail(enriched: DataFrame) -> DataFrame:
    return enriched.select(*DETAIL_COLUMNS)


def job_rollup(lines: DataFrame, first: DataFrame, other_currencies: bool = False) -> DataFrame:
    """One row per listed, billed job: currency totals, line count, report flag and listing context.

    Jobs billed in neither the base nor the secondary currency are in the report only with
    ``other_currencies``; both their totals are 0.

    Lines are aggregated per job first (map-side partial aggregation), and only
    then joined to the listing, one row against one row; no line is ever shuffled
    by job, so a job holding a large share of all lines costs nothing extra.  The
    result equals aggregating the enriched lines of each matched job.
    """
    cur = F.col("currency")
    per_job = (
        lines.where(F.col("job").isNotNull())
        .groupBy("job")
        .agg(
            C.sum0(F.when(cur == config.BASE_CURRENCY, F.col("total"))).cast(M4).alias("aud"),
            C.sum0(F.when(cur == config.SECONDARY_CURRENCY, F.col("total"))).cast(M4).alias("usd"),
            C.sum0("local_total").cast(M4).alias("local_total"),
            F.count(F.lit(1)).alias("lines"),
            F.bool_or(F.coalesce(cur.isin(config.BASE_CURRENCY, config.SECONDARY_CURRENCY), F.lit(False)) | F.lit(other_currencies)).alias(
                "in_report"
            ),
        )
    )
    listing = first.select(*LISTING_FIELDS)
    return per_job.join(listing, per_job["job"] == listing["shipment_job"], "inner").select(
        "shipment_job", "aud", "usd", "local_total", "lines", "in_report",
        *[c for c in LISTING_FIELDS if c != "shipment_job"],
    )


def report_jobs(jobs: DataFrame) -> DataFrame:
    """The jobs every billing-report output starts from."""
    return jobs.where("in_report")


def billing_summary(jobs: DataFrame) -> DataFrame:
    return report_jobs(jobs).select("shipment_job", *SUMMARY_CONTEXT, "aud", "usd", "local_total")


def supplier_summary(jobs: DataFrame, first: DataFrame) -> DataFrame:
    """Per supplier over all matched lines (any currency); containers summed on the listing."""
    billed = (
        jobs.where(F.col("supplier_name").isNotNull())
        .groupBy("supplier_name")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("lines").alias("charge_lines"),
            C.sum0("local_total").cast(M4).alias("local_total"),
        )
    )
    declared = first.groupBy("supplier_name").agg(F.sum("container_count").cast("bigint").alias("container_count"))
    return billed.join(declared, "supplier_name", "left")


def billing_kpis(jobs: DataFrame, scope: tuple[str, ...] = (), scopes: DataFrame | None = None) -> DataFrame:
    """The five report metrics, from the per-job totals of the report's jobs (per ``scope``).

    ``scopes`` lists the scopes to report, those without a job with zeros.
    """
    r = report_jobs(jobs).groupBy(*scope).agg(
        F.count(F.lit(1)).cast(M4).alias("m1"),
        C.sum0("container_count").cast(M4).alias("m2"),
        C.sum0("aud").cast(M4).alias("m3"),
        C.sum0("usd").cast(M4).alias("m4"),
        C.sum0("local_total").cast(M4).alias("m5"),
    )
    if not scope:
        # An empty report still has its five metrics, all zero.
        r = report_jobs(jobs).agg(
            F.count(F.lit(1)).cast(M4).alias("m1"),
            C.sum0("container_count").cast(M4).alias("m2"),
            C.sum0("aud").cast(M4).alias("m3"),
            C.sum0("usd").cast(M4).alias("m4"),
            C.sum0("local_total").cast(M4).alias("m5"),
        )
    if scopes is not None:
        r = scopes.select(*scope).join(r, list(scope), "left").na.fill(0)
    names = [
        "Total Shipments",
        "Total Containers",
        f"{config.BASE_CURRENCY} Charges",
        f"{config.SECONDARY_CURRENCY} Charges",
        f"Total Billed ({config.BASE_CURRENCY})",
    ]
    stack = ", ".join(f"{i + 1}, '{n}', m{i + 1}" for i, n in enumerate(names))
    return r.selectExpr(*scope, f"stack({len(names)}, {stack}) AS (position, metric, value)").select(
        *scope, F.col("position").cast("int"), "metric", F.col("value").cast(M4)
    )


def _spend(jobs: DataFrame, key: str, scope: tuple[str, ...] = ()) -> DataFrame:
    return (
        report_jobs(jobs)
        .where(F.col(key).isNotNull())
        .groupBy(*scope, key)
        .agg(C.sum0("local_total").cast(M4).alias("local_total"))
    )


def spend_by_supplier(jobs: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    return _spend(jobs, "supplier_name", scope)


def spend_by_incoterm(jobs: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    return _spend(jobs, "incoterms", scope)


def shipments_by_incoterm(jobs: DataFrame) -> DataFrame:
    return (
        report_jobs(jobs)
        .where(F.col("incoterms").isNotNull())
        .groupBy("incoterms")
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


def monthly_by_incoterm(jobs: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Local total per ETD month and Incoterm; only groups totalling more than zero."""
    dated = report_jobs(jobs).where(F.col("etd").isNotNull() & F.col("incoterms").isNotNull())
    return (
        dated.groupBy(*scope, C.month_start("etd").alias("month_start"), "incoterms")
        .agg(C.sum0("local_total").cast(M4).alias("local_total"))
        .where(F.col("local_total") > 0)
        .select(*scope, "month_start", F.date_format("month_start", "MMM yyyy").alias("month"), "incoterms",
                "local_total")
    )


def add_month(enriched: DataFrame) -> DataFrame:
    return enriched.select(
        "source_file",
        "source_row",
        "job",
        "shipment_job",
        C.month_start("etd").alias("month_start"),
        C.month_label("etd").alias("month"),
    )


def month_options(jobs: DataFrame) -> DataFrame:
    """Distinct ETD months of billed jobs, numbered in date order (a calendar-bounded set)."""
    months = jobs.where(F.col("etd").isNotNull()).select(C.month_start("etd").alias("month_start")).distinct()
    return months.select(
        F.row_number().over(Window.orderBy("month_start")).cast("int").alias("month_index"),
        "month_start",
        F.date_format("month_start", "MMM yyyy").alias("month"),
    )


def line_rollup(lines: DataFrame, first: DataFrame, keys: list[str]) -> DataFrame:
    """Matched lines combined per (shipment_job, *keys): line count and local total.

    Aggregated before the join to the listing, like :func:`job_rollup`.
    """
    per = (
        lines.where(F.col("job").isNotNull())
        .groupBy("job", *keys)
        .agg(F.count(F.lit(1)).alias("lines"), C.sum0("local_total").cast(M4).alias("local_total"))
    )
    listed = first.select("shipment_job")
    return per.join(listed, per["job"] == listed["shipment_job"], "inner").select(
        "shipment_job", *keys, "lines", "local_total"
    )


def in_report(rollup: DataFrame, jobs: DataFrame, extra: list[str] | None = None,
              scope: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a per-job rollup whose job is in the report, with chosen job fields attached.

    With a ``scope`` (such as a saved view), ``jobs`` holds one row per (scope, job)
    and a rollup row is repeated for every scope that keeps its job.
    """
    fields = ["shipment_job", *scope, *(extra or [])]
    return rollup.join(report_jobs(jobs).select(*fields), "shipment_job", "inner")


def top_charge_types(desc_rollup: DataFrame, jobs: DataFrame, k: int = 10,
                     scope: tuple[str, ...] = ()) -> DataFrame:
    """The k descriptions with the largest local total over the report's jobs (per ``scope``)."""
    per = (
        in_report(desc_rollup.where(F.col("description").isNotNull()), jobs, scope=scope)
        .groupBy(*scope, "description")
        .agg(C.sum0("local_total").cast(M4).alias("local_total"))
    )
    order = [F.col("local_total").desc(), F.col("description").asc()]
    if not scope:
        top = per.orderBy(*order).limit(k)
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "description", "local_total"
        )
    ranked = row_number_within(per, list(scope), order, "rank")
    return ranked.where(F.col("rank") <= k).select(*scope, F.col("rank").cast("int"), "description", "local_total")


def top_charge_types_by_currency(desc_rollup: DataFrame, jobs: DataFrame, k: int = 10) -> DataFrame:
    """Each top description split by currency; ``order`` is 0 for the smallest of the top list."""
    top = top_charge_types(desc_rollup, jobs, k)
    size = top.agg(F.count(F.lit(1))).scalar()
    ranked = top.select("description", (size - F.col("rank")).cast("int").alias("order"))
    lines = in_report(desc_rollup.where(F.col("currency").isNotNull()), jobs)
    # The top list holds at most k rows.
    return (
        lines.join(F.broadcast(ranked), "description", "inner")
        .groupBy("description", "currency", "order")
        .agg(C.sum0("local_total").cast(M4).alias("local_total"))
        .select("description", "currency", "order", "local_total")
    )


def month_currency_totals(cur_rollup: DataFrame, jobs: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Local total per (ETD month, currency) over report lines with an ETD and a currency."""
    rows = in_report(cur_rollup.where(F.col("currency").isNotNull()), jobs, ["etd"], scope).where(
        F.col("etd").isNotNull()
    )
    return rows.groupBy(*scope, C.month_start("etd").alias("month_start"), "currency").agg(
        F.sum("lines").alias("lines"), C.sum0("local_total").cast(M4).alias("local_total")
    )


def monthly_by_currency(cur_rollup: DataFrame, jobs: DataFrame, currencies: list[str] | None = None) -> DataFrame:
    """One row per ETD month, one column per currency (sorted), gaps 0, in date order.

    Currency codes are exact text, so 'AUD' and 'aud' are two columns, the second
    named 'aud_2', as column names can't differ in case alone.  The columns
    are built as conditional sums rather than a pivot, whose by-name resolution is
    case-insensitive.  The currency list is read once, like pivot values.
    """
    totals = month_currency_totals(cur_rollup, jobs)
    if currencies is None:
        currencies = sorted(r[0] for r in totals.select("currency").distinct().collect())
    zero = F.lit(0).cast(M4)
    cells = [
        F.coalesce(F.sum(F.when(F.col("currency") == F.lit(c), F.col("local_total"))), zero).cast(M4).alias(name)
        for c, name in zip(currencies, C.unique_names(currencies, ("month_start", "month")))
    ]
    keyed = totals.withColumn("month", F.date_format("month_start", "MMM yyyy"))
    if not cells:
        return keyed.select("month_start", "month").distinct()
    return keyed.groupBy("month_start", "month").agg(*cells)


def supplier_monthly_spend(cur_rollup: DataFrame, jobs: DataFrame) -> DataFrame:
    rows = in_report(cur_rollup.where(F.col("currency").isNotNull()), jobs, ["supplier_name", "etd"]).where(
        F.col("supplier_name").isNotNull() & F.col("etd").isNotNull()
    )
    return (
        rows.groupBy("supplier_name", C.month_start("etd").alias("month_start"), "currency")
        .agg(F.sum("lines").alias("lines"), C.sum0("local_total").cast(M4).alias("local_total"))
        .select(
            "supplier_name",
            "month_start",
            F.date_format("month_start", "MMM yyyy").alias("month"),
            "currency",
            "lines",
            "local_total",
        )
    )


def _section(df: DataFrame, no: int, name: str, label: str, measure, value: str, order: list,
             scope: tuple[str, ...]) -> DataFrame:
    body = df.select(
        "*",
        F.col(label).cast("string").alias("_label"),
        measure.alias("_measure"),
        F.col(value).cast(M4).alias("_value"),
    )
    ranked = row_number_within(body, list(scope), order, "_position")
    return ranked.select(
        *scope,
        F.lit(no).cast("int").alias("section_no"),
        F.lit(name).alias("section"),
        F.col("_position").cast("int").alias("position"),
        F.col("_label").alias("label"),
        F.col("_measure").alias("measure"),
        F.col("_value").alias("value"),
    )


def analysis_sections(jobs: DataFrame, cur_rollup: DataFrame, desc_rollup: DataFrame,
                      scope: tuple[str, ...] = (), scopes: DataFrame | None = None) -> DataFrame:
    """The five analysis sections stacked as (section_no, section, position, label, measure, value).

    With a ``scope`` (such as ``view_id``) every section is computed per scope value
    in the same pass, for the jobs each scope keeps; ``scopes`` lists all of them, so
    that one without jobs still has its metrics.
    """
    kpis = billing_kpis(jobs, scope, scopes).select(
        *scope,
        F.lit(1).cast("int").alias("section_no"),
        F.lit("kpis").alias("section"),
        "position",
        F.col("metric").alias("label"),
        F.lit("Value").alias("measure"),
        "value",
    )
    by_value = [F.col("local_total").desc()]
    supplier = _section(spend_by_supplier(jobs, scope), 2, "supplier", "supplier_name", F.lit(LOCAL_TOTAL_LABEL),
                        "local_total", [*by_value, F.col("supplier_name")], scope)
    totals = month_currency_totals(cur_rollup, jobs, scope)
    # Every month against every currency the scope's report lines hold.  The set of
    # currency codes per scope is small, so it is gathered per scope and each month
    # row is expanded over it.
    currencies = totals.groupBy(*scope).agg(F.collect_set("currency").alias("_currencies"))
    months = totals.select(*scope, "month_start").distinct()
    if scope:
        months = months.join(currencies, list(scope), "inner")
    else:
        months = months.withColumn("_currencies", currencies.select("_currencies").scalar())
    grid = months.select(*scope, "month_start", F.explode("_currencies").alias("currency"))
    grid = grid.join(
        totals.select(*scope, "month_start", "currency", "local_total"), [*scope, "month_start", "currency"], "left"
    ).select(
        *scope,
        F.date_format("month_start", "MMM yyyy").alias("month"),
        "currency",
        F.coalesce("local_total", F.lit(0)).cast(M4).alias("local_total"),
        "month_start",
    )
    monthly = _section(grid, 3, "monthly", "month", F.col("currency"), "local_total",
                       [F.col("month_start"), F.col("currency")], scope)
    top = top_charge_types(desc_rollup, jobs, 10, scope).select(
        *scope,
        F.lit(4).cast("int").alias("section_no"),
        F.lit("top10").alias("section"),
        F.col("rank").alias("position"),
        F.col("description").alias("label"),
        F.lit(LOCAL_TOTAL_LABEL).alias("measure"),
        F.col("local_total").cast(M4).alias("value"),
    )
    incoterm = _section(spend_by_incoterm(jobs, scope), 5, "incoterm", "incoterms", F.lit(LOCAL_TOTAL_LABEL),
                        "local_total", [*by_value, F.col("incoterms")], scope)
    return kpis.unionByName(supplier).unionByName(monthly).unionByName(top).unionByName(incoterm)


def repeated_charge_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column (NULL equal to NULL) that occur more than once."""
    cols = lines.columns
    return lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
