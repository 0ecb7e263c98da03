"""Report filters: facet choices and saved views applied to the report's jobs.

A saved view holds lists of allowed suppliers, ports, Incoterms, modes and ETD
months.  Rather than testing every view against every job, each job is
unpivoted into (facet, value) attributes and each view into the (facet, value)
pairs it allows; an equi-join finds the matches and a job is kept when it matches
every facet the view filters on.  Views that filter nothing keep every report job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.functions import columns as C
from cargoledger.operators.billing_report import M4, report_jobs

FACETS = ("supplier_name", "loading_port", "destination_port", "incoterms", "mode")

# View list column -> job field it restricts.
VIEW_FILTERS = {
    "suppliers": "supplier_name",
    "loading_ports": "loading_port",
    "destination_ports": "destination_port",
    "incoterms": "incoterms",
    "modes": "mode",
    "months": "_month",
}

_ALL = "*"


def billed_shipments(first: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed shipments with at least one charge line (exact job match)."""
    billed = lines.select(F.col("job").alias("shipment_job")).where(F.col("shipment_job").isNotNull()).distinct()
    return first.join(billed, "shipment_job", "left_semi").select("shipment_job", *FACETS)


def facet_values(billed: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each filter column among billed shipments."""
    stack = ", ".join(f"'{f}', {f}" for f in FACETS)
    return (
        billed.selectExpr(f"stack({len(FACETS)}, {stack}) AS (facet, value)")
        .where(F.col("value").isNotNull())
        .distinct()
    )


def _applying(views: DataFrame) -> DataFrame:
    """Each view with the number of filters that apply (non-NULL, non-empty lists)."""
    n = sum(
        (F.when(F.coalesce(F.size(F.col(v)), F.lit(0)) > 0, 1).otherwise(0) for v in VIEW_FILTERS),
        F.lit(0),
    )
    return views.select("view_id", n.alias("_filters"))


def cross_filter(views: DataFrame, jobs: DataFrame) -> DataFrame:
    """(view_id, shipment_job) for every report job each saved view keeps."""
    kept_jobs = report_jobs(jobs).withColumn("_month", C.month_label("etd"))
    attrs = kept_jobs.select(
        "shipment_job",
        F.explode(
            F.array(
                *[F.struct(F.lit(v).alias("facet"), F.col(f).alias("value")) for v, f in VIEW_FILTERS.items()],
                F.struct(F.lit(_ALL).alias("facet"), F.lit(_ALL).alias("value")),
            )
        ).alias("_a"),
    ).select("shipment_job", F.col("_a.facet").alias("facet"), F.col("_a.value").alias("value"))
    attrs = attrs.where(F.col("value").isNotNull())

    counted = _applying(views)
    allowed = views.select(
        "view_id",
        F.explode(
            F.array(*[F.struct(F.lit(v).alias("facet"), F.col(v).alias("values")) for v in VIEW_FILTERS])
        ).alias("_f"),
    ).select("view_id", F.col("_f.facet").alias("facet"), F.explode(F.array_distinct("_f.values")).alias("value"))
    # A view that filters nothing allows the catch-all attribute every job carries.
    catch_all = counted.where(F.col("_filters") == 0).select(
        "view_id", F.lit(_ALL).alias("facet"), F.lit(_ALL).alias("value")
    )
    allowed = allowed.where(F.col("value").isNotNull()).unionByName(catch_all)

    hits = (
        attrs.join(allowed, ["facet", "value"], "inner")
        .groupBy("view_id", "shipment_job")
        .agg(F.count(F.lit(1)).alias("_hits"))
    )
    return (
        hits.join(counted, "view_id", "inner")
        .where((F.col("_hits") == F.col("_filters")) | (F.col("_filters") == 0))
        .select("view_id", "shipment_job")
    )


def view_supplier_summary(kept: DataFrame, jobs: DataFrame) -> DataFrame:
    """The supplier summary of each view, over its kept jobs only."""
    rows = kept.join(jobs, "shipment_job", "inner").where(F.col("supplier_name").isNotNull())
    return rows.groupBy("view_id", "supplier_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("lines").alias("charge_lines"),
        C.sum0("local_total").cast(M4).alias("local_total"),
        F.sum("container_count").cast("bigint").alias("container_count"),
    )


def report_totals(views: DataFrame, kept: DataFrame, jobs: DataFrame) -> DataFrame:
    """Control totals per view: kept jobs out of all, rows per table, containers and money."""
    all_jobs = report_jobs(jobs).agg(F.count(F.lit(1))).scalar()
    per_view = (
        kept.join(jobs, "shipment_job", "inner")
        .groupBy("view_id")
        .agg(
            F.count(F.lit(1)).alias("kept_jobs"),
            F.sum("lines").alias("detail_lines"),
            F.sum("container_count").alias("containers"),
            F.sum("aud").alias("aud"),
            F.sum("usd").alias("usd"),
            F.sum("local_total").alias("local_total"),
        )
    )
    z = F.lit(0)
    return views.select("view_id").join(per_view, "view_id", "left").select(
        "view_id",
        F.coalesce("kept_jobs", z).cast("bigint").alias("kept_jobs"),
        all_jobs.cast("bigint").alias("all_jobs"),
        F.coalesce("kept_jobs", z).cast("bigint").alias("listing_rows"),
        F.coalesce("detail_lines", z).cast("bigint").alias("detail_lines"),
        F.coalesce("containers", z).cast("bigint").alias("containers"),
        F.coalesce("aud", z).cast(M4).alias("aud"),
        F.coalesce("usd", z).cast(M4).alias("usd"),
        F.coalesce("local_total", z).cast(M4).alias("local_total"),
    )


def adhoc_view(spark: SparkSession, suppliers=None, loading_ports=None, destination_ports=None, incoterms=None,
               modes=None, months=None) -> DataFrame:
    """A one-row table of views (view_id 0) holding these filter lists; an empty or missing list filters nothing."""
    lists = [suppliers, loading_ports, destination_ports, incoterms, modes, months]
    return spark.createDataFrame(
        [(0, *[list(v) if v else None for v in lists])],
        "view_id bigint, " + ", ".join(f"{name} array<string>" for name in VIEW_FILTERS),
    )


def facet_filter(jobs: DataFrame, **lists) -> DataFrame:
    """The report's jobs that pass the filter lists of :func:`adhoc_view`.

    The same rules as a saved view: exact text, a NULL field fails an applying
    filter, months are labels such as 'Mar 2024'.
    """
    kept = cross_filter(adhoc_view(jobs.sparkSession, **lists), jobs).select("shipment_job")
    return report_jobs(jobs).join(kept, "shipment_job", "left_semi")
