"""Shipment listings: key filters, typing, first-row-wins de-duplication.

Two listings feed the reports.  The billing-report listing keys rows on
``shipment_job`` exactly as typed; the container-breakdown listing keys rows on a
trimmed ``job`` that must look like one letter and six or more digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoledger.functions import columns as C

SHIPMENT_COLUMNS = (
    "source_file",
    "source_row",
    "shipment_job",
    "supplier_name",
    "order_reference",
    "incoterms",
    "mode",
    "loading_port",
    "destination_port",
    "booking_ref",
    "vessel_voyage",
    "container_count",
    "containers",
    "etd",
    "eta",
    "atd",
    "ata",
)

SHIPMENT_SUMMARY_COLUMNS = (
    "shipment_job",
    "supplier_name",
    "loading_port",
    "destination_port",
    "order_reference",
    "incoterms",
    "containers",
    "container_count",
    "mode",
    "vessel_voyage",
    "booking_ref",
    "etd",
    "eta",
    "atd",
    "ata",
)

CONTAINER_SHIPMENT_COLUMNS = (
    "job",
    "source_file",
    "source_row",
    "container_list",
    "consignor",
    "origin",
    "destination",
    "discharge_port",
    "vessel",
    "shipping_line",
    "mode",
    "incoterms",
    "etd",
    "eta",
    "ata",
    "container_count",
    "teu",
    "weight",
    "entry_ref",
    "order_reference",
)


def keep_first(df: DataFrame, key: str, order: tuple[str, ...] = ("source_file", "source_row")) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` tuple, columns unchanged.

    Written as ``min(struct(order..., rest...))`` per key, which Spark evaluates
    with a map-side partial aggregate, so a key listed millions of times is
    reduced before the shuffle.  The winner depends only on the data, never on
    partitioning.  NULL keys drop.
    """
    rest = [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(packed).alias("_first"))
        .select(*[F.col(f"_first.{c}").alias(c) for c in df.columns])
    )


# ---------------------------------------------------------------- billing listing


def filter_key_prefix(listing: DataFrame) -> DataFrame:
    """Listing rows whose untrimmed key starts with 1-3 letters and a digit."""
    return listing.where(C.loose_job_key("shipment_job")).select("source_file", "source_row", "shipment_job")


def type_shipment_rows(rows: DataFrame) -> DataFrame:
    """Type a billing-report listing: four lenient dates and an integer container count."""
    return rows.select(
        "source_file",
        "source_row",
        "shipment_job",
        "supplier_name",
        "order_reference",
        "incoterms",
        "mode",
        "loading_port",
        "destination_port",
        "booking_ref",
        "vessel_voyage",
        C.truncated_count("container_count").alias("container_count"),
        "containers",
        *[C.lenient_timestamp(c).alias(c) for c in ("etd", "eta", "atd", "ata")],
    )


def shipment_listing_clean(listing: DataFrame) -> DataFrame:
    """Shipment rows of the billing-report listing, typed; footers and blanks drop."""
    return type_shipment_rows(listing.where(C.loose_job_key("shipment_job")))


def first_shipments(listing: DataFrame) -> DataFrame:
    """The first clean listing row of each shipment job: the listing the report joins to."""
    return keep_first(shipment_listing_clean(listing), "shipment_job")


def shipment_summary(first: DataFrame) -> DataFrame:
    """The fifteen shipment columns the report shows."""
    return first.select(*SHIPMENT_SUMMARY_COLUMNS)


def duplicate_listing_jobs(listing: DataFrame) -> DataFrame:
    """Jobs listed more than once, with the row that wins."""
    clean = shipment_listing_clean(listing)
    return (
        clean.groupBy("shipment_job")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.min(F.struct("source_file", "source_row")).alias("_first"),
        )
        .where(F.col("listed") >= 2)
        .select(
            "shipment_job",
            "listed",
            F.col("_first.source_file").alias("first_source_file"),
            F.col("_first.source_row").alias("first_source_row"),
        )
    )


# -------------------------------------------------------------- breakdown listing


def filter_key_strict(listing: DataFrame) -> DataFrame:
    """Breakdown rows whose trimmed job is one letter and 6+ digits; job stored trimmed."""
    return (
        listing.select("source_file", "source_row", C.strict_job_key("job").alias("job"))
        .where(F.col("job").isNotNull())
    )


def type_container_rows(rows: DataFrame) -> DataFrame:
    """Type a breakdown listing whose ``job`` is already the trimmed key."""
    return rows.select(
        "job",
        "source_file",
        "source_row",
        "container_list",
        "consignor",
        "origin",
        "destination",
        "discharge_port",
        "vessel",
        "shipping_line",
        "mode",
        "incoterms",
        *[C.lenient_timestamp(c).alias(c) for c in ("etd", "eta", "ata")],
        *[C.plain_double(c).alias(c) for c in ("container_count", "teu", "weight")],
        *[c for c in ("entry_ref", "order_reference") if c in rows.columns],
    )


def container_shipments(listing: DataFrame) -> DataFrame:
    """One typed row per breakdown job, the first by (source_file, source_row)."""
    keyed = listing.withColumn("job", C.strict_job_key("job")).where(F.col("job").isNotNull())
    return keep_first(type_container_rows(keyed), "job")


def unparsed_listing_dates(shipment_listing: DataFrame, container_listing: DataFrame) -> DataFrame:
    """Per listing and date column: cells holding text that is no usable date, and blanks."""

    def counts(rows: DataFrame, listing: str, cols: tuple[str, ...]) -> DataFrame:
        aggs = []
        for c in cols:
            aggs.append(F.sum(F.when(C.is_unparsed_date(c), 1).otherwise(0)).cast("bigint").alias(f"u_{c}"))
            aggs.append(
                F.sum(F.when(F.col(c).isNull() | (C.strip(c) == ""), 1).otherwise(0)).cast("bigint").alias(f"b_{c}")
            )
        one = rows.agg(*aggs)
        stack = ", ".join(f"'{c}', coalesce(u_{c}, 0L), coalesce(b_{c}, 0L)" for c in cols)
        return one.selectExpr(
            f"'{listing}' AS listing", f"stack({len(cols)}, {stack}) AS (date_column, unparsed, blank)"
        )

    ship = shipment_listing.where(C.loose_job_key("shipment_job"))
    cont = container_listing.where(C.strict_job_key("job").isNotNull())
    return counts(ship, "shipment_listing", ("etd", "eta", "atd", "ata")).unionByName(
        counts(cont, "container_listing", ("etd", "eta", "ata"))
    )
