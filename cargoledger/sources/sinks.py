"""Report sinks: named tables written in order under the report's column headers.

A bundle is an ordered list of (position, table name, DataFrame).  Each table is
written as its own Parquet (or CSV) folder, renamed to the headers readers of
the report expect, and counted back from what was written, so the manifest
states exactly what a reader will find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cargoledger import config
from cargoledger.functions.columns import unique_names
from cargoledger.session import table_exists

_CONTEXT_HEADERS = {
    "consignor": "Consignor",
    "origin": "Origin",
    "destination": "Destination",
    "discharge_port": "Discharge Port",
    "vessel": "Vessel",
    "shipping_line": "Shipping Line",
    "mode": "Mode",
    "incoterms": "Incoterms",
    "etd": "ETD",
    "eta": "ETA",
}

# Column name -> report header, per kind of table.
REPORT_HEADERS: dict[str, dict[str, str]] = {
    "billing_detail": {
        "shipment_job": "Shipment Job",
        "order_reference": "Order Reference",
        "supplier_name": "Supplier Name",
        "loading_port": "Loading Port",
        "destination_port": "Destination Port",
        "incoterms": "Incoterms",
        "containers": "Containers",
        "description": "Description",
        "currency": "Currency",
        "amount": "Amount",
        "tax": "Tax",
        "total": "Total",
        "local_total": "Local Total",
        "exchange_rate": "Exchange Rate",
        "source_file": "Source File",
        "source_row": "Source Row",
    },
    "shipment_summary": {
        "shipment_job": "Shipment Job",
        "supplier_name": "Supplier Name",
        "loading_port": "Loading Port",
        "destination_port": "Destination Port",
        "order_reference": "Order Reference",
        "incoterms": "Incoterms",
        "containers": "Containers",
        "container_count": "Container Count",
        "mode": "Mode",
        "vessel_voyage": "Vessel / Voyage",
        "booking_ref": "Booking Ref",
        "etd": "ETD",
        "eta": "ETA",
        "atd": "ATD",
        "ata": "ATA",
    },
    "billing_summary": {
        "shipment_job": "Shipment Job",
        "supplier_name": "Supplier Name",
        "loading_port": "Loading Port",
        "destination_port": "Destination Port",
        "order_reference": "Order Reference",
        "incoterms": "Incoterms",
        "containers": "Containers",
        "aud": config.BASE_CURRENCY,
        "usd": config.SECONDARY_CURRENCY,
        "local_total": f"Local Total ({config.BASE_CURRENCY})",
    },
    "supplier_summary": {
        "supplier_name": "Supplier Name",
        "shipments": "Shipments",
        "charge_lines": "Charge_Lines",
        "local_total": f"Local_Total_{config.BASE_CURRENCY}",
        "container_count": "Container Count",
    },
    "analysis": {
        "section_no": "Section No",
        "section": "Section",
        "position": "Position",
        "label": "Label",
        "measure": "Measure",
        "value": "Value",
    },
    "kpis": {"position": "Position", "metric": "Metric", "value": "Value"},
    "charge_detail": {
        "job": "Job",
        "container": "Container",
        "container_size": "Container Size",
        "position": "Position",
        "charge_code": "Charge Code",
        "description": "Description",
        "currency": "Currency",
        "containers_on_job": "Containers on Job",
        "line_total_ex_tax": "Line Total (ex tax)",
        "allocated_amount": "Allocated Amount",
        "allocated_tax": "Allocated Tax",
        "allocated_total": "Allocated Total",
        "allocated_local_amount": "Allocated Local Amount",
        "allocated_local_total": "Allocated Local Total",
        **_CONTEXT_HEADERS,
        "charge_date": "Charge Date",
        "source_file": "Source File",
        "source_row": "Source Row",
    },
    "container_matrix": {"job": "Job", "container": "Container", "container_size": "Container Size", "total": "TOTAL"},
    "container_summary": {
        "job": "Job",
        "container": "Container",
        "container_size": "Container Size",
        "charge_lines": "Charge_Lines",
        "charge_codes": "Charge_Codes",
        "total_ex_tax": "Total_ex_Tax",
        "total_inc_tax": "Total_inc_Tax",
        **_CONTEXT_HEADERS,
    },
    "job_cost_summary": {
        "job": "Job",
        "containers": "Containers",
        "charge_lines": "Charge_Lines",
        "total_ex_tax": "Total_ex_Tax",
        "total_inc_tax": "Total_inc_Tax",
        "cost_per_container": "Cost_per_Container",
        **_CONTEXT_HEADERS,
        "container_count": "Container Count",
        "teu": "TEU",
        "ata": "ATA",
        "entry_ref": "Entry Ref",
        "order_reference": "Order Reference",
    },
    "charge_code_summary": {
        "charge_code": "Charge Code",
        "shipments": "Shipments",
        "containers": "Containers",
        "charge_lines": "Charge_Lines",
        "total_ex_tax": "Total_ex_Tax",
        "avg_per_container": "Avg_per_Container",
        "share_of_spend_pct": "Share_of_Spend_%",
    },
    "spend_summary": {
        "consignor": "Consignor",
        "origin": "Origin",
        "destination": "Destination",
        "month_start": "Month Start",
        "month": "Month",
        "shipments": "Shipments",
        "containers": "Containers",
        "total_ex_tax": "Total_ex_Tax",
        "avg_per_container": "Avg_per_Container",
    },
    "charge_lines": {**{v: k for k, v in config.BILLING_COLUMNS.items()}, "source_file": "Source File",
                     "source_row": "Source Row"},
}


def with_headers(df: DataFrame, kind: str) -> DataFrame:
    """Rename columns to the report's headers; unmapped columns keep their names."""
    mapping = REPORT_HEADERS[kind]
    if kind == "container_matrix":
        codes = [c for c in df.columns if c.startswith("code_")]
        taken = tuple(mapping.get(c, c) for c in df.columns if c not in codes)
        mapping = {**mapping, **dict(zip(codes, unique_names([c[len("code_"):] for c in codes], taken)))}
    return df.withColumnsRenamed({c: mapping[c] for c in df.columns if c in mapping})


def from_headers(df: DataFrame, kind: str) -> DataFrame:
    """Inverse of :func:`with_headers`: a written table back under its column names."""
    mapping = {v: k for k, v in REPORT_HEADERS[kind].items()}
    return df.withColumnsRenamed({c: mapping[c] for c in df.columns if c in mapping})


@dataclass
class BundleTable:
    position: int
    name: str
    frame: DataFrame
    kind: str


MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def slug(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def table_path(out_dir: str, position: int, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{position:02d}_{slug(name)}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write one table (replacing what was there) and return the row count read back."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
        return df.sparkSession.read.option("header", "true").csv(path).count()
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).count()


@contextmanager
def open_parts(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task write the files of up to ``most`` partitions of a table side by side.

    Otherwise it sorts its rows by partition first, which goes to disk when they are many.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder to ``target`` on the same file system; False if there is no such folder or ``target`` exists."""
    if not table_exists(spark, source) or table_exists(spark, target):
        return False
    old, new = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (source, target))
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(new.getParent())
    return files.rename(old, new)


def left_out(df: DataFrame, path: str) -> bool:
    """Is there nothing to write?  If an earlier run left rows at ``path``, the empty table then takes their place."""
    if not df.isEmpty():
        return False
    if table_exists(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
    return True


def write_bundle(spark: SparkSession, tables: list[BundleTable], out_dir: str, fmt: str = "parquet",
                 skip_empty: bool = False, written: list[tuple[int, str, int]] | None = None) -> DataFrame:
    """Write the tables in position order and return (and store) the manifest.

    With ``skip_empty`` each table is cached while it is tested for rows and then
    written, so it is computed once.  ``written`` lists tables the caller already
    wrote, as (position, name, rows), to include in the manifest.
    """
    entries = list(written or [])
    for t in sorted(tables, key=lambda t: t.position):
        frame = t.frame
        if skip_empty:
            frame = frame.persist()
            if left_out(with_headers(frame, t.kind), table_path(out_dir, t.position, t.name)):
                frame.unpersist()
                continue
        rows = write_table(with_headers(frame, t.kind), table_path(out_dir, t.position, t.name), fmt)
        if skip_empty:
            frame.unpersist()
        entries.append((t.position, t.name, rows))
    entries.sort()
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/_manifest")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/_manifest")
