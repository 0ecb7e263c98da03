"""A stored shipment dimension, upserted batch by batch as listing files arrive.

The table holds the earliest listing row, by (source_file, source_row), of each shipment job.  A
batch adds its own first rows as a piece of a ``PieceStore``; the first of a job's stored rows is the one that
counts, so nothing is looked up or rewritten for a batch.  Replaying one changes nothing, a batch that
fails leaves the table as it was, and after every file the table equals the first-row-per-job
listing whatever the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoledger.operators import listing as L
from cargoledger.sources.pieces import PieceStore


def upsert_listing_batch(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    """Merge raw billing-report listing rows into the stored one-row-per-job table."""
    store = PieceStore(spark, table_dir)
    rows = L.first_shipments(batch)
    store.add("shipments", rows)
    store.fold("shipments", rows.schema, lambda stored: L.keep_first(stored, "shipment_job"))
    store.commit(store.step + 1)


def read_dimension(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.keep_first(PieceStore(spark, table_dir).table("shipments"), "shipment_job")
