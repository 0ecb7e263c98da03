"""Source-side tables: landed export files and raw listing sheets.

Each function takes ``(spark, data_dir)`` and reads ``export_files``,
``listing_sheets`` or ``workbook_files`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoledger.sources import exports as X
from cargoledger.sources import sheets as S
from cargoledger.sources import tables
from cargoledger.sources import workbook as W


def billing_exports_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.ingest_exports(tables.export_files(spark, data_dir))


def rejected_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.rejected_export_files(tables.export_files(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.require_columns(tables.export_files(spark, data_dir))


def header_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.header_by_key(tables.listing_sheets(spark, data_dir))


def header_by_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.header_by_markers(tables.listing_sheets(spark, data_dir))


def detect_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.detect_key_column(tables.listing_sheets(spark, data_dir))


def promote_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.promote_header(tables.listing_sheets(spark, data_dir))


def normalize_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_shipments(tables.listing_sheets(spark, data_dir))


def normalize_container_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.normalize_container_shipments(tables.listing_sheets(spark, data_dir))


def listing_workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sheet rows of the landed listing workbooks of both layouts, told by their file names."""
    files = tables.read_table(spark, data_dir, "workbook_files")
    return W.sheet_rows(files.where(F.col("path").rlike("(^|/)(listing|breakdown)_[^/]*$")))
