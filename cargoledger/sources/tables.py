"""Readers for the stored freight tables (Parquet, one folder or file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FREIGHT_TABLES = (
    "charge_lines",
    "shipment_listing",
    "container_listing",
    "listing_sheets",
    "export_files",
    "report_views",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "charge_lines")


def shipment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_listing")


def container_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "container_listing")


def listing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_sheets")


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_views")
