"""Reading the input tables of a data folder (one Parquet dataset each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.schemas import PAGE_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_permit_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw appended permit table."""
    return read_table(spark, folder, "permit_records")


def read_permit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed API pages, read with the declared nested page schema."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{folder.rstrip('/')}/permit_pages.parquet")


def read_load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")


def read_stored_permits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_permits")


def read_stored_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_labels")
