"""Landed API pages: replaying each fetch run's paged scan and turning its
records into raw rows.

A fetch run asks the source for one issue day, 100 records a page, in
increasing offsets, and stops at the first page that is empty or fails.
Pages are stored as they arrived, so a retried page appears twice and a
stopped run has no final page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions import array_to_literal, nested_to_json
from civiclake.operators import first_per_group
from civiclake.schemas import BRONZE_COLUMNS, LOCATION_COLUMNS, NESTED_TEXT_COLUMNS, SOURCE_COLUMNS

PAGE_SIZE = 100


def is_final_page() -> Column:
    """A page that ends the scan: failed, or without records (n_records)."""
    return (F.col("http_status") != 200) | (F.col("n_records") == 0)


def with_record_count(pages: DataFrame) -> DataFrame:
    """pages with n_records; a page without a results list has none."""
    return pages.withColumn("n_records", F.coalesce(F.array_size("results"), F.lit(0)))


def scanned_pages(pages: DataFrame) -> DataFrame:
    """The pages each run's scan reads, in offset order: the first-fetched
    copy of each offset (earliest fetched_at, then smallest page_id), up to
    and including the first final page.  Adds is_final and n_records.

    Pages are clustered by run once; both windows below reuse that
    partitioning, so the scan costs one shuffle.  Records are counted before
    it, so they are shuffled only for callers that go on to read them.
    """
    by_run = with_record_count(pages).repartition("run_id")
    copies = Window.partitionBy("run_id", "page_offset").orderBy("fetched_at", "page_id")
    first_copy = by_run.withColumn("__copy", F.row_number().over(copies)).where(F.col("__copy") == 1).drop("__copy")
    run = Window.partitionBy("run_id")
    with_stop = first_copy.withColumn(
        "__stop", F.min(F.when(is_final_page(), F.col("page_offset"))).over(run)
    )
    read = with_stop.where(F.col("__stop").isNull() | (F.col("page_offset") <= F.col("__stop")))
    return read.withColumns(
        {
            "is_final": F.coalesce(F.col("page_offset") == F.col("__stop"), F.lit(False)),
            "has_final": F.col("__stop").isNotNull(),
        }
    ).drop("__stop")


def page_scan_report(pages: DataFrame) -> DataFrame:
    """One row per page a run's scan reads."""
    return scanned_pages(pages).select("run_id", "page_offset", "page_id", "http_status", "n_records", "is_final")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every page (retried copies included), with its
    0-based position and seq = page_offset + position.  Record fields keep
    their nested types."""
    exploded = pages.select(
        "page_id", "run_id", "request_day", "page_offset", F.posexplode("results").alias("position", "r")
    )
    return exploded.select(
        "page_id",
        "run_id",
        "request_day",
        "page_offset",
        "position",
        (F.col("page_offset") + F.col("position")).alias("seq"),
        *[F.col(f"r.{c}").alias(c) for c in SOURCE_COLUMNS],
    )


def run_records(scan: DataFrame) -> DataFrame:
    """Records of each run whose scan reached a final page: everything before
    that page, in seq order (a failure after some pages gives the partial
    day).  Runs without a final page (stopped) give nothing.  Takes the
    output of scanned_pages."""
    return flatten_pages(scan.where(F.col("has_final") & ~F.col("is_final")))


def encode_record(records: DataFrame) -> DataFrame:
    """Nested fields as the raw table stores them: lists as array-literal
    text, locations as JSON text ('null' for a missing one)."""
    return records.withColumns(
        {**{c: array_to_literal(c) for c in NESTED_TEXT_COLUMNS}, **{c: nested_to_json(c) for c in LOCATION_COLUMNS}}
    )


def loadable_runs(scan: DataFrame, runs: DataFrame) -> DataFrame:
    """Per batch, the highest attempt whose scan brought records and then
    reached a final page: run_id, batch_id, attempt, logical_day, request_day.
    An attempt that fails at once thus leaves an earlier one in force.  Takes
    the output of scanned_pages and the load_runs table."""
    finished = (
        scan.where("has_final")
        .groupBy("run_id")
        .agg(F.max("request_day").alias("request_day"), F.bool_or(~F.col("is_final")).alias("__records"))
        .where("__records")
        .drop("__records")
    )
    attempts = finished.join(runs.select("run_id", "batch_id", "attempt", "logical_day"), "run_id")
    best = Window.partitionBy("batch_id").orderBy(F.col("attempt").desc(), F.col("run_id").desc())
    return attempts.withColumn("__r", F.row_number().over(best)).where(F.col("__r") == 1).drop("__r")


def loaded_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the loadable runs (not de-duplicated), with batch_id."""
    scan = scanned_pages(pages)
    chosen = loadable_runs(scan, runs).select("run_id", "batch_id")
    return run_records(scan).join(chosen, "run_id")


def first_record_per_permit(records: DataFrame, run_key: str = "run_id") -> DataFrame:
    """Keep the first record (smallest seq) of each permit number within a
    run; a NULL number is one value and numbers compare exactly."""
    return first_per_group(records, [run_key, "permitnumber"], [F.col("seq").asc()])


def to_bronze_rows(records: DataFrame) -> DataFrame:
    """Encode records (with batch_id and seq) as raw-table rows."""
    return encode_record(records).select(
        *SOURCE_COLUMNS, F.col("batch_id").alias("_batch_id"), F.col("seq").alias("_seq")
    ).select(*BRONZE_COLUMNS)


def batches_from_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Raw rows of every loadable run: the run's records, first record per
    permit number, nested fields encoded, _batch_id from the run and _seq =
    page_offset + position.  A run without records gives no rows."""
    return to_bronze_rows(first_record_per_permit(loaded_records(pages, runs)))
