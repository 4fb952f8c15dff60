"""Jobs over landed API pages: the replayed paged scan, record flattening
and encoding, run audits, loading runs into the raw table and the CSV day
archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions import array_to_literal, nested_to_json
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_COLUMNS
from civiclake.session import new_work_folder
from civiclake.sources import archive, pages
from civiclake.sources.tables import read_load_runs, read_permit_pages, read_permit_records
from civiclake.sources.warehouse import Warehouse


def paged_run_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages each run's paged scan reads, in order, and where it stops."""
    return pages.page_scan_report(read_permit_pages(spark, folder))


def flatten_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every landed page, nested fields kept typed."""
    flat = pages.flatten_pages(read_permit_pages(spark, folder))
    return flat.select(
        "page_id", "run_id", "position", "seq", "permitnumber", "issuedate", "projectvalue", "applicant",
        "propertyuse", "geo_point_2d",
    )


def array_literal_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Use lists of every landed record encoded as array-literal text."""
    flat = pages.flatten_pages(read_permit_pages(spark, folder))
    return flat.select(
        "page_id",
        "position",
        array_to_literal("propertyuse").alias("propertyuse"),
        array_to_literal("specificusecategory").alias("specificusecategory"),
    )


def location_json_job(spark: SparkSession, folder: str) -> DataFrame:
    """Location objects of every landed record serialised as JSON text."""
    flat = pages.flatten_pages(read_permit_pages(spark, folder))
    return flat.select(
        "page_id", "position", nested_to_json("geom").alias("geom"), nested_to_json("geo_point_2d").alias("geo_point_2d")
    )


def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    """First record of each permit number within each run (pages the scan
    reads before its final page), with how often the run carries it."""
    scan = pages.scanned_pages(read_permit_pages(spark, folder))
    records = pages.flatten_pages(scan.where(~F.col("is_final")))
    per_permit = Window.partitionBy("run_id", "permitnumber")
    counted = records.select("run_id", "permitnumber", "seq").withColumn(
        "n_seen", F.count(F.lit(1)).over(per_permit)
    )
    return pages.first_record_per_permit(counted).select("run_id", "permitnumber", "seq", "n_seen")


def empty_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose first page already ends the scan: empty days and runs
    failing on their first page; they must touch no sink."""
    scan = pages.scanned_pages(read_permit_pages(spark, folder))
    first = Window.partitionBy("run_id").orderBy("page_offset")
    first_pages = scan.withColumn("__n", F.row_number().over(first)).where((F.col("__n") == 1) & F.col("is_final"))
    runs = read_load_runs(spark, folder).select("run_id", "batch_id", "logical_day")
    return first_pages.join(runs, "run_id", "left").select(
        "run_id",
        "batch_id",
        "logical_day",
        F.when(F.col("http_status") == 200, F.lit("empty")).otherwise(F.lit("failed")).alias("reason"),
    )


def page_sequence_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of each run's pages: retries, the first gap in offsets, whether a
    final page arrived, and records repeated across pages."""
    landed = read_permit_pages(spark, folder)
    per_run = pages.with_record_count(landed).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("page_offset").alias("__offsets"),
        F.max(pages.is_final_page().cast("int")).cast("boolean").alias("has_final"),
        F.max("page_offset").alias("__max_offset"),
    )
    copies = Window.partitionBy("run_id", "page_offset").orderBy("fetched_at", "page_id")
    first_copies = landed.withColumn("__c", F.row_number().over(copies)).where(F.col("__c") == 1)
    # Smallest missing multiple of the page size: between two consecutive
    # landed offsets, the first multiple above the lower one, if it lies
    # below the upper one (and 0, if the first landed offset is above 0).
    ordered = Window.partitionBy("run_id").orderBy("page_offset")
    prev = F.lag("page_offset").over(ordered)
    step = pages.PAGE_SIZE
    candidate = F.when(prev.isNull(), F.lit(0)).otherwise((F.floor(prev / step) + 1) * step)
    gaps = (
        first_copies.withColumn("__cand", candidate.cast("long"))
        .where(F.col("__cand") < F.col("page_offset"))
        .groupBy("run_id")
        .agg(F.min("__cand").alias("first_gap"))
    )
    records = pages.flatten_pages(first_copies).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"),
        (F.count_distinct("permitnumber") + F.max(F.col("permitnumber").isNull().cast("int"))).alias("__distinct"),
    )
    return (
        per_run.join(gaps, "run_id", "left")
        .join(records, "run_id", "left")
        .select(
            "run_id",
            "n_pages",
            (F.col("n_pages") - F.col("__offsets")).alias("repeated_pages"),
            "first_gap",
            "has_final",
            F.coalesce(F.col("records"), F.lit(0)).alias("records"),
            F.coalesce(F.col("records") - F.col("__distinct"), F.lit(0)).alias("repeated_records"),
        )
    )


def resume_stopped_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batches with a stopped fetch attempt: where a restart resumes, and the
    later attempt that completed the day, if any."""
    runs = read_load_runs(spark, folder)
    stopped = runs.where(F.col("status") == "stopped")
    latest = Window.partitionBy("batch_id").orderBy(F.col("attempt").desc(), F.col("run_id").desc())
    last_stop = stopped.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1).select(
        "batch_id", "logical_day", F.col("run_id").alias("stopped_run_id"), F.col("attempt").alias("__stop_attempt")
    )
    landed = (
        read_permit_pages(spark, folder)
        .where(F.col("http_status") == 200)
        .groupBy("run_id")
        .agg(F.count_distinct("page_offset").alias("pages_landed"), F.max("page_offset").alias("__max"))
        .withColumnRenamed("run_id", "stopped_run_id")
    )
    later = runs.where(F.col("status").isin("fetched", "success", "skipped")).select(
        F.col("batch_id").alias("__b"), F.col("attempt").alias("__a"), F.col("run_id").alias("__rid")
    )
    resumed = (
        last_stop.join(later, (F.col("__b") == F.col("batch_id")) & (F.col("__a") > F.col("__stop_attempt")), "left")
        .groupBy("batch_id")
        .agg(F.min_by("__rid", F.struct("__a", "__rid")).alias("resumed_run_id"))
    )
    return (
        last_stop.join(landed, "stopped_run_id", "left")
        .join(resumed, "batch_id", "left")
        .select(
            "batch_id",
            "logical_day",
            "stopped_run_id",
            F.coalesce(F.col("pages_landed"), F.lit(0)).alias("pages_landed"),
            F.coalesce(F.col("__max") + pages.PAGE_SIZE, F.lit(0)).cast("long").alias("next_offset"),
            "resumed_run_id",
        )
    )


# --- loading runs -------------------------------------------------------------


def ingest_runs(wh: Warehouse, landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Load every loadable run of the landed pages into the warehouse's raw
    table, one batch per run (a batch loaded before is replaced, not
    doubled).  Returns the rows now stored for those batches."""
    batches = pages.batches_from_pages(landed, runs)
    wh.load_batches(batches)
    own = wh.spark.read.schema(BRONZE_SCHEMA).parquet(wh.bronze_path())
    return own.select(*BRONZE_COLUMNS)


def ingest_run_to_bronze_job(spark: SparkSession, folder: str) -> DataFrame:
    """Turn each fetch run's landed pages into one de-duplicated raw batch
    and append it to the raw table."""
    wh = Warehouse(spark, new_work_folder(spark, "ingest"), {"permit_records": read_permit_records(spark, folder)})
    return ingest_runs(wh, read_permit_pages(spark, folder), read_load_runs(spark, folder))


def archive_records(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the loadable runs as the archive stores them: not
    de-duplicated, nested fields encoded, with request_day, batch_id and seq."""
    return pages.encode_record(pages.loaded_records(landed, runs)).select("request_day", "batch_id", "seq", *SOURCE_COLUMNS)


def csv_daily_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write each fetched day's records as daily_<day>.csv and read the
    archive back, one row per record."""
    target = new_work_folder(spark, "archive")
    archive.write_day_archive(
        archive_records(read_permit_pages(spark, folder), read_load_runs(spark, folder)), target
    )
    return archive.read_day_archive(spark, target).select(
        "archive_file", "row_no", "permitnumber", "issuedate", "projectvalue", "applicant", "propertyuse", "geom"
    )


def restore_batches(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Raw batches rebuilt from the archived days alone: the first record of
    each permit number in each batch."""
    restored = archive.read_day_archive(spark, archive_folder).withColumnRenamed("_seq", "seq")
    kept = pages.first_record_per_permit(restored, run_key="_batch_id")
    return kept.select(*SOURCE_COLUMNS, "_batch_id", F.col("seq").alias("_seq"))


def archive_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the loadable runs as CSV, then rebuild the raw batches from the
    archive alone; equals loading the runs directly."""
    target = new_work_folder(spark, "archive")
    archive.write_day_archive(archive_records(read_permit_pages(spark, folder), read_load_runs(spark, folder)), target)
    return restore_batches(spark, target)


# --- DuckDB reference queries ------------------------------------------------

_SCAN_CTE = """
  scan as (
    select f.*, coalesce(f.page_offset = s.stop_at, false) as is_final from (
      select * exclude (rn),
             (http_status <> 200 or results is null or len(results) = 0) as fin
      from (select *, row_number() over (partition by run_id, page_offset order by fetched_at, page_id) as rn
            from permit_pages) where rn = 1
    ) f join (
      select run_id, min(case when http_status <> 200 or results is null or len(results) = 0 then page_offset end) as stop_at
      from (select *, row_number() over (partition by run_id, page_offset order by fetched_at, page_id) as rn
            from permit_pages) where rn = 1 group by run_id
    ) s using (run_id)
    where s.stop_at is null or f.page_offset <= s.stop_at
  )
"""

PAGED_RUN_SCAN_SQL = f"""
with {_SCAN_CTE}
select run_id, page_offset, page_id, http_status, cast(coalesce(len(results), 0) as int) as n_records, is_final
from scan
"""

FLATTEN_PAGES_SQL = """
select page_id, run_id, cast(position as int) as position, page_offset + position as seq,
       r.permitnumber, r.issuedate, r.projectvalue, r.applicant, r.propertyuse, r.geo_point_2d
from (select page_id, run_id, page_offset, unnest(results) as r, generate_subscripts(results, 1) - 1 as position
      from permit_pages)
"""

DEDUP_KEEP_FIRST_SQL = f"""
with {_SCAN_CTE},
recs as (
  select run_id, page_offset + pos as seq, r.permitnumber as permitnumber
  from (select run_id, page_offset, unnest(results) as r, generate_subscripts(results, 1) - 1 as pos
        from scan where not is_final)
)
select run_id, permitnumber, min(seq) as seq, count(*) as n_seen from recs group by run_id, permitnumber
"""

EMPTY_RUNS_SQL = f"""
with {_SCAN_CTE},
firsts as (select * from (select *, row_number() over (partition by run_id order by page_offset) as k from scan)
           where k = 1 and is_final)
select f.run_id, l.batch_id, l.logical_day, case when f.http_status = 200 then 'empty' else 'failed' end as reason
from firsts f left join load_runs l using (run_id)
"""

PAGE_SEQUENCE_CHECK_SQL = """
with pr as (
  select run_id, count(*) as n_pages, count(distinct page_offset) as d,
         bool_or(http_status <> 200 or results is null or len(results) = 0) as has_final, max(page_offset) as mx
  from permit_pages group by run_id
),
fc as (select * from (select *, row_number() over (partition by run_id, page_offset order by fetched_at, page_id) as rn
                      from permit_pages) where rn = 1),
gaps as (
  select g.run_id, min(g.m) as first_gap
  from (select run_id, unnest(range(0, mx, 100)) as m from pr) g
  where not exists (select 1 from fc where fc.run_id = g.run_id and fc.page_offset = g.m)
  group by g.run_id
),
rec as (
  select run_id, count(*) as records,
         count(distinct r.permitnumber) + max(case when r.permitnumber is null then 1 else 0 end) as dp
  from (select run_id, unnest(results) as r from fc) group by run_id
)
select pr.run_id, pr.n_pages, pr.n_pages - pr.d as repeated_pages, gaps.first_gap, pr.has_final,
       coalesce(rec.records, 0) as records, coalesce(rec.records - rec.dp, 0) as repeated_records
from pr left join gaps using (run_id) left join rec using (run_id)
"""

RESUME_STOPPED_RUNS_SQL = """
with st as (select * from (select *, row_number() over (partition by batch_id order by attempt desc, run_id desc) as k
                           from load_runs where status = 'stopped') where k = 1),
pl as (select run_id, count(distinct page_offset) as n, max(page_offset) as mx
       from permit_pages where http_status = 200 group by run_id)
select s.batch_id, s.logical_day, s.run_id as stopped_run_id, coalesce(pl.n, 0) as pages_landed,
       coalesce(pl.mx + 100, 0) as next_offset,
       (select l.run_id from load_runs l
        where l.batch_id = s.batch_id and l.attempt > s.attempt and l.status in ('fetched', 'success', 'skipped')
        order by l.attempt, l.run_id limit 1) as resumed_run_id
from st s left join pl on pl.run_id = s.run_id
"""
