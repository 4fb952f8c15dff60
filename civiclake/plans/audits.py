"""Audits and lineage over the raw table, the run log and the stored
warehouse: replays, revisions, source quality, run reconciliation, missing
and late loads, typing failures, and what the next load will add."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civiclake.functions import (
    clean_label,
    clean_party_name,
    dimension_label,
    is_blank,
    local_date,
    lookup_label,
    parse_date_text,
    parse_iso_date,
    previous_local_day,
    sorted_list_text,
    split_tokens,
)
from civiclake.operators import first_per_group, new_rows
from civiclake.plans import silver
from civiclake.plans import sqltext as _q
from civiclake.plans.build import QUARANTINE_TABLE, new_load_id, stored_label_seeds
from civiclake.plans.validation import cast_failures, quarantine, valid_rows
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_COLUMNS
from civiclake.session import new_work_folder
from civiclake.sources.tables import read_load_runs, read_permit_records, read_stored_labels, read_stored_permits
from civiclake.sources.warehouse import Warehouse

LABEL_COLUMNS = ("typeofwork", "permitcategory", "geolocalarea")


# --- raw-table lineage --------------------------------------------------------


def compact_bronze(bronze: DataFrame) -> DataFrame:
    """One row per stored record: replayed copies share (_batch_id, _seq) and
    are identical, so any copy serves."""
    return bronze.dropDuplicates(["_batch_id", "_seq"])


def bronze_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the raw table without whole-batch replays."""
    wh = Warehouse(spark, new_work_folder(spark, "compaction"))
    wh.load_batches(compact_bronze(read_permit_records(spark, folder)))
    return spark.read.schema(BRONZE_SCHEMA).parquet(wh.bronze_path()).select(*BRONZE_COLUMNS)


def duplicate_bronze_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batches appended more than once, with the extra rows each replay added."""
    per_record = (
        read_permit_records(spark, folder).groupBy("_batch_id", "_seq").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_record.groupBy("_batch_id")
        .agg(F.max("n").alias("copies"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("__distinct"))
        .where(F.col("copies") > 1)
        .select("_batch_id", "copies", "rows", (F.col("rows") - F.col("__distinct")).alias("extra_rows"))
    )


def permit_revision_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored revision of each permit with its validity interval over
    load batches."""
    records = compact_bronze(
        read_permit_records(spark, folder)
        .where(F.col("permitnumber").isNotNull())
        .select("permitnumber", "_batch_id", "_seq", "issuedate", "projectvalue")
    )
    w = Window.partitionBy("permitnumber").orderBy("_batch_id", "_seq")
    prev_value = F.lag("projectvalue").over(w)
    version = F.row_number().over(w)
    return records.select(
        "permitnumber",
        version.alias("version_no"),
        "_batch_id",
        "_seq",
        "issuedate",
        "projectvalue",
        F.lead("_batch_id").over(w).alias("next_batch_id"),
        F.lead("_batch_id").over(w).isNull().alias("is_current"),
        F.when(version == 1, F.lit(False)).otherwise(~F.col("projectvalue").eqNullSafe(prev_value)).alias(
            "value_changed"
        ),
    )


def applicant_address_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every address each cleaned applicant has used, with first and last
    batch.  Rows are first folded per raw spelling pair and permit, so the
    name cleaning runs once per distinct spelling."""
    folded = (
        read_permit_records(spark, folder)
        .groupBy("applicant", "applicantaddress", "permitnumber")
        .agg(F.min("_batch_id").alias("lo"), F.max("_batch_id").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    cleaned = folded.select(
        clean_party_name("applicant").alias("clean_name"),
        clean_label("applicantaddress").alias("address"),
        "permitnumber",
        "lo",
        "hi",
        "n",
    ).where((F.col("clean_name") != "") & (F.col("address") != ""))
    return cleaned.groupBy("clean_name", "address").agg(
        F.min("lo").alias("first_batch_id"),
        F.max("hi").alias("last_batch_id"),
        F.sum("n").alias("n_rows"),
        F.count_distinct("permitnumber").alias("n_permits"),
    )


def bronze_quality_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and blank values per load batch and source column, computed
    in one pass and then unpivoted."""
    bronze = read_permit_records(spark, folder)
    types = {f.name: f.dataType for f in bronze.schema.fields}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in SOURCE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if isinstance(types[c], StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"{c}__blank"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__blank"))
    wide = bronze.groupBy("_batch_id").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__blank").alias("n_blank"))
                for c in SOURCE_COLUMNS
            ]
        )
    )
    return wide.select("_batch_id", "n_rows", stacked.alias("s")).select(
        "_batch_id", "s.column_name", "n_rows", "s.n_null", "s.n_blank"
    )


# --- run log ------------------------------------------------------------------


def run_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each successful load against the raw table: records the run reported
    versus rows stored, and replays."""
    runs = read_load_runs(spark, folder).where(F.col("status") == "success")
    per_batch = runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("success_runs"),
        F.max_by("n_records", F.struct("triggered_at", "run_id")).alias("reported"),
    )
    stored = (
        read_permit_records(spark, folder)
        .groupBy("_batch_id")
        .agg(F.count(F.lit(1)).alias("stored_rows"), F.count_distinct("_seq").alias("distinct_rows"))
        .withColumnRenamed("_batch_id", "batch_id")
    )
    return per_batch.join(stored, "batch_id", "left").select(
        "batch_id",
        "success_runs",
        "reported",
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        (F.col("reported") == F.coalesce("distinct_rows", F.lit(0))).alias("matches"),
    )


def missing_load_days_job(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days without a successful or skipped load, with what was tried."""
    runs = read_load_runs(spark, folder).withColumn("day", parse_iso_date("logical_day")).where(F.col("day").isNotNull())
    span = runs.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    per_day = runs.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("triggered_at", "run_id")).alias("last_status"),
        F.max(F.col("status").isin("success", "skipped").cast("int")).alias("__done"),
    )
    return (
        calendar.join(per_day, "day", "left")
        .where(F.coalesce(F.col("__done"), F.lit(0)) == 0)
        .select("day", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")
    )


def late_arriving_batches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose first successful load came more than a day after their
    issue day, with the raw records they brought."""
    runs = read_load_runs(spark, folder).where(F.col("status") == "success")
    delay = F.datediff(local_date("triggered_at"), parse_iso_date("logical_day"))
    first_success = first_per_group(
        runs.withColumn("delay_days", delay), ["batch_id"], [F.col("triggered_at"), F.col("run_id")]
    ).where(F.col("delay_days") > 1)
    bronze = read_permit_records(spark, folder)
    brought = bronze.groupBy("_batch_id").agg(
        F.count_distinct("_seq").alias("records"),
        F.min(F.when(parse_iso_date("issuedate").isNotNull(), F.col("issuedate"))).alias("min_issuedate"),
    )
    return first_success.join(brought, F.col("batch_id") == F.col("_batch_id"), "left").select(
        "batch_id",
        "logical_day",
        F.col("delay_days").cast("int").alias("delay_days"),
        F.coalesce("records", F.lit(0)).alias("records"),
        "min_issuedate",
    )


def previous_local_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's target day (the previous local day at its trigger instant)
    and whether its logical day matches it."""
    runs = read_load_runs(spark, folder)
    prev = previous_local_day("triggered_at")
    return runs.select(
        "run_id",
        "triggered_at",
        local_date("triggered_at").alias("local_day"),
        prev.alias("previous_day"),
        (prev == F.col("logical_day")).alias("on_schedule"),
    )


# --- typing -------------------------------------------------------------------


def bronze_cast_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values the fact could not type: bad date text, invalid JSON."""
    return cast_failures(read_permit_records(spark, folder))


def invalid_record_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine of untypable rows and return it."""
    wh = Warehouse(spark, new_work_folder(spark, "quarantine"))
    wh.append(QUARANTINE_TABLE, quarantine(read_permit_records(spark, folder)), new_load_id())
    return wh.table(QUARANTINE_TABLE)


# --- cleaning views -----------------------------------------------------------


def _per_raw_value(bronze: DataFrame, columns) -> DataFrame:
    """(column_name, raw_value, n_rows) for several columns in one pass."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]))
    return (
        bronze.select(stacked.alias("s"))
        .select("s.column_name", "s.raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def label_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw label spelling cleans to its dimension label and to the
    label the fact looks up."""
    raw = _per_raw_value(read_permit_records(spark, folder), LABEL_COLUMNS)
    return raw.select(
        "column_name",
        "raw_value",
        dimension_label("raw_value").alias("label"),
        lookup_label("raw_value").alias("lookup_label"),
        "n_rows",
    )


def clean_party_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw applicant and contractor spelling cleans to the name the
    dimensions and the fact key on."""
    raw = _per_raw_value(read_permit_records(spark, folder), ("applicant", "buildingcontractor"))
    return raw.select(
        F.when(F.col("column_name") == "applicant", F.lit("applicant")).otherwise(F.lit("contractor")).alias("role"),
        F.col("raw_value").alias("raw_name"),
        F.when(F.col("column_name") == "applicant", silver.applicant_lookup_name("raw_value"))
        .otherwise(silver.contractor_lookup_name("raw_value"))
        .alias("clean_name"),
        "n_rows",
    )


def label_spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings feeding each cleaned label, and the most common one."""
    raw = _per_raw_value(read_permit_records(spark, folder), LABEL_COLUMNS).withColumn(
        "label", dimension_label("raw_value")
    )
    return raw.groupBy("column_name", "label").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n_rows").alias("n_rows"),
        F.min_by(
            "raw_value",
            F.struct(F.when(F.col("raw_value").isNull(), 1).otherwise(0), -F.col("n_rows"), F.col("raw_value")),
        ).alias("__top"),
        F.max(F.col("raw_value").isNotNull().cast("int")).alias("__named"),
    ).select(
        "column_name",
        "label",
        "spellings",
        "n_rows",
        F.when(F.col("__named") == 1, F.col("__top")).alias("top_spelling"),
    )


def property_use_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of both use lists of every raw row, one row per occurrence."""
    bronze = read_permit_records(spark, folder)
    lists = F.explode(
        F.array(
            F.struct(F.lit("propertyuse").alias("list_name"), F.col("propertyuse").alias("text")),
            F.struct(F.lit("specificusecategory").alias("list_name"), F.col("specificusecategory").alias("text")),
        )
    )
    per_list = bronze.select("_batch_id", "_seq", lists.alias("l")).select("_batch_id", "_seq", "l.list_name", "l.text")
    return per_list.select(
        "_batch_id", "_seq", "list_name", F.posexplode(split_tokens("text")).alias("position", "token")
    ).withColumn("position", (F.col("position") + 1).cast("int"))


# --- what the next load adds --------------------------------------------------


def new_permit_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits of the raw table the stored fact does not hold yet (a NULL
    number matches a stored NULL)."""
    per_permit = (
        read_permit_records(spark, folder)
        .groupBy("permitnumber")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_batch_id").alias("first_batch_id"))
    )
    stored = read_stored_permits(spark, folder).select(F.col("id_permit").alias("permitnumber"))
    return new_rows(per_permit, stored, ["permitnumber"], null_safe=True)


def new_dimension_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and tokens the next incremental run adds to the five stored
    label and token dimensions."""
    bronze = read_permit_records(spark, folder)
    seeds = stored_label_seeds(read_stored_labels(spark, folder))
    parts = []
    for table, (column, key, name) in silver.LABEL_DIMENSIONS.items():
        cand = silver.label_dimension(bronze, column, key)
        parts.append(new_rows(cand, seeds[table], ["description"], null_safe=False).select(
            F.lit(name).alias("dimension"), "description", F.col(key).alias("id")))
    for table, (column, key, name) in silver.TOKEN_DIMENSIONS.items():
        cand = silver.token_dimension(bronze, column, key)
        parts.append(new_rows(cand, seeds[table], ["description"], null_safe=False).select(
            F.lit(name).alias("dimension"), "description", F.col(key).alias("id")))
    return reduce(DataFrame.unionByName, parts)


def orphan_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact keys of work type, category and area that no stored label
    row of the same dimension resolves."""
    fact = read_stored_permits(spark, folder)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("dimension"), F.col(key).alias("key"))
                for _, (_, key, name) in silver.LABEL_DIMENSIONS.items()
            ]
        )
    )
    keys = fact.select(pairs.alias("p")).select("p.dimension", "p.key").where(F.col("key").isNotNull())
    counted = keys.groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("n_rows"))
    labels = read_stored_labels(spark, folder).select("dimension", F.col("id").alias("key"))
    return counted.join(labels, ["dimension", "key"], "left_anti")


def stale_stored_permits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored permits whose first-written version differs from the latest raw
    version (issue date or value, NULL-aware)."""
    current = silver.current_versions(read_permit_records(spark, folder)).where(
        F.col("permitnumber").isNotNull()
    ).select(
        F.col("permitnumber").alias("id_permit"),
        F.col("issue_date").alias("latest_issue_date"),
        F.col("projectvalue").alias("latest_value"),
    )
    stored = (
        read_stored_permits(spark, folder)
        .where(F.col("id_permit").isNotNull())
        .select("id_permit", F.col("issue_date").alias("stored_issue_date"), F.col("project_value").alias("stored_value"))
        .distinct()
    )
    joined = stored.join(current, "id_permit")
    differs = ~joined["stored_issue_date"].eqNullSafe(joined["latest_issue_date"]) | ~joined[
        "stored_value"
    ].eqNullSafe(joined["latest_value"])
    return joined.where(differs).select(
        "id_permit", "stored_issue_date", "latest_issue_date", "stored_value", "latest_value"
    )


def dimension_key_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Party-dimension keys held by several rows, which multiply fact rows,
    with the permits pointing at them."""
    bronze = read_permit_records(spark, folder)
    applicants = silver.applicant_dimension(bronze)
    contractors = silver.contractor_dimension(bronze)
    fact = silver.fact_table(bronze, applicants, contractors)

    def shared(dim: DataFrame, key: str, name: str, fact_key: str) -> DataFrame:
        keys = dim.groupBy(F.col(key).alias("key")).agg(
            F.first("description").alias("description"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("address").alias("n_addresses"),
        ).where(F.col("n_rows") > 1)
        permits = (
            fact.select(F.col(fact_key).alias("key"), "id_permit")
            .join(keys.select("key"), "key", "left_semi")
            .groupBy("key")
            .agg((F.count_distinct("id_permit") + F.max(F.col("id_permit").isNull().cast("int"))).alias("fact_permits"))
        )
        return keys.join(permits, "key", "left").select(
            F.lit(name).alias("dimension"),
            "key",
            "description",
            "n_rows",
            "n_addresses",
            F.coalesce("fact_permits", F.lit(0)).alias("fact_permits"),
        )

    return shared(applicants, "id_applicant", "applicant", "id_applicant").unionByName(
        shared(contractors, "id_building_contractor", "contractor", "id_building_contractor")
    )


def issue_day_filter_job(spark: SparkSession, folder: str, day: str | None = None) -> DataFrame:
    """Records issued on one day, as the fetch asks the source for them.  By
    default the latest valid issue day in the raw table.  The day is a
    literal predicate, so it reaches the Parquet scan as a pushed filter."""
    bronze = read_permit_records(spark, folder)
    if day is None:
        day = bronze.select(F.max(F.when(parse_iso_date("issuedate").isNotNull(), F.col("issuedate")))).first()[0]
    return bronze.where(F.col("issuedate") == F.lit(day)).select(
        "permitnumber", "issuedate", "projectvalue", "_batch_id", "_seq"
    )


def latest_permit_version_job(spark: SparkSession, folder: str) -> DataFrame:
    """The version of each permit the fact keeps, with how many versions and
    batches it has.  One aggregation: the chosen version is the minimum of an
    ordering key (undated first, then latest date, earliest load and
    position), computed with map-side partial aggregation."""
    typed = valid_rows(read_permit_records(spark, folder)).withColumn("issue_date", parse_date_text("issuedate"))
    order = F.struct(
        F.col("issue_date").isNotNull().cast("int"),
        -F.unix_date("issue_date"),
        F.col("_batch_id"),
        F.col("_seq"),
    )
    return typed.groupBy("permitnumber").agg(
        F.min_by(F.struct("_batch_id", "_seq", "issue_date"), order).alias("v"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("_batch_id").alias("distinct_batches"),
    ).select("permitnumber", "v._batch_id", "v._seq", "v.issue_date", "versions", "distinct_batches")


def best_applicant_record_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned applicant name, the record whose address the dimension keeps."""
    return silver.best_applicant_records(read_permit_records(spark, folder))


def best_contractor_record_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw contractor spelling, the record whose address the dimension keeps."""
    best = silver.best_contractor_records(read_permit_records(spark, folder))
    return best.select(
        F.col("buildingcontractor").alias("raw_name"),
        "_batch_id",
        "_seq",
        F.col("buildingcontractoraddress").alias("raw_address"),
    )


def ordered_use_lists_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each permit's property-use and use-category tokens (all versions,
    distinct) folded into sorted ', '-joined texts, in one aggregation."""
    bronze = read_permit_records(spark, folder).where(F.col("permitnumber").isNotNull())
    tagged = F.explode(
        F.array(
            F.struct(F.lit(0).alias("list"), F.col("propertyuse").alias("text")),
            F.struct(F.lit(1).alias("list"), F.col("specificusecategory").alias("text")),
        )
    )
    pairs = (
        bronze.select("permitnumber", tagged.alias("t"))
        .select("permitnumber", "t.list", F.explode(split_tokens("t.text")).alias("token"))
        .distinct()
    )
    tokens = pairs.withColumns(
        {
            "pu": F.when(F.col("list") == 0, F.col("token")),
            "uc": F.when(F.col("list") == 1, F.col("token")),
        }
    )
    return tokens.groupBy("permitnumber").agg(
        sorted_list_text("pu").alias("property_use"), sorted_list_text("uc").alias("use_category")
    )


# --- DuckDB reference queries ------------------------------------------------

BRONZE_COMPACTION_SQL = """
select * exclude (k) from (select *, row_number() over (partition by _batch_id, _seq) as k from permit_records) where k = 1
"""

DUPLICATE_BRONZE_ROWS_SQL = """
with c as (select _batch_id, _seq, count(*) as n from permit_records group by 1, 2)
select _batch_id, max(n) as copies, cast(sum(n) as bigint) as rows, cast(sum(n) - count(*) as bigint) as extra_rows
from c group by 1 having max(n) > 1
"""

PERMIT_REVISION_HISTORY_SQL = """
with d as (select * exclude (k) from (
  select permitnumber, _batch_id, _seq, issuedate, projectvalue,
         row_number() over (partition by _batch_id, _seq) as k
  from permit_records where permitnumber is not null) where k = 1)
select permitnumber, cast(row_number() over w as int) as version_no, _batch_id, _seq, issuedate, projectvalue,
       lead(_batch_id) over w as next_batch_id, lead(_batch_id) over w is null as is_current,
       case when row_number() over w = 1 then false
            else projectvalue is distinct from lag(projectvalue) over w end as value_changed
from d window w as (partition by permitnumber order by _batch_id, _seq)
"""

APPLICANT_ADDRESS_HISTORY_SQL = f"""
select n as clean_name, a as address, min(_batch_id) as first_batch_id, max(_batch_id) as last_batch_id,
       count(*) as n_rows, count(distinct permitnumber) as n_permits
from (select {_q.party_name('applicant')} as n, {_q.clean_label('applicantaddress')} as a, _batch_id, permitnumber
      from permit_records)
where n is not null and n <> '' and a is not null and a <> ''
group by 1, 2
"""

_NUMERIC_SOURCE = {"permitelapseddays", "projectvalue"}
BRONZE_QUALITY_PROFILE_SQL = "\nunion all\n".join(
    f"""select _batch_id, '{c}' as column_name, count(*) as n_rows, count(*) - count({c}) as n_null,
       {'cast(0 as bigint)' if c in _NUMERIC_SOURCE else f"cast(count(*) filter (where trim({c}, ' ') = '') as bigint)"} as n_blank
from permit_records group by _batch_id"""
    for c in SOURCE_COLUMNS
)

RUN_RECONCILIATION_SQL = """
with s as (
  select batch_id, count(*) as success_runs,
         first(n_records order by triggered_at desc, run_id desc) as reported
  from load_runs where status = 'success' group by 1
),
b as (select _batch_id as batch_id, count(*) as stored_rows, count(distinct _seq) as distinct_rows
      from permit_records group by 1)
select s.batch_id, success_runs, reported, coalesce(stored_rows, 0) as stored_rows,
       coalesce(distinct_rows, 0) as distinct_rows, reported = coalesce(distinct_rows, 0) as matches
from s left join b using (batch_id)
"""

MISSING_LOAD_DAYS_SQL = """
with r as (select *, cast(logical_day as date) as d from load_runs),
cal as (select cast(unnest(generate_series((select min(d) from r), (select max(d) from r), interval 1 day)) as date) as day),
pd as (select d, count(*) as attempts, first(status order by triggered_at desc, run_id desc) as last_status,
              bool_or(status in ('success', 'skipped')) as done
       from r group by d)
select cal.day, coalesce(pd.attempts, 0) as attempts, pd.last_status
from cal left join pd on pd.d = cal.day where not coalesce(pd.done, false)
"""

LATE_ARRIVING_BATCHES_SQL = f"""
with s as (select *, row_number() over (partition by batch_id order by triggered_at, run_id) as k
           from load_runs where status = 'success'),
f as (select batch_id, logical_day,
             cast(cast(timezone('America/Vancouver', triggered_at) as date) - cast(logical_day as date) as int) as delay_days
      from s where k = 1),
b as (select _batch_id, count(distinct _seq) as records,
             min(case when {_q.parse_iso('issuedate')} is not null then issuedate end) as min_issuedate
      from permit_records group by 1)
select f.batch_id, f.logical_day, f.delay_days, coalesce(b.records, 0) as records, b.min_issuedate
from f left join b on b._batch_id = f.batch_id where f.delay_days > 1
"""

PREVIOUS_LOCAL_DAY_SQL = """
select run_id, triggered_at, cast(timezone('America/Vancouver', triggered_at) as date) as local_day,
       strftime(cast(timezone('America/Vancouver', triggered_at) as date) - 1, '%Y-%m-%d') as previous_day,
       strftime(cast(timezone('America/Vancouver', triggered_at) as date) - 1, '%Y-%m-%d') = logical_day as on_schedule
from load_runs
"""


def _bad(c: str) -> str:
    return f"not {_q.valid_date(c)}" if c in ("permitnumbercreateddate", "issuedate") else f"not {_q.valid_json(c)}"


_CHECKED = ["geo_point_2d", "geom", "issuedate", "permitnumbercreateddate"]

BRONZE_CAST_CHECK_SQL = "select distinct * from (\n" + "\nunion all\n".join(
    f"select _batch_id, _seq, '{c}' as column_name, {c} as raw_value from permit_records where {_bad(c)}" for c in _CHECKED
) + "\n)"

INVALID_RECORD_QUARANTINE_SQL = f"""
select _batch_id, _seq, permitnumber, reasons from (
  select _batch_id, _seq, permitnumber,
         list_filter([{', '.join(f"case when {_bad(c)} then '{c}' end" for c in _CHECKED)}], lambda x: x is not null) as reasons,
         row_number() over (partition by _batch_id, _seq) as k
  from permit_records
) where k = 1 and len(reasons) > 0
"""

LABEL_CLEANING_SQL = "\nunion all\n".join(
    f"""select '{c}' as column_name, {c} as raw_value, {_q.dim_label(c)} as label, {_q.lookup_label(c)} as lookup_label,
       count(*) as n_rows from permit_records group by {c}"""
    for c in LABEL_COLUMNS
)

CLEAN_PARTY_NAMES_SQL = f"""
select 'applicant' as role, applicant as raw_name,
       case when {_q.party_name('applicant')} is null or {_q.party_name('applicant')} = '' then 'Unknown'
            else {_q.party_name('applicant')} end as clean_name,
       count(*) as n_rows
from permit_records group by applicant
union all
select 'contractor', buildingcontractor, {_q.lookup_label('buildingcontractor')}, count(*)
from permit_records group by buildingcontractor
"""

LABEL_SPELLING_VARIANTS_SQL = (
    "with raw as (\n"
    + "\nunion all\n".join(
        f"select '{c}' as column_name, {c} as raw_value, count(*) as n from permit_records group by {c}" for c in LABEL_COLUMNS
    )
    + f"""
)
select column_name, label, count(*) as spellings, cast(sum(n) as bigint) as n_rows,
       first(raw_value order by n desc, raw_value) filter (where raw_value is not null) as top_spelling
from (select *, {_q.dim_label('raw_value')} as label from raw)
group by column_name, label
"""
)

PROPERTY_USE_TOKENS_SQL = f"""
select _batch_id, _seq, list_name, cast(pos as int) as position, token from (
  select _batch_id, _seq, 'propertyuse' as list_name, unnest({_q.tokens('propertyuse')}) as token,
         generate_subscripts({_q.tokens('propertyuse')}, 1) as pos from permit_records
  union all
  select _batch_id, _seq, 'specificusecategory', unnest({_q.tokens('specificusecategory')}),
         generate_subscripts({_q.tokens('specificusecategory')}, 1) from permit_records
)
"""

NEW_PERMIT_KEYS_SQL = """
select permitnumber, count(*) as n_rows, min(_batch_id) as first_batch_id
from permit_records p
where not exists (select 1 from stored_permits s where s.id_permit is not distinct from p.permitnumber)
group by permitnumber
"""

NEW_DIMENSION_LABELS_SQL = "\nunion all\n".join(
    [
        f"""select '{name}' as dimension, description, md5(description) as id
from (select distinct {_q.dim_label(col)} as description from permit_records) c
where not exists (select 1 from stored_labels l where l.dimension = '{name}' and l.description = c.description)"""
        for col, name in (("typeofwork", "work_type"), ("permitcategory", "permit_category"), ("geolocalarea", "geo_local_area"))
    ]
    + [
        f"""select '{name}' as dimension, description, md5(description) as id
from (select distinct unnest({_q.tokens(col)}) as description from permit_records) c
where not exists (select 1 from stored_labels l where l.dimension = '{name}' and l.description = c.description)"""
        for col, name in (("propertyuse", "property_use"), ("specificusecategory", "use_category"))
    ]
)

ORPHAN_FOREIGN_KEYS_SQL = """
select dimension, key, count(*) as n_rows from (
  select 'work_type' as dimension, id_work_type as key from stored_permits
  union all select 'permit_category', id_permit_category from stored_permits
  union all select 'geo_local_area', id_geo_local_area from stored_permits
) k
where key is not null
  and not exists (select 1 from stored_labels l where l.dimension = k.dimension and l.id = k.key)
group by 1, 2
"""

STALE_STORED_PERMITS_SQL = f"""
with cur as ({_q.current_permits()}),
s as (select distinct id_permit, issue_date, project_value from stored_permits where id_permit is not null)
select s.id_permit, s.issue_date as stored_issue_date, c.issue_date as latest_issue_date,
       s.project_value as stored_value, c.projectvalue as latest_value
from s join cur c on c.permitnumber = s.id_permit
where s.issue_date is distinct from c.issue_date or s.project_value is distinct from c.projectvalue
"""

ISSUE_DAY_FILTER_SQL = f"""
select permitnumber, issuedate, projectvalue, _batch_id, _seq from permit_records
where issuedate = (select max(issuedate) from permit_records where {_q.parse_iso('issuedate')} is not null)
"""

LATEST_PERMIT_VERSION_SQL = f"""
with v as (select *, {_q.parse_date('issuedate')} as d from permit_records where {_q.valid_row()}),
r as (select *, row_number() over (partition by permitnumber order by d desc nulls first, _batch_id, _seq) as k,
             count(*) over (partition by permitnumber) as versions
      from v),
b as (select permitnumber, count(distinct _batch_id) as distinct_batches from v group by 1)
select r.permitnumber, r._batch_id, r._seq, r.d as issue_date, r.versions, b.distinct_batches
from r join b on b.permitnumber is not distinct from r.permitnumber where r.k = 1
"""

BEST_CONTRACTOR_RECORD_SQL = """
select buildingcontractor as raw_name, _batch_id, _seq, buildingcontractoraddress as raw_address from (
  select *, row_number() over (partition by buildingcontractor
           order by case when buildingcontractoraddress is not null and trim(buildingcontractoraddress, ' ') <> '' then 0 else 1 end,
                    issuedate desc nulls first, _batch_id, _seq) as k
  from permit_records) where k = 1
"""

ORDERED_USE_LISTS_SQL = f"""
with p as (
  select distinct permitnumber, 0 as l, unnest({_q.tokens('propertyuse')}) as t from permit_records where permitnumber is not null
  union
  select distinct permitnumber, 1, unnest({_q.tokens('specificusecategory')}) from permit_records where permitnumber is not null
)
select permitnumber,
       string_agg(t, ', ' order by lower(t), t desc) filter (where l = 0) as property_use,
       string_agg(t, ', ' order by lower(t), t desc) filter (where l = 1) as use_category
from p group by permitnumber
"""
