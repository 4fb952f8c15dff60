"""Model runs over a warehouse: full and incremental builds of the ten
silver tables, the quarantine of untypable rows and the summary view.

Every run is insert-only: a candidate row is written only when its natural
key is not stored yet, so re-running a load adds nothing and stored rows are
never changed (the first stored version of a permit wins).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.operators import first_turn_per_key, new_rows
from civiclake.plans import silver
from civiclake.plans import sqltext as _q
from civiclake.plans.table_tests import table_tests
from civiclake.plans.validation import quarantine
from civiclake.schemas import FACT_SCHEMA
from civiclake.session import new_work_folder, run_concurrently
from civiclake.sources.pages import batches_from_pages
from civiclake.sources.tables import read_load_runs, read_permit_pages, read_permit_records, read_stored_labels, read_stored_permits
from civiclake.sources.warehouse import Warehouse

SUMMARY_VIEW = "monthly_permits_summary"
QUARANTINE_TABLE = "quarantine_permit_records"


def new_load_id() -> str:
    """A fresh load id; it starts with a letter so the load folder's name is
    always read back as text."""
    return "load" + uuid.uuid4().hex[:16]


# A load whose candidates hold at most this many keys per table probes the
# stored table with them instead of shuffling it (see new_rows).
PROBE_MAX_KEYS = 1_000_000


def build_silver(
    wh: Warehouse, bronze: DataFrame, load_id: str | list[str], mode: str = silver.FAITHFUL, probe_stored: bool = False
) -> dict[str, str]:
    """Add the new rows of all ten silver tables for one load, or for several as if they
    ran one after another.

    For several, load_id lists them in order, and bronze has a column turn, the place of
    a row's load in that list.  As loads never change stored rows, a key belongs to the
    first load that has it, with that load's own rows.

    The tables are independent except that the fact's party lookups must see
    the party dimensions after this load's additions, so those two are
    written first and the fact right after them, while the other
    dimensions, the bridges and the quarantine are written concurrently.
    With probe_stored (loads of a few new batches), stored tables are probed
    with the candidate keys instead of being shuffled.  Returns table ->
    folder of the rows this load wrote.
    """
    by = [] if isinstance(load_id, str) else ["turn"]
    candidates = silver.dimension_candidates(bronze, mode, by)
    probe = PROBE_MAX_KEYS if probe_stored else None

    def write_new(table: str):
        def action() -> str:
            stored = wh.table(table, exclude_load=load_id)
            rows = candidates[table]
            if stored is not None:
                rows = new_rows(rows, stored, silver.NATURAL_KEYS[table], null_safe=False, probe_max_keys=probe)
            return wh.append(table, first_turn_per_key(rows, silver.NATURAL_KEYS[table]) if by else rows, load_id)

        return action

    def write_quarantine() -> str:
        rows = quarantine(bronze, by)
        stored = wh.table(QUARANTINE_TABLE, exclude_load=load_id)
        if stored is not None:
            rows = new_rows(rows, stored, ["_batch_id", "_seq"], null_safe=False, probe_max_keys=probe)
        return wh.append(QUARANTINE_TABLE, first_turn_per_key(rows, ["_batch_id", "_seq"]) if by else rows, load_id)

    def write_fact() -> str:
        stored_fact = wh.table("fact_building_permits", FACT_SCHEMA, exclude_load=load_id)
        stored_ids = None if stored_fact is None else stored_fact.select("id_permit")
        fact = silver.fact_candidates(silver.current_versions(bronze, stored_ids, probe, by), mode, by)
        fact = silver.resolve_party_keys(
            fact, wh.table("dim_applicant"), wh.table("dim_building_contractors"), probe, by
        )
        return wh.append("fact_building_permits", fact, load_id)

    # Party dimensions first: the fact looks names up in them after this
    # load's additions.  Everything else runs alongside.
    party = list(silver.PARTY_DIMENSIONS)
    others = [t for t in silver.DIMENSION_TABLES + list(silver.BRIDGES) if t not in party]

    def party_then_fact() -> list[str]:
        paths = run_concurrently([write_new(t) for t in party])
        return paths + [write_fact()]

    results = run_concurrently([party_then_fact] + [write_new(t) for t in others] + [write_quarantine])
    written = dict(zip(party + ["fact_building_permits"], results[0]))
    written.update(zip(others, results[1 : 1 + len(others)]))
    return written


def register_views(wh: Warehouse, view: str = SUMMARY_VIEW) -> None:
    """Register the monthly summary, and each silver table under its own name,
    as views of this session.

    The views are SQL over the table folders, so each query of one reads the
    tables as they are then, later loads included: once per warehouse is enough.
    The tables' names stand for the warehouse published last; each summary
    keeps its own warehouse.
    """
    tables = {t: wh.table_sql(t, silver.TABLE_COLUMNS[t]) for t in silver.SILVER_TABLES}
    run_concurrently([lambda t=t, q=q: wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {t} AS {q}") for t, q in tables.items()])
    tables = {t: tables[t] for t in silver.SUMMARY_TABLES}
    wh.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {silver.monthly_summary_sql(tables)}")
    wh.published = True


def publish_summary(wh: Warehouse, view: str = SUMMARY_VIEW) -> DataFrame:
    """register_views, and the summary as it is read through its view."""
    register_views(wh, view)
    return wh.spark.table(view)


def publish_warehouse(wh: Warehouse, tables_in: str = "silver", summary_in: str = "gold") -> None:
    """Publish the ten silver tables and the monthly summary under lasting SQL names.

    The names are views in two schemas of the session's catalog; with a metastore they
    outlive the session and serve other ones.  They show every later load without being
    published again.  Tables that begin with rows of another system can't be published
    this way, as those rows are known to this session only.
    """
    seeded = sorted(set(wh.seeds) & set(silver.SILVER_TABLES))
    if seeded:
        raise ValueError(f"tables with rows from outside the warehouse can't be published: {', '.join(seeded)}")
    for schema in (tables_in, summary_in):
        wh.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for table in silver.SILVER_TABLES:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {tables_in}.{table} AS {wh.table_sql(table, silver.TABLE_COLUMNS[table])}")
    named = {t: f"SELECT * FROM {tables_in}.{t}" for t in silver.SUMMARY_TABLES}
    wh.spark.sql(f"CREATE OR REPLACE VIEW {summary_in}.{SUMMARY_VIEW} AS {silver.monthly_summary_sql(named)}")
    wh.published = True


def stored_label_seeds(labels: DataFrame) -> dict[str, DataFrame]:
    """Split stored label rows into the five label and token dimensions."""
    seeds = {}
    dims = {**silver.LABEL_DIMENSIONS, **silver.TOKEN_DIMENSIONS}
    for table, (_, key, name) in dims.items():
        seeds[table] = labels.where(F.col("dimension") == name).select(F.col("id").alias(key), "description")
    return seeds


def full_build_warehouse(spark: SparkSession, folder: str, mode: str = silver.FAITHFUL) -> tuple[Warehouse, str]:
    """First build of every silver table from the raw table of `folder`."""
    wh = Warehouse(spark, new_work_folder(spark, "full-build"), {"permit_records": read_permit_records(spark, folder)})
    load_id = new_load_id()
    build_silver(wh, wh.bronze(), load_id, mode)
    wh.mark_modelled(load_id)
    return wh, load_id


def incremental_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse holding the stored state of `folder`: the raw table, the
    stored fact and the stored label and token dimensions."""
    seeds = {
        "permit_records": read_permit_records(spark, folder),
        "fact_building_permits": read_stored_permits(spark, folder).select(*[f.name for f in FACT_SCHEMA.fields]),
        **stored_label_seeds(read_stored_labels(spark, folder)),
    }
    return Warehouse(spark, new_work_folder(spark, "warehouse"), seeds)


# --- jobs over a data folder ------------------------------------------------


def _build_one(table: str, spark: SparkSession, folder: str) -> DataFrame:
    """Build and store one dimension or bridge, returning its stored rows."""
    bronze = read_permit_records(spark, folder)
    wh = Warehouse(spark, new_work_folder(spark, table))
    if table in silver.LABEL_DIMENSIONS:
        column, key, _ = silver.LABEL_DIMENSIONS[table]
        rows = silver.label_dimension(bronze, column, key)
    elif table in silver.TOKEN_DIMENSIONS:
        column, key, _ = silver.TOKEN_DIMENSIONS[table]
        rows = silver.token_dimension(bronze, column, key)
    elif table in silver.BRIDGES:
        column, key = silver.BRIDGES[table]
        rows = silver.bridge(bronze, column, key)
    elif table == "dim_applicant":
        rows = silver.applicant_dimension(bronze)
    else:
        rows = silver.contractor_dimension(bronze)
    wh.append(table, rows, new_load_id())
    return wh.table(table)


def dim_work_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned work-type labels (blank as Unknown) with their MD5 keys, over every raw row."""
    return _build_one("dim_work_type", spark, folder)


def dim_permit_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned permit-category labels (blank as Unknown) with their MD5 keys, over every raw row."""
    return _build_one("dim_permit_category", spark, folder)


def dim_geo_local_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned local-area labels (blank as Unknown) with their MD5 keys, over every raw row."""
    return _build_one("dim_geo_local_area", spark, folder)


def dim_property_use_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed property-use tokens (case kept) with their MD5 keys, over every raw row."""
    return _build_one("dim_property_use", spark, folder)


def dim_use_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed use-category tokens (case kept) with their MD5 keys, over every raw row."""
    return _build_one("dim_use_category", spark, folder)


def dim_permits_property_use_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (permit, property-use token) pairs over every version of every permit, with pair keys."""
    return _build_one("dim_permits_property_use", spark, folder)


def dim_permits_use_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (permit, use-category token) pairs over every version of every permit, with pair keys."""
    return _build_one("dim_permits_use_category", spark, folder)


def dim_applicant_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned applicant name with the address of its best record (an address first, then the latest issue day)."""
    return _build_one("dim_applicant", spark, folder)


def dim_building_contractors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Title-cased contractor names with the address of the best record of each raw spelling."""
    return _build_one("dim_building_contractors", spark, folder)


def fact_building_permits_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest typable version of every permit with its five dimension
    keys (party dimensions and the quarantine of untypable rows are written
    alongside)."""
    bronze = read_permit_records(spark, folder)
    wh = Warehouse(spark, new_work_folder(spark, "fact"))
    load_id = new_load_id()
    run_concurrently(
        [
            lambda: wh.append("dim_applicant", silver.applicant_dimension(bronze), load_id),
            lambda: wh.append("dim_building_contractors", silver.contractor_dimension(bronze), load_id),
            lambda: wh.append(QUARANTINE_TABLE, quarantine(bronze), load_id),
        ]
    )
    fact = silver.fact_table(bronze, wh.table("dim_applicant"), wh.table("dim_building_contractors"))
    wh.append("fact_building_permits", fact, load_id)
    return wh.table("fact_building_permits", FACT_SCHEMA)


def monthly_permits_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits, total and mean value by month, work type, use lists and area: a full silver build, then the summary view over it."""
    wh, _ = full_build_warehouse(spark, folder)
    return publish_summary(wh)


def monthly_permits_summary_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary over a clean-mode full build: one 'Unknown'
    applicant, one row per contractor name, blank labels as 'Unknown' and use
    lists split as written, so no permit is counted twice."""
    wh, _ = full_build_warehouse(spark, folder, silver.CLEAN)
    return publish_summary(wh, view="monthly_permits_summary_clean")


def published_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits and value per issue month as the published summary shows them before and
    after loading all landed batches: a full build is published once, under names in the
    schemas silver and gold, and queried by name both times."""
    wh, _ = full_build_warehouse(spark, folder)
    publish_warehouse(wh)
    by_month = f"""
        SELECT issue_month, sum(issue_permits) AS permits, sum(total_project_value) AS value
        FROM gold.{SUMMARY_VIEW} GROUP BY issue_month"""
    before_path = f"{wh.root}/reports/before"
    spark.sql(by_month).write.parquet(before_path)  # the view will show other figures after the load
    batches = batches_from_pages(read_permit_pages(spark, folder), read_load_runs(spark, folder))
    wh.load_batches(batches)
    build_silver(wh, wh.bronze(), new_load_id())
    before, after = spark.read.parquet(before_path).alias("b"), spark.sql(by_month).alias("a")
    zero = F.lit(0).cast("long")
    return before.join(after, F.col("b.issue_month").eqNullSafe(F.col("a.issue_month")), "full_outer").select(
        F.coalesce("b.issue_month", "a.issue_month").alias("issue_month"),
        F.coalesce("b.permits", zero).alias("permits_before"),
        F.coalesce("a.permits", zero).alias("permits_after"),
        F.col("b.value").alias("value_before"),
        F.col("a.value").alias("value_after"),
    )


def silver_table_tests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test a full build's tables against their declared keys and references, as a check before analysts use them."""
    wh, _ = full_build_warehouse(spark, folder)
    return table_tests({t: wh.table(t) for t in silver.SILVER_TABLES})


def clean_mode_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every permit of a clean-mode full build with the names behind its keys: no key has
    two dimension rows and none is missing, so each permit is one row."""
    wh, _ = full_build_warehouse(spark, folder, silver.CLEAN)
    return silver.described_permits({t: wh.table(t) for t in silver.SILVER_TABLES})


def silver_full_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of all silver tables; one row per table with its row count."""
    wh, load_id = full_build_warehouse(spark, folder)
    register_views(wh)
    counts = run_concurrently([lambda t=t: wh.rows_in_load(t, load_id) for t in silver.SILVER_TABLES])
    return spark.createDataFrame(list(zip(silver.SILVER_TABLES, counts)), "table_name string, row_count long")


def silver_incremental_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental model run over the stored state; rows added per table."""
    wh = incremental_warehouse(spark, folder)
    load_id = new_load_id()
    build_silver(wh, wh.bronze(), load_id)
    register_views(wh)
    counts = run_concurrently([lambda t=t: wh.rows_in_load(t, load_id) for t in silver.SILVER_TABLES])
    return spark.createDataFrame(list(zip(silver.SILVER_TABLES, counts)), "table_name string, rows_added long")


# --- DuckDB reference queries (tests compare the jobs above with them) -----

def _label_dimension_sql(column: str, key: str) -> str:
    return f"""
    select {_q.md5('description')} as {key}, description
    from (select distinct {_q.dim_label(column)} as description from permit_records)
    """


def _token_dimension_sql(column: str, key: str) -> str:
    return f"""
    select {_q.md5('description')} as {key}, description
    from (select distinct unnest({_q.tokens(column)}) as description from permit_records)
    """


def _bridge_sql(column: str, key: str) -> str:
    return f"""
    select {_q.pair_key('id_permit', _q.md5('token'))} as id, id_permit, {_q.md5('token')} as {key}
    from (select distinct permitnumber as id_permit, unnest({_q.tokens(column)}) as token from permit_records)
    """


DIM_WORK_TYPE_SQL = _label_dimension_sql("typeofwork", "id_work_type")
DIM_PERMIT_CATEGORY_SQL = _label_dimension_sql("permitcategory", "id_permit_category")
DIM_GEO_LOCAL_AREA_SQL = _label_dimension_sql("geolocalarea", "id_geo_local_area")
DIM_PROPERTY_USE_SQL = _token_dimension_sql("propertyuse", "id_property_use")
DIM_USE_CATEGORY_SQL = _token_dimension_sql("specificusecategory", "id_use_category")
DIM_PERMITS_PROPERTY_USE_SQL = _bridge_sql("propertyuse", "id_property_use")
DIM_PERMITS_USE_CATEGORY_SQL = _bridge_sql("specificusecategory", "id_use_category")

DIM_BUILDING_CONTRACTORS_SQL = f"""
    select distinct {_q.md5('description')} as id_building_contractor, description, address from (
      select coalesce({_q.clean_label('buildingcontractor')}, 'Unknown') as description,
             coalesce({_q.clean_label('buildingcontractoraddress')}, 'Unknown') as address
      from (
        select buildingcontractor, buildingcontractoraddress,
          row_number() over (partition by buildingcontractor
            order by case when buildingcontractoraddress is not null and trim(buildingcontractoraddress, ' ') <> '' then 0 else 1 end,
                     issuedate desc nulls first, _batch_id, _seq) as rn
        from permit_records
      ) where rn = 1
    )
"""
