"""Analytical reports over current permits (the version of each numbered
permit the fact keeps) and over the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions import (
    clean_label,
    clean_party_name,
    dimension_label,
    json_point,
    local_date,
    month_start,
    parse_date_text,
    parse_iso_date,
    split_tokens,
)
from civiclake.operators import top_k, top_k_per_group
from civiclake.operators.components import connected_components
from civiclake.plans import silver
from civiclake.plans import sqltext as _q
from civiclake.plans.validation import valid_rows
from civiclake.sources.tables import read_load_runs, read_permit_records

UNKNOWN = "Unknown"


def current_permits(bronze: DataFrame) -> DataFrame:
    """Current version of every numbered permit, with issue_year and
    issue_month."""
    return (
        silver.current_versions(bronze)
        .where(F.col("permitnumber").isNotNull())
        .withColumns({"issue_year": F.year("issue_date"), "issue_month": month_start("issue_date")})
    )


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_permits(read_permit_records(spark, folder))


def _named(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def _contractor() -> Column:
    return clean_label("buildingcontractor")


def _applicant() -> Column:
    return clean_party_name("applicant")


def issue_lag_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Days from creation to issue by issue year and work type: count, mean,
    exact lower median and maximum.

    The median comes from a per-group histogram of lag days (a bounded set of
    integers), so no group's values are ever gathered into one task.
    """
    lags = (
        _current(spark, folder)
        .withColumn("created", parse_date_text("permitnumbercreateddate"))
        .where(F.col("issue_date").isNotNull() & F.col("created").isNotNull())
        .select(
            F.col("issue_year").cast("int").alias("issue_year"),
            dimension_label("typeofwork").alias("work_type"),
            F.datediff("issue_date", "created").alias("lag"),
        )
    )
    keys = ["issue_year", "work_type"]
    hist = lags.groupBy(*keys, "lag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    cum = hist.withColumns({"cum": F.sum("n").over(w), "total": F.sum("n").over(total)})
    median = cum.where(F.col("cum") * 2 >= F.col("total")).groupBy(*keys).agg(F.min("lag").alias("median_lag"))
    stats = hist.groupBy(*keys).agg(
        F.sum("n").alias("permits"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("mean_lag"),
        F.max("lag").alias("max_lag"),
    )
    return stats.join(median, keys).select(
        *keys, "permits", "mean_lag", F.col("median_lag").cast("int"), F.col("max_lag").cast("int")
    )


def yearly_area_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits and value per issue year and local area, with the area's share
    of the year's permits."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull())
    per_area = cur.groupBy(F.col("issue_year").cast("int").alias("issue_year"), dimension_label("geolocalarea").alias("local_area")).agg(
        F.count(F.lit(1)).alias("permits"), F.sum("projectvalue").alias("total_value"), F.avg("projectvalue").alias("mean_value")
    )
    year = Window.partitionBy("issue_year")
    return per_area.withColumn("share", F.col("permits") / F.sum("permits").over(year))


def rolling_twelve_month_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value per local area with the trailing twelve-calendar-month
    total (months without permits count as zero)."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull())
    monthly = cur.groupBy(dimension_label("geolocalarea").alias("local_area"), "issue_month").agg(
        F.count(F.lit(1)).alias("month_permits"), F.coalesce(F.sum("projectvalue"), F.lit(0.0)).alias("month_value")
    )
    month_no = F.year("issue_month") * 12 + F.month("issue_month")
    w = Window.partitionBy("local_area").orderBy(month_no).rangeBetween(-11, 0)
    return monthly.withColumn("value_12m", F.sum("month_value").over(w))


def month_over_month_permits_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current permits per calendar month (empty months as zero) with the
    change from the previous month."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull())
    counts = cur.groupBy("issue_month").agg(F.count(F.lit(1)).alias("permits"))
    span = counts.agg(F.min("issue_month").alias("lo"), F.max("issue_month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("issue_month"))
    series = months.join(counts, "issue_month", "left").withColumn("permits", F.coalesce("permits", F.lit(0)))
    # The series has one row per month of the span, so ordering it in one
    # window is bounded by the number of months, not by the data.
    w = Window.orderBy("issue_month")
    prev = F.lag("permits").over(w)
    return series.select(
        "issue_month",
        "permits",
        (F.col("permits") - prev).alias("change"),
        F.when(prev != 0, (F.col("permits") - prev) / prev).alias("pct_change"),
    )


def top_contractors_by_value_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten contractors with the highest total project value per issue year."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull()).withColumn("contractor", _contractor())
    totals = cur.where(_named(F.col("contractor"))).groupBy(F.col("issue_year").cast("int").alias("issue_year"), "contractor").agg(
        F.coalesce(F.sum("projectvalue"), F.lit(0.0)).alias("total_value"), F.count(F.lit(1)).alias("permits")
    )
    ranked = top_k_per_group(totals, ["issue_year"], [F.col("total_value").desc(), F.col("contractor").asc()], 10)
    return ranked.select("issue_year", F.col("rank").cast("int"), "contractor", "total_value", "permits")


def top_applicants_by_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty applicants filing the most current permits."""
    cur = _current(spark, folder).withColumn("applicant", _applicant())
    totals = cur.where(_named(F.col("applicant")) & (F.col("applicant") != UNKNOWN)).groupBy("applicant").agg(
        F.count(F.lit(1)).alias("permits"), F.coalesce(F.sum("projectvalue"), F.lit(0.0)).alias("total_value")
    )
    ranked = top_k(totals, [F.col("permits").desc(), F.col("applicant").asc()], 20)
    return ranked.select(F.col("rank").cast("int"), "applicant", "permits", "total_value")


def _token_set(column: str) -> Column:
    """Sorted distinct non-empty tokens of a list column."""
    return F.array_sort(F.array_distinct(F.filter(split_tokens(column), lambda t: t != "")))


def property_use_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often two property uses occur together on a current permit.

    Permits are first counted per distinct token set (most permits share a
    handful of sets), and pairs are expanded once per set, not per permit.
    """
    sets = (
        _current(spark, folder)
        .select(_token_set("propertyuse").alias("tokens"))
        .where(F.size("tokens") >= 2)
        .groupBy("tokens")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("tokens") - 1),
            lambda i: F.transform(
                F.slice("tokens", i + 1, F.size("tokens")),
                lambda b: F.struct(F.element_at("tokens", i).alias("token_a"), b.alias("token_b")),
            ),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"), "n")
        .groupBy("p.token_a", "p.token_b")
        .agg(F.sum("n").alias("permits"))
    )


def contractor_monthly_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each contractor's permits and value per issue month."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull()).withColumn("contractor", _contractor())
    return cur.where(_named(F.col("contractor"))).groupBy("contractor", "issue_month").agg(
        F.count(F.lit(1)).alias("permits"), F.sum("projectvalue").alias("total_value")
    )


def applicant_contractor_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which applicants work with which contractors, and how often."""
    cur = _current(spark, folder).withColumns({"applicant": _applicant(), "contractor": _contractor()})
    ok = (
        _named(F.col("applicant"))
        & (F.col("applicant") != UNKNOWN)
        & _named(F.col("contractor"))
        & (F.col("contractor") != UNKNOWN)
    )
    return cur.where(ok).groupBy("applicant", "contractor").agg(
        F.count(F.lit(1)).alias("permits"), F.min("issue_date").alias("first_issue")
    )


def use_category_yearly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current permits per specific use category and issue year."""
    cur = _current(spark, folder).where(F.col("issue_date").isNotNull())
    tokens = cur.select(F.col("issue_year").cast("int").alias("issue_year"), F.explode(_token_set("specificusecategory")).alias("use_category"))
    return tokens.groupBy("issue_year", "use_category").agg(F.count(F.lit(1)).alias("permits"))


def high_value_permits_per_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-value current permits in each local area."""
    cur = _current(spark, folder).where(F.col("projectvalue").isNotNull()).withColumn(
        "local_area", dimension_label("geolocalarea")
    )
    ranked = top_k_per_group(cur, ["local_area"], [F.col("projectvalue").desc(), F.col("permitnumber").asc()], 5)
    return ranked.select(
        "local_area", F.col("rank").cast("int"), "permitnumber", F.col("projectvalue").alias("project_value")
    )


def permit_point_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permit density and value on a 0.01-degree grid of the stored points."""
    points = _current(spark, folder).withColumn("__p", json_point("geo_point_2d")).where("__p is not null")
    cell = {name: F.floor(F.col(f"__p.{axis}") * 100).cast("long").alias(name) for name, axis in (("cell_x", "lon"), ("cell_y", "lat"))}
    return points.groupBy(*cell.values()).agg(F.count(F.lit(1)).alias("permits"), F.sum("projectvalue").alias("total_value"))


def description_terms(text: Column | str) -> Column:
    """The distinct lower-case words of a text and the pairs of words that follow each other.
    Words are runs of letters and decimal digits, accents kept."""
    words = F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def term_trends(permits: DataFrame) -> DataFrame:
    """(issue_year, term, permits, share): how many of a year's permits mention each term."""
    dated = permits.where(F.col("issue_date").isNotNull()).select(F.year("issue_date").alias("issue_year"), "projectdescription")
    found = dated.select("issue_year", F.explode(description_terms("projectdescription")).alias("term"))
    counted = found.groupBy("issue_year", "term").agg(F.count("*").alias("permits"))
    years = dated.groupBy("issue_year").agg(F.count("*").alias("__all"))
    return counted.join(years, "issue_year").select("issue_year", "term", "permits", (F.col("permits") / F.col("__all")).alias("share"))


def description_term_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits per issue year that mention each word or two-word phrase, to follow what people build."""
    return term_trends(current_permits(read_permit_records(spark, folder)))


def load_months(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """(_batch_id, load_month) of every raw batch: the local month of its first successful
    load, or of its issue day if the run log has none."""
    loaded = runs.where(F.col("status") == "success").groupBy("batch_id").agg(F.min("triggered_at").alias("__at"))
    issued = F.try_to_date(F.floor(F.col("_batch_id") / 1000).cast("string"), "yyyyMMdd")
    return bronze.select("_batch_id").distinct().join(loaded, F.col("_batch_id") == F.col("batch_id"), "left").select(
        "_batch_id", month_start(F.coalesce(local_date("__at"), issued)).alias("load_month")
    )


def summary_vintages(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """(as_of, issue_month, permits, total_value): the figures of each issue month as they
    stood after each month of loads.

    The best version that each load month brings of a permit is found first.  The one in
    force changes only where a month brings a better one, so every choice holds for a span
    of months.  Choices are added up by issue month and span before months are listed, so
    permits are never repeated for each month.
    """
    months = load_months(bronze, runs)
    # Undated versions count as latest; ties go to the earliest load and position.
    order = F.struct(
        F.col("issue_date").isNotNull().alias("dated"), (-F.unix_date("issue_date")).alias("day"), "_batch_id", "_seq", month_start("issue_date").alias("issue_month"), "projectvalue"
    )
    typed = valid_rows(bronze).where("permitnumber is not null").withColumn("issue_date", parse_date_text("issuedate"))
    monthly = typed.join(months, "_batch_id").groupBy("permitnumber", "load_month").agg(F.min(order).alias("best"))
    by_month = Window.partitionBy("permitnumber").orderBy("load_month")
    spans = monthly.select(
        F.min("best").over(by_month).alias("best"), F.col("load_month").alias("first"), F.lead("load_month").over(by_month).alias("until")
    )
    added = spans.where("best.dated").groupBy("best.issue_month", "first", "until").agg(F.count("*").alias("permits"), F.sum("best.projectvalue").alias("value"))
    as_of = months.select(F.col("load_month").alias("as_of")).distinct()
    held = (F.col("as_of") >= F.col("first")) & (F.col("until").isNull() | (F.col("as_of") < F.col("until")))
    return added.join(F.broadcast(as_of), held).groupBy("as_of", "issue_month").agg(F.sum("permits").alias("permits"), F.sum("value").alias("total_value"))


def summary_vintages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each issue month's permits and value as they stood after each month of loads."""
    return summary_vintages(read_permit_records(spark, folder), read_load_runs(spark, folder))


def approx_distinct_applicants_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct applicants per issue month (a HyperLogLog++
    sketch per month, merged map-side), with the exact row count."""
    bronze = read_permit_records(spark, folder).withColumn("__d", parse_iso_date("issuedate"))
    rows = bronze.where(F.col("__d").isNotNull()).select(month_start("__d").alias("issue_month"), _applicant().alias("name"))
    return rows.groupBy("issue_month").agg(
        F.approx_count_distinct(F.when(_named(F.col("name")), F.col("name")), rsd=0.01).alias("applicants"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_value_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of project value per work
    type (Greenwald-Khanna summaries, rank error about 0.1%)."""
    cur = _current(spark, folder).where(F.col("projectvalue").isNotNull())
    q = F.percentile_approx("projectvalue", [0.5, 0.9, 0.99], 1000)
    return (
        cur.groupBy(dimension_label("typeofwork").alias("work_type"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("work_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_contractors_job(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Contractors on at least `support` of all raw rows, with row counts.

    Counting is a map-side combined aggregation per raw spelling (exact, so
    within any error bound); names are cleaned once per spelling.  The
    total row count comes from Parquet metadata.
    """
    bronze = read_permit_records(spark, folder)
    n = bronze.count()
    per_raw = bronze.groupBy("buildingcontractor").agg(F.count(F.lit(1)).alias("n"))
    per_name = (
        per_raw.select(_contractor().alias("contractor"), "n")
        .where(_named(F.col("contractor")))
        .groupBy("contractor")
        .agg(F.sum("n").alias("rows"))
    )
    return per_name.where(F.col("rows") >= F.lit(support * n)).select(
        "contractor", "rows", (F.col("rows") / F.lit(float(n))).alias("share")
    )


def contractor_alias_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group contractor spellings of one firm: spellings sharing a cleaned
    name or a cleaned address are linked, transitively."""
    bronze = read_permit_records(spark, folder).where(F.col("buildingcontractor").isNotNull())
    pairs = bronze.select("buildingcontractor", "buildingcontractoraddress").distinct()
    with_keys = pairs.select(
        F.col("buildingcontractor").alias("node"),
        _contractor().alias("name"),
        clean_label("buildingcontractoraddress").alias("address"),
    )
    name_edges = with_keys.select("node", F.concat(F.lit("n:"), F.col("name")).alias("key"))
    addr_edges = with_keys.where(_named(F.col("address"))).select("node", F.concat(F.lit("a:"), F.col("address")).alias("key"))
    comps = connected_components(name_edges.unionByName(addr_edges))
    names = with_keys.select("node", "name").distinct()
    labelled = comps.join(names, "node")
    per_group = labelled.groupBy("component").agg(
        F.min("name").alias("group_name"), F.count_distinct("node").alias("group_size")
    )
    return labelled.select("node", "component").distinct().join(per_group, "component").select(
        F.col("node").alias("raw_name"), "group_name", "group_size"
    )


# --- DuckDB reference queries ------------------------------------------------

_CUR = f"cur as ({_q.current_permits()})"

ISSUE_LAG_STATS_SQL = f"""
with {_CUR},
l as (select cast(year(issue_date) as int) as issue_year, {_q.dim_label('typeofwork')} as work_type,
             cast(issue_date - {_q.parse_date('permitnumbercreateddate')} as bigint) as lag
      from cur where issue_date is not null and {_q.parse_date('permitnumbercreateddate')} is not null),
r as (select *, row_number() over (partition by issue_year, work_type order by lag) as k,
             count(*) over (partition by issue_year, work_type) as n from l)
select issue_year, work_type, count(*) as permits, avg(lag) as mean_lag,
       cast(min(case when 2 * k >= n then lag end) as int) as median_lag, cast(max(lag) as int) as max_lag
from r group by 1, 2
"""

YEARLY_AREA_SUMMARY_SQL = f"""
with {_CUR},
a as (select cast(year(issue_date) as int) as issue_year, {_q.dim_label('geolocalarea')} as local_area,
             count(*) as permits, sum(projectvalue) as total_value, avg(projectvalue) as mean_value
      from cur where issue_date is not null group by 1, 2)
select *, permits / sum(permits) over (partition by issue_year) as share from a
"""

ROLLING_TWELVE_MONTH_VALUE_SQL = f"""
with {_CUR},
m as (select {_q.dim_label('geolocalarea')} as local_area, cast(date_trunc('month', issue_date) as date) as issue_month,
             count(*) as month_permits, coalesce(sum(projectvalue), 0) as month_value
      from cur where issue_date is not null group by 1, 2)
select *, sum(month_value) over (partition by local_area order by issue_month
                                 range between interval 11 month preceding and current row) as value_12m
from m
"""

MONTH_OVER_MONTH_PERMITS_SQL = f"""
with {_CUR},
c as (select cast(date_trunc('month', issue_date) as date) as issue_month, count(*) as permits
      from cur where issue_date is not null group by 1),
s as (select cast(unnest(generate_series((select min(issue_month) from c), (select max(issue_month) from c), interval 1 month)) as date) as issue_month),
x as (select s.issue_month, coalesce(c.permits, 0) as permits from s left join c using (issue_month))
select issue_month, permits, permits - lag(permits) over w as change,
       case when lag(permits) over w <> 0 then (permits - lag(permits) over w) / lag(permits) over w end as pct_change
from x window w as (order by issue_month)
"""

TOP_CONTRACTORS_BY_VALUE_SQL = f"""
with {_CUR},
t as (select cast(year(issue_date) as int) as issue_year, {_q.clean_label('buildingcontractor')} as contractor,
             coalesce(sum(projectvalue), 0) as total_value, count(*) as permits
      from cur where issue_date is not null
        and {_q.clean_label('buildingcontractor')} is not null and {_q.clean_label('buildingcontractor')} <> ''
      group by 1, 2)
select issue_year, cast(rank as int) as rank, contractor, total_value, permits from (
  select *, row_number() over (partition by issue_year order by total_value desc, contractor) as rank from t
) where rank <= 10
"""

TOP_APPLICANTS_BY_COUNT_SQL = f"""
with {_CUR},
t as (select {_q.party_name('applicant')} as applicant, count(*) as permits, coalesce(sum(projectvalue), 0) as total_value
      from cur group by 1)
select cast(rank as int) as rank, applicant, permits, total_value from (
  select *, row_number() over (order by permits desc, applicant) as rank from t
  where applicant is not null and applicant <> '' and applicant <> 'Unknown'
) where rank <= 20
"""

PROPERTY_USE_PAIRS_SQL = f"""
with {_CUR},
t as (select distinct permitnumber, unnest({_q.tokens('propertyuse')}) as token from cur),
u as (select * from t where token <> '')
select a.token as token_a, b.token as token_b, count(*) as permits
from u a join u b on a.permitnumber = b.permitnumber and a.token < b.token
group by 1, 2
"""

CONTRACTOR_MONTHLY_ACTIVITY_SQL = f"""
with {_CUR}
select {_q.clean_label('buildingcontractor')} as contractor, cast(date_trunc('month', issue_date) as date) as issue_month,
       count(*) as permits, sum(projectvalue) as total_value
from cur where issue_date is not null
  and {_q.clean_label('buildingcontractor')} is not null and {_q.clean_label('buildingcontractor')} <> ''
group by 1, 2
"""

APPLICANT_CONTRACTOR_PAIRS_SQL = f"""
with {_CUR},
n as (select {_q.party_name('applicant')} as applicant, {_q.clean_label('buildingcontractor')} as contractor, issue_date from cur)
select applicant, contractor, count(*) as permits, min(issue_date) as first_issue from n
where applicant is not null and applicant <> '' and applicant <> 'Unknown'
  and contractor is not null and contractor <> '' and contractor <> 'Unknown'
group by 1, 2
"""

USE_CATEGORY_YEARLY_COUNTS_SQL = f"""
with {_CUR},
t as (select distinct permitnumber, cast(year(issue_date) as int) as issue_year,
             unnest({_q.tokens('specificusecategory')}) as use_category
      from cur where issue_date is not null)
select issue_year, use_category, count(*) as permits from t where use_category <> '' group by 1, 2
"""

HIGH_VALUE_PERMITS_PER_AREA_SQL = f"""
with {_CUR}
select local_area, cast(rank as int) as rank, permitnumber, project_value from (
  select {_q.dim_label('geolocalarea')} as local_area, permitnumber, projectvalue as project_value,
         row_number() over (partition by {_q.dim_label('geolocalarea')} order by projectvalue desc, permitnumber) as rank
  from cur where projectvalue is not null
) where rank <= 5
"""

PERMIT_POINT_GRID_SQL = f"""
with {_CUR},
p as (select projectvalue, cast(geo_point_2d as json) as g from cur
      where geo_point_2d is not null and {_q.valid_json('geo_point_2d')})
select cast(floor(cast(g->>'$.lon' as double) * 100) as bigint) as cell_x,
       cast(floor(cast(g->>'$.lat' as double) * 100) as bigint) as cell_y,
       count(*) as permits, sum(projectvalue) as total_value
from p
where json_type(g) = 'OBJECT'
  and json_type(g, '$.lon') in ('DOUBLE', 'BIGINT', 'UBIGINT')
  and json_type(g, '$.lat') in ('DOUBLE', 'BIGINT', 'UBIGINT')
group by 1, 2
"""
