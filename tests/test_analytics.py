"""Approximate reports against exact counts, alias groups against a plain
union-find, and invariance under repartitioning."""

import math

from pyspark.sql import functions as F

from civiclake.functions import clean_label, clean_party_name, parse_iso_date
from civiclake.plans import analytics, build
from civiclake.sources.tables import read_permit_records


def test_approx_distinct_applicants_within_bound(spark, sf001):
    got = {r.issue_month: (r.applicants, r.rows) for r in analytics.approx_distinct_applicants_monthly_job(spark, sf001).collect()}
    bronze = read_permit_records(spark, sf001).withColumn("d", parse_iso_date("issuedate")).where(F.col("d").isNotNull())
    exact = {
        r.m: (r.n, r.rows)
        for r in bronze.withColumn("name", clean_party_name("applicant"))
        .groupBy(F.trunc("d", "month").alias("m"))
        .agg(F.count_distinct(F.when(F.col("name") != "", F.col("name"))).alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert set(got) == set(exact)
    for m, (n, rows) in exact.items():
        est, got_rows = got[m]
        assert got_rows == rows
        assert abs(est - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = analytics.approx_value_quantiles_job(spark, sf001).collect()
    cur = analytics.current_permits(read_permit_records(spark, sf001)).where(F.col("projectvalue").isNotNull())
    values = {}
    for r in cur.select(build.silver.dimension_label("typeofwork").alias("w"), "projectvalue").collect():
        values.setdefault(r.w, []).append(r.projectvalue)
    assert {r.work_type for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.work_type])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "estimate must be a value from the data"
            tol = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= tol


def test_approx_top_contractors_bounds(spark, sf001):
    got = {r.contractor: r.rows for r in analytics.approx_top_contractors_job(spark, sf001).collect()}
    bronze = read_permit_records(spark, sf001)
    n = bronze.count()
    exact = {
        r.c: r["count"]
        for r in bronze.select(clean_label("buildingcontractor").alias("c")).where("c is not null and c <> ''").groupBy("c").count().collect()
    }
    for name, rows in exact.items():
        if rows >= 0.01 * n:
            assert name in got
        if rows < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n


def test_alias_groups_match_union_find(spark, sf001):
    got = {r.raw_name: (r.group_name, r.group_size) for r in analytics.contractor_alias_groups_job(spark, sf001).collect()}
    rows = (
        read_permit_records(spark, sf001)
        .where(F.col("buildingcontractor").isNotNull())
        .select("buildingcontractor", clean_label("buildingcontractor").alias("name"), clean_label("buildingcontractoraddress").alias("addr"))
        .distinct()
        .collect()
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    names = {}
    for r in rows:
        union(("node", r.buildingcontractor), ("name", r.name))
        if r.addr:
            union(("node", r.buildingcontractor), ("addr", r.addr))
        names[r.buildingcontractor] = r.name
    groups = {}
    for node in names:
        groups.setdefault(find(("node", node)), []).append(node)
    expected = {}
    for members in groups.values():
        label = min(names[m] for m in members)
        for m in members:
            expected[m] = (label, len(members))
    assert got == expected


def test_dimensions_do_not_depend_on_partitioning(spark, sf001):
    bronze = read_permit_records(spark, sf001)
    a = build.silver.applicant_dimension(bronze)
    b = build.silver.applicant_dimension(bronze.repartition(7, "_seq"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    fa = build.silver.fact_table(bronze, a, build.silver.contractor_dimension(bronze))
    fb = build.silver.fact_table(bronze.repartition(3), b, build.silver.contractor_dimension(bronze.repartition(5)))
    assert fa.exceptAll(fb).count() == 0 and fb.exceptAll(fa).count() == 0
