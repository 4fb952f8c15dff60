"""Two incremental runs over the golden fixture, and the same rows in one run."""

import datetime as dt

from civiclake.plans.build import build_silver, publish_summary
from civiclake.sources.warehouse import Warehouse
from tests.golden import bronze


def descriptions(wh, table):
    return sorted(r["description"] for r in wh.table(table).collect())


def summary_rows(wh):
    return sorted(
        (
            r["issue_month"], r["work_type"], r["property_use"], r["use_category"], r["local_area"],
            r["issue_permits"], r["total_project_value"], r["avg_project_value"],
        )
        for r in publish_summary(wh).collect()
    )


FEB = [
    (dt.date(2024, 2, 1), "Demolition", "Dwelling, Parking", None, "Unknown", 1, 70.0, 70.0),
    (dt.date(2024, 2, 1), "Unknown", None, None, "North-East", 1, None, None),
]


def test_two_runs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_silver(wh, bronze(spark, runs=(1,)), "load1")
    assert descriptions(wh, "dim_work_type") == ["Demolition", "New Building", "Unknown"]
    assert descriptions(wh, "dim_permit_category") == ["Unknown"]
    assert descriptions(wh, "dim_geo_local_area") == ["Downtown", "North-East", "Unknown"]
    assert sorted((r["description"], r["address"]) for r in wh.table("dim_applicant").collect()) == [
        ("Ann Lee", "3 Fir St"), ("OBrien  Sons", "1 Oak St"), ("Unknown", "Unknown")]
    assert sorted((r["description"], r["address"]) for r in wh.table("dim_building_contractors").collect()) == [
        ("Acme Ltd", "2 Elm Ave"), ("Unknown", "Unknown")]
    assert descriptions(wh, "dim_property_use") == ["Dwelling", "Office", "Parking", "Retail"]
    assert descriptions(wh, "dim_use_category") == ["General Office"]
    assert wh.table("dim_permits_property_use").count() == 6
    assert sorted(r["id_permit"] for r in wh.table("dim_permits_use_category").collect()) == ["BP1", "BP2"]
    fact = {r["id_permit"]: r for r in wh.table("fact_building_permits").collect()}
    assert sorted(fact) == ["BP1", "BP2", "BP3", "BP4"]
    assert fact["BP3"]["project_value"] == 70.0 and fact["BP3"]["issue_date"] == dt.date(2024, 2, 2)
    assert fact["BP1"]["id_work_type"] == "c0344ec3bb9f32b85575019705a74fd1"
    assert fact["BP1"]["id_applicant"] == "f47c41a9c6c6696838fa62e81be3e388"
    assert fact["BP4"]["id_work_type"] == "88183b946cc5f0e8c96b2e66e1c74a7e"
    assert summary_rows(wh) == sorted(
        [(dt.date(2024, 1, 1), "New Building", "Office, Retail", "General Office", "Downtown", 2, 400.0, 200.0)] + FEB
    )

    build_silver(wh, bronze(spark), "load2")
    assert descriptions(wh, "dim_work_type") == ["Addition", "Demolition", "New Building", "Unknown"]
    assert descriptions(wh, "dim_property_use") == ["Dwelling", "Office", "Parking", "Retail", "Storage"]
    assert wh.table("dim_applicant").count() == 3
    assert wh.table("dim_building_contractors").count() == 2
    assert wh.rows_in_load("dim_permits_property_use", "load2") == 2
    assert wh.rows_in_load("dim_permits_use_category", "load2") == 0
    fact = {r["id_permit"]: r for r in wh.table("fact_building_permits").collect()}
    assert sorted(fact) == ["BP1", "BP2", "BP3", "BP4", "BP5"]
    assert fact["BP1"]["project_value"] == 100.0
    assert summary_rows(wh) == sorted(
        [
            (dt.date(2024, 1, 1), "New Building", "Office, Retail", "General Office", "Downtown", 1, 300.0, 300.0),
            (dt.date(2024, 1, 1), "New Building", "Office, Retail, Storage", "General Office", "Downtown", 1, 100.0, 100.0),
            (dt.date(2024, 3, 1), "Addition", "Office", None, "Downtown", 1, 40.0, 40.0),
        ]
        + FEB
    )

    # replaying the second run adds nothing
    build_silver(wh, bronze(spark), "load3")
    assert all(wh.rows_in_load(t, "load3") == 0 for t in ["fact_building_permits", "dim_work_type", "dim_permits_property_use"])


def test_one_run_takes_latest_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_silver(wh, bronze(spark), "only")
    fact = {r["id_permit"]: r for r in wh.table("fact_building_permits").collect()}
    assert fact["BP1"]["project_value"] == 999.0 and fact["BP1"]["issue_date"] == dt.date(2024, 3, 1)


def test_rerun_of_a_half_written_load_is_whole(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    b = bronze(spark)
    build_silver(wh, b, "load1")
    before = wh.table("fact_building_permits").count()
    build_silver(wh, b, "load1")
    assert wh.table("fact_building_permits").count() == before == 5


def test_published_views_show_later_loads(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_silver(wh, bronze(spark, runs=(1,)), "load1")
    publish_summary(wh, "by_month")
    count = "select sum(issue_permits) as n from by_month"
    assert spark.sql(count).first().n == 4
    build_silver(wh, bronze(spark), "load2")
    assert spark.sql(count).first().n == 5
    assert spark.sql("select * from fact_building_permits where id_permit = 'BP5'").count() == 1
