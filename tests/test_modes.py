"""The four known defects of the established model, in both modes.  All permits and names are
made up for the tests."""

from pyspark.sql import functions as F

from civiclake.functions import literal_elements
from civiclake.plans import silver
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


def raw(spark, rows):
    out = []
    for seq, fields in enumerate(rows):
        rec = dict.fromkeys(BRONZE_COLUMNS)
        rec.update(issuedate="2024-01-01", permitnumbercreateddate="2024-01-01", geom="null", geo_point_2d="null", _batch_id=1, _seq=seq)
        rec.update(fields)
        out.append(tuple(rec[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(out, BRONZE_SCHEMA)


def build(bronze, mode):
    tables = silver.full_build(bronze, mode)
    return {k: v.collect() for k, v in tables.items()}


def test_unknown_applicants(spark):
    bronze = raw(spark, [{"permitnumber": "P1", "applicant": None}, {"permitnumber": "P2", "applicant": "***"}])
    faithful = build(bronze, silver.FAITHFUL)
    assert [r.description for r in faithful["dim_applicant"]] == ["Unknown", "Unknown"]
    assert len(faithful["fact_building_permits"]) == 4
    clean = build(bronze, silver.CLEAN)
    assert [r.description for r in clean["dim_applicant"]] == ["Unknown"]
    assert len(clean["fact_building_permits"]) == 2


def test_contractor_spellings(spark):
    rows = [
        {"permitnumber": "P1", "buildingcontractor": "acme", "buildingcontractoraddress": "1 a st"},
        {"permitnumber": "P2", "buildingcontractor": "ACME", "buildingcontractoraddress": "2 b st"},
    ]
    faithful = build(raw(spark, rows), silver.FAITHFUL)
    assert sorted(r.address for r in faithful["dim_building_contractors"]) == ["1 A St", "2 B St"]
    assert len(faithful["fact_building_permits"]) == 4
    clean = build(raw(spark, rows), silver.CLEAN)
    assert len(clean["dim_building_contractors"]) == 1 and len(clean["fact_building_permits"]) == 2
    same = [dict(r, buildingcontractoraddress="1 a st") for r in rows]
    for mode in (silver.FAITHFUL, silver.CLEAN):
        out = build(raw(spark, same), mode)
        assert len(out["dim_building_contractors"]) == 1 and len(out["fact_building_permits"]) == 2


def test_blank_work_type(spark):
    bronze = raw(spark, [{"permitnumber": "P1", "typeofwork": " "}])
    unknown = "88183b946cc5f0e8c96b2e66e1c74a7e"
    for mode, key in ((silver.FAITHFUL, None), (silver.CLEAN, unknown)):
        out = build(bronze, mode)
        assert [r.description for r in out["dim_work_type"]] == ["Unknown"]
        assert out["fact_building_permits"][0].id_work_type == key


def test_quoted_commas_in_lists(spark):
    bronze = raw(spark, [{"permitnumber": "P1", "propertyuse": '{"Shop, Small",""}'}])
    assert sorted(r.description for r in build(bronze, silver.FAITHFUL)["dim_property_use"]) == ["", "Shop", "Small"]
    assert sorted(r.description for r in build(bronze, silver.CLEAN)["dim_property_use"]) == ["Shop, Small", "Unknown"]


def test_literal_elements(spark):
    df = spark.createDataFrame(
        [('{Office,"Light Industry"}',), ('{"a \\"b\\"","c\\\\d"}',), ("{}",), (None,), ("{x,NULL}",)], "t string"
    )
    got = [r.e for r in df.select(literal_elements(F.col("t")).alias("e")).collect()]
    assert got == [["Office", "Light Industry"], ['a "b"', "c\\d"], [], [], ["x", None]]


def test_clean_summary_counts_each_permit_once(spark, sf001):
    from civiclake.plans import build as b

    df = b.monthly_permits_summary_clean_job(spark, sf001)
    total = df.agg(F.sum("issue_permits")).first()[0]
    current = silver.current_versions(spark.read.parquet(f"{sf001}/permit_records.parquet")).count()
    assert total == current


def test_clean_keys_are_unique_and_resolve(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/permit_records.parquet")
    tables = silver.full_build(bronze, silver.CLEAN)
    for name, key in [("dim_applicant", "id_applicant"), ("dim_building_contractors", "id_building_contractor"),
                      ("dim_work_type", "id_work_type"), ("dim_property_use", "id_property_use")]:
        df = tables[name]
        assert df.count() == df.select(key).distinct().count(), name
    fact = tables["fact_building_permits"]
    assert fact.count() == fact.select("id_permit").distinct().count()
    for dim, key in [("dim_applicant", "id_applicant"), ("dim_building_contractors", "id_building_contractor"),
                     ("dim_work_type", "id_work_type"), ("dim_geo_local_area", "id_geo_local_area"),
                     ("dim_permit_category", "id_permit_category")]:
        orphans = fact.join(tables[dim], key, "left_anti").count()
        assert orphans == 0, dim
