"""Reports over permit versions and descriptions, on made-up rows worked out by hand."""

import datetime as dt

from civiclake.plans.analytics import description_terms, summary_vintages, term_trends
from civiclake.plans.table_tests import table_tests
from civiclake.plans.silver import SILVER_TABLES, TABLE_COLUMNS
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, FACT_SCHEMA


def _bronze(spark, rows):
    blank = dict.fromkeys(BRONZE_COLUMNS) | {"geo_point_2d": "null", "geom": "null"}
    return spark.createDataFrame([tuple((blank | r)[c] for c in BRONZE_COLUMNS) for r in rows], BRONZE_SCHEMA)


def test_figures_as_they_stood_after_each_month_of_loads(spark):
    def row(n, batch, day, value, seq=0):
        return {"permitnumber": n, "_batch_id": batch, "_seq": seq, "issuedate": day, "projectvalue": value}

    bronze = _bronze(spark, [
        row("A", 20240110000, "2024-01-10", 1.0),
        row("B", 20240110000, "2024-01-09", None, 1),
        row("A", 20240210000, "2024-02-10", 5.0),  # moves A to February
        row("C", 20240210000, "2024-01-31", 2.0, 1),
        row("B", 20240310000, "2023-12-01", 9.0),  # older: changes nothing
        row("C", 20240310000, None, 4.0, 1),  # undated counts as latest
        row("D", 20240310000, "2024-13-01", 4.0, 2),  # not a date
        row(None, 20240310000, "2024-01-01", 4.0, 3),
        row("A", 20240110000, "2024-01-10", 1.0),  # a replayed batch
    ])
    first, late = dt.datetime(2024, 3, 1, 7, 59), dt.datetime(2024, 4, 9)  # still February in Vancouver
    runs = spark.createDataFrame([(20240210000, "success", first), (20240210000, "success", late), (20240310000, "failed", first)], "batch_id long, status string, triggered_at timestamp")
    got = {(r.as_of.month, r.issue_month.month): (r.permits, r.total_value) for r in summary_vintages(bronze, runs).collect()}
    assert got == {(1, 1): (2, 1.0), (2, 1): (2, 2.0), (2, 2): (1, 5.0), (3, 1): (1, None), (3, 2): (1, 5.0)}


def test_terms_are_words_and_neighbours(spark):
    texts = [(1, "New heat-pump;\nnew HEAT pump!"), (2, "Été ½ 12m²"), (3, "one"), (4, " ,"), (5, None)]
    got = spark.createDataFrame(texts, "i int, t string").select("i", description_terms("t").alias("terms")).collect()
    assert {r.i: r.terms and sorted(r.terms) for r in got} == {
        1: ["heat", "heat pump", "new", "new heat", "pump", "pump new"], 2: ["12m", "été", "été 12m"], 3: ["one"], 4: [], 5: None,
    }


def test_term_shares_count_permits_without_description(spark):
    day = dt.date(2024, 5, 1)
    permits = spark.createDataFrame([(day, "deck, deck"), (day, "Deck stairs"), (day, None), (day, ""), (dt.date(2023, 1, 1), "deck"), (None, "deck")], "issue_date date, projectdescription string")
    got = {(r.issue_year, r.term): (r.permits, r.share) for r in term_trends(permits).collect()}
    assert got == {(2024, "deck"): (2, 0.5), (2024, "deck deck"): (1, 0.25), (2024, "stairs"): (1, 0.25), (2024, "deck stairs"): (1, 0.25), (2023, "deck"): (1, 1.0)}


def test_broken_keys_and_references_are_counted(spark):
    tables = {t: spark.createDataFrame([], ", ".join(f"{c} string" for c in TABLE_COLUMNS[t])) for t in SILVER_TABLES if t != "fact_building_permits"}
    tables["dim_work_type"] = spark.createDataFrame([("w", "a"), ("w", "b"), (None, "c"), (None, "d")], "id_work_type string, description string")
    tables["dim_permits_property_use"] = spark.createDataFrame([("1", "P", "u"), ("2", "P", "u"), ("3", None, "u"), ("4", "Q", None)], "id string, id_permit string, id_property_use string")
    names = [f.name for f in FACT_SCHEMA.fields]
    fact = [{"id_permit": "P", "id_work_type": "w"}, {"id_permit": "R", "id_work_type": "x"}, {"id_permit": "S", "id_work_type": "x"}, {"id_permit": None}]
    tables["fact_building_permits"] = spark.createDataFrame([tuple(r.get(n) for n in names) for r in fact], FACT_SCHEMA)
    rows = table_tests(tables).collect()
    assert len(rows) == 31 and all(r.passed == (r.failures == 0) for r in rows)
    assert {(r.table_name, r.test, r.column_name): r.failures for r in rows if r.failures} == {
        ("dim_work_type", "unique", "id_work_type"): 1,
        ("dim_work_type", "not_null", "id_work_type"): 2,
        ("dim_permits_property_use", "unique", "id_permit,id_property_use"): 1,
        ("dim_permits_property_use", "not_null", "id_permit"): 1,
        ("dim_permits_property_use", "not_null", "id_property_use"): 1,
        ("dim_permits_property_use", "relationship", "id_property_use"): 3,
        ("dim_permits_property_use", "relationship", "id_permit"): 1,
        ("fact_building_permits", "not_null", "id_permit"): 1,
        ("fact_building_permits", "relationship", "id_work_type"): 2,
    }
