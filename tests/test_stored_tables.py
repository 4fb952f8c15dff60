"""Replacing loads, merging months and publishing lasting names."""

import pytest

from civiclake.plans import build, silver
from civiclake.plans.build import build_silver, publish_warehouse
from civiclake.plans.compaction import compact, stored_by_batch
from civiclake.sources.warehouse import Warehouse
from tests.golden import bronze

TABLE = "dim_permits_property_use"


def _rows(spark, *ids):
    return spark.createDataFrame([(i, "P", "u") for i in ids], "id string, id_permit string, id_property_use string")


def _ids(wh):
    by_name = wh.spark.sql(wh.table_sql(TABLE, ["id"])).collect()
    assert sorted(by_name) == sorted(wh.table(TABLE).select("id").collect())
    return sorted(r.id for r in by_name)


def test_closed_months_become_one_folder(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for load, ids in {"batch20240101000": "ab", "batch20240131000": "c", "batch20240201000": "d", "batch20240301000": "e", "batch20240302000": ""}.items():
        wh.append(TABLE, _rows(spark, *ids), load)
    # A load that is still being written has no end mark.
    _rows(spark, "f").write.parquet(f"{wh.silver_path(TABLE)}/load=batch20240102000/part")
    before = _ids(wh)
    assert compact(wh, TABLE) == ["202401", "202402"]
    assert _ids(wh) == before and len(wh.finished_loads(TABLE)) == 4
    assert compact(wh, TABLE) == []
    wh.append(TABLE, _rows(spark, "g"), "batch20240115000")
    assert compact(wh, TABLE) == ["202401"] and _ids(wh) == sorted([*before, "g"])


def test_loads_of_a_history_are_listed_as_ended(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.append_loads(TABLE, _rows(spark, *"abc").selectExpr("*", "20240100000 + ascii(id) as day"), "day")
    loads = [f"batch{20240100000 + ord(c)}" for c in "abc"]
    assert wh.finished_loads(TABLE) == loads
    assert not list((tmp_path / "wh" / "silver" / TABLE).glob("load=*/_SUCCESS"))
    # A load that is being written anew has not ended.
    (tmp_path / "wh" / "silver" / TABLE / f"load={loads[0]}" / "_temporary").mkdir()
    assert wh.finished_loads(TABLE) == loads[1:]


def test_a_merge_cut_short_is_not_seen(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for load, i in (("batch20240101000", "a"), ("batch20240102000", "b"), ("batch20240201000", "c")):
        wh.append(TABLE, _rows(spark, i), load)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(wh, "_list_replaced", stop)
        with pytest.raises(KeyboardInterrupt):
            compact(wh, TABLE)
    assert _ids(wh) == ["a", "b", "c"]
    assert compact(wh, TABLE) == ["202401"] and _ids(wh) == ["a", "b", "c"]


def test_history_by_batch_equals_one_build(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for table in stored_by_batch(wh, bronze(spark)):
        compact(wh, table)
        rows = wh.table(table)
        assert rows.count() == rows.select("id_permit" if table == "fact_building_permits" else "id").distinct().count()
    column, key = silver.BRIDGES[TABLE]
    assert sorted(wh.table(TABLE).collect()) == sorted(silver.bridge(bronze(spark), column, key).collect())


def test_published_names_show_later_loads_and_merges(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_silver(wh, bronze(spark, runs=(1,)), "load1")
    try:
        publish_warehouse(wh, "town_silver", "town_gold")
        total = "select sum(issue_permits) as n from town_gold.monthly_permits_summary"
        assert spark.sql(total).first().n == 4
        build_silver(wh, bronze(spark), "load2")
        assert spark.sql(total).first().n == 5 == spark.sql("select * from town_silver.fact_building_permits").count()
        wh.replace_loads("fact_building_permits", {"load1": "one", "load2": "one"})
        assert spark.sql(total).first().n == 5
    finally:
        spark.sql("drop schema if exists town_gold cascade")
        spark.sql("drop schema if exists town_silver cascade")


def test_rows_known_to_one_session_are_not_published(spark, sf0001):
    with pytest.raises(ValueError, match="fact_building_permits"):
        publish_warehouse(build.incremental_warehouse(spark, sf0001))


def test_clean_build_names_every_key_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    build_silver(wh, bronze(spark), "load1", silver.CLEAN)
    named = silver.described_permits({t: wh.table(t) for t in silver.SILVER_TABLES}).collect()
    assert sorted(r.id_permit for r in named) == ["BP1", "BP2", "BP3", "BP4", "BP5"]
    assert all(None not in (r.work_type, r.permit_category, r.local_area, r.applicant, r.building_contractor) for r in named)
