"""Paged scans, record encoding, loading runs and the CSV archive."""

import json

from pyspark.sql import functions as F

from civiclake.functions import array_to_literal, nested_to_json
from civiclake.plans import landing
from civiclake.sources import pages
from civiclake.sources.warehouse import Warehouse
from tests.pages_fixture import page, pages_df, record, runs_df


def full_day(spark):
    """250 records over pages 0, 100, 200 and an empty page at 300."""
    recs = [record(f"BP-{i:04d}") for i in range(250)]
    return pages_df(spark, [
        page(1, 11, 0, 200, recs[:100], 0),
        page(2, 11, 100, 200, recs[100:200], 1),
        page(3, 11, 200, 200, recs[200:], 2),
        page(4, 11, 300, 200, [], 3),
    ])


def test_full_day_scan_and_batch(spark):
    landed = full_day(spark)
    scan = pages.page_scan_report(landed).orderBy("page_offset").collect()
    assert [(r.page_offset, r.n_records, r.is_final) for r in scan] == [(0, 100, False), (100, 100, False), (200, 50, False), (300, 0, True)]
    batch = pages.batches_from_pages(landed, runs_df(spark, [(11, 5, "2024-11-01", 1, "fetched")]))
    rows = batch.collect()
    assert len(rows) == 250 and {r._batch_id for r in rows} == {5}
    assert sorted(r._seq for r in rows) == list(range(250))


def test_failure_on_second_page_loads_partial_day(spark):
    landed = pages_df(spark, [
        page(1, 11, 0, 200, [record("A"), record("B")], 0),
        page(2, 11, 100, 503, None, 1),
        page(3, 11, 200, 200, [record("C")], 2),
    ])
    batch = pages.batches_from_pages(landed, runs_df(spark, [(11, 5, "2024-11-01", 1, "fetched")]))
    assert sorted(r.permitnumber for r in batch.collect()) == ["A", "B"]


def test_retried_page_and_repeated_record(spark):
    landed = pages_df(spark, [
        page(1, 11, 0, 200, [record("A"), record("B")], 0),
        page(5, 11, 0, 200, [record("X"), record("Y")], 5),  # a later retry of offset 0 is ignored
        page(2, 11, 100, 200, [record("B", projectvalue=9.0), record(None), record(None)], 1),
        page(3, 11, 200, 200, [], 2),
    ])
    batch = pages.batches_from_pages(landed, runs_df(spark, [(11, 5, "2024-11-01", 1, "fetched")]))
    got = sorted((r.permitnumber or "", r._seq, r.projectvalue) for r in batch.collect())
    assert got == [("", 101, None), ("A", 0, None), ("B", 1, None)]


def test_stopped_run_is_not_loadable_and_later_attempt_counts(spark):
    landed = pages_df(spark, [
        page(1, 11, 0, 200, [record("A")], 0),  # stopped: no final page
        page(2, 12, 0, 200, [record("A"), record("B")], 10),
        page(3, 12, 100, 200, [], 11),
        page(4, 13, 0, 500, None, 20),  # a failed third attempt of the same batch
    ])
    runs = runs_df(spark, [(11, 5, "2024-11-01", 1, "stopped"), (12, 5, "2024-11-01", 2, "fetched"), (13, 5, "2024-11-01", 3, "failed")])
    chosen = pages.loadable_runs(pages.scanned_pages(landed), runs).collect()
    assert [(r.run_id, r.batch_id) for r in chosen] == [(12, 5)]
    assert pages.batches_from_pages(landed, runs).count() == 2


def test_encodings_equal_the_structs_by_value(spark, sf001):
    flat = pages.flatten_pages(landing.read_permit_pages(spark, sf001))
    rows = flat.select(
        "geom", "geo_point_2d", "propertyuse",
        nested_to_json("geom").alias("gj"), nested_to_json("geo_point_2d").alias("pj"), array_to_literal("propertyuse").alias("lit"),
    ).collect()
    for r in rows:
        assert json.loads(r.gj) == (r.geom.asDict(recursive=True) if r.geom else None)
        assert json.loads(r.pj) == (r.geo_point_2d.asDict() if r.geo_point_2d else None)
        if r.propertyuse is None:
            assert r.lit is None
        elif not any("," in e or '"' in e for e in r.propertyuse):
            assert r.lit.replace('"', "").strip("{}").split(",") == (r.propertyuse or [""]) or r.propertyuse == []


def test_archive_roundtrip_equals_direct_load(spark, sf001):
    direct = landing.ingest_run_to_bronze_job(spark, sf001)
    restored = landing.archive_roundtrip_job(spark, sf001)
    cols = direct.columns
    assert restored.columns == cols
    assert direct.exceptAll(restored).count() == 0 and restored.exceptAll(direct).count() == 0


def test_ingest_replaces_a_batch_instead_of_doubling(spark, tmp_path):
    landed = full_day(spark)
    runs = runs_df(spark, [(11, 5, "2024-11-01", 1, "fetched")])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    landing.ingest_runs(wh, landed, runs)
    landing.ingest_runs(wh, landed, runs)
    assert wh.bronze().count() == 250
    assert wh.bronze().where(F.col("_batch_id") == 5).select("_seq").distinct().count() == 250
