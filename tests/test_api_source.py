"""The paged API data source against a made-up API."""

import pytest

from civiclake.sources.api import PermitApiSource, to_record


def read(spark, first, last):
    spark.dataSource.register(PermitApiSource)
    return (
        spark.read.format("permit_api")
        .option("url", "fake://api/{day}/{offset}")
        .option("first_day", first)
        .option("last_day", last)
        .option("throttle_seconds", "0")
        .option("backoff_seconds", "0")
        .option("fetcher", "tests.fake_api:fetch")
        .load()
    )


def test_pages_until_empty(spark):
    rows = sorted(read(spark, "2024-01-01", "2024-01-01").collect(), key=lambda r: r.page_offset)
    assert [(r.page_offset, r.http_status, len(r.results)) for r in rows] == [(0, 200, 100), (100, 200, 100), (200, 200, 50), (300, 200, 0)]
    first = rows[0].results[0]
    assert first.projectvalue == 12.5 and first.permitelapseddays is None
    assert first.propertyuse == ["Office"] and first.geo_point_2d.lon == -123.1 and first.geom is None
    assert rows[0].run_id == 20240101000 * 100 + 1


def test_retries_throttled_pages_and_records_failures(spark):
    rows = read(spark, "2024-01-02", "2024-01-04").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.request_day, []).append((r.page_offset, r.http_status))
    assert sorted(by_day["2024-01-02"]) == [(0, 200), (100, 200)]
    assert by_day["2024-01-03"] == [(0, 500)]
    assert by_day["2024-01-04"] == [(0, 200)]


def test_days_spread_over_bounded_partitions(spark):
    df = read(spark, "2024-01-04", "2024-01-31")
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 28


def test_records_of_unexpected_types_are_errors():
    rec = to_record({"permitnumber": 7, "geom": {"type": "Feature", "geometry": {"coordinates": [1, None]}}})
    assert rec[0] == "7"
    assert rec[11] is None
    assert rec[17] == ("Feature", ([1.0, None], None))
    for bad in ({"propertyuse": "Office"}, {"projectvalue": "much"}, {"geom": {"geometry": {"coordinates": [1, "x"]}}}, {"geo_point_2d": [1, 2]}, "text"):
        with pytest.raises(ValueError, match="unexpected value"):
            to_record(bad)
