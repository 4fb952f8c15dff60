"""Searches by place against all-pairs distances, on made-up permits."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from civiclake.operators.nearest import candidates, distance_m
from civiclake.plans.sites import demolition_followup, fill_missing_area, with_location

PERMIT = "permitnumber string, geolocalarea string, typeofwork string, projectvalue double, issue_date date, geo_point_2d string"


def _metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1.0, math.sqrt(h))) + 0.5)


def _points(r, n):
    """A dense town, places far off, the poles and both sides of the date line, many of them shared."""
    town = [(-123.1 + r.random() / 100, 49.2 + r.random() / 100) for _ in range(n)]
    far = [(0, 0), (0, 90), (77, 90), (10, -90), (180, 10), (-180, 10), (179.9999, 10), (-179.9999, 10), (5, 89.9999), (-123, 49), (57, -49.2)]
    return [r.choice(town[: n // 2] + far) if r.random() < 0.6 else r.choice(town) for _ in range(n)]


def _permits(spark, rows):
    made = [(*row[:-1], None if row[-1] is None else '{"lon": %r, "lat": %r}' % row[-1]) for row in rows]
    return with_location(spark.createDataFrame(made, PERMIT))


def test_areas_come_from_the_nearest_permit(spark):
    r = random.Random(1)
    rows = [(f"P{i:03}", r.choice(["", " ", None, "north", "SOUTH", "East"]), None, None, None, p) for i, p in enumerate(_points(r, 400))]
    got = {x[0]: tuple(x[1:]) for x in fill_missing_area(_permits(spark, [*rows, ("none", None, None, None, None, None)])).collect()}
    donors = [(n, area.title(), p) for n, area, *_, p in rows if (area or "").strip()]
    want = {}
    for n, area, *_, p in rows:
        if not (area or "").strip():
            away, donor, name = min((_metres(p, q), d, a) for d, a, q in donors)
            want[n] = (name, donor, away)
    assert got == want


def test_without_donors_areas_stay_open(spark):
    got = fill_missing_area(_permits(spark, [("A", None, None, None, None, (1, 2)), ("B", "North", None, None, None, None)])).collect()
    assert list(map(tuple, got)) == [("A", None, None, None)]


def test_next_building_on_the_site(spark):
    r = random.Random(2)
    days = [None] + [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    work = ["demolition", "New building", "Renovation"]
    rows = [(f"P{i:03}", None, r.choice(work), r.choice([None, 5.0, 7.0]), r.choice(days), r.choice([None, p])) for i, p in enumerate(_points(r, 500))]
    got = {x[0]: tuple(x[1:]) for x in demolition_followup(_permits(spark, rows)).collect()}
    new = [(d, n, v, p) for n, _, w, v, d, p in rows if w == "New building" and d and p]
    want = {}
    for n, _, w, _, day, p in rows:
        if w == "demolition":
            later = [(d, m, k, v) for d, k, v, q in new if day and p and d >= day and (m := _metres(p, q)) <= 50]
            d, m, k, v = min(later, key=lambda x: x[:3], default=(None,) * 4)
            want[n] = (day, k, d, v, m, None if d is None else (d - day).days)
    assert got == want and sum(v[1] is not None for v in want.values()) > 20


def test_points_must_be_numbers_within_range(spark):
    texts = ['{"lon": "1", "lat": 2}', '{"lon": 181, "lat": 2}', "[1, 2]", "null", "NaN", None, '{"lon": 1}', '{"lon": 1, "lat": 2}', '{"lon": -0.5, "lat": 9e1}']
    got = with_location(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, geo_point_2d string")).orderBy("i").collect()
    assert [(x.lon, x.lat) for x in got] == [(None, None)] * 7 + [(1.0, 2.0), (-0.5, 90.0)]


def test_few_points_are_compared_in_a_dense_town(spark):
    step = 2e-5  # about two metres
    town = spark.range(10_000).selectExpr(f"-123 + id div 100 * {step} as lon", f"49 + id % 100 * {step} as lat", "id")
    asked = town.where("id % 1000 = 555").selectExpr("lon + 1e-6 as lon", "lat")
    pairs = candidates(asked, town, F.col("id")).groupBy("lon", "lat").count().collect()
    assert len(pairs) == 10 and max(p["count"] for p in pairs) < 300


def test_distances(spark):
    away = distance_m(F.lit(0.0), F.lit(0.0), F.lit(180.0), F.lit(0.0))
    assert spark.range(1).select(away).first()[0] == round(math.pi * 6_371_000)
