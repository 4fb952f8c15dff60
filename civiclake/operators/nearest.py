"""Nearest and nearby points on the globe, without comparing all pairs.

A place is a point of the unit sphere in space, and space is cut into cubes.  Distances
through space grow with those along the ground, so neither the poles nor the date line
need care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.session import stored

EARTH_RADIUS = 6_371_000
# Halvings of space: cubes of 1,600 km down to 6 m, so that few points share one in a dense town.
LEVELS = (3, 6, 9, 12, 15, 18, 21)
FINEST = LEVELS[-1]
NEARBY = 17  # cubes of 97 m
AXES = ("x", "y", "z")


def distance_m(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Great-circle distance in whole metres."""
    lon_a, lat_a, lon_b, lat_b = (F.radians(c) for c in (lon_a, lat_a, lon_b, lat_b))
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return F.round(2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).cast("long")


def _in_space(points: DataFrame) -> DataFrame:
    """points (lon, lat) with x, y, z and the numbers cx, cy, cz of their finest cube."""
    lon, lat = F.radians("lon"), F.radians("lat")
    placed = points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    last = 2**FINEST - 1
    return placed.withColumns({f"c{a}": F.greatest(F.lit(0), F.least(F.floor((F.col(a) + 1) * 2 ** (FINEST - 1)), F.lit(last))).cast("long") for a in AXES})


def _cube(level: int, step: tuple[Column, ...] | None = None) -> Column:
    """Number of the cube around (cx, cy, cz) at a level, moved by step cubes along each axis."""
    parts = [F.shiftright(f"c{a}", FINEST - level) for a in AXES]
    if step:
        parts = [p + s for p, s in zip(parts, step)]
    return (parts[0] * 2**FINEST + parts[1]) * 2**FINEST + parts[2]


def _apart(cube: Column, level: int) -> Column:
    """Distance through space from (x, y, z) to the middle of a cube of a level."""
    places = [F.shiftright(cube, 2 * FINEST), F.shiftright(cube, FINEST) % 2**FINEST, cube % 2**FINEST]
    return F.sqrt(sum(F.pow((m + 0.5) * 2.0 ** (1 - level) - 1 - F.col(a), 2) for m, a in zip(places, AXES)))


def nearest(queries: DataFrame, targets: DataFrame, best: Column) -> DataFrame:
    """(lon, lat, distance_m, best) for every distinct point of queries: of the targets at the
    smallest distance in whole metres, the least value of best, an orderable column of targets.
    Points have columns lon and lat."""
    away = distance_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    near = F.min(F.struct(away.alias("distance_m"), "best")).alias("n")
    return candidates(queries, targets, best).groupBy("lon", "lat").agg(near).select("lon", "lat", "n.distance_m", "n.best")


def candidates(queries: DataFrame, targets: DataFrame, best: Column) -> DataFrame:
    """(lon, lat, to_lon, to_lat, best) for every distinct point of queries and the targets that
    may be nearest to it: a few, however dense the targets lie.

    Targets at one point are one from the start, with the least value of best.  The
    search goes from large cubes to small ones and keeps those that may hold a nearest
    target: no farther than the far side of the closest one, and a metre more for ties.
    Targets are stored once, as every size of cube needs them.
    """
    held = stored(_in_space(targets.groupBy("lon", "lat").agg(F.min(best).alias("best"))).drop(*AXES), "targets")
    open_cubes = _in_space(queries.select("lon", "lat").distinct()).select("lon", "lat", *AXES, F.lit(0).cast("long").alias("cube"))
    for level, finer in zip((0, *LEVELS), LEVELS):
        parts = held.groupBy(_cube(level).alias("cube")).agg(F.collect_set(_cube(finer)).alias("parts"))  # 512 at most in each
        slack = 2 * 3**0.5 * 2.0**-finer + 1.01 / EARTH_RADIUS
        seen = F.transform("parts", lambda part: F.struct(_apart(part, finer).alias("apart"), part.alias("cube")))
        opened = open_cubes.join(F.broadcast(parts) if level <= LEVELS[0] else parts, "cube").withColumn("parts", seen).withColumn("closest", F.array_min("parts")["apart"])
        # What its own cube rules out goes before rows move.
        opened = opened.withColumn("parts", F.filter("parts", lambda part: part["apart"] <= F.col("closest") + slack))
        opened = opened.withColumn("limit", F.min("closest").over(Window.partitionBy("lon", "lat")) + slack).where("closest <= limit")
        left = F.filter("parts", lambda part: part["apart"] <= F.col("limit"))
        open_cubes = opened.select("lon", "lat", *AXES, F.explode(left).alias("part")).select("lon", "lat", *AXES, "part.cube")
    inside = held.select(_cube(FINEST).alias("cube"), F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "best")
    return open_cubes.join(inside, "cube").select("lon", "lat", "to_lon", "to_lat", "best")


def nearby(left: DataFrame, right: DataFrame, metres: int) -> DataFrame:
    """(lon, lat, to_lon, to_lat, distance_m) of distinct points of both sides that lie at most
    so many whole metres apart, up to the width of a cube (96 m)."""
    if metres + 0.5 > 2 * EARTH_RADIUS / 2**NEARBY:
        raise ValueError("cubes are too small for this distance")
    around = F.explode(F.array(*(F.struct(*(F.lit(s).alias(a) for s, a in zip((i, j, k), "ijk"))) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1))))
    near = _in_space(left.select("lon", "lat").distinct()).withColumn("s", around)
    near = near.select("lon", "lat", _cube(NEARBY, tuple(F.col(f"s.{a}") for a in "ijk")).alias("cube"))
    others = _in_space(right.select("lon", "lat").distinct()).select(F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), _cube(NEARBY).alias("cube"))
    away = distance_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat"))
    return near.join(others, "cube").withColumn("distance_m", away).where(F.col("distance_m") <= metres).drop("cube")
