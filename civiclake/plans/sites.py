"""Reports that go by where permits lie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclake.functions import dimension_label, json_point
from civiclake.operators.nearest import nearby, nearest
from civiclake.plans.analytics import current_permits
from civiclake.session import stored
from civiclake.sources.tables import read_permit_records

SAME_SITE_M = 50


def with_location(rows: DataFrame) -> DataFrame:
    """rows with lon and lat of their point, both NULL if it lies outside the globe's range."""
    p = json_point("geo_point_2d")
    point = F.struct(p["lon"].alias("__lon"), p["lat"].alias("__lat"))
    valid = F.col("__lon").between(-180, 180) & F.col("__lat").between(-90, 90)
    # inline reads each text once, not once for every use of its numbers.
    return rows.select(*rows.columns, F.inline(F.array(point))).select(*rows.columns, F.when(valid, F.col("__lon")).alias("lon"), F.when(valid, F.col("__lat")).alias("lat"))


def fill_missing_area(permits: DataFrame) -> DataFrame:
    """(permitnumber, local_area, donor_permit, distance_m) for every located permit without a
    local area: the area of the nearest permit that has one, by whole metres, ties by number."""
    placed = stored(permits.where("lon is not null").select("permitnumber", "lon", "lat", dimension_label("geolocalarea").alias("area")), "placed")
    missing, donors = placed.where("area = 'Unknown'"), placed.where("area != 'Unknown'")
    found = nearest(missing, donors, F.struct("permitnumber", "area"))
    return missing.select("permitnumber", "lon", "lat").join(found, ["lon", "lat"], "left").select(
        "permitnumber", F.col("best.area").alias("local_area"), F.col("best.permitnumber").alias("donor_permit"), "distance_m"
    )


def demolition_followup(permits: DataFrame) -> DataFrame:
    """For every demolition permit, the next new building within 50 m: the earliest issued on
    the same day or later, then the nearest, then by number.

    Sites are compared point by point and day by day, so a point that very many permits share
    costs no more than its days.
    """
    work = dimension_label("typeofwork")
    demolitions = permits.where(work == "Demolition").select("permitnumber", "issue_date", "lon", "lat")
    buildings = permits.where((work == "New Building") & F.col("issue_date").isNotNull() & F.col("lon").isNotNull())
    new = buildings.groupBy("lon", "lat", "issue_date").agg(F.min(F.struct("permitnumber", F.col("projectvalue").alias("value"))).alias("new"))
    days = demolitions.where("issue_date is not null and lon is not null").select("lon", "lat", "issue_date").distinct()
    sites = nearby(days, new, SAME_SITE_M)
    starts = sites.join(days, ["lon", "lat"]).select(*sites.columns, "issue_date", F.lit(None).cast(new.schema["new"].dataType).alias("new"))
    built = sites.join(new.select(F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "issue_date", "new"), ["to_lon", "to_lat"])
    events = starts.unionByName(built.select(starts.columns)).withColumn("built", F.when(F.col("new").isNotNull(), F.struct("issue_date", "distance_m", "new")))
    later = Window.partitionBy("lon", "lat", "to_lon", "to_lat").orderBy("issue_date", F.col("new").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    next_built = events.withColumn("next", F.first("built", ignorenulls=True).over(later)).where("new is null")
    chosen = next_built.groupBy("lon", "lat", "issue_date").agg(F.min("next").alias("next"))
    return demolitions.join(chosen, ["lon", "lat", "issue_date"], "left").select(
        F.col("permitnumber").alias("demolition_permit"),
        F.col("issue_date").alias("demolition_date"),
        F.col("next.new.permitnumber").alias("new_permit"),
        F.col("next.issue_date").alias("new_date"),
        F.col("next.new.value").alias("new_value"),
        F.col("next.distance_m").alias("distance_m"),
        F.date_diff("next.issue_date", "issue_date").alias("wait_days"),
    )


def fill_missing_area_job(spark: SparkSession, folder: str) -> DataFrame:
    """Permits without a local area, with the area of the nearest permit that has one."""
    return fill_missing_area(with_location(current_permits(read_permit_records(spark, folder))))


def demolition_followup_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every demolition, the new building permitted next on the same site and how long the site waited."""
    return demolition_followup(with_location(current_permits(read_permit_records(spark, folder))))
