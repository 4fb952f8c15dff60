"""Declared schemas: a landed API page, the raw (bronze) table and the silver
tables.  Schemas are fixed here rather than inferred from each batch."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(name: str) -> StructField:
    return StructField(name, StringType())


GEOM_TYPE = StructType(
    [
        _s("type"),
        StructField(
            "geometry",
            StructType([StructField("coordinates", ArrayType(DoubleType())), _s("type")]),
        ),
    ]
)
POINT_TYPE = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

# Source record fields in the order the API sends them.  Lists and locations
# are nested on the wire and become text in the raw table.
RECORD_FIELDS = [
    ("permitnumber", StringType()),
    ("permitnumbercreateddate", StringType()),
    ("issuedate", StringType()),
    ("permitelapseddays", LongType()),
    ("projectvalue", DoubleType()),
    ("typeofwork", StringType()),
    ("address", StringType()),
    ("projectdescription", StringType()),
    ("permitcategory", StringType()),
    ("applicant", StringType()),
    ("applicantaddress", StringType()),
    ("propertyuse", ArrayType(StringType())),
    ("specificusecategory", ArrayType(StringType())),
    ("buildingcontractor", StringType()),
    ("buildingcontractoraddress", StringType()),
    ("issueyear", StringType()),
    ("geolocalarea", StringType()),
    ("geom", GEOM_TYPE),
    ("yearmonth", StringType()),
    ("geo_point_2d", POINT_TYPE),
]
RECORD_SCHEMA = StructType([StructField(n, t) for n, t in RECORD_FIELDS])

PAGE_SCHEMA = StructType(
    [
        StructField("page_id", LongType()),
        StructField("run_id", LongType()),
        StructField("request_day", StringType()),
        StructField("page_offset", LongType()),
        StructField("page_limit", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("fetched_at", TimestampType()),
        StructField("results", ArrayType(RECORD_SCHEMA)),
    ]
)

NESTED_TEXT_COLUMNS = ("propertyuse", "specificusecategory")
LOCATION_COLUMNS = ("geom", "geo_point_2d")

SOURCE_COLUMNS = [n for n, _ in RECORD_FIELDS]
BRONZE_SCHEMA = StructType(
    [
        StructField(n, StringType() if n in NESTED_TEXT_COLUMNS + LOCATION_COLUMNS else t)
        for n, t in RECORD_FIELDS
    ]
    + [StructField("_batch_id", LongType()), StructField("_seq", LongType())]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

FACT_SCHEMA = StructType(
    [
        _s("id_permit"),
        StructField("created_at_date", DateType()),
        StructField("issue_date", DateType()),
        StructField("project_value", DoubleType()),
        _s("address"),
        _s("description"),
        _s("geom"),
        _s("geo_point_2d"),
        _s("id_work_type"),
        _s("id_permit_category"),
        _s("id_applicant"),
        _s("id_building_contractor"),
        _s("id_geo_local_area"),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
