"""Applicants and the keys they share, on made-up rows worked out by hand."""

import datetime as dt
from hashlib import md5

import pytest

from civiclake.plans import audits, build
from civiclake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA


def key(text):
    return md5(text.encode()).hexdigest()


@pytest.fixture
def folder(spark, tmp_path):
    # number, issue date, applicant, its address, contractor, its address
    rows = [
        ("P1", "2024-01-01", "ann lee", "1 oak st", "ACME", "1 elm"),
        ("P2", "2024-02-01", "ANN LEE.", None, "acme", "2 elm"),  # later, but without an address
        ("P3", None, "Ann  Lee", "5 fir st", None, None),  # two spaces: another name
        ("P3", "2024-01-05", None, "7 ash st", None, None),
        ("P4", "2024-01-06", "***", "", "acme", "3 elm"),
        ("P5", "2024-01-07", "unknown", "8 ash st", None, None),
    ]
    names = ("permitnumber", "issuedate", "applicant", "applicantaddress", "buildingcontractor", "buildingcontractoraddress")
    made = [dict.fromkeys(BRONZE_COLUMNS) | dict(zip(names, r)) | {"geom": "null", "geo_point_2d": "null", "_batch_id": 1, "_seq": i} for i, r in enumerate(rows)]
    spark.createDataFrame([tuple(r[c] for c in BRONZE_COLUMNS) for r in made], BRONZE_SCHEMA).write.parquet(f"{tmp_path}/permit_records.parquet")
    return str(tmp_path)


def test_applicants_keep_the_address_of_their_best_record(spark, folder):
    got = sorted(map(tuple, build.dim_applicant_job(spark, folder).select("description", "address", "id_applicant").collect()))
    want = [("Ann  Lee", "5 Fir St"), ("Ann Lee", "1 Oak St"), ("Unknown", ""), ("Unknown", "7 Ash St"), ("Unknown", "8 Ash St")]
    assert got == [(name, address, key(name)) for name, address in want]
    best = {r.clean_name: (r._seq, r.raw_address) for r in audits.best_applicant_record_job(spark, folder).collect()}
    assert best == {"Ann Lee": (0, "1 oak st"), "Ann  Lee": (2, "5 fir st"), None: (3, "7 ash st"), "": (4, ""), "Unknown": (5, "8 ash st")}


def test_permits_repeat_for_every_row_of_a_shared_key(spark, folder):
    fact = build.fact_building_permits_job(spark, folder).collect()
    assert {n: sum(r.id_permit == n for r in fact) for n in ("P1", "P2", "P3", "P4", "P5")} == {"P1": 2, "P2": 2, "P3": 1, "P4": 6, "P5": 3}
    first = next(r for r in fact if r.id_permit == "P1")
    assert (first.issue_date, first.id_applicant, first.id_building_contractor) == (dt.date(2024, 1, 1), key("Ann Lee"), key("Acme"))
    shared = {r.description: (r.dimension, r.key, r.n_rows, r.n_addresses, r.fact_permits) for r in audits.dimension_key_collisions_job(spark, folder).collect()}
    assert shared == {"Unknown": ("applicant", key("Unknown"), 3, 3, 2), "Acme": ("contractor", key("Acme"), 2, 2, 3)}
