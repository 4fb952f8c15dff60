"""The daily load, backfill and streaming load."""

import os

from civiclake.plans import landing, silver
from civiclake.plans.build import incremental_warehouse
from civiclake.schemas import FACT_COLUMNS
from civiclake.sources.tables import read_permit_pages
from tests.compare import _key, _norm


def rows_of(df):
    return sorted((tuple(_norm(r[c]) for c in FACT_COLUMNS) for r in df.collect()), key=_key)


def test_ingest_job_matches_archive_roundtrip(spark, sf001):
    assert landing.ingest_run_to_bronze_job(spark, sf001).count() == landing.archive_roundtrip_job(spark, sf001).count()
