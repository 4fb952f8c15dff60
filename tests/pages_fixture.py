"""Hand-built landed pages.  Every record, name and address is made up for
the tests."""

import datetime as dt

from civiclake.schemas import PAGE_SCHEMA, RECORD_FIELDS

FIELDS = [n for n, _ in RECORD_FIELDS]


def record(permit, **fields):
    rec = dict.fromkeys(FIELDS)
    rec.update(permitnumber=permit, issuedate="2024-11-01", permitnumbercreateddate="2024-10-01")
    rec.update(fields)
    return tuple(rec[f] for f in FIELDS)


def page(page_id, run_id, offset, status, records, minute, day="2024-11-01"):
    return (
        page_id, run_id, day, offset, 100, status,
        dt.datetime(2024, 11, 2, 14, minute), records,
    )


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def runs_df(spark, rows):
    """rows: (run_id, batch_id, logical_day, attempt, status)"""
    return spark.createDataFrame(
        [(r, b, d, a, dt.datetime(2024, 11, 2, 15), None, s, None) for r, b, d, a, s in rows],
        "run_id long, batch_id long, logical_day string, attempt int, triggered_at timestamp, "
        "finished_at timestamp, status string, n_records long",
    )
