"""Typing checks on raw rows.

The fact types two date texts and keeps two location texts as JSON; a row
whose values cannot be typed is quarantined instead of failing the build.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions import is_valid_date_text, is_valid_json

DATE_COLUMNS = ("permitnumbercreateddate", "issuedate")
JSON_COLUMNS = ("geom", "geo_point_2d")
CHECKED_COLUMNS = tuple(sorted(DATE_COLUMNS + JSON_COLUMNS))


def _valid(name: str) -> Column:
    return is_valid_date_text(name) if name in DATE_COLUMNS else is_valid_json(name)


def is_valid_row(cols: tuple[str, ...] = CHECKED_COLUMNS) -> Column:
    """True when every checked column can be typed."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & _valid(name)
    return cond


def invalid_reasons() -> Column:
    """Sorted names of the columns that cannot be typed (empty when valid)."""
    flags = F.array(*[F.when(~_valid(n), F.lit(n)) for n in CHECKED_COLUMNS])
    return F.filter(flags, lambda x: x.isNotNull())


def valid_rows(bronze: DataFrame) -> DataFrame:
    """Rows the fact build may type."""
    return bronze.where(is_valid_row())


def quarantine(bronze: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per stored record (replayed copies once) that cannot be typed,
    with the offending column names."""
    return (
        bronze.where(~is_valid_row())
        .select("_batch_id", "_seq", "permitnumber", invalid_reasons().alias("reasons"), *by)
        .dropDuplicates(["_batch_id", "_seq", *by])
    )


def cast_failures(bronze: DataFrame) -> DataFrame:
    """One row per (record, column) whose value cannot be typed."""
    checks = F.array(
        *[
            F.when(~_valid(n), F.struct(F.lit(n).alias("column_name"), F.col(n).alias("raw_value")))
            for n in CHECKED_COLUMNS
        ]
    )
    return (
        bronze.where(~is_valid_row())
        .select("_batch_id", "_seq", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("c"))
        .select("_batch_id", "_seq", "c.column_name", "c.raw_value")
        .dropDuplicates(["_batch_id", "_seq", "column_name"])
    )
