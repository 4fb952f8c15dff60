"""Keeps growing silver tables readable: the folders of each past month become one.

Every load adds a folder to each table.  Merging those of closed months leaves one folder
a month, however many years of daily loads there are.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans import silver
from civiclake.plans.loading import replayed_fact
from civiclake.schemas import FACT_COLUMNS
from civiclake.session import new_work_folder, run_concurrently
from civiclake.sources.tables import read_permit_records
from civiclake.sources.warehouse import LOAD_COLUMN, MERGED, Warehouse, load_batch_id

PERIOD = re.compile(rf"^(?:batch|{MERGED})(\d{{6}})")


def compact(wh: Warehouse, table: str) -> list[str]:
    """Merge the finished loads of every month before the table's latest into one folder each.

    Readers see the old folders or the new ones, never both.  Loads that have not ended, those
    whose name has no month, and months that are one merged folder already stay as they are, so
    a second run changes nothing and a later load into a merged month is merged by the next run.
    Returns the months merged.
    """
    month = {load: found[1] for load in wh.finished_loads(table) if (found := PERIOD.match(load))}
    latest = max(month.values(), default="")
    loads: dict[str, list[str]] = {}
    for load, m in month.items():
        loads.setdefault(m, []).append(load)
    due = {m for m, names in loads.items() if m < latest and (len(names) > 1 or not names[0].startswith(MERGED))}
    wh.replace_loads(table, {load: m for load, m in month.items() if m in due})
    return sorted(due)


def stored_by_batch(wh: Warehouse, bronze: DataFrame) -> list[str]:
    """Fill the growing tables with one folder per raw batch, as daily loads from the first day
    on would have left them.  Returns the tables."""
    rows = {"fact_building_permits": replayed_fact(bronze).select(*FACT_COLUMNS, "first_batch_id")}
    rows |= {table: silver.bridge_by_batch(bronze, column, key) for table, (column, key) in silver.BRIDGES.items()}
    run_concurrently([lambda t=t: wh.append_loads(t, rows[t], "first_batch_id") for t in rows])
    return list(rows)


def silver_table_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the closed months of the growing silver tables and read the tables back: one row per
    stored row, with its month, and its load where that has not been merged."""
    wh = Warehouse(spark, new_work_folder(spark, "compaction"))
    tables = stored_by_batch(wh, read_permit_records(spark, folder))
    run_concurrently([lambda t=t: compact(wh, t) for t in tables])

    def read_back(table: str) -> DataFrame:
        use = F.col(silver.BRIDGES[table][1]) if table in silver.BRIDGES else F.lit(None).cast("string")
        period = F.regexp_extract(LOAD_COLUMN, PERIOD.pattern, 1).cast("long")
        return wh.stored_loads(table).select(F.lit(table).alias("table_name"), period.alias("period"), load_batch_id().alias("load_id"), "id_permit", use.alias("id_use"))

    return reduce(DataFrame.unionByName, map(read_back, tables))
