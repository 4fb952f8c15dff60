"""Numbers that tell rows apart when their ids repeat or are missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.session import new_work_folder


def with_row_key(docs: DataFrame, name: str = "row_key") -> DataFrame:
    """docs with a number of its own for every row, also for rows that repeat.

    Numbers hold for one scan only: another one may split the files differently and
    number the rows anew.  What is joined by row_key comes from one stored scan.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


def stored_rows(docs: DataFrame) -> DataFrame:
    """(row_key, row) for every row of docs, numbered once and written to the shared
    work folder.  row has all columns of docs, so none can clash with row_key."""
    folder = new_work_folder(docs.sparkSession, "rows")
    docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def without_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """stored_rows without those whose row_key gone has, as the columns they came with.

    The list of rows that go is stored first.  Spark then knows its size and sends a short
    one to the texts; texts only move if the list is too long for that.
    """
    folder = new_work_folder(rows.sparkSession, "rows-to-drop")
    gone.select("row_key").distinct().write.parquet(folder)
    return rows.join(rows.sparkSession.read.parquet(folder), "row_key", "left_anti").select("row.*")


def sample_rows(docs: DataFrame, rows: int) -> DataFrame:
    """At most `rows` rows of docs, spread evenly and the same ones in every run.

    Rows are taken by a hash of their number, so copies don't come or go together.
    A first cut leaves little more than `rows`, which keeps the final choice small.
    """
    total = docs.count()
    keyed = with_row_key(docs, "_row").withColumn("_draw", F.xxhash64("_row"))
    if total > rows:
        share = min(1.0, (rows + 4 * rows**0.5) / total)
        keyed = keyed.where(F.col("_draw") < int((share - 0.5) * 2**64 * (1 - 1e-12)))
    return keyed.orderBy("_draw").limit(rows).drop("_row", "_draw")
