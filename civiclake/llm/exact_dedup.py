"""Exact de-duplication by distributed most-significant-digit radix partitioning.

Documents are split by the length of their text and its leading bytes, then each
group again by the bytes that follow, until a group has one document or its texts
have ended.  Texts that ended together are equal byte for byte, so no digest
decides equality.  A digit is a run of bytes, longer in each round: a text of any
length takes a logarithmic number of rounds.

A bitmap of fixed size tells which first digits may occur twice; all other
documents are alone and never move.  A round counts its groups with map-side
aggregation and joins them back to the documents, so a group that holds a third of
all rows is one row on the one side and is split by adaptive execution on the
other.  Each round writes its outcome to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.marks import hash_marks, may_hold
from civiclake.llm.rows import stored_rows, with_row_key, without_rows
from civiclake.session import new_work_folder

FIRST_DIGIT = 64
GROWTH = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column | str) -> Column:
    """Text with A-Z in lower case and nothing else changed; NULL is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """keyed_text_groups of docs, with row numbers that hold for this result only."""
    return keyed_text_groups(with_row_key(docs.select("doc_id", "text")))


def keyed_text_groups(keyed: DataFrame) -> DataFrame:
    """(row_key, doc_id, keep_id, group_size, kept, text_sha256) for every row of keyed
    (row_key, doc_id, text).

    Rows whose normalised texts are equal form a group, and the one with the
    largest doc_id stays; of rows that also share that doc_id, one stays.  NULL
    texts count as empty, and a NULL doc_id is smaller than any other.
    text_sha256 describes the normalised text; the grouping doesn't use it.
    """
    spark = keyed.sparkSession
    folder = new_work_folder(spark, "exact-dedup")
    text = normalised("text").cast("binary")
    rows = keyed.select("row_key", "doc_id", text.alias("rest"))
    rows = rows.select("*", F.octet_length("rest").cast("long").alias("group"))
    start = F.xxhash64("group", F.substring("rest", 1, FIRST_DIGIT)).alias("start")
    repeated = hash_marks(rows.groupBy(start).count().where("count > 1"))
    rows.withColumn("open", may_hold(repeated, start)).select(
        "row_key", "doc_id", "group", F.when(F.col("open"), F.col("rest")).alias("rest"), F.sha2("rest", 256).alias("text_sha256"), "open"
    ).write.partitionBy("open").parquet(f"{folder}/rows-0")

    schema = "row_key long, doc_id long, group long, rest binary, text_sha256 string, open boolean"
    rows = spark.read.schema(schema).parquet(f"{folder}/rows-0")
    alone = rows.where("not open").select(
        "row_key", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    settled, at, width, done = [alone], 1, FIRST_DIGIT, 0
    rows = rows.where("open")
    while rows.limit(1).count():
        done += 1
        digit = F.substring("rest", at, width)
        best = F.max(F.struct("doc_id", "row_key"))
        groups = (
            rows.groupBy("group", digit.alias("digit"))
            .agg(F.count("*").alias("group_size"), best.alias("keep"))
            .select("group", "digit", "group_size", "keep", F.monotonically_increasing_id().alias("next"))
        )
        groups.write.parquet(f"{folder}/groups-{done}")
        ended = (F.col("group_size") == 1) | (F.octet_length("digit") < width)
        rows.withColumn("digit", digit).join(spark.read.parquet(f"{folder}/groups-{done}"), ["group", "digit"]).select(
            "row_key",
            "doc_id",
            F.col("next").alias("group"),
            F.when(~ended, F.col("rest")).alias("rest"),
            "text_sha256",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("keep.row_key") == F.col("row_key")).alias("kept"),
            (~ended).alias("open"),
        ).write.partitionBy("open").parquet(f"{folder}/rows-{done}")
        rows = spark.read.schema(f"{schema}, keep_id long, group_size long, kept boolean").parquet(f"{folder}/rows-{done}")
        settled.append(rows.where("not open").select(alone.columns))
        rows = rows.where("open").select("row_key", "doc_id", "group", "rest", "text_sha256")
        at, width = at + width, width * GROWTH
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """docs without the rows whose text another row keeps; columns unchanged."""
    rows = stored_rows(docs)
    return without_rows(rows, keyed_text_groups(rows.select("row_key", "row.doc_id", "row.text")).where("not kept"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return equal_text_groups(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("row_key")
