"""Near-duplicate documents by MinHash bands and odd sketches.

A document's set holds its distinct five-word shingles.  Two documents are linked
when their sets overlap by a given percentage or more, and linked documents form a
group.

1. Documents with equal sets are one from here on (the one with the smallest row number).
2. MinHash bands find candidates.  There are as many bands as it takes for sets at the
   threshold to miss all of them with a probability of at most 1e-7.
3. MinHash samples are folded into an odd sketch, a bitmap in which every sample
   flips one bit.  The bits that differ between two sketches estimate how many samples
   differ, most precisely where few do.  In a bucket, sketches join whatever may be
   linked into clusters; only the joining pairs leave a task, never all pairs.
4. Clusters are small sets of texts that resemble each other.  Their full sets are
   compared, and the pairs that join groups are the result.

A bucket or cluster beyond a tile's size is compared tile by tile in different tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import blocks
from civiclake.llm.rows import stored_rows, without_rows
from civiclake.llm.word_hashes import PRIME, mixed, pattern_hashes, word_hashes
from civiclake.operators.components import link_components
from civiclake.session import new_work_folder

SHINGLE = 5
PERCENT = 85
ROWS = 5  # samples in a band
MISSED = 1e-7  # of the links at the threshold, so many may share no band
SKETCH_BITS = 512
BUCKET_TILE, CLUSTER_TILE = 4096, 1024


def band_count(percent: float) -> int:
    """Bands under which at most MISSED of the sets that overlap by percent share none."""
    return math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** ROWS))


def most_differing(percent: float) -> float:
    """Samples that may differ between sets at the threshold: 100 - percent in a hundred
    are expected; 6 standard deviations more still count, so a sketch hardly ever hides a link."""
    samples, same = band_count(percent) * ROWS, percent / 100
    return samples * (1 - same) + 6 * (samples * same * (1 - same)) ** 0.5


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct shingles; all words as one if there are fewer."""
    if not len(words):
        return words
    return np.unique(pattern_hashes(words, tuple(range(min(SHINGLE, len(words))))))


def min_hashes(shingles: np.ndarray, samples: int = band_count(PERCENT) * ROWS) -> np.ndarray:
    """The smallest of the set's hashes under each of so many hash functions."""
    seeds = mixed(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(samples, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 512):
        least = np.minimum(least, (shingles[i : i + 512, None] * seeds).min(axis=0))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap in which each (function, smallest hash) flips one bit."""
    bit = mixed(samples + np.arange(len(samples), dtype=np.uint64) * PRIME) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bit.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def differing_samples(bits: np.ndarray) -> np.ndarray:
    """Samples in which two documents differ, estimated from the differing bits of
    their sketches: n flips leave (1 - (1 - 2/b)**n) * b/2 odd bits on average."""
    share = np.minimum(2 * bits / SKETCH_BITS, 0.999)
    return np.log1p(-share) / np.log1p(-2 / SKETCH_BITS) / 2  # each differing sample flips a bit in both


class Groups:
    """Disjoint sets over 0..n-1."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: int, b: int) -> None:
        one, other = self.label[a], self.label[b]
        self.label[self.label == max(one, other)] = min(one, other)


def describe(keyed: DataFrame, percent: float) -> DataFrame:
    """(id, doc_id, n_shingles, set_key, bands, sketch); set_key is equal for equal sets only
    (128 bits), and the last three are NULL for documents without words."""
    n_bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words, ends = word_hashes(batch.column("text").to_pylist())
            rows: dict[str, list] = {"n_shingles": [], "set_key": [], "bands": [], "sketch": []}
            for a, b in zip(ends, ends[1:]):
                s = shingle_set(words[a:b])
                rows["n_shingles"].append(len(s))
                if not len(s):
                    for name in ("set_key", "bands", "sketch"):
                        rows[name].append(None)
                    continue
                samples = min_hashes(s, n_bands * ROWS)
                banded = np.zeros(n_bands, np.uint64)
                for r in range(ROWS):
                    banded = banded * PRIME + samples[r::ROWS]
                rows["set_key"].append(np.array([mixed(s).sum(), mixed(s ^ PRIME).sum()], np.uint64).tobytes())
                rows["bands"].append(mixed(banded + np.arange(n_bands, dtype=np.uint64)).view(np.int64))
                rows["sketch"].append(odd_sketch(samples).tobytes())
            kinds = {"n_shingles": pa.int64(), "set_key": pa.binary(), "bands": pa.list_(pa.int64()), "sketch": pa.binary()}
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("doc_id"), *(pa.array(rows[k], t) for k, t in kinds.items())], ["id", "doc_id", *kinds])

    return keyed.select("id", "doc_id", "text").mapInArrow(run, "id long, doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def tiled(rows: DataFrame, group: str, size: int) -> DataFrame:
    """rows with (tile_a, tile_b): each group is cut into tiles of about `size` rows,
    and every row goes wherever its tile meets another one.  Most groups are one tile."""
    counts = rows.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("tiles")).where("tiles > 1")
    tile = F.pmod(F.xxhash64("id"), F.coalesce("tiles", F.lit(1))).cast("int")
    other = F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)
    return (
        rows.join(counts, group, "left")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(other))
        .select(*rows.columns, "tile", F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"))
    )


def join_likely(ids: np.ndarray, sketches: np.ndarray, differing: float, out: list) -> None:
    """Adds to out the pairs that join a bucket's documents into clusters of likely links."""
    groups = Groups(len(ids))
    for i in range(len(ids) - 1):
        rest = i + 1 + np.flatnonzero(groups.label[i + 1 :] != groups.label[i])
        if len(rest):
            bits = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
            for j in rest[differing_samples(bits) <= differing]:
                if groups.label[i] != groups.label[j]:
                    groups.join(i, j)
                    out.append((ids[i], ids[j]))


def sketch_links(batches: Iterator[pa.RecordBatch], differing: float) -> Iterator[pa.RecordBatch]:
    """join_likely for rows sorted by (bucket, tile_a, tile_b).  Most buckets have two or
    three rows, so many are done for each batch; the last one may go on in the next."""
    held: pa.Table | None = None

    def links(rows: pa.Table, whole: bool) -> tuple[pa.RecordBatch, pa.Table]:
        keys = np.column_stack([rows.column(c).to_numpy() for c in ("bucket", "tile_a", "tile_b")])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        ends = np.append(starts[1:], len(keys))
        last = len(keys) if whole else starts[-1]
        ids = rows.column("id").to_numpy()
        sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(ids), -1)
        out: list = []
        for a, b in zip(starts, ends):
            if b <= last:
                join_likely(ids[a:b], sketches[a:b], differing, out)
        pairs = np.array(out, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"]), rows.slice(last)

    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            found, held = links(rows if held is None else pa.concat_tables([held, rows]), False)
            yield found
    if held is not None and len(held):
        yield links(held, True)[0]


def set_links(part: pd.DataFrame, percent: float) -> pd.DataFrame:
    """Pairs whose full sets overlap enough, as many as join the cluster's groups."""
    sets = [np.frombuffer(s, np.uint64) for s in part["shingles"]]
    ids, groups, out = part["id"].to_numpy(), Groups(len(part)), []
    size = np.array([len(s) for s in sets])
    # Number the cluster's shingles, so one document meets all others in one pass.
    known, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    starts = np.concatenate([[0], np.cumsum(size)])
    for i in range(len(sets) - 1):
        if (groups.label[i + 1 :] == groups.label[i]).all():
            continue
        mine = np.zeros(len(known), bool)
        mine[codes[starts[i] : starts[i + 1]]] = True
        later = starts[i + 1]
        common = np.bincount(owner[later:][mine[codes[later:]]], minlength=len(sets))
        linked = 100 * common >= percent * (size + size[i] - common)
        for j in np.flatnonzero(linked[i + 1 :]) + i + 1:
            if groups.label[i] != groups.label[j]:
                groups.join(i, j)
                out.append((ids[i], ids[j]))
    return pd.DataFrame(out, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, percent: float = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) with a row for every row of docs;
    documents are linked from an overlap of percent on.

    component_id is the smallest doc_id of the document's group.  One row of each group
    stays, the first by doc_id; rows without one come last.  NULL, empty and blank texts
    are linked with nothing.
    """
    rows = stored_rows(docs.select("doc_id", "text"))
    return near_groups(rows.select(F.col("row_key").alias("id"), "row.*"), percent).drop("id")


def near_groups(keyed: DataFrame, percent: float) -> DataFrame:
    """near_duplicates with the id of each row, for stored rows (id, doc_id, text) whose
    ids differ; doc_ids may repeat or be missing."""
    spark = keyed.sparkSession
    folder = new_work_folder(spark, "near-dedup")
    describe(keyed, percent).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    usable = described.where("set_key is not null")

    # Equal sets: one document stands for all.
    usable.groupBy("set_key").agg(F.min("id").alias("first"), F.min_by(F.struct("bands", "sketch"), "id").alias("s")).select(
        F.col("first").alias("id"), "set_key", "s.bands", "s.sketch"
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    # Buckets with one document say nothing, and most are such.
    in_band = sets.select("id", F.explode("bands").alias("bucket"))
    shared = in_band.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    in_band.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets").join(sets.select("id", "sketch"), "id")
    differing = most_differing(percent)
    place = ["bucket", "tile_a", "tile_b"]
    tiled(buckets, "bucket", BUCKET_TILE).select("id", "sketch", *place).repartition(*place).sortWithinPartitions(*place).mapInArrow(
        lambda batches: sketch_links(batches, differing), "a long, b long"
    ).distinct().write.parquet(f"{folder}/likely")
    clusters = link_components(spark.read.parquet(f"{folder}/likely"))

    # Full sets of the documents in clusters, from their texts.
    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words, ends = word_hashes(batch.column("text").to_pylist())
            found = [shingle_set(words[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array(found, pa.binary())], ["id", "component", "shingles"])

    members = keyed.select("id", "text").join(clusters.withColumnRenamed("node", "id"), "id")
    members.mapInArrow(full_sets, "id long, component long, shingles binary").where(F.length("shingles") > 0).write.parquet(f"{folder}/full")
    confirmed = (
        tiled(spark.read.parquet(f"{folder}/full"), "component", CLUSTER_TILE)
        .groupBy("component", "tile_a", "tile_b")
        .applyInPandas(lambda part: set_links(part, percent), "a long, b long")
    )

    # Documents with equal sets follow the one that stands for them.
    copies = usable.select(F.col("id").alias("copy"), "set_key").join(sets.select("set_key", "id"), "set_key").where("copy != id").select("id", "copy")
    groups = link_components(confirmed.union(copies)).withColumnRenamed("node", "id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id")
    first = described.select("id", "doc_id").join(groups, "id").groupBy("component").agg(F.min(order).alias("first"))
    return described.join(groups.join(first, "component").select("id", "first"), "id", "left").select(
        "id",
        "doc_id",
        "n_shingles",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        F.coalesce(F.col("first.id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, percent: float = PERCENT) -> DataFrame:
    """docs without those that are near copies of a document that stays; columns unchanged."""
    rows = stored_rows(docs)
    gone = near_groups(rows.select(F.col("row_key").alias("id"), "row.doc_id", "row.text"), percent).where("not kept")
    return without_rows(rows, gone.withColumnRenamed("id", "row_key"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the group of near copies that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 85)
