"""Benchmark passages in training text, found with spaced seeds.

A seed is a mask over consecutive words that ignores some of them.  A passage with
words replaced still agrees with the benchmark under a mask whose ignored places hold
the replaced words.  Hashes of both sides under each mask are joined; around each hit
the texts are laid side by side, and words that agree are counted.

A bitmap of fixed size holds the benchmark's hashes.  Only the words around places that
are found in it leave the first scan, as far as the longest benchmark text could reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.marks import hash_marks, marked
from civiclake.llm.postings import blocks
from civiclake.llm.rows import stored_rows, with_row_key, without_rows
from civiclake.llm.word_hashes import pattern_hashes, word_hashes
from civiclake.session import new_work_folder

# Places of the words that count, eight of at most twelve.  One replaced word in
# twelve leaves at least one mask intact.
MASKS = [(0, 1, 2, 3, 4, 5, 6, 7), (0, 1, 3, 4, 6, 7, 9, 10), (0, 2, 3, 5, 6, 8, 9, 11), (0, 1, 2, 5, 6, 7, 10, 11)]
MIN_WORDS = 10  # a shorter overlap may be chance


def seed_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, positions) of a text under all masks; hashes of different masks differ."""
    found = [pattern_hashes(words, m) ^ np.uint64(k) for k, m in enumerate(MASKS)]
    return np.concatenate(found), np.concatenate([np.arange(len(f), dtype=np.int64) for f in found])


def benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, hashes, places) of every benchmark text with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ends = word_hashes(batch.column("text").to_pylist())
            texts = [words[a:b] for a, b in zip(ends, ends[1:])]
            seeds = [seed_hashes(w) for w in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.array([w.tobytes() for w in texts], pa.binary()),
                    pa.array([h.view(np.int64) for h, _ in seeds], pa.list_(pa.int64())),
                    pa.array([p for _, p in seeds], pa.list_(pa.int64())),
                ],
                ["item_id", "words", "hashes", "places"],
            )

    return benchmark.select("item_id", "text").mapInArrow(run, "item_id long, words binary, hashes array<long>, places array<long>")


def best_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """(start in doc, words, agreeing words) of the stretch that says most for a copy
    when item[i] lies beside doc[i + shift].  An agreeing word counts 1, another one -4,
    so a stretch only grows over words of which four in five agree."""
    a, b = max(0, -shift), min(len(item), len(doc) - shift)
    same = item[a:b] == doc[a + shift : b + shift]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    lowest = np.minimum.accumulate(sums)
    first = np.maximum.accumulate(np.where(np.diff(lowest, prepend=1) < 0, np.arange(len(sums)), 0))
    ends = np.flatnonzero(sums - lowest == (sums - lowest).max())
    end = ends[np.argmax(ends - first[ends])]  # of stretches that say as much, the longest
    start = first[end]
    return a + shift + int(start), int(end - start), int(same[start:end].sum())


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """keyed_contamination of docs, with row numbers that hold for this result only."""
    return keyed_contamination(with_row_key(docs.select("doc_id", "text")), benchmark)


def keyed_contamination(keyed: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row_key, doc_id, item_id, start_word, n_words, n_agreeing), one row for each
    document of keyed (row_key, doc_id, text) and the benchmark item of which it holds a passage: at least ten words, or
    the whole item if it has eight or nine, of which four in five agree in place.

    Items of fewer than eight words, NULL and empty texts match nothing.  Rows that
    repeat are reported each; of benchmark rows that share an item_id, each can match.
    """
    spark = keyed.sparkSession
    folder = new_work_folder(spark, "decontamination")
    with_row_key(benchmark_seeds(benchmark), "item").write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    seeds = items.select("item", F.explode(F.arrays_zip("hashes", "places")).alias("s")).select("item", F.col("s.hashes").alias("hash"), F.col("s.places").alias("item_place"))
    marks = hash_marks(seeds.select("hash"))
    reach = (items.agg(F.max(F.length("words"))).first()[0] or 0) // 8

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            words, ends = word_hashes(batch.column("text").to_pylist())
            rows, starts, texts, hashes, places = [], [], [], [], []
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                h, p = seed_hashes(words[a:b])
                hit = np.flatnonzero(marked(marks.value, h))
                hit = hit[np.argsort(p[hit], kind="stable")]
                for part in np.split(hit, 1 + np.flatnonzero(np.diff(p[hit]) > 2 * reach)) if len(hit) else []:
                    start = max(0, p[part[0]] - reach)
                    rows.append(i)
                    starts.append(start)
                    texts.append(words[a + start : min(b, a + p[part[-1]] + reach)].tobytes())
                    hashes.append(h[part].view(np.int64))
                    places.append(p[part] - start)
            if rows:
                at = pa.array(rows, pa.int64())
                longs = pa.list_(pa.int64())
                made = [pa.array(v, t) for v, t in ((starts, pa.int64()), (texts, pa.binary()), (hashes, longs), (places, longs))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(at), batch.column("doc_id").take(at), *made], ["row_key", "doc_id", "start", "doc_words", "hashes", "places"]
                )

    keyed.select("row_key", "doc_id", "text").mapInArrow(
        scan, "row_key long, doc_id long, start long, doc_words binary, hashes array<long>, places array<long>"
    ).write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    pairs = (
        hits.select("row_key", "start", F.explode(F.arrays_zip("hashes", "places")).alias("s"))
        .select("row_key", "start", F.col("s.hashes").alias("hash"), F.col("s.places").alias("place"))
        .join(seeds, "hash")
        .select("row_key", "start", "item", (F.col("place") - F.col("item_place")).alias("shift"))
        .distinct()
    )

    @F.pandas_udf("start_word long, n_words long, n_agreeing long")
    def overlap(doc: pd.Series, item: pd.Series, shift: pd.Series) -> pd.DataFrame:
        found = [best_overlap(np.frombuffer(d, np.uint64), np.frombuffer(i, np.uint64), s) for d, i, s in zip(doc, item, shift)]
        return pd.DataFrame(found, columns=["start_word", "n_words", "n_agreeing"]).astype("int64")

    sides = pairs.join(items.select("item", "item_id", "words"), "item").join(hits.select("row_key", "start", "doc_id", "doc_words"), ["row_key", "start"])
    verified = sides.select("row_key", "doc_id", "item_id", "start", (F.length("words") / 8).alias("size"), overlap("doc_words", "words", "shift").alias("o"))
    return (
        verified.where(F.col("o.n_words") >= F.least(F.lit(MIN_WORDS), "size"))
        .groupBy("row_key", "doc_id", "item_id")
        .agg(F.max(F.struct("o.n_agreeing", "o.n_words", (F.col("start") + F.col("o.start_word")).alias("start_word"))).alias("o"))
        .select("row_key", "doc_id", "item_id", "o.start_word", "o.n_words", "o.n_agreeing")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """docs without the rows that hold a benchmark passage; columns unchanged."""
    rows = stored_rows(docs)
    found = keyed_contamination(rows.select("row_key", "row.doc_id", "row.text"), benchmark)
    return without_rows(rows, found)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the passage."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(docs, benchmark).drop("row_key")
