"""Ranks all documents for many search texts at once, with dense blocked matrix products.

The search texts ("items") are cut into tiles, each with a compact vocabulary of its own
terms.  The documents come in tiles as well: how much each term counts in each document is
its impact.  The product of an item tile (weights by terms) and a document tile (impacts by
documents) is the score of all its pairs.

All scores are whole numbers.  Products run in float64, over so few terms at a time that no
partial sum reaches 2**53, so they are exact and equal scores stay equal.  A task keeps the
best documents of each item and passes on no others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import blocks
from civiclake.operators.ranking import top_k_per_group
from civiclake.session import new_work_folder

ITEM_TILE, TERM_TILE, DOC_TILE = 256, 1024, 512
BLOCK_BYTES = 16 << 20  # item text that tasks hold at a time; more takes further passes
EXACT = 2**53
MOST_IMPACT = 10**6
LENGTH_SHARE = 75  # percent of a document's length that its impacts are divided by

# Letters and digits stay, A-Z in lower case; other ASCII characters part terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """(terms, counts): the terms of all texts in a row, and how many each text has."""
    found = [(t or b"").translate(TERM_BYTES).split() for t in texts.cast(pa.binary()).to_pylist()]
    each = np.fromiter(map(len, found), np.int64, len(found))
    return pa.array(chain.from_iterable(found), pa.binary(), size=int(each.sum())).dictionary_encode(), each


def entries_of(texts: pa.Array, known: dict[bytes, int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """(text, term, frequency, terms in each text, vocabulary), the first three with one entry
    for each distinct term of a text; only for known terms if given."""
    terms, each = terms_of(texts)
    words = terms.dictionary.to_pylist()
    number = np.arange(len(words)) if known is None else np.fromiter((known.get(w, -1) for w in words), np.int64, len(words))
    code = number[terms.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    size = max(len(words) if known is None else len(known), 1)
    pair, frequency = np.unique((np.repeat(np.arange(len(each)), each) * size + code)[code >= 0], return_counts=True)
    return pair // size, pair % size, frequency, each, words


def item_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> Iterator[tuple[int, int, list]]:
    """(first item, items, parts) of each tile of items; a part is (terms, entries' items, entries'
    columns, entries' weights), and the weights of its columns times MOST_IMPACT add up to less than EXACT."""
    for first in range(0, int(item.max(initial=-1)) + 1, ITEM_TILE):
        mine = slice(*np.searchsorted(item, [first, first + ITEM_TILE]))
        rows, values = item[mine] - first, weight[mine]
        terms, column = np.unique(term[mine], return_inverse=True)
        highest = np.zeros(len(terms), np.int64)
        np.maximum.at(highest, column, values)
        # A term repeated so often that it alone is too much gives several columns.
        copies = highest // (EXACT // MOST_IMPACT // 2) + 1
        parts, start, total = [], 0, 0
        cost = np.repeat(highest // copies + 1, copies)
        owner = np.repeat(np.arange(len(terms)), copies)
        copy = np.arange(len(owner)) - np.repeat(np.cumsum(copies) - copies, copies)
        for c in range(len(owner) + 1):
            if c == len(owner) or c - start == TERM_TILE or (total + int(cost[c])) * MOST_IMPACT >= EXACT:
                if c > start:
                    parts.append((start, c))
                start, total = c, 0
            if c < len(owner):
                total += int(cost[c])
        made = []
        by_column = np.argsort(column, kind="stable")
        bounds = np.searchsorted(column[by_column], np.arange(len(terms) + 1))
        for a, b in parts:
            entries = [by_column[bounds[o] : bounds[o + 1]] for o in owner[a:b]]
            sizes = list(map(len, entries))
            e, n, k = np.concatenate(entries), np.repeat(copies[owner[a:b]], sizes), np.repeat(copy[a:b], sizes)
            made.append((terms[owner[a:b]], rows[e], np.repeat(np.arange(b - a), sizes), values[e] // n + (k < values[e] % n)))
        yield first, min(ITEM_TILE, int(rows.max(initial=-1)) + 1), made


class Best:
    """The best documents of every item so far; equal scores go by ascending id, missing ids last."""

    def __init__(self, k: int):
        self.k = k
        self.rows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray, unnamed: np.ndarray) -> None:
        """scores of items first, first + 1, ... by documents."""
        k = min(self.k, scores.shape[1])
        least = np.maximum(np.partition(scores, -k, axis=1)[:, -k], 1)  # all that tie with the k-th take part
        for i in np.flatnonzero(scores.max(axis=1) > 0):
            at = np.flatnonzero(scores[i] >= least[i])
            new = scores[i, at], unnamed[at], ids[at]
            held = self.rows.get(first + i)
            if held is not None:
                if len(held[0]) == self.k and new[0].max() < held[0][-1]:
                    continue
                new = tuple(np.concatenate(x) for x in zip(held, new))
            order = np.lexsort((new[2], new[1], -new[0]))[: self.k]
            self.rows[first + i] = tuple(x[order] for x in new)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents for every row of items (item_id,
    text), of all rows of docs (doc_id, text); fewer if fewer score above 0.

    Terms are runs of letters and digits; A-Z count as lower case and all characters beyond
    ASCII as letters.  A rare term weighs more, and it counts for less in a long document:
    weight * (10**9 * frequency // (1000 * frequency + 8 * length)), where length is 100 for a
    document of average size.  A term that an item repeats counts each time.

    Equal scores rank by ascending doc_id.  NULL and empty texts have no terms and match
    nothing; rows of items that share an item_id are ranked each.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "lexical-search")
    items.select("item_id", "text", F.monotonically_increasing_id().alias("item")).write.parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items")
    passes = math.ceil((stored.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK_BYTES)
    of_pass = F.pmod(F.xxhash64("item"), F.lit(max(passes, 1)))
    found = [_best_of_block(docs, stored.where(of_pass == p), k, f"{folder}/documents-{p}") for p in range(max(passes, 1))]
    ranked = top_k_per_group(reduce(DataFrame.union, found), ["item"], [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], k)
    return ranked.join(stored.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def _best_of_block(docs: DataFrame, items: DataFrame, k: int, folder: str) -> DataFrame:
    """(item, doc_id, score) of the best documents of each task for one block of items."""
    spark = docs.sparkSession
    block = items.select("item", "text").toArrow()
    names = block.column("item").to_numpy()
    item, term, repeats, _, words = entries_of(block.column("text").combine_chunks())
    vocabulary = spark.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            doc, term, frequency, each, _ = entries_of(batch.column("text"), vocabulary.value)
            ends = pa.array(np.searchsorted(doc, np.arange(len(each) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(t))) for x, t in ((term, np.int32), (frequency, np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(each), *lists], ["doc_id", "n_terms", "terms", "frequencies"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        frequencies, "doc_id long, n_terms long, terms array<int>, frequencies array<long>"
    ).where("n_terms > 0").write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, all_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.value), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    rows = counted.select("terms").mapInArrow(holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(len(words), np.int64)
    df[rows["term"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    query = spark.sparkContext.broadcast((names, item, term, repeats * (weight[term] if len(term) else 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, *entries = query.value
        tiles, best = list(item_tiles(*entries)), Best(k)
        column = np.full(len(vocabulary.value), -1)
        for batch in (b.slice(i, DOC_TILE) for b in batches for i in range(0, b.num_rows, DOC_TILE)):
            ids, tile = batch.column("doc_id"), batch.column("terms")
            terms, frequency = tile.flatten().to_numpy(), batch.column("frequencies").flatten().to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), tile.value_lengths().to_numpy())
            share = np.array([LENGTH_SHARE * n * n_docs // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
            impact = 10**9 * frequency // (1000 * frequency + 8 * (100 - LENGTH_SHARE + share)[doc])
            for first, size, parts in tiles:
                scores = np.zeros((size, batch.num_rows), np.int64)
                for columns, rows, at, weights in parts:
                    items = np.zeros((size, len(columns)))
                    items[rows, at] = weights
                    distinct, place = np.unique(columns, return_inverse=True)
                    column[distinct] = np.arange(len(distinct))
                    mine = column[terms] >= 0
                    impacts = np.zeros((len(distinct), batch.num_rows))
                    impacts[column[terms[mine]], doc[mine]] = impact[mine]
                    column[distinct] = -1
                    scores += (items @ (impacts if len(distinct) == len(columns) else impacts[place])).astype(np.int64)
                best.add(first, scores, ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False))
        for i, (score, unnamed, doc_id) in best.rows.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), names[i])), pa.array(doc_id, mask=unnamed), pa.array(score)], ["item", "doc_id", "score"])

    return counted.mapInArrow(search, "item long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(*(spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark")))
