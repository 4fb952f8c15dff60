"""Token counts of documents under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import blocks
from civiclake.session import new_work_folder

FREQUENT, FREQUENT_BYTES = 500_000, 64  # most pre-tokens that every task holds, and how long one may be: 36 MB at most
ENCODED_AT_ONCE = 10_000  # the tokenizer keeps far more of a pre-token than its length

# How byte-level BPE cuts text before merging: contractions, then words, numbers
# and other signs with at most one space before them, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _splitter(definition: str):
    """Pattern of the pre-tokens of a tokenizer definition, its added tokens first."""
    d = json.loads(definition)
    pre = d.get("pre_tokenizer") or {}
    if d["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or d.get("normalizer"):
        raise ValueError("pre-tokens can be counted apart for byte-level BPE without prefix space or normaliser only")
    added = [t["content"] for t in d["added_tokens"]]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in d["added_tokens"]):
        raise ValueError("added tokens that take their surroundings with them are not supported")
    plain = regex.compile(PRE_TOKEN)
    if not added:
        return plain.findall
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
    marks = tuple(added)

    def split(text: str) -> list[str]:
        if not any(m in text for m in marks):
            return plain.findall(text)
        out: list[str] = []
        for i, part in enumerate(cut.split(text)):
            out += [part] if i % 2 else plain.findall(part)
        return out

    return split


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(definition)
    t.no_truncation()
    t.no_padding()
    return t


def _terms(texts: pa.Array, definition: str) -> tuple[pa.DictionaryArray, np.ndarray]:
    """(pre-tokens, counts): those of all texts in a row, and how many each text has."""
    split = _splitter(definition)
    found = [split(t) for t in texts.to_pylist()]
    each = np.fromiter(map(len, found), np.int64, len(found))
    return pa.array(chain.from_iterable(found), pa.binary(), size=int(each.sum())).dictionary_encode(), each


def _pieces(terms: list[bytes], definition: str) -> np.ndarray:
    """Number of tokens of each pre-token, encoded a few at a time."""
    found = np.empty(len(terms), np.int64)
    for i in range(0, len(terms), ENCODED_AT_ONCE):
        some = _tokenizer(definition).encode_batch_fast([t.decode() for t in terms[i : i + ENCODED_AT_ONCE]], add_special_tokens=False)
        found[i : i + len(some)] = [len(e) for e in some]
    return found


def _common_pieces(texts: DataFrame, definition: str) -> dict[bytes, int]:
    """Numbers of tokens of the common pre-tokens: of each, short ones that make up at least
    one in FREQUENT of all pre-tokens, so that there can't be more of them."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            terms, _ = _terms(batch.column("text"), definition)
            n = np.bincount(terms.indices.to_numpy(), minlength=len(terms.dictionary))
            yield pa.RecordBatch.from_arrays([terms.dictionary, pa.array(n)], ["term", "n"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("term"), pa.array(_pieces(batch.column("term").to_pylist(), definition))], ["term", "pieces"])

    spark, folder = texts.sparkSession, new_work_folder(texts.sparkSession, "token-counts")
    texts.select("text").mapInArrow(occurrences, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).write.parquet(folder)
    counted = spark.read.parquet(folder)
    total = counted.agg(F.sum("n")).first()[0] or 0
    common = counted.where((F.octet_length("term") <= FREQUENT_BYTES) & (F.col("n") * FREQUENT >= total)).select("term")
    found = common.mapInArrow(encoded, "term binary, pieces long").toArrow()
    return dict(zip(found["term"].to_pylist(), found["pieces"].to_pylist()))


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) with a row for every row of docs.

    tokenizer_json is the text of a byte-level BPE definition.  Common pre-tokens are encoded
    once, and every task holds their numbers.  The others are encoded where a text is read,
    once for each block of texts, so neither texts nor their words are stored or moved.

    Strings of added tokens count as those tokens.  A NULL or empty text has no bytes and
    no tokens; repeated rows are counted each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(_common_pieces(texts, tokenizer_json))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole)):
            found, each = _terms(batch.column("text"), tokenizer_json)
            terms = found.dictionary.to_pylist()
            pieces = np.fromiter((known.value.get(t, -1) for t in terms), np.int64, len(terms))
            rare = np.flatnonzero(pieces < 0)
            pieces[rare] = _pieces([terms[i] for i in rare], tokenizer_json)
            sums = np.concatenate([[0], np.cumsum(pieces[found.indices.to_numpy()])])
            n_tokens = np.diff(sums[np.concatenate([[0], np.cumsum(each)])])
            size = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), size, pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, to plan
    batches and find documents over the context length."""
    from civiclake.llm.vocabulary import vocabulary_file

    with open(vocabulary_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as f:
        return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f.read())
