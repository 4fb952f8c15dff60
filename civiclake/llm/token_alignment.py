"""Aligns the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes, so their tokens fall into groups that begin and
end together.  Every token points to the token that reaches farthest right of those
it overlaps.  Following these pointers leads to the last token of the group, and
doubling them (each token takes over its successor's successor) gets all tokens of a
batch there in a logarithmic number of steps, however long the groups are.

Tokens that end together are linked.  How often two vocabulary entries are linked in
the whole corpus tells how well they translate each other.  The shorter of two such
entries ends the longer one, so there are at most as many different pairs as both
vocabularies have characters: under a million, which every task can hold.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import blocks
from civiclake.llm.token_counts import PRE_TOKEN
from civiclake.llm.vocabulary import vocabulary_file
from civiclake.session import new_work_folder

BATCH_BYTES = 1 << 19  # text aligned at a time; tokens take many times their text's memory
SEPARATORS = (",", "|", ";", "")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it
    is visible, else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """A byte-level BPE tokenizer, from the text of its definition.  Ids must ascend in
    the order of the merges, as usual: they are then the ranks that merging goes by."""

    def __init__(self, definition: str):
        import tiktoken

        d = json.loads(definition)
        pre, entries = d.get("pre_tokenizer") or {}, d["model"]["vocab"]
        merged = [entries["".join(m.split(" ") if isinstance(m, str) else m)] for m in d["model"]["merges"]]
        if d["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or d.get("normalizer") or merged != sorted(merged):
            raise ValueError("only byte-level BPE without normaliser, with ids in the order of merges, is supported")
        letters, special = byte_letters(), {t["content"] for t in d["added_tokens"]}
        ranks = {bytes(letters[c] for c in entry): i for entry, i in entries.items() if entry not in special}
        self.bytes = [b""] * (1 + max(ranks.values()))
        for entry, i in ranks.items():
            self.bytes[i] = entry
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self.tokenizer.encode_to_numpy(" " + t) for t in texts]


class Pieces:
    """A SentencePiece model, which puts a space before the text, from its file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        entries = self.model.id_to_piece(list(range(size)))
        self.bytes = [
            bytes([int(e[3:-1], 16)]) if self.model.is_byte(i) else e.replace("▁", " ").encode() for i, e in enumerate(entries)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[ByteLevel, Pieces, list[pa.Array], pa.Array, int]:
    """Both tokenizers, their entries' bytes, and every id as text with each separator."""
    a, b = ByteLevel(definition), Pieces(model)
    most = max(len(a.bytes), len(b.bytes))
    return a, b, [pa.array(s.bytes, pa.binary()) for s in (a, b)], pa.array([f"{i}{s}".encode() for s in SEPARATORS for i in range(most)], pa.binary()), most


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of its group for each token of a and of b, which are the ascending
    ends of two divisions of the same bytes."""
    to_b = len(a) + np.searchsorted(b, a)  # the token of b over a's last byte reaches as far or farther
    over = np.searchsorted(a, b)
    to_a = np.where(a[over] > b, over, len(a) + np.arange(len(b)))  # the last token of a group points to itself
    succ = np.concatenate([to_b, to_a])
    while True:
        jumped = succ[succ]
        if np.array_equal(jumped, succ):
            break
        succ = jumped
    last = succ[len(a) :] == len(a) + np.arange(len(b))
    number = (np.cumsum(last) - 1)[succ - len(a)]
    return number[: len(a)], number[len(a) :]


def _joined(entries: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, memoryview]:
    """(ends, bytes) of the entries with these ids, one after the other."""
    taken = entries.take(pa.array(ids))
    return np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1], memoryview(taken.buffers()[2] or b"")


def align_texts(texts: list[str], definition: str, model: bytes) -> dict[str, list]:
    """For each text: n_a, n_b, groups as 'a1,a2|b1;a3|b2,b3', and the ids of linked tokens as
    one number a * (size of b's vocabulary) + b each."""
    side_a, side_b, entries, numbered, most = _sides(definition, model)
    ids, counts, right = [], [], np.array([bool(t) for t in texts], bool)
    for side, known in zip((side_a, side_b), entries):
        lists = side.encode(texts)
        count = np.fromiter(map(len, lists), np.int64, len(lists))
        flat = np.concatenate([np.array(one, np.int32) for one in lists])
        del lists
        ends, data = _joined(known, flat)
        cuts = ends[np.concatenate([[0], np.cumsum(count)])]
        for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
            right[k] &= bytes(data[start:end]) == b" " + texts[k].encode()
        ids.append(flat)
        counts.append(count)
    # Texts whose bytes a tokenizer changes can't be aligned and have no tokens.
    ids = [i[np.repeat(right, c)] for i, c in zip(ids, counts)]
    counts = [np.where(right, c, 0) for c in counts]
    out: dict[str, list] = {"n_a": counts[0], "n_b": counts[1], "groups": [""] * len(texts), "links": [np.zeros(0, np.int64)] * len(texts)}
    if not len(ids[0]):
        return out
    ends = [np.cumsum(np.diff(_joined(known, i)[0]), dtype=np.int64) for known, i in zip(entries, ids)]
    group = group_ends(*ends)
    last = [np.append(g[1:] != g[:-1], True) for g in group]
    links = ids[0][last[0]].astype(np.int64) * len(side_b.bytes) + ids[1][last[1]]

    # Every token goes behind the tokens of its own side and those that the other side has
    # in earlier groups (for a) or up to its own group (for b).
    size = [np.bincount(g) for g in group]
    before = [np.concatenate([[0], np.cumsum(s)]) for s in size]
    at = [np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]]
    stops = [np.cumsum(c) for c in counts]
    sign = [last[0].astype(np.int64), 2 * last[1].astype(np.int64)]
    sign[1][stops[1][right] - 1] = 3
    order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for i in (0, 1):
        order[at[i]] = sign[i] * most + ids[i]
    text_ends, text = _joined(numbered, order)
    cuts = text_ends[np.concatenate([[0], stops[0] + stops[1]])]
    groups_until = np.concatenate([[0], np.where(stops[0] > 0, group[0][np.maximum(stops[0], 1) - 1] + 1, 0)])
    for k in np.flatnonzero(right):
        out["groups"][k] = str(text[cuts[k] : cuts[k + 1]], "ascii")
        out["links"][k] = links[groups_until[k] : groups_until[k + 1]]
    return out


def token_groups(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) for every row of docs.

    a is a byte-level BPE tokenizer, given the text after a space; b a SentencePiece model,
    which adds that space.  Strings of special tokens are plain text.  groups lists the ids of
    both sides: 'a1,a2|b1;a3|b2,b3' are two groups.  Each group has one link, between its last
    tokens: the two ids as one number, a * (size of b's vocabulary) + b.

    NULL and empty texts, and those that a tokenizer does not keep byte for byte (b takes
    U+2581 for a space), have no tokens: zeros, '' and no links.  Rows that repeat count each.
    """
    side_a, side_b, *_ = _sides(tokenizer_json, piece_model)
    narrow = len(side_a.bytes) * len(side_b.bytes) < 2**31  # most pairs of vocabularies need half the memory
    kinds = {"n_a": pa.int64(), "n_b": pa.int64(), "groups": pa.string(), "links": pa.list_(pa.int32() if narrow else pa.int64())}

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for whole in batches for b in blocks(whole, most=BATCH_BYTES)):
            found = align_texts([t or "" for t in batch.column("text").to_pylist()], tokenizer_json, piece_model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[n], t) for n, t in kinds.items())], ["doc_id", *kinds])

    schema = f"doc_id long, n_a long, n_b long, groups string, links array<{'int' if narrow else 'long'}>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def with_link_counts(groups: DataFrame, size: int) -> DataFrame:
    """groups with n_groups, n_links, n_best and count_sum instead of links; other columns stay.

    size is that of b's vocabulary.  The count of a link is how often the whole table links the
    same two ids.  n_best counts the links whose count is the highest of their b id, and
    count_sum adds up the counts.  The table is stored once: leave out what isn't needed.
    """
    spark = groups.sparkSession
    folder = new_work_folder(spark, "token-alignment")
    groups.write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            pairs, n = np.unique(batch.column("links").flatten().to_numpy(), return_counts=True)
            known, place = np.unique(np.concatenate([known, pairs]), return_inverse=True)
            total = np.bincount(place, np.concatenate([total, n]), len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total)], ["pair", "n"])

    pairs = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas().sort_values("pair")
    pair, n = pairs["pair"].to_numpy(np.int64), pairs["n"].to_numpy(np.int64)
    highest = np.zeros(size, np.int64)
    np.maximum.at(highest, pair % size, n)
    counted = spark.sparkContext.broadcast((pair, n, n == highest[pair % size]))

    @F.arrow_udf("n_best long, count_sum long")
    def rated(links: pa.Array) -> pa.Array:
        pair, n, best = counted.value
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        place = np.searchsorted(pair, links.flatten().to_numpy())
        sums = [np.concatenate([[0], np.cumsum(v[place], dtype=np.int64)])[ends] for v in (best, n)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_best", "count_sum"])

    n_groups = F.size("links").cast("long")
    kept = [c for c in groups.columns if c != "links"]
    return aligned.select(*kept, n_groups.alias("n_groups"), n_groups.alias("n_links"), rated("links").alias("rated")).select(*kept, "n_groups", "n_links", "rated.*")


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, groups, n_groups, n_links, n_best, count_sum) for every row of docs:
    token_groups, and how well the corpus supports their links (with_link_counts)."""
    return with_link_counts(token_groups(docs, tokenizer_json, piece_model), len(_sides(tokenizer_json, piece_model)[1].bytes))


def document_token_alignment(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the 50k byte-level and the 32k piece vocabulary line up in every
    document, with a digest of the groups."""
    with open(vocabulary_file("byte_bpe_50k.json", tokenizer_dir), encoding="utf-8") as a, open(vocabulary_file("piece_bpe_32k.model", tokenizer_dir), "rb") as b:
        definition, model = a.read(), b.read()
    groups = token_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = with_link_counts(groups.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), len(_sides(definition, model)[1].bytes))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
