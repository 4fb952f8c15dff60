"""SentencePiece encoding and decoding by suffix-array matching.

A batch's distinct words are laid end to end and their suffixes sorted.  Binary search
then finds the range of suffixes that begin with each piece of the vocabulary, so every
occurrence of every piece comes out at once.  These occurrences, sorted by where they
end, are the edges of a lattice, and one pass over it settles the best way to each
position, for all words of the batch together.

The vocabulary is one of merges (BPE), so the best way is the one that merging gives: an
edge may follow another only if merging the two pieces' text alone yields just these two.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import blocks

BATCH_BYTES = 1 << 20
REMEMBERED = 250_000  # words, and pairs of pieces, that a worker keeps between batches
DECODED_ROWS = 512
EDGES = 1 << 16  # edges that are Python numbers at a time
UNREACHED, WORD_START = -2, -1


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Splits text at places that no piece reaches over.

    A word is a run of letters or of other signs with the spaces before it.  Signs that
    no longer piece holds (digits, often) and characters without a piece stand alone.
    """
    longer = [p.lstrip(" ") for p in pieces if len(p.lstrip(" ")) > 1]
    joined = set().union(*longer)
    runs = [{c for c in joined if c.isalpha()}, {c for c in joined if not c.isalpha()}]
    if not all(runs[0].issuperset(p) or runs[1].issuperset(p) for p in longer):
        runs = [joined]
    alone = {p for p in pieces if len(p) == 1 and p != " "} - joined
    spaced = [f" *[{re.escape(''.join(sorted(r)))}]{many}" for r, many in [*((r, "+") for r in runs), (alone, "")] if r]
    return re.compile("|".join([*spaced, " +", "[^ ]"]))


class Pieces:
    """A merge vocabulary: pieces as bytes, with a space for the mark of word starts."""

    def __init__(self, model_proto: bytes):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.text = piece_bytes(model_proto).to_pylist()
        self.byte_id = np.zeros(256, np.int32)
        self.rank: dict[str, float] = {}
        self.id: dict[str, int] = {}
        for i, text in enumerate(self.text):
            if model.is_byte(i):
                self.byte_id[text[0]] = i
            elif text:
                plain = text.decode()
                if " " in plain.lstrip(" "):
                    raise ValueError("pieces that reach over the start of a word are not supported")
                self.rank[plain], self.id[plain] = model.get_score(i), i
        self.parts = word_pattern(self.id)
        self.strings = np.array([p.encode() for p in self.id])
        self.string_ids = np.array(list(self.id.values()))
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.plain = [t.decode(errors="replace") for t in self.text]

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours first."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.rank.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.rank:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces apart; before is WORD_START at a word's start."""
        pair = (before + 1) * len(self.text) + piece
        known = self.pairs.get(pair)
        if known is None:
            parts = [self.plain[piece]] if before == WORD_START else [self.plain[before], self.plain[piece]]
            known = self.pairs[pair] = self.merge("".join(parts)) == parts
        return known


@lru_cache(maxsize=2)
def load_pieces(model_proto: bytes) -> Pieces:
    return Pieces(model_proto)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of text (bytes) sorted by the `depth` bytes that begin there."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.zeros(len(text), np.uint64)
    for k in range(8):
        eight = eight << np.uint64(8) | padded[k : k + len(text)]
    order = np.argsort(eight, kind="stable")
    changed, length = np.diff(eight[order]) != 0, 8
    while length < depth and not changed.all():
        rank = np.zeros(len(text) + length, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], changed]))
        both = rank[: len(text)] * (len(text) + 1) + rank[length:]
        order = np.argsort(both, kind="stable")
        changed, length = np.diff(both[order]) != 0, length * 2
    return order


def occurrences(text: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, piece numbers) of every occurrence of every piece in text (bytes)."""
    depth = pieces.dtype.itemsize + 1
    suffixes = suffix_array(text, depth)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    begins = np.lib.stride_tricks.sliding_window_view(padded, depth)[suffixes].view(f"S{depth}").ravel()
    low = np.searchsorted(begins, pieces)
    # No byte of UTF-8 is as large as 255: a piece with it added comes after all that begins with the piece.
    found = np.searchsorted(begins, np.char.add(pieces, b"\xff")) - low
    starts = np.repeat(low - np.concatenate([[0], np.cumsum(found)[:-1]]), found)
    return suffixes[starts + np.arange(found.sum())], np.repeat(np.arange(len(pieces)), found)


def encode_words(words: list[str], pieces: Pieces) -> list[bytes]:
    """Piece ids of each word, as 32-bit numbers."""
    if not words:
        return []
    coded = [w.encode() for w in words]
    text = np.frombuffer(b"\0".join(coded) + b"\0", np.uint8)
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    first = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    at, piece = occurrences(text, pieces.strings)
    ids = pieces.string_ids[piece]
    ends = at + np.char.str_len(pieces.strings)[piece]
    # Of edges to the same place the longest is tried first.
    order = np.lexsort((at, ends))
    reached = np.full(len(text) + 1, UNREACHED, np.int32)  # the piece that leads to each position
    reached[first] = WORD_START
    reached, came_from = array("i", reached.tobytes()), array("i", bytes(4 * len(reached)))
    for k in range(0, len(order), EDGES):
        some = order[k : k + EDGES]
        for a, e, i in zip(at[some].tolist(), ends[some].tolist(), ids[some].tolist()):
            if reached[e] == UNREACHED and reached[a] != UNREACHED and pieces.may_follow(reached[a], i):
                reached[e], came_from[e] = i, a
    out = []
    for word, a, n in zip(coded, first.tolist(), size.tolist()):
        back, place = [], a + n
        while place > a and reached[place] != UNREACHED:
            back.append(reached[place])
            place = came_from[place]
        # Characters without a piece stand alone and become their bytes.
        out.append(array("i", back[::-1]).tobytes() if place == a else pieces.byte_id[np.frombuffer(word, np.uint8)].tobytes())
    return out


def encode(docs: DataFrame, model_proto: bytes) -> DataFrame:
    """docs with pieces, the ids of the text's pieces.

    A space is put before the text, as the vocabulary expects.  Characters without a
    piece become the pieces of their bytes, so decoding gives back every text.  NULL and
    empty texts have no pieces.
    """

    @F.arrow_udf("array<int>")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = load_pieces(model_proto)
        for part in parts:
            for block in blocks(pa.RecordBatch.from_arrays([part], ["text"]), most=BATCH_BYTES):
                words = [pieces.parts.findall(f" {t}") if t else [] for t in block.column("text").to_pylist()]
                if len(pieces.words) > REMEMBERED:
                    pieces.words.clear()
                if len(pieces.pairs) > REMEMBERED:
                    pieces.pairs.clear()
                new = sorted(set().union(*words).difference(pieces.words))
                pieces.words.update(zip(new, encode_words(new, pieces)))
                ids = [b"".join(map(pieces.words.__getitem__, w)) for w in words]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

    return docs.withColumn("pieces", run(F.col("text")))


def piece_bytes(model_proto: bytes) -> pa.Array:
    """The text of every piece id as bytes, with a space for the mark of word starts."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    text = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            text.append(bytes([int(piece[3:5], 16)]))
        else:
            text.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.replace("▁", " ").encode())
    return pa.array(text, pa.binary())


def decode(encoded: DataFrame, model_proto: bytes) -> DataFrame:
    """encoded with decoded, the text of its pieces; NULL pieces give an empty text."""

    @F.arrow_udf("string")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        text = piece_bytes(model_proto)
        for part in parts:
            for start in range(0, len(part), DECODED_ROWS):
                some = part.slice(start, DECODED_ROWS)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(some), 0).to_pylist()])
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), text.take(some.flatten())), b"")
                # The first byte is the space that encoding put before the text.
                yield pa.array([t[1:].decode(errors="replace") for t in joined.to_pylist()], pa.string())

    return encoded.withColumn("decoded", run(F.col("pieces")))


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives back its text."""
    from civiclake.llm.vocabulary import vocabulary_file

    with open(vocabulary_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        model = f.read()
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), model)
    same = (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip")
    return decode(encoded, model).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), same)
