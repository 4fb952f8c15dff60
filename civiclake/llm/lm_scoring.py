"""Language-model scores from a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of an existing
vocabulary, each the product of its pieces' probabilities.  A forward recursion in
log space gives the sum without listing the ways.  Words don't depend on each other,
so a text's log probability is the sum over its words and its end.

The vocabulary's own scores start the pieces' probabilities; expected piece counts
over the training words (forward and backward sums) then refit them.  Each distinct
word is scored once, and its score goes to all documents that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.postings import listed_docs, sums_by_row, summed, term_postings
from civiclake.llm.rows import with_row_key
from civiclake.session import new_work_folder

END = b""  # ends every text; no word is empty
REFITS = 2
SMOOTHING = 0.1
LN10 = np.log(10)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Pieces with their log probabilities, found in words by rolling hashes."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        """log_p has one entry for each piece and a last one for the end of a text."""
        self.pieces, self.log_p = pieces, log_p
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        size = np.array([len(p) for p in pieces])
        for n in np.unique(size):
            ids = np.flatnonzero(size == n)
            rows = np.frombuffer(b"".join(pieces[i] for i in ids), np.uint8).reshape(-1, n)
            h = np.zeros(len(ids), np.uint64)
            for k in range(n):
                h = (h + rows[:, k] + np.uint64(1)) * MULTIPLIER
            order = np.argsort(h)
            self.by_length[int(n)] = h[order], ids[order]

    def edges(self, words: np.ndarray) -> list[list[tuple[int, np.ndarray]]]:
        """For each end position, (start, piece ids or -1) of all pieces that end there.
        words is a matrix of bytes: one word of equal length a row."""
        n, length = words.shape
        out: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(length + 1)]
        longest = max(self.by_length)
        for start in range(length):
            h = np.zeros(n, np.uint64)
            for k in range(min(longest, length - start)):
                h = (h + words[:, start + k] + np.uint64(1)) * MULTIPLIER
                if k + 1 in self.by_length:
                    known, ids = self.by_length[k + 1]
                    at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                    hit = known[at] == h
                    if hit.any():
                        out[start + k + 1].append((start, np.where(hit, ids[at], -1)))
        return out

    def forward(self, edges: list, n: int) -> np.ndarray:
        """Log probability of each word's beginnings: row i has those up to position i."""
        weight = np.append(self.log_p, -np.inf)  # id -1 is no piece
        sums = np.full((len(edges), n), -np.inf)
        sums[0] = 0
        for end in range(1, len(edges)):
            for start, ids in edges[end]:
                sums[end] = np.logaddexp(sums[end], sums[start] + weight[ids])
        return sums

    def expected_counts(self, words: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, over all their segmentations."""
        edges = self.edges(words)
        ahead = self.forward(edges, len(words))
        weight = np.append(self.log_p, -np.inf)
        behind = np.full_like(ahead, -np.inf)
        behind[-1] = 0
        counts = np.zeros(len(self.log_p) + 1)
        for end in range(len(edges) - 1, 0, -1):
            for start, ids in edges[end]:
                rest = weight[ids] + behind[end]
                counts += np.bincount(ids % len(counts), times * np.exp(ahead[start] + rest - ahead[-1]), len(counts))
                behind[start] = np.logaddexp(behind[start], rest)
        return counts[:-1]


def by_length(words: list[bytes], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, byte matrix) of words of equal length with the space that begins
    them, at most about `most` bytes at a time."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(size, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(words) else []:
        n = int(size[same[0]]) + 1
        step = max(1, most // (n * 4))
        for i in range(0, len(same), step):
            part = same[i : i + step]
            yield part, np.frombuffer(b"".join(b" " + words[j] for j in part), np.uint8).reshape(-1, n)


def start_lattice(vocabulary: bytes) -> Lattice:
    """The pieces of a SentencePiece model, and every single byte, with the
    probabilities that the model's scores give: log probabilities as they are, and
    merge ranks by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    score: dict[bytes, float] = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            score[model.id_to_piece(i).replace("▁", " ").encode()] = model.get_score(i)
    values = np.array(list(score.values()))
    ranks = np.array_equal(values, np.round(values)) and values.min() < -1000
    log_p = -np.log(10 - values) if ranks else values
    log_p = dict(zip(score, log_p))
    floor = min(log_p.values())
    for b in range(256):
        log_p.setdefault(bytes([b]), floor)
    values = np.append(np.fromiter(log_p.values(), float), np.log(1e-3))
    return Lattice(list(log_p), values - np.logaddexp.reduce(values))


def refit(lattice: Lattice, words: DataFrame, texts: int) -> Lattice:
    """The lattice with probabilities from expected counts over words (term, count).
    Each task returns one count for each piece."""
    old = words.sparkSession.sparkContext.broadcast(lattice)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(old.value.log_p))
        for b in batches:
            times = b.column("count").to_numpy().astype(float)
            for rows, matrix in by_length(b.column("term").to_pylist()):
                total += old.value.expected_counts(matrix, times[rows])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["piece", "n"])

    found = words.select("term", "count").mapInArrow(count, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    n = np.full(len(lattice.log_p), SMOOTHING)
    n[found["piece"]] += found["n"]
    n[-1] += texts
    return Lattice(lattice.pieces, np.log(n / n.sum()))


def score_texts(docs: DataFrame, vocabulary: bytes, learn: str = "learn") -> DataFrame:
    """(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score) for every row.

    Text is put in lower case (A-Z only) and cut into words at ASCII white space; the
    end of the text is a token as well.  The rows where `learn` is true train both the
    lattice (score) and a smoothed count model of whole words (base_score); scores are
    log10 probabilities.  NULL is empty text: only its end is scored.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "lm-scores")
    keyed = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")))
    term_postings(keyed, lambda text: [*text.encode().lower().split(), END], list_docs=True).write.parquet(f"{folder}/postings")
    stored = spark.read.parquet(f"{folder}/postings")
    postings = stored.where("term is not null")
    postings.groupBy("term").agg(F.sum("learnt").alias("count")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    size = terms.agg(F.sum("count").alias("n"), F.count_if(F.col("count") > 0).alias("v"), F.max(F.when(F.col("term") == END, F.col("count"))).alias("texts")).first()
    n, v = size.n or 0, size.v
    words = terms.where((F.col("count") > 0) & (F.col("term") != END))
    lattice = start_lattice(vocabulary)
    for _ in range(REFITS if n else 0):
        lattice = refit(lattice, words, size.texts)
    fitted = spark.sparkContext.broadcast(lattice)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = fitted.value
        for b in batches:
            found = b.column("term").to_pylist()
            out = np.full(len(found), m.log_p[-1])
            for rows, matrix in by_length(found):
                if matrix.shape[1] > 1:
                    out[rows] = m.forward(m.edges(matrix), len(rows))[-1]
            yield pa.RecordBatch.from_arrays([b.column("term"), b.column("count"), pa.array(out / LN10)], ["term", "count", "score"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def values():
            for b in batches:
                c = b.column("count").to_numpy()
                base = np.log10((c + 0.5) / (n + 0.5 * (v + 1)))
                yield b.column("block"), b.column("places"), [np.ones(len(c), np.int64), (c > 0).astype(np.int64), base, b.column("score").to_numpy()]

        yield from summed(values(), ["n_tokens", "n_known", "base_score", "score"])

    terms.mapInArrow(likelihood, "term binary, count long, score double").write.parquet(f"{folder}/scores")
    packed = (
        postings.select("term", "block", "places")
        .join(spark.read.parquet(f"{folder}/scores"), "term")
        .select("block", "places", "count", "score")
        .mapInArrow(spread, "block long, places binary, n_tokens binary, n_known binary, base_score binary, score binary")
    )
    sums = sums_by_row(packed, {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"})
    return listed_docs(stored).join(sums, "row_key").select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_likelihood(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of every document.  A fifth of the documents, by checksum of
    their id, is held out from training."""
    from civiclake.llm.vocabulary import vocabulary_file

    with open(vocabulary_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        vocabulary = f.read()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 1
    scored = score_texts(docs.select("doc_id", "text", (~held_out).alias("learn")), vocabulary)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
