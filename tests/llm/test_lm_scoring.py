"""Lattice sums against all segmentations listed one by one, and scores of documents."""

import math
from collections import Counter

import numpy as np

from civiclake.llm.lm_scoring import Lattice, document_likelihood, score_texts
from civiclake.llm.vocabulary import vocabulary_file


def segmentations(word, pieces):
    if not word:
        yield []
    for p in pieces:
        if word.startswith(p):
            yield from ([p, *rest] for rest in segmentations(word[len(p) :], pieces))


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba"]
    p = np.array([0.1, 0.2, 0.1, 0.15, 0.1, 0.1, 0.05, 0.2])
    lattice, of = Lattice(pieces, np.log(p)), dict(zip(pieces, p))
    words = [b" ababa", b" aabba"]
    matrix = np.frombuffer(b"".join(words), np.uint8).reshape(2, -1)
    sums = np.exp(lattice.forward(lattice.edges(matrix), 2)[-1])
    used = Counter()
    for word, total, times in zip(words, sums, (3, 2)):
        ways = {tuple(w): math.prod(of[x] for x in w) for w in segmentations(word, pieces)}
        assert math.isclose(total, sum(ways.values()))
        for way, q in ways.items():
            for x in way:
                used[x] += times * q / total
    got = lattice.expected_counts(matrix, np.array([3.0, 2.0]))
    assert np.allclose(got, [*(used[x] for x in pieces), 0])


def test_odd_rows(spark, tmp_path):
    # Made-up texts; the ones not learnt from have new words.
    rows = [(1, None, True), (2, "", True), (3, "The cat the", True), (3, "THE cat the", None), (4, "dög\xa0x the " * 9000, False), (None, "q" * 3000, False)]
    spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, learn boolean, n_tokens int").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    vocabulary = open(vocabulary_file("piece_bpe_32k.model"), "rb").read()
    got = score_texts(docs, vocabulary).collect()
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {6}
    counts = Counter([b"the", b"cat", b"the", 0, 0, 0])
    want = []
    for i, text, _ in rows:
        tokens = [*(text or "").encode().lower().split(), 0]
        base = sum(math.log10((counts[t] + 0.5) / (6 + 0.5 * (3 + 1))) for t in tokens)
        want.append((i or 0, len(tokens), sum(counts[t] > 0 for t in tokens), round(base, 3)))
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)
    assert score_texts(docs.limit(0), vocabulary).count() == 0


def test_scores_rank_prose_over_noise(spark, sf001):
    rows = document_likelihood(spark, sf001).where("held_out and n_tokens > 50").collect()
    assert len(rows) > 50
    assert np.mean([r.score / r.n_tokens for r in rows]) > -12
    assert np.corrcoef([r.score / r.n_tokens for r in rows], [r.base_score / r.n_tokens for r in rows])[0, 1] > 0.3
