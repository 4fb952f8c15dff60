"""Repeated passages against a search of every 200-byte string, and the sort against Python's."""

import random
from collections import Counter

import numpy as np
import pytest

from civiclake.llm import repeated_passages
from civiclake.llm.repeated_passages import LENGTH, deep_shallow_sort, drop_repeated_passages


def _plain(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _texts():
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choices("abcdé ñ", k=n))

    shared, line = prose(500), prose(120)
    texts = [None, "", "x", "a" * 199, "a" * 3000, "ab" * 150, "ab" * 170, prose(900), "\0" * 250, "\0" * 199 + "b" + "\0" * 199]
    texts += [prose(rng.randint(0, 300)) + shared[rng.randint(0, 250) : rng.randint(250, 500)] + prose(rng.randint(0, 300)) for _ in range(60)]
    texts += [prose(150) + line + prose(150) for _ in range(60)]  # too short to go, but with many contexts
    texts += [texts[20]] * 3 + [shared + shared, shared[:200], shared[1:200], prose(50) + shared[100:300]]
    texts += [shared[:260] + c for c in "abcd"] + [c + shared[240:] for c in "abcd"]
    return texts


@pytest.mark.parametrize("group", [20_000, 8])
def test_equals_searching_every_string(spark, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row_key int").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_passages(docs).collect()}
    want = _plain(texts)
    assert [i for i, w in enumerate(want) if got[i] != w] == [] and len(got) == len(texts)


def test_texts_longer_than_a_piece():
    data = np.random.default_rng(1).integers(97, 123, 5000).astype(np.uint8)
    ends = np.array([0, 10, 900, 900, 4000, 5000])
    whole = repeated_passages.anchors(data, ends)
    piece, repeated_passages.PIECE = repeated_passages.PIECE, 333
    try:
        parts = repeated_passages.anchors(data, ends)
    finally:
        repeated_passages.PIECE = piece

    def windows(found):
        return {(p - o, p) for p, low, high, _ in zip(*(x.tolist() for x in found)) for o in range(low, high + 1)}

    assert windows(parts) == windows(whole)
    assert {w for w, _ in windows(whole)} == {w for a, b in zip([0, *ends], ends) for w in range(a, b - LENGTH + 1)}


def test_sort_and_shared_lengths():
    rng = random.Random(5)
    rows = [(g, bytes(rng.choices(b"\0ab", k=rng.randint(0, 130)) + rng.choices(b"ab", k=3)).ljust(136, b"\0")) for g in range(9) for _ in range(30)]
    rows = sorted([(g, b"a" * 110 + s[:26]) if i % 2 else (g, s) for i, (g, s) in enumerate(rows)], key=lambda r: r[0])
    order, shared = deep_shallow_sort(np.array([g for g, _ in rows]), np.frombuffer(b"".join(s for _, s in rows), np.uint8).reshape(-1, 136))
    ranked = [rows[i] for i in order]
    assert ranked == sorted(rows)
    for (g, s), (h, t), n in zip(ranked, ranked[1:], shared[1:]):
        assert n == (-1 if g != h else next((i for i in range(136) if s[i] != t[i]), 136))


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
