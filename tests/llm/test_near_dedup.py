"""Groups of near copies against all pairs compared one by one."""

import random

import numpy as np
import pytest

from civiclake.llm import near_dedup
from civiclake.llm.near_dedup import band_count, differing_samples, drop_near_copies, min_hashes, near_duplicates, odd_sketch


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for x, (i, a) in enumerate(sets):
        for j, b in sets[:x]:
            common = len(a & b)
            if common and 100 * common >= 85 * (len(a) + len(b) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets}


def texts():
    """Made-up documents, copies with some words changed, and odd rows."""
    r = random.Random(4)
    out = []
    for _ in range(12):
        base = [f"w{r.randrange(4000)}" for _ in range(r.choice([8, 60, 300]))]
        for _ in range(r.randrange(1, 14)):
            copy = list(base)
            for _ in range(r.randrange(0, max(2, len(base) // 40))):
                copy[r.randrange(len(copy))] = f"x{r.randrange(10**6)}"
            out.append(" ".join(copy))
    return [None, "", " \n", "one", "ONE", "a b c", *out, out[3], out[3].upper(), "same words " * 20000]


@pytest.mark.parametrize("tile", [4096, 5])
def test_groups_match_all_pairs(spark, tmp_path, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "BUCKET_TILE", tile)
    monkeypatch.setattr(near_dedup, "CLUSTER_TILE", tile)
    rows = list(enumerate(texts()))
    spark.createDataFrame([*rows, (None, "one")], "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    got = near_duplicates(spark.read.parquet(f"{tmp_path}/d")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None) and len(got) == len(rows) + 1


def test_sketch_estimates_differing_samples():
    r = np.random.default_rng(1)
    a = r.integers(0, 2**63, 1000).astype(np.uint64)
    b = a.copy()
    b[:80] = r.integers(0, 2**63, 80).astype(np.uint64)
    x, y = min_hashes(a), min_hashes(b)
    bits = np.bitwise_count(odd_sketch(x) ^ odd_sketch(y)).sum()
    assert abs(differing_samples(bits) - (x != y).sum()) < 8


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_threshold_is_an_argument(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]
    near = [*words[:50], "x", *words[51:100], "y", *words[101:]]  # shares 91 of 109 shingles, 83 %
    spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    assert [r.doc_id for r in drop_near_copies(docs, 80).collect()] == [1]
    assert drop_near_copies(docs, 85).count() == 2
    for percent in (80, 85):
        assert (1 - (percent / 100) ** 5) ** band_count(percent) <= 1e-7


def test_rows_with_repeated_or_missing_ids(spark, tmp_path):
    rows = [(1, "a b c d e f"), (2, "A b c d e f"), (2, "another text that is like no other"), (3, "x y z"), (3, "X y z"), (None, "p q r"), (None, "P q r")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/d")
    kept = [(r.doc_id, r.text.lower()) for r in drop_near_copies(spark.read.parquet(f"{tmp_path}/d")).collect()]
    assert sorted(kept, key=str) == [(1, "a b c d e f"), (2, "another text that is like no other"), (3, "x y z"), (None, "p q r")]
