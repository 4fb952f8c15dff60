"""Search results against scores worked out one pair at a time."""

import math
import random
import re
from collections import Counter

import numpy as np

from civiclake.llm import lexical_search
from civiclake.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _best(docs, items, k=10):
    found = [(i, Counter(_terms(t))) for i, t in docs]
    size = [sum(c.values()) for _, c in found]
    n, total = sum(s > 0 for s in size), sum(size)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scores, wanted = [], Counter(_terms(text))
        for (doc, c), s in zip(found, size):
            m = 25 + 75 * s * n // total if s else 0
            score = sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, r in wanted.items() if c[t])
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, r, doc, -score) for r, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_equals_scoring_every_pair(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Größe", "你好", "x_y", "A1", "é", "\x85", "\xa0"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(900)]
    docs += [(900 + i, "the same words each time") for i in range(40)] + [(None, "the same words"), (None, None), (1000, ""), (1001, "! ?"), (1002, "w1 " * 20000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(300)]
    items += [(300, "same same each"), (301, None), (302, ""), (303, "unheard-of"), (304, "w1 w2 " * 400000), (5, "W7"), (None, "w9")]
    made = spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, item int")
    assert sorted(map(tuple, rank_documents(*made).collect()), key=str) == _best(docs, items)


def test_parts_of_a_tile_stay_exact():
    item, term = np.repeat(np.arange(300), 9), np.tile(np.arange(9), 300)
    weight = np.tile([1, 5, 2**33, 2**40, 7, 0, 2**36, 3, 9], 300) + np.repeat(np.arange(300), 9)
    got = Counter()
    for first, _, parts in lexical_search.item_tiles(item, term, weight):
        for terms, rows, at, weights in parts:
            whole = np.zeros((256, len(terms)), np.int64)
            whole[rows, at] = weights
            assert whole.sum(axis=1).max() * lexical_search.MOST_IMPACT < 2**53
            for r, c, w in zip(rows, at, weights):
                got[first + r, terms[c]] += w
    assert got == {(i, t): w for i, t, w in zip(item, term, weight)}


def test_items_beyond_one_block(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    docs, items = [(1, "red house"), (2, "red red car"), (3, "blue")], [(1, "red car"), (2, "blue house"), (3, "house"), (4, "red")]
    made = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, rank_documents(*made, k=2).collect()), key=str) == _best(docs, items, 2)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
