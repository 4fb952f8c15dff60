"""Groups of equal texts against a plain dictionary."""

import hashlib
from collections import defaultdict

from civiclake.llm.exact_dedup import drop_equal_texts, equal_text_groups

LONG = "abc déf " * 3000
# Made-up texts: equal ones, ones that part after 64 or 20,000 bytes, prefixes of each other.
TEXTS = [
    None, "", "", "A b", "a B", "É", "é", "x" * 64, "X" * 64, "x" * 65, "x" * 320, "x" * 321, "x" * 321, LONG, LONG.upper(),
    LONG.replace("D", "d"), LONG + "1", LONG + "2", LONG + "2", LONG[:-1], " a b", "a b ",
]


def lower(text):
    return (text or "").encode().lower()


def test_groups_match_a_dictionary(spark, tmp_path):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], "repeated row"), (None, "A b", ""), (None, "alone", "")]
    spark.createDataFrame(rows, "doc_id long, text string, row_key string").write.parquet(f"{tmp_path}/d")
    docs = spark.read.parquet(f"{tmp_path}/d")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[lower(t)].append(i)
    got = equal_text_groups(docs).collect()
    assert len(got) == len(rows)
    by_sha = {hashlib.sha256(t).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_sha[r.text_sha256]
        assert r.keep_id == max((i for i in ids if i is not None), default=None) and r.group_size == len(ids)
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in got) == len(groups)
    kept = drop_equal_texts(docs)
    assert kept.columns == docs.columns and sorted(lower(r.text) for r in kept.collect()) == sorted(groups)


def test_empty_table(spark):
    assert equal_text_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
