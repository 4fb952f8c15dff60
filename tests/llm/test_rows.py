"""Rows stay the same ones when the table is split differently from scan to scan."""

from itertools import count

import pytest
from tokenizers import Tokenizer

from civiclake.llm import decontamination, exact_dedup, lm_scoring, repeated_passages, token_counts
from civiclake.llm.vocabulary import vocabulary_file


@pytest.fixture
def resplit(spark, tmp_path, monkeypatch):
    """A table of 60 documents, two of each text, which every job
    that writes leaves split in another way."""
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(20)), "en") for i in range(60)]
    for part in range(6):
        spark.createDataFrame(rows[part * 10 : part * 10 + 10], "doc_id long, text string, lang string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/d")
    size, writer = "spark.sql.files.maxPartitionBytes", type(spark.range(1).write)
    write, before = writer.parquet, spark.conf.get(size)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")

    sizes = count(1000, 400)

    def then_split(self, *args, **more):
        write(self, *args, **more)
        spark.conf.set(size, str(next(sizes)))

    monkeypatch.setattr(writer, "parquet", then_split)
    yield rows, spark.read.parquet(f"{tmp_path}/d")
    spark.conf.set(size, before)
    spark.conf.unset("spark.sql.files.minPartitionNum")


def test_equal_texts(resplit):
    rows, docs = resplit
    assert sorted(r.doc_id for r in exact_dedup.drop_equal_texts(docs).collect()) == list(range(1, 60, 2))


def test_contaminated(spark, resplit):
    rows, docs = resplit
    benchmark = spark.createDataFrame([(1, rows[40][1])], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [i for i in range(60) if i not in (40, 41)]


def test_scores(resplit):
    rows, docs = resplit
    with open(vocabulary_file("piece_bpe_32k.model"), "rb") as f:
        scored = lm_scoring.score_texts(docs.selectExpr("doc_id", "text", "doc_id < 30 as learn"), f.read()).collect()
    assert sorted((r.doc_id, r.learn, r.n_known) for r in scored) == [(i, i < 30, 21 if i < 30 else 1) for i in range(60)]


def test_token_counts(resplit, monkeypatch):
    rows, docs = resplit
    monkeypatch.setattr(token_counts, "FREQUENT", 5)
    with open(vocabulary_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    counted = token_counts.count_tokens(docs, definition).collect()
    whole = Tokenizer.from_str(definition)
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == [(i, len(t), len(whole.encode(t).ids)) for i, t, _ in rows]


def test_repeated_passages(resplit):
    rows, docs = resplit
    cut = repeated_passages.drop_repeated_passages(docs.selectExpr("doc_id", "repeat(text, 2) as text")).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.kept)) for r in cut) == [(i, 2 * len(t), 0) for i, t, _ in rows]
