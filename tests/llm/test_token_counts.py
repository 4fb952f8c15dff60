"""Token counts against the tokenizer run on whole texts."""

from tokenizers import Tokenizer

from civiclake.llm.token_counts import count_tokens
from civiclake.llm.vocabulary import vocabulary_file

# Made-up texts: odd white space and signs, other scripts, the string of a special token.
TEXTS = [
    None, "", " ", "a", "the the  the\n\n the", "it's we'll don't 'sa !'s 12 345 ½ Ⅷ x²", "naïve größe ciudadñ 你好 世界 🙂🙂",
    "a<|endoftext|>b <|endoftext|>", "tab\tfoo\x0b\x0c\r\n bar", "x\x85y\xa0z᠎q w　v​u \x1c\x1d\x1e\x1f k", "ab " * 30000, "z" * 5000,
    "same", "same", "é ́ ﻿!?#  ",
]


def test_counts_match_whole_text_encoding(spark, tmp_path):
    path = vocabulary_file("byte_bpe_50k.json")
    spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, row_key int").write.parquet(f"{tmp_path}/d")
    got = count_tokens(spark.read.parquet(f"{tmp_path}/d"), open(path).read(), limit=30).collect()
    whole = Tokenizer.from_file(path)
    want = sorted((i or -1, len((t or "").encode()), n := len(whole.encode(t or "", add_special_tokens=False).ids), n > 30) for i, t in enumerate(TEXTS))
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in got) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(docs, open(vocabulary_file("byte_bpe_50k.json")).read()).count() == 0


def test_neither_texts_nor_words_are_moved(spark):
    docs = spark.range(20).selectExpr("id as doc_id", "concat('word', id, ' other', id * 7) as text")
    counted = count_tokens(docs, open(vocabulary_file("byte_bpe_50k.json")).read())
    assert "Exchange" not in counted._jdf.queryExecution().executedPlan().toString()
