"""Accuracy on held-out documents, and texts that have no language."""

from civiclake.llm.language_id import document_languages, predict_language, train

# Made-up sentences for the test.
ROWS = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chien et le chat", "fr")] * 20)]


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001)
    true = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = got.join(true, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 100
    right = [r.lang == r.lang_pred for r in rows]
    assert sum(right) / len(rows) > 0.95
    # The calibrated score is about the share of right answers.
    assert abs(sum(r.score for r in rows) - sum(right)) / len(rows) < 0.05


def test_odd_rows(spark):
    learn = spark.createDataFrame(ROWS + [(98, None, "en"), (99, "x", None)], "doc_id long, text string, lang string")
    model = train(learn)
    odd = [(1, None, "a"), (2, "", "b"), (3, "123 !?", "c"), (4, "der Hund " * 20000, "d"), (4, "the dog and", "d"), (None, "le chat", "e")]
    docs = spark.createDataFrame(odd, "doc_id long, text string, score string")
    got = predict_language(docs, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [r.lang_pred for r in got.collect()] == ["und", "und", "und", "de", "en", "fr"]
    assert train(learn.limit(0)) is None
    assert {r.lang_pred for r in predict_language(docs, None).collect()} == {"und"}
