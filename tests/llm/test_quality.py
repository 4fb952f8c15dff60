"""Held-out ranking of good and bad texts, and rows without text or model."""

import numpy as np

from civiclake.llm.quality import document_quality, score_quality, train


def test_held_out_ranking(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (
        document_quality(spark, folder)
        .where("held_out")
        .join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
        .where("quality is not null")
        .collect()
    )
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(good) > 100 and len(bad) > 20
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.95
    assert (good >= 0.3).mean() > 0.97 and (bad < 0.3).mean() > 0.8


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5.0), (1, None, 5.0), (2, "", 5.0), (3, "word " * 50000, 5.0), (4, "\n | !", 5.0)], "doc_id long, text string, score double")
    good = docs.where("doc_id < 3")
    got = score_quality(docs, train(good, docs, 0.6)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert train(docs.limit(0), docs, None) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}
    assert score_quality(docs.limit(0), None).count() == 0
