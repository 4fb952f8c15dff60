"""Which documents the stages of the corpus keep."""

import random

from pyspark.sql import functions as F

from civiclake.llm.language_id import keep_known_languages, train
from corpus_pipeline import known_language, run


def test_unlabelled_texts_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "1 2 3", None), (3, None, "en"), (4, "Текст", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4]


def test_texts_in_no_known_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.where("doc_id % 4 != 0"))
    held_out = docs.where("doc_id % 4 = 0 and text is not null")
    assert keep_known_languages(held_out, model).count() == held_out.count()
    other = held_out.limit(2).withColumn("text", F.lit("Это русский текст о погоде и людях. " * 10))
    assert keep_known_languages(other, model).count() == 0


def _shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}


def _kept(docs, items):
    """What all filters keep, one pair of documents at a time."""
    docs = [(i, t) for i, t in docs if t and any(c.isalpha() for c in t)]
    docs = [(i, t) for i, t in docs if i == max(j for j, u in docs if u.lower() == t.lower())]
    group = {i: i for i, _ in docs}
    for i, t in docs:
        for j, u in docs:
            a, b = _shingles(t), _shingles(u)
            if len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    passages = {tuple(t.lower().split()[i : i + 12]) for _, t in items for i in range(len(t.split()) - 11)}
    return sorted(i for i, t in docs if group[i] == i and not passages & {tuple(t.lower().split()[k : k + 12]) for k in range(len(t.split()) - 11)})


def test_whole_pipeline_keeps_what_a_plain_version_keeps(spark, tmp_path):
    r = random.Random(4)

    def words(n):
        return [f"word{r.randrange(9000)}" for _ in range(n)]

    texts = [words(r.randint(5, 120)) for _ in range(40)]
    items = [words(30) for _ in range(4)]
    texts += [texts[0], [w.upper() for w in texts[0]], texts[3]]  # equal texts
    texts += [[*texts[i], "more"] for i in (5, 6, 7)] + [[*texts[5], "more", "words"]]  # near copies, also of each other
    texts += [words(20) + item[3:25] + words(20) for item in items]
    rows = [(i, " ".join(t), None, 1) for i, t in enumerate(texts)] + [(900, None, None, 1), (901, "", None, 1), (902, "12 34", None, 1), (903, "w " * 30000, None, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = run(spark, str(tmp_path))
    assert sorted(x.doc_id for x in kept.collect()) == _kept([x[:2] for x in rows], list(enumerate(map(" ".join, items))))


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert run(spark, str(tmp_path)).count() == 0
