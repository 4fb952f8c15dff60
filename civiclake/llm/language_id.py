"""Language identification from character n-grams.

A multinomial logistic regression on TF-IDF weights of hashed character 2- and
3-grams.  It is trained by follow-the-regularised-leader with an elastic-net
penalty, which sets the weights of n-grams without use to exactly zero, and its
confidence is then calibrated with one temperature on rows kept back from
training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.rows import sample_rows

FEATURES = 1 << 13
TRAINING_ROWS = 3000  # the classifier learns from at most so many labelled texts
UNDETERMINED = "und"
ROWS_AT_ONCE = 256
# Learning rate, its damping, and the penalties on absolute and squared weights.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.05
PASSES = 3
# A text whose best language scores less is in none of them.  Where more than one in a
# hundred labelled texts kept back from training would fail, their score is the limit.
LEAST_SCORE = 0.9


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed 2- and 3-gram occurs in the lower-case text."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) ^ c[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) ^ c[2:] * np.uint32(0x27D4EB2F)
    grams = np.concatenate([two, three])
    return np.bincount((grams * np.uint32(0x165667B1)) >> np.uint32(32 - 13), minlength=FEATURES)


def tf_idf(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Unit rows of (1 + log count) x idf."""
    x = np.zeros((len(texts), FEATURES), np.float32)
    for i, t in enumerate(texts):
        n = gram_counts(t)
        at = np.flatnonzero(n)
        w = (1 + np.log(n[at])) * idf[at]
        x[i, at] = w / max(np.sqrt(w @ w), 1e-9)
    return x


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """log((1 + rows) / (1 + rows with the n-gram)) + 1 over all rows of docs.
    Each task returns one count per feature, so the vector's size is fixed."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(FEATURES + 1, np.int64)
        for part in parts:
            for t in part["text"]:
                found[:-1] += gram_counts(t) > 0
            found[-1] += len(part)
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "n": found})

    total = docs.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    n = np.zeros(FEATURES + 1)
    for r in total.collect():
        n[r.feature] = r.n
    return np.log((1 + n[-1]) / (1 + n[:-1])) + 1


def train_ftrl(x: np.ndarray, y: np.ndarray, classes: int, seed: int = 7) -> np.ndarray:
    """Weights (features x classes) after follow-the-regularised-leader steps, one
    example at a time; only the example's own features are touched."""
    z = np.zeros((x.shape[1], classes))
    n = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= L1, 0.0, -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in order.permutation(len(x)):
            at = np.flatnonzero(x[i])
            w = weights(at)
            error = softmax(x[i, at] @ w)
            error[y[i]] -= 1
            g = x[i, at, None] * error
            more = n[at] + g * g
            z[at] += g - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    return weights(slice(None))


def temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits under which the true labels are likeliest."""
    if not len(y):
        return 1.0
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict | None:
    """A model of the languages in labelled (text, lang); rows without either are
    left out, and None comes back if nothing is left.  n-gram statistics cover all
    rows; the weights learn from a sample of at most `rows`, a tenth of which sets
    the temperature and least, the score from which a text counts as one of langs."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = sample_rows(labelled, rows).toPandas()
    if sample.empty:
        return None
    idf = inverse_document_frequency(labelled)
    langs = sorted(sample["lang"].unique())
    y = np.searchsorted(langs, sample["lang"])
    x = tf_idf(list(sample["text"]), idf)
    back = np.arange(len(y)) % 10 == 9
    w = train_ftrl(x[~back], y[~back], len(langs))
    w = (w / temperature(x[back] @ w, y[back])).astype(np.float32)
    passed = softmax(x[back] @ w).max(axis=1)
    least = min(LEAST_SCORE, float(np.quantile(passed, 0.01, method="lower"))) if len(passed) else 0.0
    return {"langs": langs, "idf": idf, "weights": w, "least": least}


def predict_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """docs with lang_pred and score, the calibrated probability of lang_pred.

    A text that is NULL or has no letter is "und" with score 0, and so is every
    text if there was nothing to learn from.
    """
    fit = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def best(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = fit.value
        for part in parts:
            lang, score = np.full(len(part), UNDETERMINED, object), np.zeros(len(part))
            known = np.flatnonzero(part.notna()) if m else []
            for i in range(0, len(known), ROWS_AT_ONCE):
                rows = known[i : i + ROWS_AT_ONCE]
                p = softmax(tf_idf(list(part.iloc[rows]), m["idf"]) @ m["weights"])
                lang[rows], score[rows] = np.array(m["langs"], object)[p.argmax(axis=1)], p.max(axis=1)
            yield pd.DataFrame({"lang": lang, "score": score})

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    guess = best(lettered)
    return docs.select("*", guess.alias("_guess")).select(
        *(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")), F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score")
    )


def keep_known_languages(docs: DataFrame, model: dict | None) -> DataFrame:
    """docs without texts that are NULL, have no letter, or are in none of the model's
    languages; columns unchanged.  Without a model, all texts with letters stay."""
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_language(docs.select("text", F.struct("*").alias("row")), model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= model["least"])).select("row.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document.  A quarter of the documents, by
    checksum of their id, is held out from training to measure accuracy on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 4
    model = train(docs.where(fold != 2))
    held_out = (fold == 2).alias("held_out")
    return predict_language(docs.select("doc_id", held_out, "text"), model).drop("text")
