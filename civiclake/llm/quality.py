"""Quality classifier learnt from good examples and unlabelled text.

Trusted examples exist for good text only; the rest of the web is a mixture of
good and bad.  With p the share of good text in the mixture, the risk on bad text
is the risk on unlabelled text less p times the risk of taking good text for bad.
That difference can't be negative in truth, so a step in which a flexible model
pushes it below zero goes back instead (non-negative positive-unlabelled risk).
The share p is estimated from a labelled sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.llm.rows import sample_rows

TRAINING_ROWS = 8000  # at most so many good texts, and as many unlabelled ones
GOOD = 0.3
FEATURES = 19
HIDDEN, STEPS, BATCH, RATE, DECAY = 16, 800, 512, 0.01, 1e-4
LETTER, DIGIT, SPACE, SIGN = range(4)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.array([LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c.isspace() else SIGN for c in points], np.uint8)


def text_features(text: str | None) -> list[float]:
    """Signs of junk: lengths, kinds of characters, repeated words and lines."""
    text = text or ""
    words = text.split()
    n, w = max(len(text), 1), max(len(words), 1)
    distinct = len(set(words))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    lines = [x for x in text.split("\n") if x.strip()]
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = np.bincount(character_kinds()[points], minlength=4)
    upper = sum(x.isupper() for x in words)
    ends = sum(not x[-1].isalnum() for x in words)
    stops = text.count(".") + text.count(",")
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / w,
        distinct / w,
        np.log(distinct + 1) / np.log(w + 1.5),
        repeats / w,
        kinds[LETTER] / n,
        kinds[SIGN] / w,
        (kinds[SIGN] - stops) / w,
        text.count("|") / w,
        text.count("!") / w,
        kinds[DIGIT] / n,
        upper / w,
        sum(x[0].isupper() for x in words) / w,
        ends / w,
        len(set(lines)) / max(len(lines), 1),
        np.log1p(len(lines)),
        text.count(".") / w,
        float(not words),
    ]


def feature_matrix(texts) -> np.ndarray:
    return np.array([text_features(t) for t in texts], np.float64).reshape(len(texts), FEATURES)


class Network:
    """One hidden layer; score() is above zero where text is likelier good."""

    def __init__(self, inputs: int, seed: int = 3):
        r = np.random.default_rng(seed)
        self.w = [r.normal(0, inputs**-0.5, (inputs, HIDDEN)), np.zeros(HIDDEN), r.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]

    def score(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.w
        return np.tanh(x @ a + b) @ c + d

    def gradient(self, x: np.ndarray, by_score: np.ndarray) -> list[np.ndarray]:
        a, b, c, _ = self.w
        h = np.tanh(x @ a + b)
        back = by_score[:, None] * c * (1 - h * h)
        return [x.T @ back, back.sum(0), h.T @ by_score, by_score.sum(keepdims=True)]


def minimise_pu_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 3) -> Network:
    """A network trained on the non-negative risk with the logistic loss, by Adam."""
    net, r = Network(good.shape[1], seed), np.random.default_rng(seed)
    m, v = [np.zeros_like(w) for w in net.w], [np.zeros_like(w) for w in net.w]

    def sigmoid(z: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(z, -40, 40)))

    for step in range(1, STEPS + 1):
        p = good[r.integers(0, len(good), BATCH)]
        u = unlabelled[r.integers(0, len(unlabelled), BATCH)]
        sp, su = net.score(p), net.score(u)
        bad_risk = np.logaddexp(0, su).mean() - prior * np.logaddexp(0, sp).mean()
        both = np.concatenate([p, u])
        as_bad = np.concatenate([-prior * sigmoid(sp), sigmoid(su)]) / BATCH
        if bad_risk >= 0:
            as_good = np.concatenate([prior * (sigmoid(sp) - 1), np.zeros(BATCH)]) / BATCH
            g = net.gradient(both, as_good + as_bad)
        else:
            g = net.gradient(both, -as_bad)
        for i, w in enumerate(net.w):
            m[i] = 0.9 * m[i] + 0.1 * g[i]
            v[i] = 0.999 * v[i] + 0.001 * g[i] ** 2
            w -= RATE * (m[i] / (1 - 0.9**step) / (np.sqrt(v[i] / (1 - 0.999**step)) + 1e-8) + DECAY * w)
    return net


def sampled_features(docs: DataFrame, rows: int) -> np.ndarray:
    """Features, worked out in tasks, of at most `rows` texts."""
    features = F.pandas_udf(lambda t: pd.Series(list(feature_matrix(t))), "array<double>")
    found = sample_rows(docs.select("text"), rows).select(features("text").alias("x")).collect()
    return np.array([r.x for r in found]).reshape(len(found), FEATURES)


def train(good: DataFrame, unlabelled: DataFrame, prior: float | None, rows: int = TRAINING_ROWS) -> dict | None:
    """A model from good texts, unlabelled texts and the share of good ones among
    the latter.  At most `rows` texts of either kind are used.  None comes back if
    there is no good example or no text."""
    positive, rest = sampled_features(good, rows), sampled_features(unlabelled, rows)
    if not len(positive) or not len(rest):
        return None
    mean, spread = rest.mean(0), rest.std(0) + 1e-6
    shaped = [np.clip((x - mean) / spread, -8, 8) for x in (positive, rest)]
    return {"mean": mean, "spread": spread, "network": minimise_pu_risk(*shaped, prior=min(prior, 0.99))}


def score_quality(docs: DataFrame, model: dict | None, good: float = GOOD) -> DataFrame:
    """docs with score, the probability that the text is good, and predicted (1 from
    `good` on).  NULL counts as empty text; without a model every score is 0.5."""
    fit = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        m = fit.value
        for part in parts:
            if m is None or part.empty:
                yield pd.Series(np.full(len(part), 0.5))
                continue
            x = np.clip((feature_matrix(part) - m["mean"]) / m["spread"], -8, 8)
            yield pd.Series(1 / (1 + np.exp(-np.clip(m["network"].score(x), -40, 40))))

    return docs.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= good).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document.  A fifth of the documents, by checksum
    of their id, is held out from training to measure the classifier on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    known = labels.where(~held_out & F.col("quality").isNotNull())
    prior = known.agg(F.avg("quality")).first()[0]
    # The sample's ids are few, so the documents need no shuffle to find its texts.
    trusted = sample_rows(known.where("quality = 1").select("doc_id"), TRAINING_ROWS)
    good = docs.join(F.broadcast(trusted), "doc_id", "left_semi")
    model = train(good, docs.where(~held_out), prior)
    return score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
