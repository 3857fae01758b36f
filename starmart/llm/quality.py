"""Text quality learned from trusted good texts and unlabelled ones.

Good examples are easy to collect, bad ones come in kinds that nobody has
listed.  The classifier therefore sees texts known to be good and a sample of
all texts, and minimises the non-negative unbiased risk: unlabelled texts count
as bad, less what the good ones among them (their share is estimated from
audited rows) contribute, and never below zero, which keeps a flexible model
from fitting the unlabelled sample by heart.

Features describe form, not words, so they carry over to other languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starmart.llm.common import bounded_sample, in_held_out_fold, with_made
from starmart.llm.words import words_of
from starmart.sources.tables import read_table

# Rows of each kind that the model is fitted on, and those whose label is read for the share of good texts.
FIT_ROWS = 10_000
HIDDEN = 24
GOOD_FROM = 0.7

_KINDS = {"letters": [b for b in range(256) if b > 127 or chr(b).isalpha()], "digits": range(48, 58),
          "spaces": [9, 10, 11, 12, 13, 32], "lines": [10], "ends": [33, 46, 63], "upper": range(65, 91)}
_IS = {kind: np.isin(np.arange(256), list(values)) for kind, values in _KINDS.items()}


def form_features(texts: pa.Array) -> np.ndarray:
    """Thirteen measures of each text's form; null counts as empty."""
    filled = pc.cast(pc.fill_null(texts, ""), pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    count = {}
    for kind, table in _IS.items():
        running = np.append(0, np.cumsum(table[raw], dtype=np.int64))
        count[kind] = running[bounds[1:]] - running[bounds[:-1]]
    words, cuts = words_of(texts)
    number, at = np.diff(cuts), words.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), number)
    pairs, times = np.unique(text * max(1, len(words.dictionary)) + at, return_counts=True)
    owner = pairs // max(1, len(words.dictionary))
    distinct = np.bincount(owner, minlength=len(texts))
    most = np.zeros(len(texts))
    np.maximum.at(most, owner, times)
    again = np.bincount(text[1:][(at[1:] == at[:-1]) & (text[1:] == text[:-1])], minlength=len(texts))
    some, any_word = np.maximum(size, 1), np.maximum(number, 1)
    other = size - count["letters"] - count["digits"] - count["spaces"]
    return np.column_stack([
        np.log1p(number), distinct / any_word, again / any_word, most / any_word, count["letters"] / some,
        count["digits"] / some, count["spaces"] / some, other / some, other / any_word, count["upper"] / some,
        count["letters"] / any_word, np.log1p(size / (count["lines"] + 1)), count["ends"] / any_word])


@dataclass
class QualityModel:
    """One hidden layer on scaled features; the output is the logit of a text being good."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def forward(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        hidden = np.tanh(x @ self.layers[0] + self.layers[1])
        return x, hidden, hidden @ self.layers[2] + self.layers[3]

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.forward(features)[2], -50, 50)))


def fit_model(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1_500, batch: int = 1_024, rate: float = 0.01,
              decay: float = 1e-4, seed: int = 3) -> QualityModel:
    """Minimise the non-negative risk of good against unlabelled rows, of which a share ``prior`` is good."""
    random = np.random.default_rng(seed)
    model = QualityModel(mixed.mean(0), mixed.std(0) + 1e-6, [
        random.normal(0, good.shape[1] ** -0.5, (good.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)])
    mean, square = ([np.zeros_like(p) for p in model.layers] for _ in range(2))
    for step in range(1, steps + 1):
        picked = good[random.integers(0, len(good), batch)], mixed[random.integers(0, len(mixed), batch)]
        x, hidden, logit = model.forward(np.concatenate(picked))
        p = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        # Logistic loss: -log(1 - p) for a text taken as bad has slope p, -log(p) for a good one has slope p - 1.
        as_bad = -np.log(np.maximum(1 - p, 1e-12))
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        bad_slope = np.concatenate([-prior * p[:batch], p[batch:]]) / batch
        if bad_risk >= 0:
            slope = bad_slope + np.concatenate([prior * (p[:batch] - 1), np.zeros(batch)]) / batch
        else:  # the risk went below what is possible: undo instead of following it
            slope = -bad_slope
        back = slope[:, None] * model.layers[2] * (1 - hidden**2)
        gradients = [x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]
        now = rate * (1 - step / (steps + 1))
        for i, gradient in enumerate(gradients):
            mean[i] = 0.9 * mean[i] + 0.1 * gradient
            square[i] = 0.999 * square[i] + 0.001 * gradient**2
            model.layers[i] -= now * (mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
                                      + decay * model.layers[i])
    return model


def with_features(docs: DataFrame, text_col: str = "text", name: str = "features") -> DataFrame:
    return with_made(docs, text_col, name, ArrayType(DoubleType()), lambda: lambda texts: list(form_features(texts)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
        fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Fit on about ``fit_rows`` good and as many unlabelled documents, chosen by a hash of their ids; None without good ones."""
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("good")).dropna()
    known = known.groupBy("id").agg(F.max("good").alias("good"))
    prior = known.agg(F.avg("good")).first()[0]
    if not prior:
        return None
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # Both samples are bounded by fit_rows.
    trusted = bounded_sample(known.where("good = 1"), F.col("id"), fit_rows).select("id")
    good = with_features(texts.join(F.broadcast(trusted), "id", "left_semi")).select("features").toPandas()
    mixed = with_features(bounded_sample(texts, F.col("id"), fit_rows, seed=2)).select("features").toPandas()
    if not len(good) or not len(mixed):
        return None
    return fit_model(np.stack(good["features"]), np.stack(mixed["features"]), min(float(prior), 0.99))


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the probability that a text is good; 0.5 for all without a model."""
    if model is None:
        return docs.withColumn(name, F.lit(0.5))
    return with_made(docs, text_col, name, DoubleType(), lambda: lambda texts: list(model.scores(form_features(texts))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of them; the rest is marked as held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_held_out_fold(F.col("doc_id"))
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score(docs, fit(docs.where(~held_out), labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
