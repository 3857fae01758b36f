"""Severity of toxic language by ordinal regression on sparse text features.

Features are words and word beginnings that labelled toxic documents use far
more often than clean ones.  A cumulative-link model places every document on
one scale, a weighted sum of its features, and cuts the scale into grades: all
thresholds share the weights.  The output is the expected grade and whether the
document is likelier toxic than clean.

Labels only say toxic or clean.  A toxic document's grade for training is the
number of its words that carry such features, in three steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from starmart.llm.common import blocks, bounded_sample, free_name, small_batches, stored, with_made
from starmart.llm.words import words_of
from starmart.sources.tables import read_table

# Word beginnings that count as features besides the words themselves.
STEMS = (4, 5, 6)
# Labelled documents that the model is fitted on.
FIT_ROWS = 10_000
# Most features, the fewest toxic documents one must occur in, and how much more frequent it must be in those.
FEATURES, FEWEST, LIFT = 1_000, 4, 8.0
# Flagged words from which a toxic document counts as of grade 2 and 3.
GRADES = (4, 8)


def features_of(word: str) -> set[str]:
    """The word, marked as whole, and its beginnings."""
    return {f"{word}$"} | {word[:n] for n in STEMS if len(word) >= n}


@dataclass
class OrdinalModel:
    """P(grade <= k) = logistic(cuts[k] - weights @ features)."""

    features: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cuts: np.ndarray = field(default_factory=lambda: np.array([10.0, 11.0, 12.0]))

    def grades(self, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the probability of any grade above 0."""
        above = 1 / (1 + np.exp(np.clip(self.cuts - scale[:, None], -50, 50)))
        return above.sum(1), above[:, 0]


def sparse_counts(texts: pa.Array, index: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and log(1 + count) of the known features in ``texts``; and each row's number of flagged words."""
    words, bounds = words_of(texts)
    table = words.dictionary.to_numpy(zero_copy_only=False)
    known = [(i, index[f]) for i, word in enumerate(table) for f in features_of(word) if f in index]
    owner, feature = np.array(known, np.int64).reshape(-1, 2).T
    per_word = np.bincount(owner, minlength=len(table))
    at = words.indices.to_numpy()
    hits = np.flatnonzero(per_word[at]) if len(at) else np.zeros(0, np.int64)
    rows = np.searchsorted(bounds, hits, side="right") - 1
    first = np.cumsum(per_word) - per_word
    size = per_word[at[hits]]
    ends = np.cumsum(size)
    pick = np.repeat(first[at[hits]] - (ends - size), size) + np.arange(size.sum())
    pairs, count = np.unique(np.repeat(rows, size) * max(1, len(index)) + feature[pick], return_counts=True)
    return (*np.divmod(pairs, max(1, len(index))), np.log1p(count), np.bincount(rows, minlength=len(texts)))


def fit_ordinal(rows: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, weight: np.ndarray,
                features: list[str], steps: int = 1_000, rate: float = 0.1, ridge: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood by gradient steps with momentum and per-parameter scaling; ``rows`` index ``grade`` and ``weight``."""
    x = np.zeros((len(grade), len(features)))
    x[rows, feature] = value
    levels = len(GRADES) + 1
    params = np.concatenate([np.zeros(len(features)), [0.0], np.zeros(levels - 1)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    share = weight / weight.sum()
    for step in range(1, steps + 1):
        w, gaps = params[: len(features)], np.exp(params[len(features) + 1 :])
        cuts = params[len(features)] + np.append(0, np.cumsum(gaps))
        below = 1 / (1 + np.exp(-np.clip(cuts - (x @ w)[:, None], -50, 50)))
        below = np.column_stack([np.zeros(len(x)), below, np.ones(len(x))])
        slope = below * (1 - below)
        i = np.arange(len(x))
        chance = np.maximum(below[i, grade + 1] - below[i, grade], 1e-12)
        upper, lower = slope[i, grade + 1] / chance * share, slope[i, grade] / chance * share
        by_cut = np.array([lower[grade == k + 1].sum() - upper[grade == k].sum() for k in range(levels)])
        later = by_cut[::-1].cumsum()[::-1]
        gradient = np.concatenate([x.T @ (upper - lower) + ridge * w, [by_cut.sum()], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        params -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    gaps = np.exp(params[len(features) + 1 :])
    return OrdinalModel(features, params[: len(features)], params[len(features)] + np.append(0, np.cumsum(gaps)))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
        fit_rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most about ``fit_rows`` labelled documents, half of them toxic, chosen by a hash of their ids.

    Each counts for as many as it was drawn from, so rare toxic documents are
    learned from without seeming common.  Rows with a null id or label teach
    nothing.  Without labelled toxic
    documents the model finds nothing toxic.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{label_col}`").cast("int").alias("_toxic")).dropna()
    known = stored(known.groupBy("_id").agg(F.max(F.signum("_toxic")).cast("int").alias("_toxic")))
    all_rows = dict(known.groupBy("_toxic").count().collect())
    known = bounded_sample(known.where("_toxic > 0"), F.col("_id"), fit_rows // 2).unionByName(
        bounded_sample(known.where("_toxic <= 0"), F.col("_id"), fit_rows // 2))
    texts = small_batches(docs).select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # The sample's size is bounded by fit_rows, so it can be sent to the documents.
    sample = stored(texts.join(F.broadcast(known), "_id").select(F.col("_toxic").alias("toxic"), "text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, bounds = words_of(block.column(1))
            rows = np.repeat(np.arange(len(block)), np.diff(bounds))
            table = words.dictionary.to_numpy(zero_copy_only=False)
            index: dict[str, int] = {}
            pairs = np.array([(i, index.setdefault(f, len(index))) for i, w in enumerate(table) for f in features_of(w)],
                             np.int64).reshape(-1, 2)
            per_word = np.bincount(pairs[:, 0], minlength=len(table))
            at = words.indices.to_numpy()
            size = per_word[at] if len(at) else np.zeros(0, np.int64)
            pick = np.repeat((np.cumsum(per_word) - per_word)[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            once = np.unique(pairs[pick, 1] * len(block) + np.repeat(rows, size))
            toxic = (block.column(0).to_numpy() > 0)[once % len(block)]
            totals = [np.bincount(once[m] // len(block), minlength=len(index)) for m in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(list(index), pa.string()), *map(pa.array, totals)],
                                             ["feature", "toxic", "clean"])

    size = dict(sample.groupBy("toxic").count().collect())
    toxic_rows, clean_rows = size.get(1, 0), size.get(0, 0)
    lift = (F.col("toxic") + 0.5) / (toxic_rows + 1) / ((F.col("clean") + 0.5) / (clean_rows + 1))
    found = sample.mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    found = found.withColumn("lift", lift).where((F.col("toxic") >= FEWEST) & (F.col("lift") >= LIFT))
    chosen = found.orderBy(F.desc(F.col("toxic") * F.log("lift")), "feature").limit(FEATURES)
    features = [r.feature for r in chosen.select("feature").collect()]
    if not features:
        return OrdinalModel()
    index = {f: i for i, f in enumerate(features)}

    def design(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, feature, value, flagged = sparse_counts(block.column(1), index)
            cuts = np.searchsorted(rows, np.arange(len(block) + 1))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(flagged),
                 *(pa.array([v[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.from_numpy_dtype(v.dtype)))
                   for v in (feature, value))],
                ["toxic", "flagged", "feature", "value"])

    made = sample.mapInArrow(design, "toxic int, flagged long, feature array<long>, value array<double>")
    # Documents without any feature are alike; one weighted row stands for those of each label.
    plain = made.where("flagged = 0").groupBy("toxic").count().toPandas()
    rows = made.where("flagged > 0").toPandas()
    toxic = np.concatenate([rows["toxic"], plain["toxic"]]).astype(int)
    flagged = np.concatenate([rows["flagged"], np.zeros(len(plain))])
    grade = np.where(toxic > 0, 1 + np.searchsorted(GRADES, flagged, side="right"), 0)
    drawn_from = {label: all_rows[label] / count for label, count in size.items()}
    weight = np.concatenate([np.ones(len(rows)), plain["count"]]) * [drawn_from[t] for t in toxic]
    owner = np.repeat(np.arange(len(rows)), rows["feature"].map(len))
    feature, value = (np.concatenate([*rows[c], np.zeros(0)]) for c in ("feature", "value"))
    return fit_ordinal(owner, feature.astype(int), value, grade, weight, features)


def score(docs: DataFrame, model: OrdinalModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name`` of ``severity`` (expected grade, 0 to 3), ``grade`` (rounded) and ``toxic``.

    Null and empty texts score like a text without any toxic word.
    """
    index = {f: i for i, f in enumerate(model.features)}
    kind = StructType([StructField("severity", DoubleType()), StructField("grade", IntegerType()),
                       StructField("toxic", BooleanType())])

    def prepare():
        def make(texts: pa.Array) -> pa.Array:
            rows, feature, value, _ = sparse_counts(texts, index)
            severity, chance = model.grades(np.bincount(rows, value * model.weights[feature], len(texts)))
            return pa.StructArray.from_arrays([pa.array(severity), pa.array(np.rint(severity).astype(np.int32)),
                                               pa.array(chance >= 0.5)], ["severity", "grade", "toxic"])
        return make

    return with_made(docs, text_col, name, kind, prepare)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labels`` doesn't find toxic, with all their columns."""
    name = free_name(docs, "_toxicity")
    return score(docs, fit(docs, labels), name=name).where(~F.col(name)["toxic"]).drop(name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of toxic language in every document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"))
    return score(docs.select("doc_id", "text"), model).select("doc_id", "toxicity.*")
