"""Trained operators: accuracy on documents they did not learn from, and odd rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, quality, toxicity

ODD = [(None, "the river runs", 1), (7, None, 2), (7, "", 3), (8, "12 % !", 4)]


def _texts(rng, kind, words):
    return " ".join("".join(rng.choice(kind) for _ in range(rng.randint(1, 4))) for _ in range(words))


ONE, TWO = ("ba", "du", "ki", "lor"), ("esh", "ÿn", "ovr", "tsa")


@pytest.fixture(scope="module")
def bilingual(spark):
    # Made-up languages for the test.
    rng = random.Random(4)
    rows = [(i, _texts(rng, (ONE, TWO)[i % 2], 30), ("one", "two")[i % 2]) for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_and_their_passages(spark, bilingual):
    rng = random.Random(5)
    model = language.fit(bilingual)
    mixed = [(i, " ".join([_texts(rng, ONE, 40), _texts(rng, TWO, 15)]), 0) for i in range(20)]
    docs = spark.createDataFrame(mixed + ODD, "doc_id long, text string, language int")
    out = language.identify(docs, model).select("text", "language.*").collect()
    for row in out[:20]:
        assert row.lang == "one" and [s.lang for s in row.spans] == ["one", "two"]
        assert abs(row.spans[0].words - 40) <= 2 and 0.5 < row.score < 1
    assert [(r.lang, r.score) for r in out[-3:]] == [("und", 0.0)] * 3


def test_labels_equal_a_search_over_all_sequences():
    rng = np.random.default_rng(1)
    scores, bounds = rng.normal(size=(9, 3)).astype(np.float32), np.array([0, 5, 5, 9])
    found = language.label_words(scores, bounds, 0.7)

    def best(part):
        paths = np.stack(np.meshgrid(*[range(3)] * len(part), indexing="ij"), -1).reshape(-1, len(part))
        worth = part[np.arange(len(part)), paths].sum(1) - 0.7 * (paths[:, 1:] != paths[:, :-1]).sum(1)
        return paths[worth.argmax()].tolist()

    assert found.tolist() == best(scores[:5]) + best(scores[5:])


def test_no_known_language(spark, bilingual):
    model = language.fit(bilingual.where("false"))
    assert {r.lang for r in language.identify(bilingual, model).select("language.lang").collect()} == {"und"}


def test_quality_separates_unseen_documents(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality")
    out = quality.document_quality(spark, sf_mid).join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    rank, good = out["score"].rank(), out["quality"] == 1
    auc = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert auc > 0.95 and (out["predicted"] == out["quality"]).mean() > 0.9


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, features int")
    labels = spark.createDataFrame([(7, 1), (None, 1), (8, None)], "doc_id long, quality int")
    scores = [r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality.score(docs, quality.fit(docs, labels.where("false"))).collect()} == {0.5}


def test_toxicity_of_unseen_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    out = toxicity.score(docs, model).join(labels, "doc_id").where(held_out).select("toxicity.*", F.col("toxic").alias("label")).toPandas()
    flagged, label = out.iloc[:, 2].astype(bool), out["label"] == 1
    assert flagged[label].mean() > 0.6 and flagged[~label].mean() < 0.03
    assert out["severity"][label].mean() > out["severity"][~label].mean() + 1


def test_toxicity_thresholds_rise_and_odd_rows_pass(spark):
    rng = np.random.default_rng(2)
    flagged = rng.integers(0, 12, 300)
    grade = np.where(flagged == 0, 0, 1 + np.searchsorted(toxicity.GRADES, flagged, side="right"))
    model = toxicity.fit_ordinal(np.arange(300), np.zeros(300, int), np.log1p(flagged), grade, np.ones(300), ["bad$"])
    assert (np.diff(model.cuts) > 0).all()
    docs = spark.createDataFrame([*ODD, (9, "bad " * 12, 5)], "doc_id long, text string, _toxicity int")
    severity = [r.toxicity.severity for r in toxicity.score(docs, model).collect()]
    assert severity[-1] > 2 and max(severity[:-1]) < 0.5
    empty = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, empty).count() == 5


def test_rare_toxic_documents_are_learned(spark):
    # Made-up words for the test.
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(("river", "stone", "house", "green")) for _ in range(8)) + (" zorgle vrax" if i % 3_000 == 7 else ""))
            for i in range(60_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    labels = docs.select("doc_id", (F.col("doc_id") % 3_000 == 7).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels, fit_rows=2_000)
    assert toxicity.score(docs, model).where("toxicity.toxic").join(labels, "doc_id").groupBy("toxic").count().collect() == [(1, 20)]


def test_many_languages_keep_their_names():
    model = language.LanguageModel([f"l{i}" for i in range(200)], np.zeros((1, 200)), np.ones((1, 200), bool))
    scores = np.full((3, 200), -9, np.float32)
    scores[:, 150] = 0
    assert [model.languages[i] for i in language.label_words(scores, np.array([0, 3]), 1.0)] == ["l150"] * 3


def test_columns_named_like_the_result_are_replaced(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, Toxicity int")
    out = toxicity.score(docs, toxicity.OrdinalModel())
    assert out.columns == ["doc_id", "text", "toxicity"] and out.where("toxicity.severity < 0.5").count() == len(ODD)
    assert toxicity.score(docs, toxicity.OrdinalModel(), name="text").columns == ["doc_id", "Toxicity", "text"]


def test_words_follow_letters_only():
    from starmart.llm.words import words_of
    words, bounds = words_of(pa.array(["Ab,c1d", None, "", "é!É", " x"]))
    assert words.to_pylist() == ["ab", "c", "d", "é", "é", "x"] and bounds.tolist() == [0, 3, 3, 3, 5, 6]


def test_a_rare_language_is_learned_from_a_bounded_sample(spark):
    rows = [(i, "en", "the ships came home") for i in range(3_000)] + [(i, "fi", "laivat palasivat kotiin") for i in range(3_000, 3_004)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"), fit_rows=20)
    assert model.languages == ["en", "fi"]
