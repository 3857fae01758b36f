"""Text statistics against a plain count, and the robust estimates on rows with planted outliers."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import outliers

# Made-up texts: repeated passages and lines, symbols, every kind of white space, and letters of more than one code unit.
ODD = [None, "", " \t\n", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x y\nx y\n\nx y \n \n", "ß \U0001f600 é b # $$ |",
       "a\x0bb\x0cc\rd\ne", "\nlead", "one two\n" * 5, "a,b"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(["a", "b", "ab", "#"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts.append(" ".join(f"w{i % 70_000}" for i in range(100_000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    out = outliers.text_statistics(docs.withColumn("n_words", F.lit("clash"))).collect()
    assert {r.doc_id: tuple(r[n] for n in names) for r in out} == {i: counted(t) for i, t in enumerate(texts)}


def usual(rng, mean):
    return " ".join("x" * max(1, round(rng.gauss(mean, 1.5))) + str(rng.randrange(10**6)) for _ in range(rng.randrange(60, 300)))


@pytest.fixture(scope="module")
def judged(spark):
    """Two languages with other word lengths; one small source; every fifth text of the large source is full of symbols."""
    rng, rows = random.Random(5), []
    for i in range(400):
        lang, source = ("en", "big") if i % 4 else ("de", None if i % 8 else "small")
        text = usual(rng, 4 if lang == "en" else 9)
        rows.append((i, text.replace(" ", " | ") if i % 5 == 1 else text, lang, source, i % 5 == 1))
    rows += [(1000 + i, text, "en", "big", None) for i, text in enumerate(ODD)]
    rows += [(2000, usual(rng, 4), "fr", "new", False), (None, usual(rng, 4), None, None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance boolean")
    return docs, outliers.judge(docs).collect()


def test_planted_outliers_are_rejected_and_no_others(judged):
    docs, out = judged
    planted = {r.doc_id: r.distance for r in docs.collect()}
    assert len(out) == len(planted)
    assert all(r.kept != planted[r.doc_id] for r in out if planted[r.doc_id] is not None)
    assert all(r.base_failed and not r.kept and r.distance is None for r in out if planted[r.doc_id] is None)


def test_a_text_is_judged_by_its_own_language(spark, judged):
    docs, _ = judged
    moved = docs.withColumn("lang", F.when(F.col("doc_id") == 4, "en").otherwise(F.col("lang"))).withColumn(
        "source", F.when(F.col("doc_id") == 4, "big").otherwise(F.col("source")))
    assert [r.kept for r in outliers.judge(moved).where("doc_id = 4").collect()] == [False]


def test_no_documents(spark):
    assert outliers.judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []
