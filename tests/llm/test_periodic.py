"""Periodic runs against a search that tries every period at every word."""

import hashlib
import random
import re

import pytest

from starmart.llm import periodic


def runs_by_trial(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period."""
    best: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(12, 2 * q):
                best.setdefault((start, i + q), q)
            i += 1
    return sorted((a, b - a, q) for (a, b), q in best.items())


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def report_by_trial(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = runs_by_trial(words)
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
    lines = "".join(f"{a},{n},{q}\n" for a, n, q in runs)
    return (len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(without_repeats(words, runs).encode()).hexdigest())


def made_up_texts() -> list[str | None]:
    """Texts of few different words, with stretches repeated by chance and on purpose."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "  é " * 6, "x y " * 5 + "x y", "x y " * 5 + "z"]
    for _ in range(300):
        words = rng.choices([f"w{i}" for i in range(rng.choice([1, 2, 3, 6, 60]))], k=rng.choice([5, 30, 120, 300]))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randrange(len(words)), rng.randint(1, 25)
            words[at:at] = (words[at : at + period] * 9)[: rng.randint(0, 90)]
        texts.append(rng.choice([" ", "\t", " \r\n"]).join(words))
    return texts + texts[20:25]


def test_all_runs_are_found(spark):
    texts = made_up_texts()
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, texts[30], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_trial(words)
        assert got[i] == (runs, without_repeats(words, runs)), text


def test_report_columns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in periodic.run_report(docs).collect()}
    assert got == {i: report_by_trial(text) for i, text in enumerate(texts)}
    assert periodic.run_report(docs.where("false")).count() == 0


@pytest.mark.parametrize("period", [1, 7, 40_000])
def test_very_long_texts(spark, period):
    words = [f"w{i % period}" for i in range(120_000)]
    docs = spark.createDataFrame([(1, " ".join(["first", *words, "last"]))], "doc_id long, text string")
    row = periodic.collapse_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 120_000, period)] and row.collapsed == " ".join(["first", *words[:period], "last"])
