"""The languages of a text, word by word.

Letter triples, counted in documents of known language, give every word a
log-likelihood under each language.  The script of a word narrows the
languages it can belong to.  Words of one text are then labelled together by
the Viterbi algorithm: changing the language between two words costs a
penalty, so single odd words don't break up a passage while passages in another
language are found.  The text's language is the one with most letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from starmart.llm.common import blocks, in_held_out_fold, small_batches, stored, with_made
from starmart.llm.words import words_of
from starmart.sources.tables import read_table

BINS = 1 << 16
# Documents that the letter triples are counted in.
FIT_ROWS = 8_000
SWITCH_PENALTY = 12.0
# A language can use a script that this share of its known words is written in.
SCRIPT_SHARE = 0.005
# Scripts by the first UTF-8 byte of a word; everything else is one more group.
SCRIPTS = {
    "latin": [*range(0x61, 0x7B), *range(0xC3, 0xCB)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "kana": [0xE3],
    "han": [*range(0xE4, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_SCRIPT_OF = np.full(256, len(SCRIPTS))
for _i, _bytes in enumerate(SCRIPTS.values()):
    _SCRIPT_OF[_bytes] = _i


@dataclass
class Triples:
    """Of distinct words: each byte's triple with its neighbours as a bin, where words start, and their scripts."""

    bins: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray


def triples_of(words: pa.LargeStringArray) -> Triples:
    """Letter triples of non-empty ``words``; beyond a word's ends stands a blank."""
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    at = np.arange(len(raw)) + np.repeat(np.arange(len(sizes)), sizes) + 1
    spaced = np.full(len(raw) + len(sizes) + 2, 32, np.uint32)
    spaced[at] = raw
    triple = spaced[at - 1] << 16 | spaced[at] << 8 | spaced[at + 1]
    return Triples((triple * np.uint32(0x9E3779B1)) >> np.uint32(16), starts, sizes, _SCRIPT_OF[raw[starts]])


@dataclass
class LanguageModel:
    """``chance[bin, language]`` is a log-probability, ``allowed[script, language]`` says who uses a script."""

    languages: list[str]
    chance: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each distinct word under each language, and the words' sizes."""
        found = triples_of(words)
        scores = np.add.reduceat(self.chance[found.bins], found.starts, axis=0)
        return np.where(self.allowed[found.scripts], scores, scores - 1e3), found.sizes


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best sequence of languages for the words of each text; all texts advance one word at a time together."""
    sizes = np.diff(bounds)
    by_size = np.argsort(-sizes, kind="stable")
    first, sizes = bounds[:-1][by_size], sizes[by_size]
    running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
    came_from = np.empty(scores.shape, np.int16)
    state = np.zeros((len(sizes), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step, count in enumerate(running):
        now = state[:count]
        best = now.argmax(1)
        switched = now[np.arange(count), best] - penalty
        at = first[:count] + step
        stay = now >= switched[:, None]
        came_from[at] = np.where(stay, own, best[:, None])
        state[:count] = np.maximum(now, switched[:, None]) + scores[at]
    labels = np.empty(len(scores), np.int16)
    current = state.argmax(1).astype(np.int16)
    for step in range(len(running) - 1, -1, -1):
        at = first[: running[step]] + step
        labels[at] = current[: running[step]]
        current[: running[step]] = came_from[at, current[: running[step]]]
    return labels


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
        fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Count letter triples in documents whose language is known, chosen by their ids' hash.

    About ``fit_rows`` are drawn from all, and rare languages are filled up to
    an even share of as many again, so that each known language is learned.
    """
    known = small_batches(docs).select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{lang_col}`").cast("string").alias("lang"),
                        F.col(f"`{text_col}`").cast("string").alias("text")).dropna(subset=["lang", "text"])
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("size")))
    languages, total = sizes.agg(F.count("*"), F.sum("size")).first()
    if (total or 0) > fit_rows:
        rate = F.greatest(F.lit(fit_rows / total), F.lit(fit_rows / languages) / F.col("size"))
        known = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(1 << 40)) < rate * (1 << 40))
    sample = stored(known.select("lang", "text"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words, bounds = words_of(block.column(1))
            if not len(words):
                continue
            found = triples_of(words.dictionary)
            langs = block.column(0).dictionary_encode()
            owner = np.repeat(langs.indices.to_numpy(), np.diff(bounds))
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                times = np.bincount(words.indices.to_numpy()[owner == i], minlength=len(found.sizes))
                bins = np.bincount(found.bins, np.repeat(times, found.sizes), BINS)
                scripts = np.bincount(found.scripts, times, len(SCRIPTS) + 1)
                totals = np.concatenate([bins, scripts])
                used = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(totals[used])],
                                                 ["lang", "bin", "times"])

    totals = sample.mapInArrow(count, "lang string, bin long, times double").groupBy("lang", "bin").agg(
        F.sum("times").alias("times")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.zeros((BINS + len(SCRIPTS) + 1, len(languages)))
    table[totals["bin"], np.searchsorted(languages, totals["lang"].astype(str))] = totals["times"]
    bins, scripts = table[:BINS] + 0.1, table[BINS:]
    allowed = scripts >= SCRIPT_SHARE * scripts.sum(0)
    allowed[~allowed.any(1)] = True
    return LanguageModel(languages, np.log(bins / bins.sum(0)).astype(np.float32), allowed)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text", name: str = "language",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with a column ``name`` of ``lang``, ``score`` and ``spans``.

    ``lang`` is the language with most letters, ``score`` its share of them,
    and ``spans`` lists the passages in order with their language and number
    of words.  A text that is null or has no letter is ``und`` with score 0
    and no spans, as is every text if no language is known.
    """
    span = StructType([StructField("lang", StringType()), StructField("words", LongType())])
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("spans", ArrayType(span))])
    names = np.array([*model.languages, "und"], object)

    def prepare():
        def make(texts: pa.Array) -> list[dict]:
            words, bounds = words_of(texts)
            if not len(words) or not model.languages:
                return [{"lang": "und", "score": 0.0, "spans": []}] * len(texts)
            scores, sizes = model.word_scores(words.dictionary)
            at = words.indices.to_numpy()
            labels = label_words(scores[at], bounds, penalty)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            letters = np.bincount(text * len(names) + labels, sizes[at], len(texts) * len(names)).reshape(len(texts), -1)
            total = letters.sum(1)
            letters[total == 0, -1] = 1
            best = letters.argmax(1)
            share = np.where(total > 0, letters.max(1) / np.maximum(total, 1), 0.0)
            begins = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (text[1:] != text[:-1])))
            length = np.diff(np.append(begins, len(labels)))
            cuts = np.searchsorted(text[begins], np.arange(len(texts) + 1))
            lang = names[labels[begins]]
            return [{"lang": names[best[i]], "score": float(share[i]),
                     "spans": [{"lang": a, "words": int(b)} for a, b in zip(lang[x:y], length[x:y])]}
                    for i, (x, y) in enumerate(zip(cuts[:-1], cuts[1:]))]
        return make

    made = with_made(docs, text_col, name, kind, prepare)
    none = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.array().cast(ArrayType(span)).alias("spans"))
    return made.withColumn(name, F.when(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.col(name)).otherwise(none))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is marked as held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = in_held_out_fold(F.col("doc_id"))
    found = identify(docs.select("doc_id", "text"), fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.spans").alias("spans"))
