"""Stretches of a text whose words repeat with a period, found on a grammar of the text.

The words of a text are compressed by Re-Pair: the most frequent pair of
neighbouring symbols becomes a new symbol, again and again, until no pair
repeats.  Every periodic stretch lies across the middle of some symbol, or
across a border between two symbols that are left.  So each middle is examined
once, however often its symbol occurs; what is found there holds at all places
of the symbol.  Pieces of one stretch, found in several symbols, are merged.

A run is a stretch of consecutive words with smallest period ``q`` and at least
``max(12, 2 * q)`` words that no neighbouring word extends.  Collapsing a text
leaves each run's first ``q`` words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starmart.llm.common import with_made
from starmart.llm.words import BlockWords, split_block

SHORTEST = 12
# Words of the shortest strings that are compared; longer ones have 2, 4, 8, ... times as many.
GRAM = 3
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])


class Spans(NamedTuple):
    """Stretches ``low`` to ``high`` with a border at ``middle``, and the symbol that each belongs to."""

    symbol: np.ndarray
    low: np.ndarray
    middle: np.ndarray
    high: np.ndarray


def pair_up(words: np.ndarray) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: one place of every new symbol; symbol and start of all places; where the symbols left over start.

    A pair is replaced everywhere once no more frequent pair overlaps it
    anywhere, so many pairs are replaced in one pass over the text.
    """
    limit = 2 * len(words) + 2
    name, start, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    fresh, made, places, left = limit // 2, [], [], []
    while len(name) > 1:
        pair = np.where(start[:-1] + size[:-1] == start[1:], name[:-1] * limit + name[1:], -1 - start[:-1])
        _, kind, count = np.unique(pair, return_inverse=True, return_counts=True)
        often = count > 1
        # The last term only orders pairs of equal frequency, in no particular direction of the text.
        rank = np.where(often, count << 32 | np.arange(len(count)) * 2_654_435_761 % (1 << 32), 0)[kind]
        around = np.concatenate([[0], rank, [0]])
        often[kind[(rank < around[:-2]) | (rank < around[2:])]] = False
        # Of overlapping pairs of one and the same symbol every other is replaced.
        again = np.concatenate([[False], pair[1:] == pair[:-1]])
        at = np.arange(len(pair))
        at = np.flatnonzero(often[kind] & ((at - np.maximum.accumulate(np.where(again, 0, at))) % 2 == 0))
        if not len(at):
            break
        _, first, which = np.unique(kind[at], return_index=True, return_inverse=True)
        one = at[first]
        made.append(Spans(fresh + np.arange(len(one)), start[one], start[one + 1], start[one + 1] + size[one + 1]))
        places.append((fresh + which, start[at]))
        name[at] = fresh + which
        size[at] += size[at + 1]
        fresh += len(one)
        live = (around[:-1] > 0) | (around[1:] > 0)
        left.append(start[~live])
        live[at + 1] = False
        name, start, size = name[live], start[live], size[live]
    spans = Spans(*(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*made))) if made else Spans(*[start[:0]] * 4)
    symbol, begin = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in places)]) for i in (0, 1))
    return spans, symbol, begin, np.sort(np.concatenate([start, *left]))


class Repeats:
    """Names for the strings of 3, 6, 12, ... words that repeat: equal strings, equal names; -1 if a string doesn't repeat."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, -1)
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        pairs = self._named(self.words, self.words, 1)
        names, length = self._named(pairs, self.words, 2), GRAM
        while (names >= 0).any():
            at = np.flatnonzero(names >= 0)
            self.levels.append((length, names, np.sort(names[at] * len(names) + at)))
            names, length = self._named(names, names, length), 2 * length

    @staticmethod
    def _named(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        """Names of the strings made of one named in ``left`` and, ``shift`` words on, one named in ``right``."""
        out = np.full(len(left), -1)
        at = np.flatnonzero((left[:-shift] >= 0) & (right[shift:] >= 0)) if len(left) > shift else np.zeros(0, np.int64)
        _, back, count = np.unique(left[at] * len(left) + right[at + shift], return_inverse=True, return_counts=True)
        out[at] = np.where(count > 1, np.arange(len(count)), -1)[back]
        return out

    def ahead(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words from ``x`` on equal those from ``y`` on, for ``x < y``."""
        at, gap = x.copy(), y - x
        for length, names, _ in reversed(self.levels):
            at += length * ((names[at] >= 0) & (names[at] == names[at + gap]))
        for _ in range(GRAM - 1):
            at += self.words[at] == self.words[at + gap]
        return at - x

    def behind(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many words before ``x`` equal those before ``y``, for ``x < y``."""
        at, gap = x.copy(), y - x
        for length, names, _ in reversed(self.levels):
            low = np.maximum(at - length, 0)
            at -= length * ((at >= length) & (names[low] >= 0) & (names[low] == names[low + gap]))
        for _ in range(GRAM - 1):
            low = np.maximum(at - 1, 0)
            at -= (at > 0) & (self.words[low] == self.words[low + gap])
        return x - at


def across(spans: Spans, repeats: Repeats) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Span, start, end and smallest period of every periodic stretch across a span's middle, cut off at its ends.

    Words ``q`` apart are equal over at least half of a run, so some string of
    a quarter of ``q`` words or more (three at least) that starts or ends at
    the middle stands there again ``q`` words before or after.
    """
    _, low, middle, high = spans
    n, found = len(repeats.words), []
    for length, names, places in repeats.levels:
        near, far = (1 if length == GRAM else 2 * length), 4 * length
        for anchor in (middle, middle - length):
            span = np.flatnonzero((anchor >= low) & (names[np.maximum(anchor, 0)] >= 0))
            at = anchor[span]
            for first, last in ((np.maximum(at - far + 1, low[span]), at - near + 1), (at + near, np.minimum(at + far, high[span]))):
                begin = np.searchsorted(places, names[at] * n + first)
                count = np.maximum(np.searchsorted(places, names[at] * n + np.maximum(first, last)) - begin, 0)
                ends = np.cumsum(count)
                other = places[np.repeat(begin - (ends - count), count) + np.arange(count.sum())] % n
                found.append(np.repeat(span, count) * 2 * n + other - np.repeat(at, count) + n)
    span, gap = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *found])), 2 * n)
    low, middle, high, gap = low[span], middle[span], high[span], gap - n
    period, x = np.abs(gap), middle + np.minimum(gap, 0)
    start = x - np.minimum(repeats.behind(x, x + period), x - low)
    end = x + period + np.minimum(repeats.ahead(x, x + period), high - x - period)
    good = (end - start >= np.maximum(SHORTEST, 2 * period)) & (start < middle) & (middle < end)
    span, start, end, period = (v[good] for v in (span, start, end, period))
    order = np.lexsort((period, end, start, span))
    span, start, end, period = (v[order] for v in (span, start, end, period))
    smallest = np.ones(len(span), bool)
    smallest[1:] = (np.diff(span) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return span[smallest], start[smallest], end[smallest], period[smallest]


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and period.

    ``words`` holds the word numbers of several texts in a row, ``bounds``
    where each text starts and the last one ends.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Numbers that two texts never share, so nothing repeats across texts.
    own = np.unique(text * (words.max(initial=0) + 1) + words, return_inverse=True)[1].astype(np.int64)
    spans, symbol, begin, left = pair_up(own)
    inner = left[~np.isin(left, bounds)]
    border = Spans(np.zeros(0, np.int64), bounds[text[inner]], inner, bounds[text[inner] + 1])
    both = Spans(*(np.concatenate([a, b]) for a, b in zip(spans, border)))
    span, start, end, period = across(both, Repeats(own))
    # What a symbol's middle gave holds at all its places.
    order = np.argsort(symbol, kind="stable")
    symbol, begin = symbol[order], begin[order]
    inside = span < len(spans.symbol)
    own_symbol = spans.symbol[span[inside]]
    first = np.searchsorted(symbol, own_symbol)
    count = np.searchsorted(symbol, own_symbol, side="right") - first
    ends = np.cumsum(count)
    place = begin[np.repeat(first - (ends - count), count) + np.arange(count.sum())]
    moved = place - np.repeat(spans.low[span[inside]], count)
    start, end, period = (np.concatenate([np.repeat(v[inside], count) + shift, v[~inside]])
                          for v, shift in ((start, moved), (end, moved), (period, 0)))
    # Stretches of one period that share as many words as the period are one run.
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(words) + 1)) - period * (len(words) + 1)
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(period) != 0) | (reach[:-1] - start[1:] < period[1:])
    heads = np.flatnonzero(new)
    start, period = start[heads], period[heads]
    end = np.maximum.reduceat(end, heads) if len(heads) else end
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _found(texts: pa.Array) -> pa.StructArray:
    block: BlockWords = split_block(texts)
    start, end, period = periodic_runs(block.words.indices.to_numpy().astype(np.int64), block.bounds)
    owner = np.searchsorted(block.bounds, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - block.bounds[owner]), pa.array(end - start), pa.array(period)], RUN.names)
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()), runs)
    depth = np.zeros(len(block.starts) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    return pa.StructArray.from_arrays([lists, block.joined(np.cumsum(depth)[:-1] == 0)], FOUND.names)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists start (word number from 0), length and period by start and
    period; ``collapsed`` is the text without the repeated words, joined by
    single spaces.  Words are separated by ASCII white space and equal only if
    identical.  Null and empty texts have no runs and collapse to the empty
    text; repeated rows and rows with a null id are treated like any other.
    Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found = with_made(texts, "text", "found", FOUND, lambda: _found)
    return found.select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs in each document, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that of the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
