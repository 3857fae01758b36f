"""Splitting blocks of texts into words with Arrow and numpy instead of a loop over words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that belong to words: ASCII letters and everything beyond ASCII.
LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(128)] + [True] * 128)


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All lower-cased words of ``texts`` in order, and where each text's words start (and the last ones end).

    A word is a run of letters; every character beyond ASCII counts as one.
    Null texts have no words.
    """
    lower = pc.utf8_lower(pc.cast(pc.fill_null(texts, ""), pa.large_string()))
    if not len(lower):
        return pa.array([], pa.large_string()).dictionary_encode(), np.zeros(1, np.int64)
    _, offsets, data = lower.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lower.offset : lower.offset + len(lower) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    raw = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
    letter = LETTER[raw]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    filled = bounds[:-1][np.diff(bounds) > 0] - first
    begins[filled] = letter[filled]
    starts = np.flatnonzero(begins)
    letters = raw[letter]
    cuts = np.append(np.cumsum(letter)[starts] - 1, len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(letters))
    return words.dictionary_encode(), np.searchsorted(starts, bounds - first)


# Everything but ASCII white space.
VISIBLE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


class BlockWords(NamedTuple):
    """Words of a block of texts: the words, where each text's words start, and the bytes that each word stands in."""

    words: pa.DictionaryArray
    bounds: np.ndarray
    raw: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def joined(self, kept: np.ndarray) -> pa.Array:
        """Each text's ``kept`` words (a flag for every word), joined by single spaces."""
        words = np.flatnonzero(kept)
        raw, take = self.raw.copy(), np.zeros(len(self.raw) + 1, np.int8)
        later = np.ones(len(words), bool)
        first = np.searchsorted(words, self.bounds[:-1])
        later[first[first < len(words)]] = False
        # The white space before a word becomes the single space.
        starts = self.starts[words] - later
        raw[starts[later]] = 32
        take[starts] += 1
        take[self.ends[words]] -= 1
        use = np.cumsum(take[:-1], dtype=np.int8) > 0
        offsets = np.append(0, np.cumsum(use))[self.text_starts]
        text = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw[use]))
        return text.cast(pa.string())


def split_block(texts: pa.Array) -> BlockWords:
    """Split texts at ASCII white space; null texts have no words."""
    texts = pc.cast(pc.fill_null(texts, ""), pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    visible = VISIBLE[raw]
    begins, ends = visible.copy(), visible.copy()
    cut = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[1:] &= ~visible[:-1]
    begins[cut] = visible[cut]
    ends[:-1] &= ~visible[1:]
    ends[cut - 1] = visible[cut - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sizes = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(sizes), pa.py_buffer(raw[visible]))
    return BlockWords(words.dictionary_encode(), np.searchsorted(starts, bounds), raw, bounds, starts, ends)
