"""Passages that documents repeat from earlier ones, found by sorting suffixes.

Every byte that lies in a string of ``LENGTH`` bytes which also occurs in a
document with a smaller id is removed.

Sorting the suffixes at all positions would multiply the corpus.  Only
suffixes at anchors are sorted instead.  A window of ``LENGTH`` bytes has one
anchor: where its 16 bytes with the lowest hash start.  Equal windows have equal
anchors, wherever they occur, and neighbouring windows mostly share theirs, so
one suffix stands for a run of about 18 windows.

1. Each block of documents takes its runs, once each, with the smallest id
   that has them, and sorts them by the suffix at the anchor.  Splitters from a
   sample cut that order into ranges of leading bytes.  Suffixes with equal
   leading bytes share a range, so no match crosses a boundary.
2. Each range first gets a short hash of every suffix's leading bytes and tells
   which occur more than once.  Most don't, and are left out from here on.
3. Each range then sorts the remaining suffixes, finds those with a common
   beginning, and compares their windows.  Blocks hear of a window only if a
   smaller id has it.  Where very many suffixes begin alike, one range could not
   hold their runs: each block then sends every window's hash and smallest id
   instead, spread by the hash.
4. Each block marks what is covered and removes it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import bounded_sample, small_batches, utf8
from starmart.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
SPREAD = LENGTH - ANCHOR + 1
# A run has at most SPREAD windows; its bytes are kept in whole 8-byte words.
WORDS = -(-(LENGTH + SPREAD - 1) // 8)
BLOCK_ROWS = 512
# Text whose suffixes make up one range, and documents sampled for the splitters.
RANGE_BYTES = 12 << 20
SAMPLED_ROWS = 2_000
# Runs with a common beginning that are compared at a time.
COMPARED_RUNS = 100_000
NO_ID = np.iinfo(np.int64).max

_HIGH = np.array([0] + [(1 << 64) - (1 << 8 * (8 - n)) for n in range(1, 9)], np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# About a stretch of windows of a run; or, if ``run`` is negative, about the window at byte ``-1 - run`` of the block.
_REPLY = np.dtype([("run", "<i4"), ("first", "u1"), ("end", "u1"), ("id", "<i8")])
# A window's hash, the smallest and the largest id that has it in a block, and one place where it stands.
_WINDOW = np.dtype([("window", "<u8"), ("least", "<i8"), ("most", "<i8"), ("at", "<i4")])


def words_at(raw: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
    """The 8 bytes from each position as a number that sorts like them; ``raw`` ends in 8 spare bytes."""
    view = np.ndarray(len(raw) - 8, ">u8", raw, strides=(1,))
    return (view if at is None else view[at]).astype(np.uint64)


def mixed(words: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of the given columns."""
    total = np.uint64(0)
    for word in words:
        total = (total ^ word) * _MIX[0]
        total = (total ^ (total >> np.uint64(29))) * _MIX[1]
        total ^= total >> np.uint64(32)
    return total


def multikey_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by the first column; only rows that tie are sorted by the next one, and so on."""
    order = np.argsort(columns[0], kind="stable")
    tied = np.zeros(len(order), bool)
    for done in range(1, len(columns)):
        before = columns[done - 1][order]
        same = before[1:] == before[:-1]
        if done > 1:
            same &= tied[1:]
        tied[1:] = same
        places = np.flatnonzero(tied | np.append(tied[1:], False))
        group = np.cumsum(~tied)[places]
        rows = order[places]
        order[places] = rows[np.lexsort((columns[done][rows], group))]
    return order


class Runs:
    """The runs of windows in a block of texts, and the distinct ones among them in the order of their suffixes.

    For each run: ``start``, ``document`` and ``which`` (its distinct run).
    For each distinct run: ``words`` (its bytes), ``left`` (where its anchor
    is), ``size`` in bytes, ``key`` (the anchor's 16 bytes), ``mark`` (their
    hash) and ``least``, the smallest id that has it.
    """

    def __init__(self, texts: list[bytes], ids: np.ndarray):
        self.bounds = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        self.raw = np.frombuffer(b"".join(texts) + bytes(8 * WORDS + 8), np.uint8)
        total = int(self.bounds[-1])
        word = words_at(self.raw)[: total + 8]
        value = mixed([word[:total], word[8 : total + 8]]) if total else np.zeros(0, np.uint64)
        # The position in the lower half lets a plain minimum return where it was found.
        value = (value & ~np.uint64(0xFFFFFFFF)) | np.arange(total, dtype=np.uint64)
        step = 1
        while step * 2 <= SPREAD:
            value = np.minimum(value[:-step], value[step:])
            step *= 2
        rest = SPREAD - step
        anchor = (np.minimum(value[:-rest], value[rest:]) if len(value) > rest else value[:0]).astype(np.uint32).astype(np.int64)
        document = np.repeat(np.arange(len(texts)), np.diff(self.bounds))[: len(anchor)]
        valid = np.arange(len(anchor)) + LENGTH <= self.bounds[1:][document]
        new = valid.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1]
        last = valid.copy()
        last[:-1] &= new[1:] | ~valid[1:]
        self.start = np.flatnonzero(new)
        size = np.flatnonzero(last) - self.start + LENGTH
        self.document = document[self.start]
        left = anchor[self.start] - self.start
        words = [word_at & _HIGH[np.clip(size - 8 * i, 0, 8)]
                 for i, word_at in enumerate(words_at(self.raw, self.start + 8 * i) for i in range(WORDS))]
        _, first, which = np.unique(mixed([*words, (left * 256 + size).astype(np.uint64)]), return_index=True, return_inverse=True)
        least = np.full(len(first), NO_ID)
        np.minimum.at(least, which, ids[self.document])
        keys = [words_at(self.raw, anchor[self.start[first]] + i) for i in (0, 8)]
        order = multikey_order(keys)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.which, first = place[which], first[order]
        self.words = np.column_stack(words)[first] if len(first) else np.zeros((0, WORDS), np.uint64)
        self.left, self.size, self.least = left[first], size[first], least[order]
        self.key = as_text(np.column_stack(keys)[order]) if len(first) else np.zeros(0, f"S{ANCHOR}")
        self.mark = mixed(keys)[order] if len(first) else np.zeros(0, np.uint64)


def as_text(words: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(words.astype(">u8")).view(f"S{8 * words.shape[1]}").ravel()


def repeated(marks: list[bytes], most_runs: int) -> list[bytes]:
    """For one range: a bit for each mark of each block, set if it occurs more than once; then one set if more than ``most_runs`` times."""
    _, which, count = np.unique(np.frombuffer(b"".join(marks), "<u4"), return_inverse=True, return_counts=True)
    cuts = np.append(0, np.cumsum([len(m) // 4 for m in marks]))
    return [b"".join(np.packbits(count[which[a:b]] > n).tobytes() for n in (1, most_runs)) for a, b in zip(cuts[:-1], cuts[1:])]


def window_hash(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    return mixed(words_at(raw, at + i) for i in (*range(0, LENGTH - 8, 8), LENGTH - 8))


def windows_of(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, place and document of every window in the runs whose distinct run is ``chosen``."""
    own = np.flatnonzero(chosen[runs.which])
    count = runs.size[runs.which[own]] - LENGTH + 1
    at = np.repeat(runs.start[own] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return window_hash(runs.raw, at), at, np.repeat(runs.document[own], count)


def spread_windows(runs: Runs, ids: np.ndarray, chosen: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """The distinct windows of the chosen runs, dealt to ``parts`` parts by their hash."""
    window, at, document = windows_of(runs, chosen)
    by = np.lexsort((window, window % np.uint64(parts)))
    window, at, owner = window[by], at[by], ids[document[by]]
    begins = np.flatnonzero(np.append(True, window[1:] != window[:-1]))
    out = np.empty(len(begins), _WINDOW)
    out["window"], out["at"] = window[begins], at[begins]
    out["least"], out["most"] = np.minimum.reduceat(owner, begins), np.maximum.reduceat(owner, begins)
    to, starts = np.unique(out["window"] % np.uint64(parts), return_index=True)
    for part, a, b in zip(to, starts, np.append(starts[1:], len(out))):
        yield int(part), out[a:b].tobytes()


def smallest_owners(blocks: np.ndarray, sent: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """For one part of the spread windows: the smallest id of each, for the blocks that have it under a larger one."""
    found = np.frombuffer(b"".join(sent), _WINDOW)
    block = np.repeat(blocks, [len(s) // _WINDOW.itemsize for s in sent])
    _, which = np.unique(found["window"], return_inverse=True)
    least = np.full(len(found), NO_ID)
    np.minimum.at(least, which, found["least"])
    useful = least[which] < found["most"]
    reply = np.zeros(np.count_nonzero(useful), _REPLY)
    reply["run"], reply["id"] = -1 - found["at"][useful], least[which][useful]
    # Each block's windows came together.
    to, starts = np.unique(block[useful], return_index=True)
    order = np.argsort(starts)
    to, starts = to[order], starts[order]
    for one, a, b in zip(to, starts, np.append(starts[1:], len(reply))):
        yield int(one), reply[a:b].tobytes()


def pack(runs: Runs, part: np.ndarray) -> bytes:
    """The distinct runs with the given numbers, compressed."""
    fields = (runs.words[part].astype(">u8"), runs.left[part].astype(np.uint8), runs.size[part].astype(np.uint8),
              runs.least[part].astype("<i8"), part.astype("<i4"))
    return len(part).to_bytes(4, "little") + pa.compress(b"".join(f.tobytes() for f in fields), "zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    count, at, out = int.from_bytes(data[:4], "little"), 0, []
    raw = pa.decompress(data[4:], count * (8 * WORDS + 14), "zstd", asbytes=True)
    for kind, width in ((np.uint8, 8 * WORDS), (np.uint8, 1), (np.uint8, 1), ("<i8", 1), ("<i4", 1)):
        field = np.frombuffer(raw, kind, count * width, at)
        at += field.nbytes
        out.append(field)
    return out


def smaller_ids(blocks: np.ndarray, packed: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """For one range: each block's runs with windows that a smaller id has than the block itself knows."""
    text, left, size, least, run = (np.concatenate(f) for f in zip(*map(unpack, packed)))
    block = np.repeat(blocks, [int.from_bytes(p[:4], "little") for p in packed])
    text = np.append(text, np.zeros(8, np.uint8))
    row = np.arange(len(left)) * 8 * WORDS
    order = multikey_order([words_at(text, row + left + i) for i in (0, 8)])
    keys = [words_at(text, (row + left + i)[order]) for i in (0, 8)]
    same = (keys[0][1:] == keys[0][:-1]) & (keys[1][1:] == keys[1][:-1])
    group = np.append(0, np.cumsum(~same))
    shared = np.append(same, False) | np.append(False, same)
    order, group = order[shared], group[shared]
    # Some whole groups at a time, for the sake of memory.
    cuts = np.searchsorted(group, group[::COMPARED_RUNS]).tolist() + [len(order)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            part = order[a:b]
            yield from _compared(text, row[part], left[part].astype(np.int64), size[part].astype(np.int64), least[part],
                                 run[part], block[part])


def _compared(text: np.ndarray, row: np.ndarray, left: np.ndarray, size: np.ndarray, least: np.ndarray, run: np.ndarray,
              block: np.ndarray) -> Iterator[tuple[int, bytes]]:
    _, first, which = np.unique(mixed([*(words_at(text, row + 8 * i) for i in range(WORDS)), (left * 256 + size).astype(np.uint64)]),
                                return_index=True, return_inverse=True)
    own = np.full(len(first), NO_ID)
    np.minimum.at(own, which, least)
    # All windows of the distinct runs, and for each the smallest id among equal ones.
    count = size[first] - LENGTH + 1
    owner = np.repeat(np.arange(len(first)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = row[first][owner] + place
    window = mixed([*(words_at(text, at + i) for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)),
                    (left[first][owner] - place).astype(np.uint64)])
    by = np.argsort(window, kind="stable")
    begins = np.flatnonzero(np.append(True, window[by][1:] != window[by][:-1]))
    found = np.empty(len(owner), np.int64)
    found[by] = np.repeat(np.minimum.reduceat(own[owner][by], begins), np.diff(np.append(begins, len(by))))
    # Stretches of windows with one owner and one id.
    begins = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])))
    ends = place[np.append(begins[1:], len(owner)) - 1] + 1
    stretches = np.bincount(owner[begins], minlength=len(first))
    times = stretches[which]
    picked = np.repeat((np.cumsum(stretches) - stretches)[which] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    member = np.repeat(np.arange(len(which)), times)
    useful = found[begins][picked] < least[member]
    picked, member = picked[useful], member[useful]
    reply = np.empty(len(picked), _REPLY)
    reply["run"], reply["first"], reply["end"] = run[member], place[begins][picked], ends[picked]
    reply["id"] = found[begins][picked]
    by = np.argsort(block[member], kind="stable")
    to, starts = np.unique(block[member][by], return_index=True)
    for one, a, b in zip(to, starts, np.append(starts[1:], len(by))):
        yield int(one), reply[by[a:b]].tobytes()


def covered(runs: Runs, ids: np.ndarray, replies: np.ndarray) -> np.ndarray:
    """Which bytes of the block lie in a window that a smaller id has."""
    change = np.zeros(len(runs.raw) + 1, np.int64)
    # Whole runs that an earlier document of the same block has.
    own = runs.least[runs.which] < ids[runs.document]
    np.add.at(change, runs.start[own], 1)
    np.add.at(change, runs.start[own] + runs.size[runs.which[own]], -1)
    # Single windows, wherever they stand in the block.
    single, replies = replies[replies["run"] < 0], replies[replies["run"] >= 0]
    if len(single):
        at = -1 - single["run"].astype(np.int64)
        asked = window_hash(runs.raw, at)
        by = np.argsort(asked)
        marks = runs.mark[runs.which[np.searchsorted(runs.start, at, side="right") - 1]]
        window, place, document = windows_of(runs, np.isin(runs.mark, marks))
        match = by[np.minimum(np.searchsorted(asked[by], window), len(by) - 1)]
        place = place[(asked[match] == window) & (single["id"][match] < ids[document])]
        np.add.at(change, place, 1)
        np.add.at(change, place + LENGTH, -1)
    # Stretches of windows that documents of other blocks have.
    by = np.argsort(runs.which, kind="stable")
    first, times = (np.searchsorted(runs.which[by], replies["run"], side=s) for s in ("left", "right"))
    times = times - first
    reply = np.repeat(np.arange(len(replies)), times)
    place = by[np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    less = replies["id"][reply] < ids[runs.document[place]]
    reply, place = reply[less], place[less]
    np.add.at(change, runs.start[place] + replies["first"][reply], 1)
    np.add.at(change, runs.start[place] + replies["end"][reply] + LENGTH - 1, -1)
    return np.cumsum(change)[: runs.bounds[-1]] > 0


def dealt_out(block: int | None, parts: list[tuple[int, bytes]]) -> pa.Table:
    """What one block sends to each range."""
    return pa.table({"part": pa.array([i for i, _ in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int64()),
                     "data": pa.array([data for _, data in parts], pa.binary())})


def _ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in column.to_pylist()], np.int64)


def _whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block together, also where Arrow's batches cut it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        number = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and b > a and held[-1].column(0)[0].as_py() != int(number[a]):
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_bytes: int = RANGE_BYTES,
                   most_runs: int = COMPARED_RUNS) -> DataFrame:
    """``doc_id, kept, n_bytes, n_spans`` for every row: ``kept`` is the text's UTF-8 bytes without repeated passages.

    A byte is removed if a string of 50 bytes around it also occurs in a row
    with a smaller integer id; what was removed elsewhere doesn't matter.
    ``n_spans`` counts the removed stretches.  Null texts count as empty.  Rows
    with equal ids don't affect each other, and a null id ranks last.  ``docs``
    must return its rows in the same order each time it is read, as a stored
    table does.  Other columns are ignored.  Of more than ``most_runs`` runs
    that begin alike at their anchors, single windows are compared.
    """
    texts = small_batches(docs).select(F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                        utf8(text_col).alias("text"))
    texts = texts.select(F.floor(F.col("row") / BLOCK_ROWS).cast("long").alias("block"), "row", "doc_id", "text")

    def read(table: pa.Table) -> tuple[Runs, np.ndarray]:
        ids = _ids(table["doc_id"])
        return Runs([t or b"" for t in table["text"].to_pylist()], ids), ids

    def sampled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            runs, _ = read(table)
            yield pa.RecordBatch.from_arrays([pa.array([int(runs.bounds[-1])]), pa.array([runs.key[::64].tolist()], pa.list_(pa.binary()))],
                                             ["bytes", "keys"])

    rows = docs.count()
    sample = bounded_sample(texts, F.col("row"), SAMPLED_ROWS).mapInArrow(sampled, "bytes long, keys array<binary>").collect()
    size = sum(r["bytes"] for r in sample) * max(1, rows / SAMPLED_ROWS)
    keys = np.sort(np.array([bytes(k) for r in sample for k in r["keys"]], f"S{ANCHOR}"))
    ranges = min(len(keys), int(size // range_bytes) + 1)
    splitters = np.unique(keys[np.arange(1, ranges) * len(keys) // ranges]) if ranges > 1 else keys[:0]

    def cut_at(runs: Runs) -> list[int]:
        return [0, *np.searchsorted(runs.key, splitters).tolist(), len(runs.key)]

    def deal_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            runs, _ = read(table)
            marks, cuts = runs.mark.astype("<u4"), cut_at(runs)
            parts = [(i, marks[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
            yield from dealt_out(table["block"][0].as_py(), parts).to_batches()

    def find_repeated(table: pa.Table) -> pa.Table:
        return table.set_column(2, "data", pa.array(repeated(table["data"].to_pylist(), most_runs), pa.binary()))

    def deal_runs(own: pa.Table, other: pa.Table) -> pa.Table:
        runs, ids = read(own.sort_by("row"))
        cuts, parts, common = cut_at(runs), [], np.zeros(len(runs.key), bool)
        for i, bits in zip(other["part"].to_pylist(), other["data"].to_pylist()):
            more, many = (np.unpackbits(b, count=cuts[i + 1] - cuts[i]) > 0 for b in np.frombuffer(bits, np.uint8).reshape(2, -1))
            common[cuts[i] : cuts[i + 1]] = many
            chosen = np.flatnonzero(more & ~many) + cuts[i]
            if len(chosen):
                parts.append((i, pack(runs, chosen)))
        if common.any():
            # These parts are numbered after the ranges.
            n = len(splitters) + 1
            parts += [(n + i, data) for i, data in spread_windows(runs, ids, common, n)]
        return dealt_out(own["block"][0].as_py() if len(own) else None, parts)

    def compare(table: pa.Table) -> pa.Table:
        answer = smallest_owners if table["part"][0].as_py() > len(splitters) else smaller_ids
        found = list(answer(table["block"].to_numpy(), table["data"].to_pylist()))
        return pa.table({"block": pa.array([b for b, _ in found], pa.int64()), "replies": pa.array([r for _, r in found], pa.binary())})

    def cut(own: pa.Table, other: pa.Table) -> pa.Table:
        own = own.sort_by("row")
        runs, ids = read(own)
        gone = covered(runs, ids, np.frombuffer(b"".join(other["replies"].to_pylist()), _REPLY))
        kept, spans = [], []
        for a, b in zip(runs.bounds[:-1], runs.bounds[1:]):
            kept.append(runs.raw[a:b][~gone[a:b]].tobytes())
            spans.append(int(np.count_nonzero(np.diff(gone[a:b].astype(np.int8), prepend=0) == 1)))
        return pa.table({"doc_id": own["doc_id"], "kept": pa.array(kept, pa.binary()),
                         "n_bytes": pa.array(np.diff(runs.bounds)), "n_spans": pa.array(spans, pa.int64())})

    dealt = "part int, block long, data binary"
    # Both groupings of the texts are the same, so Spark shuffles them once.
    marks = texts.mapInArrow(deal_marks, dealt).groupBy("part").applyInArrow(find_repeated, dealt)
    runs = texts.groupBy("block").cogroup(marks.groupBy("block")).applyInArrow(deal_runs, dealt)
    replies = runs.groupBy("part").applyInArrow(compare, "block long, replies binary")
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_spans long")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what stays."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
