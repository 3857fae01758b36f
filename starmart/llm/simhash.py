"""Near-duplicate groups by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; near copies differ in few of them.  All pairs within
``bits`` are found exactly.  Distances between unrelated fingerprints crowd
around 32, so a tree over all 64 bits could hardly rule anything out.  The
fingerprint is therefore cut into words, with one tree for each: of two
fingerprints within 4 bits, one of the four 16-bit words differs by at most one
bit, and that small radius lets the trees prune.

A tree node splits its points by their distance to a vantage point.  By the
triangle inequality a pair within the radius either lies beyond the cut
together, or within the cut plus the radius together; points on the boundary
are given to both sides.  The top of each tree decides to which shards a
fingerprint goes, and every shard goes on splitting its own points until few
are left to compare.  Shards return links to one member of each group they
found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import blocks, free_name, small_batches, stored, utf8
from starmart.llm.components import connected_components
from starmart.sources.tables import read_table

SEED = 42
WORD_BITS = 16
# Fingerprints that one shard gets, and that are compared without further splitting.
SHARD_POINTS = 20_000
LEAF_POINTS = 256
# Shingles hashed at a time, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """SimHash over word shingles: a bit is set if it is set in more than half of the shingles' hashes.

    ASCII letters are lower-cased and words split at ASCII white space.  A
    text with fewer words is one shingle; one without any has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[: max(1, len(tokens) - words + 1)], ends[min(words, len(tokens)) - 1 :]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLES_AT_ONCE):
        parts = map(slice, starts[i : i + SHINGLES_AT_ONCE].tolist(), ends[i : i + SHINGLES_AT_ONCE].tolist())
        hashes = b"".join(map(xxhash.xxh64_digest, map(joined.__getitem__, parts), repeat(SEED)))
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes())


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            made = np.array([fingerprint(t.as_py(), words) for t in block.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.select(f"`{id_col}`").schema[0].dataType.simpleString()
    return small_batches(docs).select(F.col(f"`{id_col}`").alias("doc_id"), utf8(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint long")


def word_of(points: np.ndarray, word: int) -> np.ndarray:
    return (points >> np.uint64(word * WORD_BITS)).astype(np.uint16)


def split(values: np.ndarray, weights: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Masks of the points within and beyond the best of a few vantage points' cuts; None if none separates them."""
    total = len(values) if weights is None else weights.sum()
    best, chosen = 0.95 * total, None
    for vantage in values[np.linspace(0, len(values) - 1, 8).astype(int)]:
        distance = np.bitwise_count(values ^ vantage)
        within = np.cumsum(np.bincount(distance, weights, WORD_BITS + 1))
        for cut in range(WORD_BITS - radius):
            if (larger := max(within[cut + radius], total - within[cut])) < best:
                best, chosen = larger, (distance, cut)
    return chosen and (chosen[0] <= chosen[1] + radius, chosen[0] > chosen[1])


def shard_table(values: np.ndarray, counts: np.ndarray, radius: int, size: int) -> list[np.ndarray]:
    """The top of a tree over one word: the word values that each shard holds, about ``size`` points a shard."""
    shards, rest = [], [(values, counts)]
    while rest:
        values, counts = rest.pop()
        sides = split(values, counts, radius) if counts.sum() > size and len(values) > 1 else None
        if sides is None:
            shards.append(values)
        else:
            rest += [(values[side], counts[side]) for side in sides]
    return shards


def _near(points: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of ``points`` connected by distances of at most ``bits``, each with its first member."""
    if len(points) <= LEAF_POINTS:
        close = np.bitwise_count(points[:, None] ^ points) <= bits
        points = points[close.sum(1) > 1]
    while len(points):
        first, waiting, found = points[0], [points[0]], []
        points = points[1:]
        while waiting and len(points):
            close = np.bitwise_count(points ^ waiting.pop()) <= bits
            if close.any():
                found.append(points[close])
                waiting += list(found[-1])
                points = points[~close]
        if found:
            yield np.concatenate(found), first


def links_within(points: np.ndarray, word: int, radius: int, bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Split a shard's points further by the tree over ``word``, then compare those left together."""
    rest = [points]
    while rest:
        points = rest.pop()
        sides = split(word_of(points, word), None, radius) if len(points) > LEAF_POINTS else None
        if sides is None:
            yield from _near(points, bits)
        else:
            rest += [points[side] for side in sides]


def fingerprint_links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``bits`` of each other, directly or through others.

    ``distinct`` is a stored table with one row per ``fingerprint``.
    """
    words = 64 // WORD_BITS
    radius = bits // words
    values = [F.struct(F.lit(word).alias("word"), F.shiftright("fingerprint", word * WORD_BITS).bitwiseAND(
        (1 << WORD_BITS) - 1).cast("int").alias("value")) for word in range(words)]
    every_word = distinct.select("fingerprint", F.inline(F.array(*values)))
    # At most 65,536 counts a word, whatever the number of documents.
    counts = every_word.groupBy("word", "value").count().toPandas().sort_values(["word", "value"])
    routes = []
    for word, own in counts.groupby("word"):
        tables = shard_table(own["value"].to_numpy(np.uint16), own["count"].to_numpy(), radius, SHARD_POINTS)
        routes += [pd.DataFrame({"word": word, "value": values.astype(int), "shard": len(routes) + i})
                   for i, values in enumerate(tables)]
    if not routes:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    routes = distinct.sparkSession.createDataFrame(pd.concat(routes), "word int, value int, shard int")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        points = group["fingerprint"].to_numpy().view(np.uint64)
        found = [pd.DataFrame({"a": near.view(np.int64), "b": np.uint64(first).astype(np.int64)})
                 for near, first in links_within(points, int(group["word"].iloc[0]), radius, bits)]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    routed = every_word.join(routes, ["word", "value"]).select("shard", "word", "fingerprint")
    return routed.groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``bits``
    bits; ``component_id`` is the smallest id that can be reached over links.
    Equal fingerprints are one point of the search, so large groups of copies
    cost no more than single documents.  Null and empty texts have fingerprint
    0 and are linked like any others.  A null id is never the smallest unless
    the whole group has none.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(distinct, bits))
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """One row of every near-duplicate group in ``docs``, the first in stored order, with all its columns.

    ``docs`` must return its rows in the same order each time it is read, as a stored table does.
    """
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    first = near_duplicates(rows, words, bits, id_col=row).where("doc_id = component_id")
    return rows.join(first.select(F.col("doc_id").alias(row)), row, "left_semi").drop(row)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, fingerprints within 4 bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
