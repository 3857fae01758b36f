"""Exact duplicates by composable polynomial fingerprints.

A text's fingerprint is a polynomial in its bytes, taken modulo a prime.  The
fingerprint of two pieces in a row follows from theirs and the second one's
length, so a huge text is worked through in chunks of fixed size and no step
needs all of it at once.  Only fingerprints are shuffled to find groups.
Texts of one group are then compared chunk by chunk: of every chunk only the
least and the greatest are kept while the data streams by, and if those are
equal, all are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import blocks, free_name, small_batches, stored, utf8
from starmart.sources.tables import read_table

PRIME = (1 << 31) - 1
# One base for each half of the fingerprint.
BASES = (1_203_959_429, 794_520_017)
# Chunk of a text that is hashed or compared at a time.
CHUNK = 1 << 16
COMPARED_CHUNK = 1 << 20
# Repeated fingerprints, at 16 bytes each, that may be sent to all executors to leave single texts out of the comparison.
SENT_FINGERPRINTS = 1_000_000


def _powers(base: int, prime: int) -> np.ndarray:
    out = np.ones(CHUNK, np.int64)
    for i in range(1, CHUNK):
        out[i] = int(out[i - 1]) * base % prime
    return out[::-1].copy()


class Fingerprinter:
    """Fingerprints of byte strings; ``join`` gives that of two strings in a row."""

    def __init__(self, prime: int = PRIME):
        self.prime = prime
        self.powers = [_powers(base, prime) for base in BASES]

    def chunk(self, data: np.ndarray) -> tuple[int, int]:
        # 65,536 products below 2**40 stay below 2**56.  Adding one lets zero bytes count.
        values = data.astype(np.int64) + 1
        return tuple(int(np.dot(values, p[CHUNK - len(data) :])) % self.prime for p in self.powers)

    def join(self, left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
        return tuple((a * pow(base, right_length, self.prime) + b) % self.prime
                     for a, b, base in zip(left, right, BASES))

    def of(self, data: bytes) -> int:
        """Both halves of the fingerprint in one number below 2**62."""
        raw = np.frombuffer(data, np.uint8)
        done = self.chunk(raw[:CHUNK])
        for i in range(CHUNK, len(raw), CHUNK):
            part = raw[i : i + CHUNK]
            done = self.join(done, self.chunk(part), len(part))
        return done[0] << 31 | done[1]


def _normalised(texts: pa.Array) -> list[bytes]:
    """Texts with ASCII letters in lower case; null counts as empty."""
    return [(t or b"").lower() for t in texts.to_pylist()]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                     prime: int = PRIME) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256, row`` for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest id stays; of fully
    repeated rows exactly one does, and null ids rank lowest.  ``row`` is
    ``row_col`` if given, else the row's position in the input.  Other columns
    are ignored.
    """
    row = F.col(f"`{row_col}`") if row_col else F.monotonically_increasing_id()
    kind = docs.select(f"`{id_col}`").schema[0].dataType.simpleString()
    texts = small_batches(docs).select(F.col(f"`{id_col}`").alias("doc_id"), row.alias("row"), utf8(text_col).alias("text"))

    parts_schema = pa.schema({"print": pa.int64(), "length": pa.int64(), "part": pa.int32(), "chunk": pa.binary()})

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(prime)
        for block in blocks(batches):
            data = _normalised(block.column(2))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), block.column(1), pa.array([prints.of(t) for t in data], pa.int64()),
                 pa.array(map(len, data), pa.int64()), pa.array([hashlib.sha256(t).digest() for t in data], pa.binary())],
                ["doc_id", "row", "print", "length", "digest"])

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprinter(prime)
        for block in blocks(batches):
            texts = [(prints.of(text), text) for text in _normalised(block.column(0))]
            yield pa.RecordBatch.from_pylist(
                [{"print": mark, "length": len(text), "part": i // COMPARED_CHUNK, "chunk": text[i : i + COMPARED_CHUNK]}
                 for mark, text in texts for i in range(0, len(text), COMPARED_CHUNK)], schema=parts_schema)

    key = ["print", "length"]
    marked = stored(texts.mapInArrow(mark, f"doc_id {kind}, row long, print long, length long, digest binary"))
    repeated = stored(marked.groupBy(key).count().where("count > 1").select(key))
    parts = texts.select("text").mapInArrow(chunks, "print long, length long, part int, chunk binary")
    if repeated.count() <= SENT_FINGERPRINTS:
        parts = parts.join(F.broadcast(repeated), key, "left_semi")
    differ = parts.groupBy(*key, "part").agg((F.min("chunk") != F.max("chunk")).alias("differ")).where("differ")
    mixed = stored(differ.select(key).distinct().withColumn("mixed", F.lit(True)))
    # Unequal texts that share a fingerprint are told apart by their digests.
    if mixed.isEmpty():
        marked = marked.withColumn("apart", F.lit(b""))
    else:
        marked = marked.join(mixed, key, "left").withColumn("apart", F.when(F.col("mixed"), F.col("digest")).otherwise(b""))
    key = [*key, "apart"]
    groups = stored(marked.groupBy(key).agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size")))
    return marked.join(groups, key).select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
                                         (F.col("row") == F.col("last.row")).alias("kept"),
                                         F.lower(F.hex("digest")).alias("text_sha256"), "row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the last by id is kept, with all their columns.

    ``docs`` must return its rows in the same order each time it is read, as a stored table does.
    """
    row = free_name(docs, "_row")
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    kept = exact_duplicates(rows, row_col=row).where("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents")).drop("row")
