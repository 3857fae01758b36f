"""A reproducible shuffle of all rows into equal shards.

Rows are numbered in the order of their id.  A keyed permutation of those
numbers (a Feistel network over a domain barely larger than the row count,
walked along its cycle until the value falls below the count) gives every row
its place in the shuffle.  Place ``p`` is slot ``p // shards`` of shard
``p % shards``, so anyone who knows a row's number, the row count and the seed
can compute where the row went, and shard sizes differ by one row at most.
Only ids and row sizes are shuffled between machines, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import numbered, stored
from starmart.sources.tables import read_table

ROUNDS = 6


def _feistel(value: Column, high: int, low: int, seed: int) -> Column:
    """A permutation of the numbers below ``high * low``.

    The halves are remainders of ``high`` and ``low`` in turn, so the domain
    need not be a power of two; an even number of rounds returns each half to
    its own range.
    """
    left, right = F.pmod(value, F.lit(high)), F.floor(value / F.lit(high)).cast("long")
    for i in range(ROUNDS):
        size = high if i % 2 == 0 else low
        left, right = right, F.pmod(left + F.pmod(F.xxhash64(F.lit(seed + i), right), F.lit(size)), F.lit(size))
    return left + right * F.lit(high)


def shuffled_place(number: Column, rows: int, seed: int) -> Column:
    """Where row ``number`` of ``rows`` stands in the shuffle keyed by ``seed``: a number below ``rows``.

    The domain exceeds ``rows`` by less than its square root.  A row can
    leave the range at most as often as there are surplus numbers, and 64
    times in a row is out of reach for larger inputs; the expression raises
    an error rather than return a wrong place.
    """
    high = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    low = max(1, -(-rows // high))

    def step(value: Column) -> Column:
        return _feistel(value, high, low, seed)

    first = step(number)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(min(high, 64))), first,
                         lambda at, _: F.when(at < rows, at).otherwise(step(at)))
    place = F.when(first < rows, first).otherwise(walked)
    return F.when(place < rows, place).otherwise(
        F.raise_error(F.lit("no place found in the shuffle; choose another seed")).cast("long"))


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 20240229, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Shard and slot of every row: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus one.  A null text counts as
    empty.  Rows with a null id come first in the numbering; rows with equal
    ids are ordered by checksum and size, and fully equal rows are
    interchangeable.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    slim = docs.select(F.col(f"`{id_col}`").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    # The last key only lets sorting spread one often repeated row over several partitions.
    keyed = slim.withColumn("tie", F.monotonically_increasing_id())
    ordered = stored(keyed.orderBy("doc_id", "text_crc32", "size", "tie").drop("tie"))
    rows, total = numbered(ordered, "number")
    place = rows.withColumn("place", shuffled_place(F.col("number"), total, seed))
    return place.select("doc_id", "size", "text_crc32", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                        F.floor(F.col("place") / F.lit(shards)).cast("long").alias("slot"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
