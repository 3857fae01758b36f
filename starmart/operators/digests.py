"""Find where two copies of a large table differ, without comparing all rows.

The ids are divided into ranges, these into smaller ranges, and so on, as in a
hash tree.  A range's digest adds up hashes of its rows, so it depends neither
on their order nor on where they are stored, and repeated rows count.  Only
inside ranges whose digests differ are smaller ranges looked at, and only in the
smallest of these are rows compared, in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Widths of the ranges in ids, from the widest to the narrowest.
WIDTHS = (1 << 24, 1 << 12)


def both_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """The rows of both tables, with ``_side`` 1 for ``left`` and -1 for ``right``."""
    return left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))


def differing_ranges(rows: DataFrame, key: str, width: int) -> DataFrame:
    """``_range`` of every ``width`` ids whose rows differ between the two sides of ``rows``."""
    values = [c for c in rows.columns if c not in ("_side", "_range")]
    # A null leaves the hash as it is, so which values are null is hashed as well.
    digest = F.xxhash64(*values, *(F.col(c).isNull() for c in values))
    # Halves of the hash, so that the sums of billions of rows fit.
    halves = {"_low": digest.bitwiseAND(0xFFFFFFFF), "_high": F.shiftrightunsigned(digest, 32)}
    sums = rows.groupBy(F.floor(F.col(key) / width).alias("_range")).agg(
        F.sum("_side").alias("_rows"), *(F.sum(F.col("_side") * half).alias(name) for name, half in halves.items()))
    return sums.where("_rows <> 0 OR _low <> 0 OR _high <> 0").select("_range")


def differing_keys(left: DataFrame, right: DataFrame, key: str, folder: str, widths=WIDTHS) -> DataFrame:
    """``key, left_rows, right_rows`` of every key whose rows aren't the same on both sides.

    Both tables have the same columns.  Nulls equal each other, the order of
    rows doesn't matter and repeats count.  Rows with a null key are not
    compared.  The ranges that differ are stored in ``folder``, so that Spark
    knows their size before it joins rows with them.  Rows that this join has
    dealt out by range stay where they are while they are compared.
    """
    spark, rows = left.sparkSession, both_sides(left, right.select(left.columns)).where(F.col(key).isNotNull())
    for level, width in enumerate(widths):
        path = f"{folder}/ranges-{level}"
        differing_ranges(rows, key, width).write.parquet(path)
        ranges = spark.read.parquet(path)
        first, last = ranges.agg(F.min("_range"), F.max("_range")).first()
        if first is None:
            rows = rows.limit(0).withColumn("_range", F.lit(0))
            break
        # The bounds reach the scan; the join keeps the exact ranges.
        rows = rows.where(F.col(key).between(first * width, (last + 1) * width - 1))
        rows = rows.withColumn("_range", F.floor(F.col(key) / width)).join(ranges, "_range", "left_semi")
    equal = rows.groupBy("_range", *left.columns).agg(F.count_if(F.col("_side") > 0).alias("_left"), F.count_if(F.col("_side") < 0).alias("_right"))
    return equal.groupBy("_range", key).agg(F.sum("_left").alias("left_rows"), F.sum("_right").alias("right_rows"),
                                            F.max(F.col("_left") != F.col("_right")).alias("_differs")).where("_differs").drop("_range", "_differs")
