"""How many baskets hold each pair of items, counted with numpy inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With at most so many different items a task keeps a total for every pair; otherwise it returns the pairs of each chunk.
COUNTED_ITEMS = 6_000
PAIRS_AT_ONCE = 4_000_000


def _counted(codes: np.ndarray, counts: np.ndarray, items: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(codes), 500_000):
        part = codes[at:at + 500_000]
        yield pa.RecordBatch.from_arrays([pa.array(part // items, pa.int32()), pa.array(part % items, pa.int32()),
                                          pa.array(counts[at:at + 500_000], pa.int64())], ["item", "other", "baskets"])


def _count_pairs(items: int):
    """A function for ``mapInArrow`` over ``members, split``: each member meets itself and those after it, or those from ``split`` on."""
    def count(batches):
        totals = np.zeros(items * items, np.int32) if items <= COUNTED_ITEMS else None
        for batch in batches:
            members, split = batch.column("members"), batch.column("split").to_numpy()
            values, bounds = members.flatten().to_numpy().astype(np.int64), members.offsets.to_numpy().astype(np.int64)
            bounds = bounds - bounds[0]
            sizes, place = np.diff(bounds), np.arange(len(values))
            start, end, cut = (np.repeat(x, sizes) for x in (bounds[:-1], bounds[1:], split))
            first = np.where(cut == 0, place, start + cut)
            met = np.where((cut == 0) | (place < first), end - first, 0)
            total = np.cumsum(met)
            at = 0
            while at < len(values):
                until = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
                times = met[at:until]
                others = np.repeat(first[at:until] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                codes = np.repeat(values[at:until] * items, times) + values[others]
                if totals is None:
                    yield from _counted(*np.unique(codes, return_counts=True), items)
                else:
                    np.add.at(totals, codes, np.int32(1))
                at = until
        if totals is not None:
            found = np.flatnonzero(totals)
            yield from _counted(found, totals[found], items)
    return count


def pair_counts(baskets: DataFrame, items: int, block_size: int = 1_000) -> DataFrame:
    """``item, other, baskets`` for every pair of items, item <= other, that share a basket.

    ``baskets`` has one row per basket with its sorted, distinct ``members``,
    numbers from 0 to ``items`` - 1.  An item also meets itself, which counts its
    baskets.  Larger baskets are cut into blocks of ``block_size``, and
    each pair of blocks is a row of its own, so one basket spreads over many tasks.
    """
    tasks = baskets.sparkSession.sparkContext.defaultParallelism
    blocks = F.ceil(F.size("members") / block_size).cast("int")
    met = F.flatten(F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.transform(
        F.sequence(i, blocks - 1), lambda j: F.struct(i.alias("i"), j.alias("j")))))

    def block(number):
        return F.slice("members", F.col(number) * block_size + 1, block_size)

    rows = baskets.where(F.size("members") > 0).select("members", F.inline(met)).select(
        F.when(F.col("i") == F.col("j"), block("i")).otherwise(F.concat(block("i"), block("j"))).alias("members"),
        F.when(F.col("i") == F.col("j"), 0).otherwise(block_size).alias("split"))
    # Each task returns its own totals, so their number follows the cores and not the baskets.
    counted = rows.repartition(tasks).mapInArrow(_count_pairs(items), "item int, other int, baskets bigint")
    return counted.repartition("item").groupBy("item", "other").agg(F.sum("baskets").alias("baskets"))
