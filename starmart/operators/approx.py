"""Approximate and sampled statistics: sketches that merge map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_customers_by_month(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per sale month.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    inside 5 % while each sketch stays a few kilobytes.
    """
    return (sales.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
            .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx")))


def amount_quantiles(sales: DataFrame, group: str, value: str = "total_amount",
                     accuracy: int = 100_000) -> DataFrame:
    """p50, p90 and p99 of ``value`` per ``group`` from a mergeable quantile sketch."""
    q = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (sales.where(F.col(value).isNotNull()).groupBy(group).agg(q.alias("_q"))
            .select(group, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the non-null rows.

    Counts are exact: a grouped count combines map-side, so its shuffle is one
    row per value and partition.  The total is a sum over that aggregate.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    share = F.col("count") / counts.agg(F.sum("count")).scalar()
    return (counts.select(column, share.alias("share_approx"))
            .where(F.col("share_approx") >= min_share))


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``table`` is read straight from Parquet files.  A row is kept by a hash of
    the seed, its file's name and its place in the file, so the same seed over
    the same files gives the same rows however the files are split into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.substring_index("_metadata.file_path", "/", -1), "_metadata.row_index")
    return table.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))
