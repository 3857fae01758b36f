"""Joins that stay balanced when one key holds a large share of the rows.

``skew_safe_join`` finds the frequent keys of the large side with Spark's
one-pass frequent-items sketch (``DataFrame.stat.freqItems``: at most
``1 / support`` candidates, so the list is bounded whatever the data), gives
those rows a salt spread over ``fanout`` values, and replicates only the
matching rows of the small side once per salt.  Each large-side row still
meets exactly the small-side rows of its key, so results are unchanged, but a
hot key's rows are split over ``fanout`` join partitions instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def frequent_keys(df: DataFrame, key: str, support: float = 0.01) -> list:
    """Keys that may hold at least ``support`` of the rows (a superset; at most 1/support)."""
    found = df.where(F.col(key).isNotNull()).stat.freqItems([key], support).first()
    return [k for k in (found[0] or []) if k is not None]


def skew_safe_join(large: DataFrame, small: DataFrame, large_key: str, small_key: str, how: str = "inner",
                   condition: Column | None = None, support: float = 0.01, fanout: int = 32,
                   hot: list | None = None) -> DataFrame:
    """Join ``large`` to ``small`` on ``large_key == small_key`` (and ``condition``).

    ``small`` must not share column names with ``large`` other than through
    the join condition; the salt column is dropped from the result.
    """
    hot = frequent_keys(large, large_key, support) if hot is None else hot
    cond = F.col(large_key) == F.col(small_key)
    if condition is not None:
        cond = cond & condition
    if not hot and how == "inner":
        return large.join(small, cond, how)
    # Rows without a key match nothing; an outer join keeps them, so they are spread as well.
    is_hot_large = F.col(large_key).isin(hot) | F.col(large_key).isNull()
    salted = large.withColumn(SALT, F.when(is_hot_large, F.pmod(F.xxhash64(*large.columns), F.lit(fanout)))
                              .otherwise(F.lit(0)).cast("int"))
    copies = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(fanout - 1))).otherwise(F.array(F.lit(0)))
    spread = small.withColumn("_small_salt", F.explode(copies))
    return (salted.join(spread, cond & (F.col(SALT) == F.col("_small_salt")), how)
            .drop(SALT, "_small_salt"))
