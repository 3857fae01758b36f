"""Cursors and cursor filters for incremental loading.

A cursor is the largest value of a column already loaded: the first (id)
column for replication, the load time for the fact upsert.  Cursors are read
as one collected scalar *before* anything is written, because a lazy cursor
would change once its table is written.  Only ``None`` means "no cursor";
zero is an ordinary value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.clock import ntz

INGESTION_TIME = "Ingestion_Time"


def high_water_mark(df: DataFrame, column: str | None = None):
    """Largest non-null value of ``column`` (default: the first column); ``None`` if none."""
    column = column or df.columns[0]
    return df.agg(F.max(column)).first()[0]


def high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, column_name (its first column) and max_value.

    Each table is reduced by its own partial+final ``max`` aggregate; only one
    row per table is unioned, so nothing large moves.
    """
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.agg(F.max(F.col(first)).cast("bigint").alias("max_value"))
                     .select(F.lit(name).alias("table_name"), F.lit(first).alias("column_name"),
                             "max_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rows_after(df: DataFrame, column: str, cursor) -> DataFrame:
    """Rows with ``column`` strictly above ``cursor``; every row when ``cursor`` is None.

    The cursor is a typed literal, so Parquet and JDBC scans get it as a
    pushed filter.
    """
    if cursor is None:
        return df
    if isinstance(cursor, dt.datetime):
        return df.where(F.col(column) > ntz(cursor))
    return df.where(F.col(column) > F.lit(cursor))


def rows_newer_than(source: DataFrame, target: DataFrame | None, column: str) -> DataFrame:
    """Source rows whose ``column`` is strictly above the target's largest value.

    A missing or empty target keeps every source row.  Null and equal values
    are dropped otherwise.
    """
    if target is None:
        return source
    cursor = high_water_mark(target, column)
    if cursor is None:
        if target.isEmpty():
            return source
        return source.where(F.col(column).isNotNull())
    return rows_after(source, column, cursor)


def with_ingestion_time(df: DataFrame, run_ts, column: str = INGESTION_TIME) -> DataFrame:
    """Append ``column`` = ``run_ts`` (UTC, ``timestamp_ntz``) to every row, replacing any old one."""
    kept = [c for c in df.columns if c.lower() != column.lower()]
    return df.select(*kept, ntz(run_ts).alias(column))
