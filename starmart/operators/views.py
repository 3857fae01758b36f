"""Source views and dimension copies of the five raw sales tables.

Each source view renames the loader's ``_fivetran_synced`` column to
``fivetran_synced``, puts it first, keeps only the listed columns and, when
asked, orders rows by load time with nulls last.  Values are never changed:
trimming, deduplication and validation happen elsewhere, and the declared
checks report what is wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RAW_LOAD_TIME = "_fivetran_synced"
LOAD_TIME = "fivetran_synced"

SALES_COLUMNS = ("sales_id", "customer_id", "product_id", "salesperson_id", "date", "quantity",
                 "total_amount")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "country")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "price")
SALESPERSON_COLUMNS = ("salesperson_id", "salesperson_name", "region")
DATE_COLUMNS = ("date", "year", "month", "day")


def source_view(raw: DataFrame, columns, ordered: bool = True) -> DataFrame:
    """Project ``raw`` to load time + ``columns``; order by load time if ``ordered``.

    Leave ``ordered`` off when the view feeds a write, a join or an
    aggregate: the order would be discarded there anyway.
    """
    df = raw.select(F.col(RAW_LOAD_TIME).alias(LOAD_TIME), *columns)
    return df.orderBy(F.asc_nulls_last(LOAD_TIME)) if ordered else df


def src_factsales(raw: DataFrame, ordered: bool = True) -> DataFrame:
    return source_view(raw, SALES_COLUMNS, ordered)


def src_dimcustomer(raw: DataFrame, ordered: bool = True) -> DataFrame:
    return source_view(raw, CUSTOMER_COLUMNS, ordered)


def src_dimproduct(raw: DataFrame, ordered: bool = True) -> DataFrame:
    return source_view(raw, PRODUCT_COLUMNS, ordered)


def src_dimsalesperson(raw: DataFrame, ordered: bool = True) -> DataFrame:
    return source_view(raw, SALESPERSON_COLUMNS, ordered)


def src_dimdate(raw: DataFrame, ordered: bool = True) -> DataFrame:
    return source_view(raw, DATE_COLUMNS, ordered)


def newest_rows(df: DataFrame, key: str, loaded_at: str, tiebreak=()) -> DataFrame:
    """One row per non-null ``key``: its row with the greatest ``loaded_at``.

    A null load time is older than any time.  Rows tied on load time are
    decided by ``tiebreak`` columns, greatest first, nulls lowest; remaining
    columns decide last so the pick never depends on row order.  Implemented
    as one ``max`` over the row's columns in that order, which combines
    map-side and carries every column once.
    """
    rest = [c for c in df.columns if c not in (key, loaded_at, *tiebreak)]
    newest = F.max(F.struct(loaded_at, *tiebreak, *rest)).alias("_row")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(newest)
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])
