"""Jobs for the source views, dimensions, the sales fact and the two marts.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (registered as views under their names); the tests run it in DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import ntz
from starmart.operators import marts, views
from starmart.operators.cursors import high_water_marks, rows_after, rows_newer_than, \
    with_ingestion_time, high_water_mark
from starmart.operators.ranges import ROWS_PER_RANGE, RangeTable
from starmart.operators.upsert import upsert_incremental
from starmart.sources.tables import RawTables
from starmart.storage import TableStore, run_folder

FACT = "factsales"


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore(spark, run_folder(spark, label))


# ---------------------------------------------------------------- source views

def src_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales source view, ordered by load time (nulls last)."""
    return views.src_factsales(RawTables(spark, tables_dir)["salesfact"])


def src_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.src_dimcustomer(RawTables(spark, tables_dir)["dimcustomer"])


def src_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.src_dimproduct(RawTables(spark, tables_dir)["dimproduct"])


def src_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.src_dimsalesperson(RawTables(spark, tables_dir)["dimsalesperson"])


def src_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.src_dimdate(RawTables(spark, tables_dir)["dimdate"])


SRC_SALES_SQL = """
SELECT _fivetran_synced AS fivetran_synced, sales_id, customer_id, product_id, salesperson_id,
       date, quantity, total_amount
FROM salesfact ORDER BY fivetran_synced NULLS LAST
"""
SRC_CUSTOMER_SQL = """
SELECT _fivetran_synced AS fivetran_synced, customer_id, customer_name, country
FROM dimcustomer ORDER BY fivetran_synced NULLS LAST
"""
SRC_PRODUCT_SQL = """
SELECT _fivetran_synced AS fivetran_synced, product_id, product_name, category, price
FROM dimproduct ORDER BY fivetran_synced NULLS LAST
"""
SRC_SALESPERSON_SQL = """
SELECT _fivetran_synced AS fivetran_synced, salesperson_id, salesperson_name, region
FROM dimsalesperson ORDER BY fivetran_synced NULLS LAST
"""
SRC_DATE_SQL = """
SELECT _fivetran_synced AS fivetran_synced, date, year, month, day
FROM dimdate ORDER BY fivetran_synced NULLS LAST
"""

# ---------------------------------------------------------------- dimensions

DIMENSIONS = {
    "dim_customer": ("dimcustomer", views.src_dimcustomer),
    "dim_product": ("dimproduct", views.src_dimproduct),
    "dim_salesperson": ("dimsalesperson", views.src_dimsalesperson),
    "dim_date": ("dimdate", views.src_dimdate),
}


def build_dimension(spark: SparkSession, tables_dir: str, name: str,
                    store: TableStore | None = None) -> DataFrame:
    """Rebuild dimension ``name`` as a stored copy of its source view (whole-table replace)."""
    raw_name, view = DIMENSIONS[name]
    store = _store(spark, store, "warehouse")
    return store.replace(name, view(RawTables(spark, tables_dir)[raw_name], ordered=False))


def dim_customer(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_dimension(spark, tables_dir, "dim_customer", store)


def dim_product(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_dimension(spark, tables_dir, "dim_product", store)


def dim_salesperson(spark: SparkSession, tables_dir: str,
                    store: TableStore | None = None) -> DataFrame:
    return build_dimension(spark, tables_dir, "dim_salesperson", store)


def dim_date(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    return build_dimension(spark, tables_dir, "dim_date", store)


DIM_CUSTOMER_SQL = "SELECT _fivetran_synced AS fivetran_synced, customer_id, customer_name, country FROM dimcustomer"
DIM_PRODUCT_SQL = "SELECT _fivetran_synced AS fivetran_synced, product_id, product_name, category, price FROM dimproduct"
DIM_SALESPERSON_SQL = "SELECT _fivetran_synced AS fivetran_synced, salesperson_id, salesperson_name, region FROM dimsalesperson"
DIM_DATE_SQL = "SELECT _fivetran_synced AS fivetran_synced, date, year, month, day FROM dimdate"

# ---------------------------------------------------------------- fact


def fact_initial(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """First build (or full refresh) of the sales fact from every source row."""
    store = _store(spark, store, "warehouse")
    source = views.src_factsales(RawTables(spark, tables_dir)["salesfact"], ordered=False)
    return upsert_incremental(store, FACT, source, "sales_id", views.LOAD_TIME, full_refresh=True)


FACT_INITIAL_SQL = """
SELECT _fivetran_synced AS fivetran_synced, sales_id, customer_id, product_id, salesperson_id,
       date, quantity, total_amount FROM salesfact
"""


def fact_incremental(spark: SparkSession, tables_dir: str, first_run_before: str = "2024-01-01 00:00:00",
                     store: TableStore | None = None) -> DataFrame:
    """Two fact runs: a first build from the rows loaded before ``first_run_before``,
    then an incremental upsert from the whole source."""
    store = _store(spark, store, "warehouse")
    source = views.src_factsales(RawTables(spark, tables_dir)["salesfact"], ordered=False)
    early = source.where(F.col(views.LOAD_TIME) < ntz(first_run_before))
    upsert_incremental(store, FACT, early, "sales_id", views.LOAD_TIME, full_refresh=True)
    return upsert_incremental(store, FACT, source, "sales_id", views.LOAD_TIME)


def fact_range_upsert(spark: SparkSession, tables_dir: str, first_run_before: str = "2024-01-01 00:00:00",
                      rows_per_range: int = ROWS_PER_RANGE, store: TableStore | None = None) -> DataFrame:
    """The same two fact runs over a fact stored in id ranges; the second rewrites only the ranges it touches."""
    fact = RangeTable(_store(spark, store, "warehouse"), FACT, "sales_id")
    source = views.src_factsales(RawTables(spark, tables_dir)["salesfact"], ordered=False)
    fact.build(source.where(F.col(views.LOAD_TIME) < ntz(first_run_before)), rows_per_range)
    return fact.upsert(source, views.LOAD_TIME)


FACT_INCREMENTAL_SQL = """
WITH src AS (
  SELECT _fivetran_synced AS fivetran_synced, sales_id, customer_id, product_id, salesperson_id,
         date, quantity, total_amount FROM salesfact),
tgt AS (SELECT * FROM src WHERE fivetran_synced < TIMESTAMP '2024-01-01 00:00:00'),
batch AS (SELECT * FROM src WHERE fivetran_synced > (SELECT max(fivetran_synced) FROM tgt))
SELECT * FROM tgt WHERE sales_id NOT IN (SELECT sales_id FROM batch)
UNION ALL SELECT * FROM batch
"""

# ---------------------------------------------------------------- star join and marts


def _mart_inputs(spark: SparkSession, tables_dir: str):
    raw = RawTables(spark, tables_dir)
    return (views.src_factsales(raw["salesfact"], ordered=False),
            views.src_dimsalesperson(raw["dimsalesperson"], ordered=False),
            views.src_dimproduct(raw["dimproduct"], ordered=False),
            views.src_dimcustomer(raw["dimcustomer"], ordered=False),
            views.src_dimdate(raw["dimdate"], ordered=False))


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, sp, prod, cust, date = _mart_inputs(spark, tables_dir)
    return marts.star_join(fact, sp, prod, cust, date)


def mart_salesperson_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, sp, prod, cust, date = _mart_inputs(spark, tables_dir)
    return marts.sales_person_product(fact, sp, prod, cust, date)


def mart_customer_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, _, prod, cust, date = _mart_inputs(spark, tables_dir)
    return marts.customer_monthly_purchases(fact, cust, prod, date)


STAR_JOIN_SQL = """
SELECT f.sales_id, s.salesperson_name, p.product_name, c.customer_name, d.date, f.quantity, f.total_amount
FROM salesfact f
JOIN dimsalesperson s ON f.salesperson_id = s.salesperson_id
JOIN dimproduct p ON f.product_id = p.product_id
JOIN dimcustomer c ON f.customer_id = c.customer_id
JOIN dimdate d ON f.date = d.date
"""

MART_SALESPERSON_PRODUCT_SQL = """
SELECT s.salesperson_name, p.product_name,
       CAST(SUM(f.quantity) AS BIGINT) AS totalquantitysold,
       CAST(SUM(f.total_amount) AS DECIMAL(28,2)) AS totalsalesamount,
       c.customer_name, d.date AS salesdate
FROM salesfact f
JOIN dimsalesperson s ON f.salesperson_id = s.salesperson_id
JOIN dimproduct p ON f.product_id = p.product_id
JOIN dimcustomer c ON f.customer_id = c.customer_id
JOIN dimdate d ON f.date = d.date
GROUP BY s.salesperson_name, p.product_name, c.customer_name, d.date
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 6 NULLS LAST, 5 NULLS LAST
"""

MART_CUSTOMER_MONTHLY_SQL = """
SELECT c.customer_name, p.product_name,
       CAST(EXTRACT(YEAR FROM d.date) AS INTEGER) AS year,
       CAST(EXTRACT(MONTH FROM d.date) AS INTEGER) AS month,
       CAST(SUM(f.quantity) AS BIGINT) AS totalquantitypurchased,
       CAST(SUM(f.total_amount) AS DECIMAL(28,2)) AS totalspent
FROM salesfact f
JOIN dimcustomer c ON f.customer_id = c.customer_id
JOIN dimproduct p ON f.product_id = p.product_id
JOIN dimdate d ON f.date = d.date
GROUP BY 1, 2, 3, 4
ORDER BY 1 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 2 NULLS LAST
"""

# ---------------------------------------------------------------- cursors

REPLICATED_TABLES = ("salesfact", "dimcustomer", "dimproduct", "dimsalesperson", "crew_feeds")


def high_water_mark_job(spark: SparkSession, tables_dir: str, tables=REPLICATED_TABLES) -> DataFrame:
    """The replication cursor (max of the first column) of each table."""
    raw = RawTables(spark, tables_dir)
    return high_water_marks({t: raw[t] for t in tables})


HIGH_WATER_MARK_SQL = """
SELECT 'salesfact' AS table_name, 'sales_id' AS column_name, CAST(max(sales_id) AS BIGINT) AS max_value FROM salesfact
UNION ALL SELECT 'dimcustomer', 'customer_id', CAST(max(customer_id) AS BIGINT) FROM dimcustomer
UNION ALL SELECT 'dimproduct', 'product_id', CAST(max(product_id) AS BIGINT) FROM dimproduct
UNION ALL SELECT 'dimsalesperson', 'salesperson_id', CAST(max(salesperson_id) AS BIGINT) FROM dimsalesperson
UNION ALL SELECT 'crew_feeds', 'feed_id', CAST(max(feed_id) AS BIGINT) FROM crew_feeds
"""


def id_cursor_filter(spark: SparkSession, tables_dir: str,
                     cursor_from_rows_before: str = "2024-01-01 00:00:00") -> DataFrame:
    """Sales rows with ``sales_id`` above the cursor of an earlier load.

    The cursor is the largest ``sales_id`` among rows loaded before
    ``cursor_from_rows_before``, i.e. what a load at that time had reached.
    """
    sales = RawTables(spark, tables_dir)["salesfact"]
    earlier = sales.where(F.col(views.RAW_LOAD_TIME) < ntz(cursor_from_rows_before))
    cursor = high_water_mark(earlier, "sales_id")
    return rows_after(sales, "sales_id", cursor)


ID_CURSOR_FILTER_SQL = """
SELECT * FROM salesfact WHERE sales_id > (
  SELECT max(sales_id) FROM salesfact WHERE _fivetran_synced < TIMESTAMP '2024-01-01 00:00:00')
"""


def load_time_filter(spark: SparkSession, tables_dir: str,
                     target_before: str = "2024-01-01 00:00:00") -> DataFrame:
    """Sales rows loaded strictly after the newest load time of a target that
    holds the rows loaded before ``target_before``."""
    sales = RawTables(spark, tables_dir)["salesfact"]
    target = sales.where(F.col(views.RAW_LOAD_TIME) < ntz(target_before))
    return rows_newer_than(sales, target, views.RAW_LOAD_TIME)


LOAD_TIME_FILTER_SQL = """
SELECT * FROM salesfact WHERE _fivetran_synced > (
  SELECT max(_fivetran_synced) FROM salesfact WHERE _fivetran_synced < TIMESTAMP '2024-01-01 00:00:00')
"""


def ingestion_stamp(spark: SparkSession, tables_dir: str,
                    run_ts: str = "2025-06-01 06:00:00") -> DataFrame:
    """Customer rows stamped with one ``Ingestion_Time`` for the batch."""
    return with_ingestion_time(RawTables(spark, tables_dir)["dimcustomer"], run_ts)


INGESTION_STAMP_SQL = """
SELECT *, TIMESTAMP '2025-06-01 06:00:00' AS Ingestion_Time FROM dimcustomer
"""

# ---------------------------------------------------------------- current state

SALES_TIEBREAK = ("quantity", "total_amount")


def fact_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sale: its newest delivered version (ties: quantity, then amount)."""
    sales = RawTables(spark, tables_dir)["salesfact"]
    return views.newest_rows(sales, "sales_id", views.RAW_LOAD_TIME, SALES_TIEBREAK)


def dim_customer_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer: its newest delivered version (ties: name, then country)."""
    cust = RawTables(spark, tables_dir)["dimcustomer"]
    return views.newest_rows(cust, "customer_id", views.RAW_LOAD_TIME, ("customer_name", "country"))


FACT_CURRENT_STATE_SQL = """
SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount, _fivetran_synced
FROM (SELECT *, row_number() OVER (PARTITION BY sales_id ORDER BY _fivetran_synced DESC NULLS LAST,
        quantity DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
        product_id DESC NULLS LAST, salesperson_id DESC NULLS LAST, date DESC NULLS LAST) AS rn
      FROM salesfact)
WHERE rn = 1
"""

DIM_CUSTOMER_CURRENT_SQL = """
SELECT customer_id, customer_name, country, _fivetran_synced
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _fivetran_synced DESC NULLS LAST,
        customer_name DESC NULLS LAST, country DESC NULLS LAST) AS rn FROM dimcustomer)
WHERE rn = 1
"""
