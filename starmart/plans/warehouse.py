"""The daily warehouse refresh, the daily fact replay and incremental mart upkeep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import batch_label, daily_runs, ntz, parse_ts
from starmart.operators import marts, upsert, views
from starmart.operators.cursors import high_water_mark, rows_newer_than
from starmart.operators.ranges import RangeTable
from starmart.plans import checks, history, models
from starmart.sources.tables import RawTables
from starmart.storage import TableStore, run_folder

FACT = models.FACT


def replay_fact(spark: SparkSession, tables_dir: str, first_run: str, last_run: str,
                runs_per_write: int = 366, store: TableStore | None = None) -> DataFrame:
    """Daily fact upserts from ``first_run`` to ``last_run``, resumable after a stop.

    The first run builds the fact from its whole source; later runs upsert
    the rows loaded since.  Runs are applied ``runs_per_write`` at a time with
    ``upsert.catch_up_upsert`` (same result as one run after another); the
    fact is written after each group together with the time of the last run
    applied, which a restart reads to go on from the stored fact.
    """
    store = store or TableStore(spark, run_folder(spark, "fact-replay"))
    source = views.src_factsales(RawTables(spark, tables_dir)["salesfact"], ordered=False)
    start, total = daily_runs(first_run, last_run)
    progress_name = f"{FACT}_progress"
    done = store.read(progress_name)
    next_run = 0
    if done is not None:
        next_run = (parse_ts(done.agg(F.max("last_run")).first()[0]) - start).days + 1
    out = store.read(FACT)
    while next_run < total:
        count = min(runs_per_write, total - next_run)
        first = start + dt.timedelta(days=next_run)
        updated = upsert.catch_up_upsert(store.read(FACT), source, "sales_id", views.LOAD_TIME, first, count, store, FACT)
        out = store.replace(FACT, updated)
        last = first + dt.timedelta(days=count - 1)
        store.replace(progress_name, spark.range(1).select(ntz(last).alias("last_run")))
        next_run += count
    return out


def fact_daily_replay(spark: SparkSession, tables_dir: str, first_run: str = "2021-01-02 06:00:00",
                      last_run: str = "2025-06-01 06:00:00") -> DataFrame:
    """The fact after daily incremental runs over the whole span."""
    return replay_fact(spark, tables_dir, first_run, last_run)


FACT_DAILY_REPLAY_SQL = """
WITH s AS (
  SELECT _fivetran_synced AS fivetran_synced, sales_id, customer_id, product_id, salesperson_id, date,
         quantity, total_amount,
         CASE WHEN _fivetran_synced IS NULL OR _fivetran_synced <= TIMESTAMP '2021-01-02 06:00:00' THEN 0
              ELSE (date_diff('microsecond', TIMESTAMP '2021-01-02 06:00:00', _fivetran_synced) + 86399999999)
                   // 86400000000 END AS run
  FROM salesfact WHERE _fivetran_synced IS NULL OR _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00'),
m AS (SELECT *, max(run) OVER (PARTITION BY sales_id) AS last FROM s)
SELECT fivetran_synced, sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount
FROM m WHERE run = last
"""


# ---------------------------------------------------------------- incremental mart upkeep

MART = "mart_customer_monthly"
# The stored marts carry the number of their month, by which their files are kept apart.
PERIOD = "_period"


def _month(year: Column, month: Column) -> Column:
    return year * 12 + month


def _in_months(fact: DataFrame, months: DataFrame | None) -> DataFrame:
    return fact if months is None else fact.join(
        months, _month(F.year("date"), F.month("date")) == months[PERIOD], "left_semi")


def _monthly_mart(fact: DataFrame, raw: RawTables, months: DataFrame | None = None) -> DataFrame:
    mart = marts.customer_monthly_purchases(
        _in_months(fact, months), views.src_dimcustomer(raw["dimcustomer"], ordered=False),
        views.src_dimproduct(raw["dimproduct"], ordered=False),
        views.src_dimdate(raw["dimdate"], ordered=False), ordered=False)
    return mart.withColumn(PERIOD, _month(F.col("year"), F.col("month")))


SP_MART = "mart_salesperson_product"


def _daily_mart(fact: DataFrame, raw: RawTables, months: DataFrame | None = None) -> DataFrame:
    mart = marts.sales_person_product(
        _in_months(fact, months), views.src_dimsalesperson(raw["dimsalesperson"], ordered=False),
        views.src_dimproduct(raw["dimproduct"], ordered=False),
        views.src_dimcustomer(raw["dimcustomer"], ordered=False),
        views.src_dimdate(raw["dimdate"], ordered=False), ordered=False, by=("date", "customer_name"))
    return mart.withColumn(PERIOD, _month(F.year("salesdate"), F.month("salesdate")))


def upsert_and_refresh(store: TableStore, raw: RawTables, source: DataFrame, name: str, build, dealt: bool = False) -> DataFrame:
    """Upsert the fact from ``source`` and rewrite only the months of mart ``name`` that it touched.

    Touched months are those of the batch rows and of the stored rows they
    replace.  The mart keeps the files of every other month and gets the
    touched ones from ``build`` over the new fact; readers switch to it in one
    step.  ``dealt`` says that ``build`` deals rows out by day already.
    """
    old_fact = store.read(FACT)
    cursor = high_water_mark(old_fact, views.LOAD_TIME)
    batch = rows_newer_than(source, old_fact, views.LOAD_TIME) if cursor is not None else source
    batch_keys = batch.select("sales_id").where(F.col("sales_id").isNotNull())
    replaced = old_fact.select("sales_id", "date").join(batch_keys, "sales_id", "left_semi")
    dates = batch.select("date").unionByName(replaced.select("date")).where(F.col("date").isNotNull())
    touched = store.replace("_touched_months", dates.select(_month(F.year("date"), F.month("date")).alias(PERIOD)).distinct())
    new_fact = upsert.upsert_incremental(store, FACT, source, "sales_id", views.LOAD_TIME)
    return RangeTable(store, name, PERIOD).replace(build(new_fact, raw, touched), touched, dealt).drop(PERIOD)


def _kept_current(spark: SparkSession, tables_dir: str, first_run_before: str, name: str, build, dealt: bool = False) -> DataFrame:
    """Mart ``name`` over the rows loaded before a time, then kept current through an upsert of all rows."""
    store = TableStore(spark, run_folder(spark, "mart-upkeep"))
    raw = RawTables(spark, tables_dir)
    source = views.src_factsales(raw["salesfact"], ordered=False)
    early = source.where(F.col(views.LOAD_TIME) < ntz(first_run_before))
    fact = upsert.upsert_incremental(store, FACT, early, "sales_id", views.LOAD_TIME, full_refresh=True)
    RangeTable(store, name, PERIOD).build(build(fact, raw), width=1, dealt=dealt)
    return upsert_and_refresh(store, raw, source, name, build, dealt)


def mart_customer_monthly_incremental(spark: SparkSession, tables_dir: str,
                                      first_run_before: str = "2024-01-01 00:00:00") -> DataFrame:
    """Monthly mart kept current through a fact upsert by recomputing touched months only."""
    return marts.order_customer_monthly(_kept_current(spark, tables_dir, first_run_before, MART, _monthly_mart))


def mart_salesperson_product_incremental(spark: SparkSession, tables_dir: str,
                                         first_run_before: str = "2024-01-01 00:00:00") -> DataFrame:
    """Salesperson-product mart kept current through a fact upsert by recomputing touched months only."""
    order = [F.asc_nulls_last(c) for c in ("salesperson_name", "product_name", "salesdate", "customer_name")]
    return _kept_current(spark, tables_dir, first_run_before, SP_MART, _daily_mart, dealt=True).orderBy(*order)


MART_SALESPERSON_PRODUCT_INCREMENTAL_SQL = f"""
WITH f AS ({models.FACT_INCREMENTAL_SQL})
SELECT s.salesperson_name, p.product_name,
       CAST(SUM(f.quantity) AS BIGINT) AS totalquantitysold,
       CAST(SUM(f.total_amount) AS DECIMAL(28,2)) AS totalsalesamount,
       c.customer_name, d.date AS salesdate
FROM f
JOIN dimsalesperson s ON f.salesperson_id = s.salesperson_id
JOIN dimproduct p ON f.product_id = p.product_id
JOIN dimcustomer c ON f.customer_id = c.customer_id
JOIN dimdate d ON f.date = d.date
GROUP BY s.salesperson_name, p.product_name, c.customer_name, d.date
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 6 NULLS LAST, 5 NULLS LAST
"""


MART_CUSTOMER_MONTHLY_INCREMENTAL_SQL = f"""
WITH f AS ({models.FACT_INCREMENTAL_SQL})
SELECT c.customer_name, p.product_name,
       CAST(EXTRACT(YEAR FROM d.date) AS INTEGER) AS year,
       CAST(EXTRACT(MONTH FROM d.date) AS INTEGER) AS month,
       CAST(SUM(f.quantity) AS BIGINT) AS totalquantitypurchased,
       CAST(SUM(f.total_amount) AS DECIMAL(28,2)) AS totalspent
FROM f
JOIN dimcustomer c ON f.customer_id = c.customer_id
JOIN dimproduct p ON f.product_id = p.product_id
JOIN dimdate d ON f.date = d.date
GROUP BY 1, 2, 3, 4
ORDER BY 1 NULLS LAST, 3 NULLS LAST, 4 NULLS LAST, 2 NULLS LAST
"""

# ---------------------------------------------------------------- warehouse refresh

OBJECT_ORDER = ("country_currency", "dim_customer", "dim_product", "dim_salesperson", "dim_date",
                "factsales", "scd_customer", "scd_product", "scd_salesperson", "check_suite",
                "mart_salesperson_product", "mart_customer_monthly")


def refresh_warehouse(spark: SparkSession, tables_dir: str, store: TableStore, run_ts) -> DataFrame:
    """One daily refresh in a fixed order: seed, dimensions, fact, histories, checks, marts.

    Dimensions are rebuilt, the fact is upserted, histories are snapshotted at
    ``run_ts``, the check suite is stored as a report (failures do not stop
    the refresh) and the marts are rebuilt from the stored tables.  Returns
    rows per object, counted from what was written.
    """
    raw = RawTables(spark, tables_dir)
    counts = {}
    counts["country_currency"] = checks.seed_load(spark, tables_dir, store=store).count()
    for name in ("dim_customer", "dim_product", "dim_salesperson", "dim_date"):
        counts[name] = models.build_dimension(spark, tables_dir, name, store=store).count()
    source = views.src_factsales(raw["salesfact"], ordered=False)
    counts["factsales"] = upsert.upsert_incremental(store, FACT, source, "sales_id", views.LOAD_TIME).count()
    for name, (raw_name, _, _) in history.HISTORIES.items():
        counts[name] = history.snapshot_run(store, name, raw[raw_name], run_ts).count()
    stored = {"factsales": store.read(FACT), **{n: store.read(n) for n in
                                                ("dim_customer", "dim_product", "dim_salesperson", "dim_date")}}
    counts["check_suite"] = store.replace("check_suite", checks.run_checks(stored)).count()
    fact = stored["factsales"]
    sp_mart = marts.sales_person_product(fact, stored["dim_salesperson"], stored["dim_product"],
                                         stored["dim_customer"], stored["dim_date"], ordered=False, by=marts.BY_CUSTOMER)
    counts["mart_salesperson_product"] = store.replace("mart_salesperson_product", sp_mart).count()
    cm_mart = marts.customer_monthly_purchases(fact, stored["dim_customer"], stored["dim_product"],
                                               stored["dim_date"], ordered=False)
    counts["mart_customer_monthly"] = store.replace("mart_customer_monthly", cm_mart).count()
    return spark.createDataFrame([(n, counts[n]) for n in OBJECT_ORDER], "object_name string, row_count bigint")


def build_warehouse(spark: SparkSession, tables_dir: str, run_ts: str = "2025-06-01 06:00:00",
                    store: TableStore | None = None) -> DataFrame:
    """First refresh on empty storage at ``run_ts``; rows written per object."""
    store = store or TableStore(spark, run_folder(spark, "warehouse"))
    return refresh_warehouse(spark, tables_dir, store, run_ts)


BUILD_WAREHOUSE_SQL = f"""
WITH scd AS (
  SELECT 'scd_customer' o, count(DISTINCT customer_id) n FROM dimcustomer
    WHERE _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00' AND customer_id IS NOT NULL
  UNION ALL SELECT 'scd_product', count(DISTINCT product_id) FROM dimproduct
    WHERE _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00' AND product_id IS NOT NULL
  UNION ALL SELECT 'scd_salesperson', count(DISTINCT salesperson_id) FROM dimsalesperson
    WHERE _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00' AND salesperson_id IS NOT NULL)
SELECT 'country_currency' AS object_name, count(*) AS row_count FROM country_currency
UNION ALL SELECT 'dim_customer', count(*) FROM dimcustomer
UNION ALL SELECT 'dim_product', count(*) FROM dimproduct
UNION ALL SELECT 'dim_salesperson', count(*) FROM dimsalesperson
UNION ALL SELECT 'dim_date', count(*) FROM dimdate
UNION ALL SELECT 'factsales', count(*) FROM salesfact
UNION ALL SELECT o, n FROM scd
UNION ALL SELECT 'check_suite', 20
UNION ALL SELECT 'mart_salesperson_product', count(*) FROM ({models.MART_SALESPERSON_PRODUCT_SQL})
UNION ALL SELECT 'mart_customer_monthly', count(*) FROM ({models.MART_CUSTOMER_MONTHLY_SQL})
"""
