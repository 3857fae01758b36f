"""Jobs keeping type-2 history of customers, products and salespeople.

Snapshots read the raw dimension tables (not the source views) keyed by id,
with the load time as the change timestamp.  Every run is written: it replaces
the open versions and adds those it closed to the closed ones, which stay as
they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import batch_label, daily_runs, parse_ts
from starmart.operators import history
from starmart.operators.history_table import HistoryTable
from starmart.operators.views import LOAD_TIME, RAW_LOAD_TIME
from starmart.sources.tables import RawTables
from starmart.storage import TableStore, run_folder

# What each history tracks: raw table, key and attributes.
HISTORIES = {
    "scd_customer": ("dimcustomer", "customer_id", ("customer_name", "country")),
    "scd_product": ("dimproduct", "product_id", ("product_name", "category", "price")),
    "scd_salesperson": ("dimsalesperson", "salesperson_id", ("salesperson_name", "region")),
}
# The four snapshot runs of the history jobs.
SNAPSHOT_RUNS = ("2022-01-01 00:00:00", "2023-01-01 00:00:00", "2024-01-01 00:00:00",
                 "2025-06-01 00:00:00")


def snapshot_run(store: TableStore, name: str, raw: DataFrame, run_ts,
                 invalidate_hard_deletes: bool = True) -> DataFrame:
    """One snapshot run of history ``name`` over ``raw`` as delivered by ``run_ts``."""
    _, key, attrs = HISTORIES[name]
    state = history.state_at(raw, key, attrs, RAW_LOAD_TIME, run_ts)
    return snapshot_of_state(store, name, state, run_ts, invalidate_hard_deletes)


def snapshot_of_state(store: TableStore, name: str, state: DataFrame, run_ts,
                      invalidate_hard_deletes: bool = True) -> DataFrame:
    """Apply a prepared source state (one row per key) to stored history ``name``."""
    _, key, attrs = HISTORIES[name]
    table = HistoryTable(store, name, history.version_schema(state, key, attrs))
    return table.advance(history.snapshot(table.open_versions(), state, key, attrs, run_ts, invalidate_hard_deletes))


def run_history(spark: SparkSession, tables_dir: str, name: str, runs=SNAPSHOT_RUNS,
                store: TableStore | None = None) -> DataFrame:
    store = store or TableStore(spark, run_folder(spark, "history"))
    raw_name = HISTORIES[name][0]
    raw = RawTables(spark, tables_dir)[raw_name]
    out = None
    for run_ts in runs:
        out = snapshot_run(store, name, raw, run_ts)
    return out


def scd_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer history after the four snapshot runs."""
    return run_history(spark, tables_dir, "scd_customer")


def scd_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product history after the four snapshot runs."""
    return run_history(spark, tables_dir, "scd_product")


def scd_salesperson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salesperson history after the four snapshot runs."""
    return run_history(spark, tables_dir, "scd_salesperson")


def replay_history(spark: SparkSession, tables_dir: str, name: str, first_run: str, last_run: str,
                   runs_per_write: int = 366, store: TableStore | None = None) -> DataFrame:
    """Daily snapshot runs from ``first_run`` to ``last_run``, resumable after a stop.

    Runs are applied ``runs_per_write`` at a time with ``history.catch_up``,
    which gives the same history as one run after another for a source that
    only grows.  After each group the history is written with the time of its
    last run recorded in a progress table; a restart reads both and goes on
    with the next run.  Replaying a run twice changes nothing.
    """
    store = store or TableStore(spark, run_folder(spark, "history-replay"))
    raw_name, key, attrs = HISTORIES[name]
    raw = RawTables(spark, tables_dir)[raw_name]
    start, total = daily_runs(first_run, last_run)
    progress_name = f"{name}_progress"
    done = store.read(progress_name)
    next_run = 0
    if done is not None:
        last_done = done.agg(F.max("last_run")).first()[0]
        next_run = (parse_ts(last_done) - start).days + 1
    table = HistoryTable(store, name, history.version_schema(raw.withColumnRenamed(RAW_LOAD_TIME, LOAD_TIME), key, attrs))
    out = table.read()
    while next_run < total:
        count = min(runs_per_write, total - next_run)
        first = start + dt.timedelta(days=next_run)
        out = table.advance(history.catch_up(table.open_versions(), raw, key, attrs, RAW_LOAD_TIME, first, count))
        last = first + dt.timedelta(days=count - 1)
        store.replace(progress_name, spark.createDataFrame(
            [(batch_label(last),)], "label string").select(
                F.to_timestamp_ntz(F.col("label"), F.lit("yyyyMMddHHmmss")).alias("last_run")))
        next_run += count
    return out


def scd_customer_daily_replay(spark: SparkSession, tables_dir: str,
                              first_run: str = "2020-12-02 06:00:00",
                              last_run: str = "2025-06-01 06:00:00") -> DataFrame:
    """Customer history after daily snapshot runs over the whole span."""
    return replay_history(spark, tables_dir, "scd_customer", first_run, last_run)


def _runs_sql(runs) -> str:
    return ", ".join(f"(TIMESTAMP '{r}')" for r in runs)


def history_sql(name: str, runs=SNAPSHOT_RUNS) -> str:
    """The history after ``runs`` for a source that only grows, stated in SQL."""
    raw, key, attrs = HISTORIES[name]
    a = ", ".join(f"c.{x}" for x in attrs)
    return f"""
WITH runs AS (SELECT * FROM (VALUES {_runs_sql(runs)}) t(ts)),
st AS (SELECT r.ts AS run, c.{key}, max(c._fivetran_synced) AS t FROM {raw} c JOIN runs r
       ON c._fivetran_synced <= r.ts WHERE c.{key} IS NOT NULL GROUP BY 1, 2),
v AS (SELECT DISTINCT {key}, t FROM st),
vr AS (SELECT DISTINCT c._fivetran_synced AS fivetran_synced, c.{key}, {a} FROM {raw} c
       JOIN v ON c.{key} = v.{key} AND c._fivetran_synced = v.t)
SELECT fivetran_synced, {key}, {", ".join(attrs)},
       md5(CAST({key} AS VARCHAR) || '|' || strftime(fivetran_synced, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       fivetran_synced AS updated_at, fivetran_synced AS valid_from,
       lead(fivetran_synced) OVER (PARTITION BY {key} ORDER BY fivetran_synced) AS valid_to
FROM vr
"""


SCD_CUSTOMER_SQL = history_sql("scd_customer")
SCD_PRODUCT_SQL = history_sql("scd_product")
SCD_SALESPERSON_SQL = history_sql("scd_salesperson")

def scd_product_daily_replay(spark: SparkSession, tables_dir: str,
                             first_run: str = "2020-12-02 06:00:00",
                             last_run: str = "2025-06-01 06:00:00") -> DataFrame:
    """Product history after daily snapshot runs over the whole span."""
    return replay_history(spark, tables_dir, "scd_product", first_run, last_run)


def scd_salesperson_daily_replay(spark: SparkSession, tables_dir: str,
                                 first_run: str = "2020-12-02 06:00:00",
                                 last_run: str = "2025-06-01 06:00:00") -> DataFrame:
    """Salesperson history after daily snapshot runs over the whole span."""
    return replay_history(spark, tables_dir, "scd_salesperson", first_run, last_run)


def daily_replay_sql(name: str, first_run: str = "2020-12-02 06:00:00",
                     last_run: str = "2025-06-01 06:00:00") -> str:
    """The history after daily runs for a source that only grows, stated in SQL."""
    raw, key, attrs = HISTORIES[name]
    a = ", ".join(f"b.{x}" for x in attrs)
    return f"""
WITH b AS (
  SELECT *, CASE WHEN _fivetran_synced <= TIMESTAMP '{first_run}' THEN 0
            ELSE (date_diff('microsecond', TIMESTAMP '{first_run}', _fivetran_synced) + 86399999999)
                 // 86400000000 END AS run
  FROM {raw} WHERE _fivetran_synced <= TIMESTAMP '{last_run}' AND {key} IS NOT NULL),
v AS (SELECT {key}, run, max(_fivetran_synced) AS t FROM b GROUP BY 1, 2),
vr AS (SELECT DISTINCT b._fivetran_synced AS fivetran_synced, b.{key}, {a}
       FROM b JOIN v ON b.{key} = v.{key} AND b._fivetran_synced = v.t)
SELECT fivetran_synced, {key}, {", ".join(attrs)},
       md5(CAST({key} AS VARCHAR) || '|' || strftime(fivetran_synced, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       fivetran_synced AS updated_at, fivetran_synced AS valid_from,
       lead(fivetran_synced) OVER (PARTITION BY {key} ORDER BY fivetran_synced) AS valid_to
FROM vr
"""


SCD_PRODUCT_DAILY_REPLAY_SQL = daily_replay_sql("scd_product")
SCD_SALESPERSON_DAILY_REPLAY_SQL = daily_replay_sql("scd_salesperson")

SCD_CUSTOMER_DAILY_REPLAY_SQL = """
WITH b AS (
  SELECT *, CASE WHEN _fivetran_synced <= TIMESTAMP '2020-12-02 06:00:00' THEN 0
            ELSE (date_diff('microsecond', TIMESTAMP '2020-12-02 06:00:00', _fivetran_synced) + 86399999999)
                 // 86400000000 END AS run
  FROM dimcustomer WHERE _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00' AND customer_id IS NOT NULL),
v AS (SELECT customer_id, run, max(_fivetran_synced) AS t FROM b GROUP BY 1, 2),
vr AS (SELECT DISTINCT b._fivetran_synced AS fivetran_synced, b.customer_id, b.customer_name, b.country
       FROM b JOIN v ON b.customer_id = v.customer_id AND b._fivetran_synced = v.t)
SELECT fivetran_synced, customer_id, customer_name, country,
       md5(CAST(customer_id AS VARCHAR) || '|' || strftime(fivetran_synced, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
       fivetran_synced AS updated_at, fivetran_synced AS valid_from,
       lead(fivetran_synced) OVER (PARTITION BY customer_id ORDER BY fivetran_synced) AS valid_to
FROM vr
"""
