import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.operators import history
from starmart.operators.history_table import HistoryTable
from starmart.plans import history as jobs
from starmart.storage import TableStore, run_folder
from tests.oracle import assert_matches

CASES = [
    (jobs.scd_customer, jobs.SCD_CUSTOMER_SQL),
    (jobs.scd_product, jobs.SCD_PRODUCT_SQL),
    (jobs.scd_salesperson, jobs.SCD_SALESPERSON_SQL),
    (jobs.scd_customer_daily_replay, jobs.SCD_CUSTOMER_DAILY_REPLAY_SQL),
    (jobs.scd_product_daily_replay, jobs.SCD_PRODUCT_DAILY_REPLAY_SQL),
    (jobs.scd_salesperson_daily_replay, jobs.SCD_SALESPERSON_DAILY_REPLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def _ts(s):
    return dt.datetime.fromisoformat(s)


def test_three_runs_by_hand(spark):
    schema = "customer_id bigint, customer_name string, country string, _fivetran_synced timestamp_ntz"
    run1 = [(1, "A", "x", _ts("2024-01-01")), (2, "B", "x", _ts("2024-01-01")),
            (3, "C", "x", _ts("2024-01-01")), (4, "D", "x", _ts("2024-01-01"))]
    run2 = [(1, "A2", "x", _ts("2024-02-01")), (3, "C2", "x", _ts("2024-01-01")),
            (4, "D", "x", _ts("2024-02-01")), (5, "E", "x", _ts("2024-02-01"))]
    run3 = run2 + [(2, "B", "x", _ts("2024-03-01"))]
    store = TableStore(spark, run_folder(spark, "test-history"))
    for rows, when in ((run1, "2024-01-02"), (run2, "2024-02-02"), (run3, "2024-03-02")):
        out = jobs.snapshot_run(store, "scd_customer", spark.createDataFrame(rows, schema), when)
    got = sorted((r.customer_id, r.customer_name, str(r.valid_from.date()),
                  str(r.valid_to.date()) if r.valid_to else None) for r in out.collect())
    assert got == [(1, "A", "2024-01-01", "2024-02-01"), (1, "A2", "2024-02-01", None),
                   (2, "B", "2024-01-01", "2024-02-02"), (2, "B", "2024-03-01", None),
                   (3, "C", "2024-01-01", None),
                   (4, "D", "2024-01-01", "2024-02-01"), (4, "D", "2024-02-01", None),
                   (5, "E", "2024-02-01", None)]
    assert out.groupBy("customer_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n")) \
        .where("n > 1").count() == 0


def test_null_or_tied_keys_fail_the_run(spark):
    schema = "customer_id bigint, customer_name string, country string, _fivetran_synced timestamp_ntz"
    tied = spark.createDataFrame([(1, "A", "x", _ts("2024-01-01")), (1, "B", "x", _ts("2024-01-01"))], schema)
    with pytest.raises(history.SnapshotSourceError):
        history.state_at(tied, "customer_id", ("customer_name", "country"), "_fivetran_synced", "2024-02-01")
    nulls = spark.createDataFrame([(None, "A", "x", _ts("2024-01-01"))], schema)
    with pytest.raises(history.SnapshotSourceError):
        history.state_at(nulls, "customer_id", ("customer_name", "country"), "_fivetran_synced", "2024-02-01")
    repeats = spark.createDataFrame([(1, "A", "x", _ts("2024-01-01"))] * 2, schema)
    assert history.state_at(repeats, "customer_id", ("customer_name", "country"), "_fivetran_synced",
                            "2024-02-01").count() == 1


def test_replay_resumes_after_a_stop(spark, odd_dir):
    store = TableStore(spark, run_folder(spark, "test-replay"))
    jobs.replay_history(spark, odd_dir, "scd_customer", "2020-12-02 06:00:00", "2023-06-01 06:00:00",
                        runs_per_write=400, store=store)
    resumed = jobs.replay_history(spark, odd_dir, "scd_customer", "2020-12-02 06:00:00",
                                  "2025-06-01 06:00:00", runs_per_write=400, store=store)
    whole = jobs.scd_customer_daily_replay(spark, odd_dir)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


SCHEMA = "customer_id bigint, customer_name string, country string, _fivetran_synced timestamp_ntz"


def _table(spark, store):
    state = spark.createDataFrame([], SCHEMA.replace("_fivetran_synced", "fivetran_synced"))
    return HistoryTable(store, "scd_customer", history.version_schema(state, "customer_id", ("customer_name", "country")))


def _files(spark, store):
    """Every file of the closed versions with its size and time of change."""
    folders = _table(spark, store).parts("closed")
    if not folders:
        return set()
    found = spark.read.format("binaryFile").load(folders).select("path", "length", "modificationTime")
    return {tuple(r) for r in found.collect()}


def test_closed_versions_are_written_once(spark):
    store = TableStore(spark, run_folder(spark, "test-closed"))
    seen = set()
    for month in range(1, 6):
        # Customer 1 changes each month, customer 2 is deleted in March, customer 3 never changes.
        rows = [(1, f"A{month}", "x", _ts(f"2024-0{month}-01")), (3, "C", "x", _ts("2024-01-01"))]
        rows += [(2, "B", "x", _ts("2024-01-01"))] if month < 3 else []
        out = jobs.snapshot_run(store, "scd_customer", spark.createDataFrame(rows, SCHEMA), f"2024-0{month}-02")
        now = _files(spark, store)
        assert seen <= now and len(now) > len(seen) or month == 1
        seen = now
    assert out.count() == out.select("scd_id").distinct().count() == 7
    opened = _table(spark, store).open_versions()
    assert sorted((r.customer_id, r.customer_name) for r in opened.collect()) == [(1, "A5"), (3, "C")]


def test_a_failed_run_changes_nothing(spark):
    store = TableStore(spark, run_folder(spark, "test-failed"))
    first = spark.createDataFrame([(1, "A", "x", _ts("2024-01-01"))], SCHEMA)
    later = spark.createDataFrame([(1, "B", "x", _ts("2024-02-01"))], SCHEMA)
    jobs.snapshot_run(store, "scd_customer", first, "2024-01-02")
    # What a run leaves behind that was stopped while Spark moved its files into place.
    broken = jobs.snapshot_run(store, "scd_customer", later, "2024-02-02")
    assert broken.count() == 2
    os.remove(os.path.join(store.root.removeprefix("file:"), "scd_customer", "run-00000002", "_SUCCESS"))
    assert [r.customer_name for r in _table(spark, store).read().collect()] == ["A"]
    out = jobs.snapshot_run(store, "scd_customer", later, "2024-02-02")
    assert sorted((r.customer_name, r.valid_to is None) for r in out.collect()) == [("A", False), ("B", True)]


def test_history_of_an_empty_source(spark):
    store = TableStore(spark, run_folder(spark, "test-empty"))
    none = spark.createDataFrame([], SCHEMA)
    assert jobs.snapshot_run(store, "scd_customer", none, "2024-01-02").count() == 0
    one = spark.createDataFrame([(1, "A", "x", _ts("2024-01-03"))], SCHEMA)
    assert jobs.snapshot_run(store, "scd_customer", one, "2024-01-04").count() == 1
    assert [r.valid_to for r in jobs.snapshot_run(store, "scd_customer", none, "2024-01-05").collect()] == [_ts("2024-01-05")]
