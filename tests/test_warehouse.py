import pytest
from pyspark.sql import functions as F

from starmart.plans import warehouse
from starmart.storage import TableStore, run_folder
from tests.oracle import assert_matches

CASES = [
    (warehouse.fact_daily_replay, warehouse.FACT_DAILY_REPLAY_SQL),
    (warehouse.mart_customer_monthly_incremental, warehouse.MART_CUSTOMER_MONTHLY_INCREMENTAL_SQL),
    (warehouse.build_warehouse, warehouse.BUILD_WAREHOUSE_SQL),
    (warehouse.mart_salesperson_product_incremental, warehouse.MART_SALESPERSON_PRODUCT_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_incremental_mart_keeps_sql_order(spark, sf_small):
    assert_matches(warehouse.mart_customer_monthly_incremental(spark, sf_small), sf_small,
                   warehouse.MART_CUSTOMER_MONTHLY_INCREMENTAL_SQL, ordered=True)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_second_refresh_changes_nothing(spark, sf_small):
    store = TableStore(spark, run_folder(spark, "test-refresh"))
    warehouse.refresh_warehouse(spark, sf_small, store, "2025-06-01 06:00:00")
    first = {n: _rows(store.read(n)) for n in warehouse.OBJECT_ORDER}
    warehouse.refresh_warehouse(spark, sf_small, store, "2025-06-01 06:00:00")
    for n in warehouse.OBJECT_ORDER:
        assert _rows(store.read(n)) == first[n], n


def test_fact_replay_resumes_from_the_stored_fact(spark, sf_small):
    store = TableStore(spark, run_folder(spark, "test-fact-replay"))
    warehouse.replay_fact(spark, sf_small, "2021-01-02 06:00:00", "2022-03-01 06:00:00",
                          runs_per_write=200, store=store)
    resumed = warehouse.replay_fact(spark, sf_small, "2021-01-02 06:00:00", "2025-06-01 06:00:00",
                                    runs_per_write=500, store=store)
    whole = warehouse.fact_daily_replay(spark, sf_small)
    assert _rows(resumed) == _rows(whole)
