import pytest
from pyspark.sql import functions as F

from starmart.plans import models
from tests.oracle import assert_matches

CASES = [
    (models.src_sales, models.SRC_SALES_SQL),
    (models.src_customer, models.SRC_CUSTOMER_SQL),
    (models.src_product, models.SRC_PRODUCT_SQL),
    (models.src_salesperson, models.SRC_SALESPERSON_SQL),
    (models.src_date, models.SRC_DATE_SQL),
    (models.dim_customer, models.DIM_CUSTOMER_SQL),
    (models.dim_product, models.DIM_PRODUCT_SQL),
    (models.dim_salesperson, models.DIM_SALESPERSON_SQL),
    (models.dim_date, models.DIM_DATE_SQL),
    (models.fact_initial, models.FACT_INITIAL_SQL),
    (models.fact_incremental, models.FACT_INCREMENTAL_SQL),
    (models.star_join, models.STAR_JOIN_SQL),
    (models.mart_salesperson_product, models.MART_SALESPERSON_PRODUCT_SQL),
    (models.mart_customer_monthly, models.MART_CUSTOMER_MONTHLY_SQL),
    (models.high_water_mark_job, models.HIGH_WATER_MARK_SQL),
    (models.id_cursor_filter, models.ID_CURSOR_FILTER_SQL),
    (models.load_time_filter, models.LOAD_TIME_FILTER_SQL),
    (models.ingestion_stamp, models.INGESTION_STAMP_SQL),
    (models.fact_current_state, models.FACT_CURRENT_STATE_SQL),
    (models.dim_customer_current, models.DIM_CUSTOMER_CURRENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_views_are_ordered_by_load_time_nulls_last(spark, odd_dir):
    rows = models.src_sales(spark, odd_dir).select("fivetran_synced").collect()
    ts = [r[0] for r in rows]
    non_null = [t for t in ts if t is not None]
    assert non_null == sorted(non_null)
    assert all(t is None for t in ts[len(non_null):])


@pytest.mark.parametrize("job,sql", [
    (models.mart_customer_monthly, models.MART_CUSTOMER_MONTHLY_SQL),
    (models.mart_salesperson_product, models.MART_SALESPERSON_PRODUCT_SQL),
])
def test_marts_are_ordered(spark, sf_small, job, sql):
    assert_matches(job(spark, sf_small), sf_small, sql, ordered=True)


def test_marts_have_no_python_in_plan(spark, sf_small):
    plan = models.mart_customer_monthly(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cursor_is_pushed_to_the_scan(spark, sf_small):
    df = models.id_cursor_filter(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sales_id), GreaterThan(sales_id" in plan


def test_stamp_ignores_session_time_zone(spark, sf_small):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        v = models.ingestion_stamp(spark, sf_small).select(F.col("Ingestion_Time").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert v == "2025-06-01 06:00:00"
