"""How often the marts and the upserts send rows from task to task, read from their plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import marts, upsert
from starmart.plans import reconciliation
from starmart.storage import TableStore, run_folder


def _hashed(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture()
def tables(spark):
    """A made-up fact with its customers, products, salespeople and days."""
    fact = spark.range(100).selectExpr("id AS sales_id", "id % 7 AS customer_id", "id % 5 AS product_id", "id % 3 AS salesperson_id",
                                       "date_add(DATE'2024-01-01', CAST(id % 60 AS INT)) AS date", "id AS quantity",
                                       "CAST(id AS DECIMAL(18,2)) AS total_amount")
    named = {n: spark.range(k).selectExpr(f"id AS {n}_id", f"concat('{n} ', id % 2) AS {n}_name")
             for n, k in (("customer", 6), ("product", 5), ("salesperson", 3))}
    return fact, named, fact.select("date").distinct().localCheckpoint()


def test_marts_deal_rows_out_once_for_totals_and_order(tables):
    fact, d, date = tables
    for mart in (marts.sales_person_product(fact, d["salesperson"], d["product"], d["customer"], date),
                 marts.sales_person_product(fact, d["salesperson"], d["product"], d["customer"], date, ordered=False, by=("date", "customer_name")),
                 marts.customer_monthly_purchases(fact, d["customer"], d["product"], date)):
        plan = mart._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan


def test_differences_total_sales_by_month_only(tables):
    fact, d, date = tables
    dimensions = {"customer_id": d["customer"], "date": date, "product_id": d["product"], "salesperson_id": d["salesperson"]}
    # One exchange counts the days and one totals the months; the other dimensions already lie in ranges of their ids.
    assert _hashed(reconciliation.join_differences(fact, dimensions)) == 2


def test_many_new_keys_leave_the_stored_table_in_place(spark):
    store = TableStore(spark, run_folder(spark, "test-new-keys"))
    stored = store.replace("f", spark.range(300_000).selectExpr("id AS sales_id", "uuid() AS note"))
    batch = spark.range(299_900, 600_000).selectExpr("id AS sales_id", "'new' AS note")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        merged = upsert.replace_keys(stored, batch, "sales_id", store, "f")
        assert _hashed(merged) == 0
        assert merged.count() == 600_000 and merged.where("note = 'new'").count() == 300_100
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_catch_up_leaves_rows_in_place(spark):
    first = dt.datetime(2024, 1, 1, 6)
    source = spark.range(40).select(F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(CAST(id DIV 10 AS INT))").alias("loaded"),
                                    (F.col("id") % 10 + F.col("id") / 20).cast("bigint").alias("k"))
    caught_up = upsert.catch_up_upsert(None, source, "k", "loaded", first, 4)
    assert _hashed(caught_up) == 0
    newest = source.groupBy("k").agg(F.max("loaded"))
    assert sorted(map(tuple, caught_up.select("k", "loaded").collect())) == sorted(map(tuple, newest.collect()))
