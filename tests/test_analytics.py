import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics as operators
from starmart.operators import baskets, restatement
from starmart.plans import analytics as A
from tests.oracle import assert_matches, duck_rows

CASES = [
    (A.daily_sales_summary, A.DAILY_SALES_SUMMARY_SQL),
    (A.sales_by_category_month, A.SALES_BY_CATEGORY_MONTH_SQL),
    (A.revenue_by_currency, A.REVENUE_BY_CURRENCY_SQL),
    (A.sales_rollup_region_category, A.SALES_ROLLUP_REGION_CATEGORY_SQL),
    (A.top_products_per_month, A.TOP_PRODUCTS_PER_MONTH_SQL),
    (A.salesperson_rank_by_region, A.SALESPERSON_RANK_BY_REGION_SQL),
    (A.customer_rfm, A.CUSTOMER_RFM_SQL),
    (A.customer_cohort_retention, A.CUSTOMER_COHORT_RETENTION_SQL),
    (A.running_total_customer, A.RUNNING_TOTAL_CUSTOMER_SQL),
    (A.yoy_growth_category, A.YOY_GROWTH_CATEGORY_SQL),
    (A.product_abc_classes, A.PRODUCT_ABC_CLASSES_SQL),
    (A.daily_sales_anomalies, A.DAILY_SALES_ANOMALIES_SQL),
    (A.product_cross_sell, A.PRODUCT_CROSS_SELL_SQL),
    (A.sales_report_restatement, A.SALES_REPORT_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_distinct_customers_within_five_percent(spark, odd_dir):
    got = {(r.year, r.month): r.customers_approx for r in A.approx_distinct_customers_month(spark, odd_dir).collect()}
    want = dict(((y, m), n) for y, m, n in duck_rows(odd_dir, """
        SELECT year(date), month(date), count(DISTINCT customer_id) FROM salesfact
        WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2"""))
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_five_percent_of_nearest_rank(spark, odd_dir):
    got = {r.category: r for r in A.approx_amount_quantiles_category(spark, odd_dir).collect()}
    rows = duck_rows(odd_dir, "WITH " + A.CURRENT_SQL + """
        SELECT category, list_sort(list(CAST(total_amount AS DOUBLE))) FROM catsales
        WHERE total_amount IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for cat, values in rows:
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(math.ceil(q * len(values)) - 1, 0)]
            assert abs(getattr(got[cat], name) - exact) <= 0.05 * abs(exact) + 1e-9


def test_heavy_hitters_report_every_product_over_one_percent(spark, odd_dir):
    got = {r.product_id: r.share_approx for r in A.heavy_hitter_products(spark, odd_dir).collect()}
    rows = duck_rows(odd_dir, """SELECT product_id, count(*) / sum(count(*)) OVER () FROM salesfact
                                 WHERE product_id IS NOT NULL GROUP BY 1""")
    for pid, share in rows:
        if share >= 0.01:
            assert pid in got and abs(got[pid] - share) <= 0.1 * share
        if share < 0.009:
            assert pid not in got


def test_sample_is_reproducible_and_sized(spark, odd_dir):
    n = spark.read.parquet(f"{odd_dir}/salesfact.parquet").count()
    a = A.sample_sales(spark, odd_dir, seed=11)
    b = A.sample_sales(spark, odd_dir, seed=11)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    assert abs(len(ra) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_forecast_beats_the_quality_bar(spark, odd_dir):
    fc = {(r.category, r.month): r.forecast_amount for r in A.sales_forecast_category(spark, odd_dir).collect()}
    actual = dict(((c, m), float(a)) for c, m, a in duck_rows(odd_dir, "WITH " + A.CURRENT_SQL + """
        SELECT category, month(date), sum(total_amount) FROM catsales WHERE year(date) = 2024 AND month(date) >= 10
        GROUP BY 1, 2"""))
    base = dict(((c, m), float(v)) for c, m, v in duck_rows(odd_dir, "WITH " + A.CURRENT_SQL + """,
        ym AS (SELECT category, year(date) y, month(date) m, sum(total_amount) a FROM catsales GROUP BY 1, 2, 3),
        r AS (SELECT category, sum(a) FILTER (WHERE y = 2024 AND m <= 9) n, sum(a) FILTER (WHERE y = 2023 AND m <= 9) o
              FROM ym GROUP BY 1)
        SELECT ym.category, ym.m, ym.a * CASE WHEN coalesce(r.o, 0) = 0 THEN 1 ELSE r.n / r.o END
        FROM ym JOIN r ON ym.category IS NOT DISTINCT FROM r.category WHERE ym.y = 2023 AND ym.m >= 10"""))
    keys = list(fc)
    total = sum(actual.get(k, 0.0) for k in keys)
    err = sum(abs(fc[k] - actual.get(k, 0.0)) for k in keys) / total
    base_err = sum(abs(base.get(k, 0.0) - actual.get(k, 0.0)) for k in keys) / total
    assert err <= max(0.2, 1.25 * base_err)


def test_segments_cover_every_customer_once(spark, odd_dir):
    seg = A.customer_segments(spark, odd_dir)
    rfm = A.customer_rfm(spark, odd_dir)
    assert seg.count() == rfm.count() == seg.select("customer_id").distinct().count()
    labels = {r.segment for r in seg.select("segment").distinct().collect()}
    assert labels <= {0, 1, 2, 3}
    spend = {r.segment: r.s for r in seg.groupBy("segment").agg(F.avg("monetary").alias("s")).collect()}
    ordered = [spend[k] for k in sorted(spend)]
    assert ordered == sorted(ordered)


@pytest.mark.parametrize("job,sql", [(A.customer_as_of_sale, A.CUSTOMER_AS_OF_SALE_SQL),
                                     (A.product_price_changes, A.PRODUCT_PRICE_CHANGES_SQL)],
                         ids=["customer_as_of_sale", "product_price_changes"])
def test_history_lookups_match_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_products_of_large_customers_are_paired_in_blocks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(operators, "PAIRED_PRODUCTS", 7)
    assert_matches(A.product_cross_sell(spark, odd_dir), odd_dir, A.PRODUCT_CROSS_SELL_SQL)


def test_pairs_of_products_are_counted_per_basket(spark):
    rows = spark.range(20_000).selectExpr("id % 4000 AS c", "id % 7 + id % 3 AS p").groupBy("c").agg(F.array_sort(F.collect_set(F.col("p").cast("int"))).alias("members"))
    want = {(a, b): n for a, b, n in map(tuple, rows.select("members", F.explode("members").alias("a")).select(F.explode("members").alias("b"), "a")
                                         .where("a <= b").groupBy("a", "b").count().select("a", "b", "count").collect())}
    counted = baskets.pair_counts(rows, 9)
    assert {(r.item, r.other): r.baskets for r in counted.collect()} == want


@pytest.mark.parametrize("setting,value", [("COUNTED_ITEMS", 0), ("PAIRS_AT_ONCE", 3)])
def test_pairs_of_very_many_products_are_counted_in_chunks(spark, odd_dir, monkeypatch, setting, value):
    monkeypatch.setattr(baskets, setting, value)
    assert_matches(A.product_cross_sell(spark, odd_dir), odd_dir, A.PRODUCT_CROSS_SELL_SQL)


def test_running_totals_over_several_partitions(spark):
    rows = spark.createDataFrame([(i, i * 37 % 101 - 20) for i in range(500)], "id int, v int").selectExpr("id", "CAST(v AS decimal(28,2)) AS v")
    out, total = operators.running_total(rows.repartition(5), "v", (F.desc("v"), F.asc("id")), "run")
    run, want = 0, {}
    for row in sorted(rows.collect(), key=lambda r: (-r.v, r.id)):
        run = want[row.id] = run + row.v
    assert {r.id: r.run for r in out.collect()} == want and total == run
    assert operators.running_total(rows.where("false"), "v", (F.asc("id"),), "run")[0].collect() == []


def test_reports_after_a_late_correction(spark):
    when = dt.datetime
    day = dt.date(2024, 1, 5)
    rows = [(1, day, 1, 10, when(2024, 2, 1, 6)),  # just in time for the first report
            (1, day, 1, 10, when(2024, 2, 1, 6)),  # delivered twice
            (2, day, 1, None, when(2024, 2, 1, 6, 0, 0, 1)),  # a moment too late for it
            (1, dt.date(2024, 2, 5), 1, 12, when(2024, 3, 20)),  # moved to the next month
            (2, None, 1, 5, when(2024, 3, 21)), (3, day, 1, 99, None), (4, day, 1, 99, when(2024, 5, 2))]
    sales = spark.createDataFrame(rows, "sales_id long, date date, quantity long, total_amount long, loaded timestamp_ntz")
    out = restatement.monthly_restatements(sales, when(2024, 2, 1, 6), 4, "loaded", ("quantity", "total_amount")).collect()
    assert sorted((r.report_date.month, r.month, r.sales, int(r.amount), int(r.change)) for r in out) == [
        (2, 1, 1, 10, 10), (3, 1, 2, 10, 0), (4, 1, 0, 0, -10), (4, 2, 1, 12, 12), (5, 1, 0, 0, 0), (5, 2, 1, 12, 0)]
