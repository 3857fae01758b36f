"""Jobs for sales analytics over the current state of the fact.

"Current sales" are one row per ``sales_id``, its newest delivered version.
Categories, regions and countries come from each key's newest dimension row,
trimmed and lower-cased where the report groups by them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.clock import parse_ts
from starmart.operators import analytics, approx, restatement, segments, timeseries
from starmart.operators.views import RAW_LOAD_TIME, newest_rows
from starmart.sources.tables import RawTables

SALES_TIEBREAK = ("quantity", "total_amount")


def current_sales(raw: RawTables) -> DataFrame:
    return newest_rows(raw["salesfact"], "sales_id", RAW_LOAD_TIME, SALES_TIEBREAK)


def _with_category(raw: RawTables, sales: DataFrame) -> DataFrame:
    return analytics.with_attribute(sales, raw["dimproduct"], "product_id", "category")


def daily_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_summary(current_sales(RawTables(spark, tables_dir)))


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return analytics.by_category_month(current_sales(raw), raw["dimproduct"])


def revenue_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return analytics.revenue_by_currency(current_sales(raw), raw["dimcustomer"], raw["country_currency"])


def sales_rollup_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return analytics.region_category_rollup(current_sales(raw), raw["dimsalesperson"], raw["dimproduct"])


def top_products_per_month(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return analytics.top_products_per_month(current_sales(RawTables(spark, tables_dir)), k)


def salesperson_rank_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    sales = current_sales(raw).where(F.col("salesperson_id").isNotNull() & F.col("date").isNotNull())
    return analytics.salesperson_ranks(sales, raw["dimsalesperson"]).select(
        "region", "year", "salesperson_id", "amount", "rank")


def sales_report_restatement(spark: SparkSession, tables_dir: str, first_report: str = "2021-02-01 06:00:00", reports: int = 53) -> DataFrame:
    """Every monthly sales report as it read when it ran, and how each month's amount changed since the one before.

    Shows how much late deliveries and corrections moved figures that were already reported.
    """
    return restatement.monthly_restatements(RawTables(spark, tables_dir)["salesfact"], parse_ts(first_report), reports, RAW_LOAD_TIME, SALES_TIEBREAK)


def _dated_customer_sales(raw: RawTables) -> DataFrame:
    return current_sales(raw).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    return analytics.rfm(_dated_customer_sales(RawTables(spark, tables_dir)), as_of)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cohort_retention(_dated_customer_sales(RawTables(spark, tables_dir)))


def running_total_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_customer_amount(_dated_customer_sales(RawTables(spark, tables_dir)))


def yoy_growth_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    sales = current_sales(raw).where(F.col("date").isNotNull())
    return analytics.yoy_growth(sales, raw["dimproduct"])


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.abc_classes(current_sales(RawTables(spark, tables_dir)))


def approx_distinct_customers_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_customers_by_month(RawTables(spark, tables_dir)["salesfact"])


def approx_amount_quantiles_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    return approx.amount_quantiles(_with_category(raw, current_sales(raw)), "category")


def heavy_hitter_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    return approx.heavy_hitters(RawTables(spark, tables_dir)["salesfact"], "product_id", min_share)


def sample_sales(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return approx.sample_rows(RawTables(spark, tables_dir)["salesfact"], fraction, seed)


def daily_sales_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    series = timeseries.daily_amounts(current_sales(RawTables(spark, tables_dir)))
    return timeseries.robust_anomalies(series)


FORECAST_HORIZON = [(2024, 10), (2024, 11), (2024, 12)]


def sales_forecast_category(spark: SparkSession, tables_dir: str, train_end=(2024, 9),
                            horizon=None) -> DataFrame:
    raw = RawTables(spark, tables_dir)
    monthly = analytics.by_category_month(current_sales(raw), raw["dimproduct"])
    monthly = monthly.where(F.col("year").isNotNull())
    return timeseries.seasonal_forecast(monthly, "category", train_end, horizon or FORECAST_HORIZON)


def customer_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    rfm = analytics.rfm(_dated_customer_sales(RawTables(spark, tables_dir)), "2025-01-01")
    return segments.behaviour_segments(rfm, k=k)


# ---------------------------------------------------------------- SQL statements

CURRENT_SQL = r"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY sales_id
      ORDER BY _fivetran_synced DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST, salesperson_id DESC NULLS LAST,
               date DESC NULLS LAST) rn FROM salesfact) WHERE rn = 1),
pcat AS (
  SELECT product_id, lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _fivetran_synced DESC NULLS LAST,
      category DESC NULLS LAST) rn FROM dimproduct WHERE product_id IS NOT NULL) WHERE rn = 1),
sreg AS (
  SELECT salesperson_id, lower(regexp_replace(region, '^\s+|\s+$', '', 'g')) AS region FROM (
    SELECT *, row_number() OVER (PARTITION BY salesperson_id ORDER BY _fivetran_synced DESC NULLS LAST,
      region DESC NULLS LAST) rn FROM dimsalesperson WHERE salesperson_id IS NOT NULL) WHERE rn = 1),
ccty AS (
  SELECT customer_id, lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS ckey FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _fivetran_synced DESC NULLS LAST,
      country DESC NULLS LAST) rn FROM dimcustomer WHERE customer_id IS NOT NULL) WHERE rn = 1),
cc AS (
  SELECT lower(regexp_replace(Country, '^\s+|\s+$', '', 'g')) AS ckey, min(Currency_Code) AS currency_code
  FROM country_currency WHERE Country IS NOT NULL GROUP BY 1),
catsales AS (SELECT cur.*, pcat.category FROM cur LEFT JOIN pcat USING (product_id))
"""

DAILY_SALES_SUMMARY_SQL = "WITH " + CURRENT_SQL + """
SELECT date, count(*) AS sales, count(DISTINCT customer_id) AS customers,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM cur GROUP BY date
"""

SALES_BY_CATEGORY_MONTH_SQL = "WITH " + CURRENT_SQL + """
SELECT category, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM catsales GROUP BY 1, 2, 3
"""

REVENUE_BY_CURRENCY_SQL = "WITH " + CURRENT_SQL + """
SELECT cc.currency_code, CAST(year(cur.date) AS INTEGER) AS year, count(DISTINCT cur.customer_id) AS customers,
       count(*) AS sales, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM cur LEFT JOIN ccty USING (customer_id) LEFT JOIN cc ON ccty.ckey = cc.ckey
GROUP BY 1, 2
"""

SALES_ROLLUP_REGION_CATEGORY_SQL = "WITH " + CURRENT_SQL + """,
rs AS (SELECT catsales.*, sreg.region FROM catsales LEFT JOIN sreg USING (salesperson_id))
SELECT 'region_category' AS level, region, category, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(quantity) AS BIGINT) AS quantity FROM rs GROUP BY region, category
UNION ALL SELECT 'region', region, NULL, CAST(sum(total_amount) AS DECIMAL(28,2)), CAST(sum(quantity) AS BIGINT)
  FROM rs GROUP BY region
UNION ALL SELECT 'total', NULL, NULL, CAST(sum(total_amount) AS DECIMAL(28,2)), CAST(sum(quantity) AS BIGINT) FROM rs
"""

TOP_PRODUCTS_PER_MONTH_SQL = "WITH " + CURRENT_SQL + """,
m AS (SELECT CAST(year(date) AS INTEGER) y, CAST(month(date) AS INTEGER) mo, product_id,
             CAST(sum(total_amount) AS DECIMAL(28,2)) amount
      FROM cur WHERE product_id IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY y, mo ORDER BY amount DESC NULLS LAST, product_id) rk FROM m)
SELECT y AS year, mo AS month, CAST(rk AS INTEGER) AS rank, product_id, amount FROM r WHERE rk <= 5
"""

SALESPERSON_RANK_BY_REGION_SQL = "WITH " + CURRENT_SQL + """,
a AS (SELECT sreg.region, CAST(year(cur.date) AS INTEGER) AS year, cur.salesperson_id,
             CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
      FROM cur LEFT JOIN sreg USING (salesperson_id)
      WHERE cur.salesperson_id IS NOT NULL AND cur.date IS NOT NULL GROUP BY 1, 2, 3)
SELECT region, year, salesperson_id, amount,
       CAST(rank() OVER (PARTITION BY region, year ORDER BY amount DESC NULLS LAST) AS INTEGER) AS rank
FROM a
"""

CUSTOMER_RFM_SQL = "WITH " + CURRENT_SQL + """
SELECT customer_id, max(date) AS last_date, CAST(DATE '2025-01-01' - max(date) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(28,2)) AS monetary
FROM cur WHERE customer_id IS NOT NULL AND date IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + CURRENT_SQL + """,
act AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS m FROM cur
        WHERE customer_id IS NOT NULL AND date IS NOT NULL),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.m) AS INTEGER) AS months_since,
       count(*) AS customers, any_value(sz.cohort_size) AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN sz USING (cohort_month) GROUP BY 1, 2
"""

RUNNING_TOTAL_CUSTOMER_SQL = "WITH " + CURRENT_SQL + """
SELECT sales_id, customer_id, date, CAST(sum(total_amount) OVER (PARTITION BY customer_id ORDER BY date
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_amount
FROM cur WHERE customer_id IS NOT NULL AND date IS NOT NULL
"""

YOY_GROWTH_CATEGORY_SQL = "WITH " + CURRENT_SQL + """,
y AS (SELECT category, CAST(year(date) AS INTEGER) AS year, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
      FROM catsales WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, a.amount, b.amount AS prev_amount,
       CASE WHEN b.amount <> 0 THEN CAST((a.amount - b.amount) AS DOUBLE) / CAST(b.amount AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1
"""

PRODUCT_ABC_CLASSES_SQL = "WITH " + CURRENT_SQL + """,
p AS (SELECT product_id, CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(28,2)) AS amount FROM cur
      WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, sum(amount) OVER (ORDER BY amount DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
             sum(amount) OVER () AS total FROM p)
SELECT product_id, amount, CAST(run AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share,
       CASE WHEN run - amount < total * 0.8 THEN 'A' WHEN run - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM r
"""

DAILY_SALES_ANOMALIES_SQL = "WITH " + CURRENT_SQL + """,
d AS (SELECT date, coalesce(sum(total_amount), 0)::DOUBLE AS amount FROM cur WHERE date IS NOT NULL GROUP BY 1),
span AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
s AS (SELECT span.date, coalesce(d.amount, 0)::DOUBLE AS amount FROM span LEFT JOIN d USING (date)),
w AS (SELECT date, amount, list(amount) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS win FROM s),
b AS (SELECT *, list_median(win) AS baseline FROM w WHERE len(win) = 28),
m AS (SELECT *, list_median(list_transform(win, lambda x: abs(x - baseline))) AS mad FROM b)
SELECT date, amount, baseline, mad, (amount - baseline) / (1.4826 * mad) AS score FROM m
WHERE mad > 0 AND abs((amount - baseline) / (1.4826 * mad)) > 3.5
"""


def customer_as_of_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale with its customer's name and country as delivered by the sale's load time."""
    raw = RawTables(spark, tables_dir)
    sales = raw["salesfact"].select("sales_id", "customer_id", RAW_LOAD_TIME)
    return analytics.as_of_join(sales, raw["dimcustomer"], "customer_id", RAW_LOAD_TIME, RAW_LOAD_TIME,
                                ("customer_name", "country"), ("customer_name", "country"))


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered price change of a product, with prices before and after."""
    return analytics.price_changes(RawTables(spark, tables_dir)["dimproduct"])


CUSTOMER_AS_OF_SALE_SQL = """
WITH cv AS (
  SELECT customer_id, _fivetran_synced AS ts, customer_name, country FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _fivetran_synced
                                 ORDER BY customer_name DESC NULLS LAST, country DESC NULLS LAST) rn
    FROM dimcustomer WHERE customer_id IS NOT NULL AND _fivetran_synced IS NOT NULL) WHERE rn = 1)
SELECT s.sales_id, s.customer_id, s._fivetran_synced, cv.customer_name, cv.country
FROM salesfact s ASOF LEFT JOIN cv ON s.customer_id = cv.customer_id AND s._fivetran_synced >= cv.ts
"""

PRODUCT_PRICE_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM dimproduct),
p AS (SELECT product_id, _fivetran_synced, price,
             lag(price) OVER (PARTITION BY product_id ORDER BY _fivetran_synced NULLS FIRST, price NULLS FIRST) AS old_price,
             row_number() OVER (PARTITION BY product_id ORDER BY _fivetran_synced NULLS FIRST, price NULLS FIRST) AS n
      FROM d)
SELECT product_id, _fivetran_synced AS changed_at, old_price, price AS new_price FROM p
WHERE n > 1 AND price IS DISTINCT FROM old_price
"""


def product_cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products that customers of each product most often bought as well."""
    raw = RawTables(spark, tables_dir)
    return analytics.cross_sell(current_sales(raw), raw["dimproduct"])


PRODUCT_CROSS_SELL_SQL = "WITH " + CURRENT_SQL + """,
b AS (SELECT DISTINCT customer_id, product_id FROM cur
      WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM dimproduct)),
n AS (SELECT product_id, count(*) AS customers FROM b GROUP BY 1),
s AS (SELECT a.product_id, c.product_id AS related_product_id, count(*) AS shared_customers
      FROM b a JOIN b c ON a.customer_id = c.customer_id AND a.product_id <> c.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_customers DESC, related_product_id) AS position FROM s)
SELECT product_id, CAST(position AS INTEGER) AS position, related_product_id, shared_customers, customers
FROM r JOIN n USING (product_id) WHERE position <= 10
"""

SALES_REPORT_RESTATEMENT_SQL = """
WITH reports AS (SELECT unnest(generate_series(TIMESTAMP '2021-02-01 06:00:00', TIMESTAMP '2025-06-01 06:00:00',
                                               INTERVAL 1 MONTH)) AS run),
seen AS (SELECT run, date, total_amount, row_number() OVER (PARTITION BY run, sales_id ORDER BY _fivetran_synced DESC,
           quantity DESC NULLS LAST, total_amount DESC NULLS LAST, customer_id DESC NULLS LAST,
           product_id DESC NULLS LAST, salesperson_id DESC NULLS LAST, date DESC NULLS LAST) AS rn
         FROM reports JOIN salesfact ON _fivetran_synced <= run WHERE sales_id IS NOT NULL),
months AS (SELECT run, year(date) AS year, month(date) AS month, count(*) AS sales, sum(coalesce(total_amount, 0)) AS amount
           FROM seen WHERE rn = 1 AND date IS NOT NULL GROUP BY ALL),
starts AS (SELECT year, month, min(run) AS start FROM months GROUP BY ALL),
filled AS (SELECT r.run, s.year, s.month, coalesce(m.sales, 0) AS sales, coalesce(m.amount, 0) AS amount
           FROM starts s JOIN reports r ON r.run >= s.start
           LEFT JOIN months m ON m.run = r.run AND m.year = s.year AND m.month = s.month)
SELECT CAST(run AS DATE) AS report_date, year, month, sales, amount,
       amount - coalesce(lag(amount) OVER (PARTITION BY year, month ORDER BY run), 0) AS change
FROM filled
"""
