"""Jobs for the declared data checks, source freshness and data audits.

The warehouse declares twenty checks: five uniqueness checks, eleven
not-null checks and four referential checks, over the fact (as first built
from every source row) and the four dimension copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import name_key
from starmart.operators import quality, relationships, views
from starmart.sources.tables import SALES_SCHEMA_TABLES, RawTables
from starmart.storage import TableStore, run_folder, tasks_by_rows

# The declared checks: (model, column) for unique; model -> columns for not
# null; (model, column, parent model, parent column) for relationships.
UNIQUE_CHECKS = (("factsales", "sales_id"), ("dim_customer", "customer_id"),
                 ("dim_product", "product_id"), ("dim_salesperson", "salesperson_id"),
                 ("dim_date", "date"))
NOT_NULL_CHECKS = {
    "factsales": ("sales_id", "customer_id", "product_id", "salesperson_id", "date", "quantity",
                  "total_amount"),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_salesperson": ("salesperson_id",),
    "dim_date": ("date",),
}
RELATIONSHIP_CHECKS = (("factsales", "customer_id", "dim_customer", "customer_id"),
                       ("factsales", "product_id", "dim_product", "product_id"),
                       ("factsales", "salesperson_id", "dim_salesperson", "salesperson_id"),
                       ("factsales", "date", "dim_date", "date"))


def warehouse_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The checked models: the fact from every source row and the dimension copies."""
    raw = RawTables(spark, tables_dir)
    return {
        "factsales": views.src_factsales(raw["salesfact"], ordered=False),
        "dim_customer": views.src_dimcustomer(raw["dimcustomer"], ordered=False),
        "dim_product": views.src_dimproduct(raw["dimproduct"], ordered=False),
        "dim_salesperson": views.src_dimsalesperson(raw["dimsalesperson"], ordered=False),
        "dim_date": views.src_dimdate(raw["dimdate"], ordered=False),
    }


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_failures(models: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.duplicate_values(models[m], m, c) for m, c in UNIQUE_CHECKS])


def not_null_failures(models: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.null_counts(models[m], m, cols) for m, cols in NOT_NULL_CHECKS.items()])


def relationship_failures(models: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.orphan_values(models[m], m, c, models[pm], pc)
                   for m, c, pm, pc in RELATIONSHIP_CHECKS])


def run_checks(models: dict[str, DataFrame]) -> DataFrame:
    """All twenty checks as one report: model, column, check, failures, status."""
    uniq = unique_failures(models)
    u = _union([
        uniq.where((F.col("model_name") == m) & (F.col("column_name") == c))
        .agg(F.count("*").alias("failures"))
        .select(F.lit(m).alias("model_name"), F.lit(c).alias("column_name"),
                F.lit("unique").alias("check"), "failures")
        for m, c in UNIQUE_CHECKS])
    n = not_null_failures(models).select("model_name", "column_name", F.lit("not_null").alias("check"),
                                         "failures")
    rel = relationship_failures(models)
    r = _union([
        rel.where(F.col("column_name") == c).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
                                                 .alias("failures"))
        .select(F.lit(m).alias("model_name"), F.lit(c).alias("column_name"),
                F.lit("relationships").alias("check"), "failures")
        for m, c, _, _ in RELATIONSHIP_CHECKS])
    return (u.unionByName(n).unionByName(r)
            .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_failures(warehouse_models(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_null_failures(warehouse_models(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationship_failures(warehouse_models(spark, tables_dir))


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_checks(warehouse_models(spark, tables_dir))


_MODELS_SQL = """
WITH factsales AS (SELECT * FROM salesfact), dim_customer AS (SELECT * FROM dimcustomer),
dim_product AS (SELECT * FROM dimproduct), dim_salesperson AS (SELECT * FROM dimsalesperson),
dim_date AS (SELECT * FROM dimdate),
"""

CHECK_UNIQUE_SQL = _MODELS_SQL + """
u AS (
  SELECT 'factsales' m, 'sales_id' c, CAST(sales_id AS VARCHAR) v FROM factsales WHERE sales_id IS NOT NULL
  UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR) FROM dim_customer WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR) FROM dim_product WHERE product_id IS NOT NULL
  UNION ALL SELECT 'dim_salesperson', 'salesperson_id', CAST(salesperson_id AS VARCHAR) FROM dim_salesperson WHERE salesperson_id IS NOT NULL
  UNION ALL SELECT 'dim_date', 'date', strftime(date, '%Y-%m-%d') FROM dim_date WHERE date IS NOT NULL)
SELECT m AS model_name, c AS column_name, v AS value, count(*) AS occurrences
FROM u GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = _MODELS_SQL + """
n AS (
  SELECT 'factsales' m, 'sales_id' c, count(*) FILTER (WHERE sales_id IS NULL) f FROM factsales
  UNION ALL SELECT 'factsales', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM factsales
  UNION ALL SELECT 'factsales', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM factsales
  UNION ALL SELECT 'factsales', 'salesperson_id', count(*) FILTER (WHERE salesperson_id IS NULL) FROM factsales
  UNION ALL SELECT 'factsales', 'date', count(*) FILTER (WHERE date IS NULL) FROM factsales
  UNION ALL SELECT 'factsales', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM factsales
  UNION ALL SELECT 'factsales', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM factsales
  UNION ALL SELECT 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_product', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM dim_product
  UNION ALL SELECT 'dim_salesperson', 'salesperson_id', count(*) FILTER (WHERE salesperson_id IS NULL) FROM dim_salesperson
  UNION ALL SELECT 'dim_date', 'date', count(*) FILTER (WHERE date IS NULL) FROM dim_date)
SELECT m AS model_name, c AS column_name, CAST(f AS BIGINT) AS failures FROM n
"""

CHECK_RELATIONSHIPS_SQL = _MODELS_SQL + """
r AS (
  SELECT 'customer_id' c, CAST(customer_id AS VARCHAR) v FROM factsales
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'product_id', CAST(product_id AS VARCHAR) FROM factsales
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'salesperson_id', CAST(salesperson_id AS VARCHAR) FROM factsales
    WHERE salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM dim_salesperson WHERE salesperson_id IS NOT NULL)
  UNION ALL SELECT 'date', strftime(date, '%Y-%m-%d') FROM factsales
    WHERE date IS NOT NULL AND date NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL))
SELECT 'factsales' AS model_name, c AS column_name, v AS value, count(*) AS rows FROM r GROUP BY 1, 2, 3
"""

CHECK_SUITE_SQL = f"""
WITH uq AS ({CHECK_UNIQUE_SQL}), nn AS ({CHECK_NOT_NULL_SQL}), rel AS ({CHECK_RELATIONSHIPS_SQL}),
decl AS (
  SELECT * FROM (VALUES ('factsales','sales_id'), ('dim_customer','customer_id'), ('dim_product','product_id'),
    ('dim_salesperson','salesperson_id'), ('dim_date','date')) t(model_name, column_name)),
rdecl AS (SELECT * FROM (VALUES ('customer_id'), ('product_id'), ('salesperson_id'), ('date')) t(column_name)),
all_checks AS (
  SELECT d.model_name, d.column_name, 'unique' AS "check",
         (SELECT count(*) FROM uq WHERE uq.model_name = d.model_name AND uq.column_name = d.column_name) AS failures
  FROM decl d
  UNION ALL SELECT model_name, column_name, 'not_null', failures FROM nn
  UNION ALL SELECT 'factsales', r.column_name, 'relationships',
         (SELECT coalesce(sum(rows), 0) FROM rel WHERE rel.column_name = r.column_name) FROM rdecl r)
SELECT model_name, column_name, "check", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM all_checks
"""

# ---------------------------------------------------------------- freshness

FRESHNESS_SOURCES = ("salesfact", "dimcustomer", "dimproduct", "dimsalesperson", "dimdate")


def source_freshness(spark: SparkSession, tables_dir: str,
                     run_ts: str = "2025-01-01 06:00:00") -> DataFrame:
    """Freshness of the five raw sources at ``run_ts``: warn after 1 hour, error after 24."""
    raw = RawTables(spark, tables_dir)
    return quality.source_freshness({t: raw[t] for t in FRESHNESS_SOURCES}, views.RAW_LOAD_TIME,
                                    run_ts)


SOURCE_FRESHNESS_SQL = """
WITH m AS (
  SELECT 'salesfact' s, max(_fivetran_synced) t FROM salesfact
  UNION ALL SELECT 'dimcustomer', max(_fivetran_synced) FROM dimcustomer
  UNION ALL SELECT 'dimproduct', max(_fivetran_synced) FROM dimproduct
  UNION ALL SELECT 'dimsalesperson', max(_fivetran_synced) FROM dimsalesperson
  UNION ALL SELECT 'dimdate', max(_fivetran_synced) FROM dimdate),
a AS (SELECT s, t, date_diff('microsecond', t, TIMESTAMP '2025-01-01 06:00:00') us FROM m)
SELECT s AS source_name, t AS max_loaded_at, CAST(floor(us / 1000000) AS BIGINT) AS age_seconds,
  CASE WHEN us IS NULL OR us > 86400000000 THEN 'error' WHEN us > 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""

# ---------------------------------------------------------------- quarantine and audits

QUARANTINE_NULL_COLUMNS = ("customer_id", "product_id", "salesperson_id", "date", "quantity",
                           "total_amount")


def screen_sales(spark: SparkSession, tables_dir: str, store: TableStore) -> DataFrame:
    """Every sale row with its sorted list of failure reasons (empty when clean)."""
    raw = RawTables(spark, tables_dir)
    refs = {"customer_id": raw["dimcustomer"], "product_id": raw["dimproduct"],
            "salesperson_id": raw["dimsalesperson"], "date": raw["dimdate"]}
    return quality.with_reasons(raw["salesfact"], QUARANTINE_NULL_COLUMNS, refs, store)


def fact_quarantine(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Split sales into a clean table and a quarantine table with reasons; return the quarantine.

    The screened rows are written once, partitioned by outcome, so the
    reference joins run a single time; ``sales_clean`` and
    ``sales_quarantine`` are the two partitions of that write.
    """
    store = store or TableStore(spark, run_folder(spark, "quarantine"))
    screened = screen_sales(spark, tables_dir, store).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantined").otherwise("clean"))
    written = store.replace("sales_screened", screened, partition_by=("outcome",))
    return written.where("outcome = 'quarantined'").select("sales_id", views.RAW_LOAD_TIME, "reasons")


def clean_sales(spark: SparkSession, store: TableStore) -> DataFrame:
    """The clean sales table written by ``fact_quarantine``."""
    return store.read("sales_screened").where("outcome = 'clean'").drop("reasons", "outcome")


FACT_QUARANTINE_SQL = """
WITH f AS (
  SELECT s.*,
    list_sort(list_filter([
      CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
      CASE WHEN product_id IS NULL THEN 'null_product_id' END,
      CASE WHEN salesperson_id IS NULL THEN 'null_salesperson_id' END,
      CASE WHEN date IS NULL THEN 'null_date' END,
      CASE WHEN quantity IS NULL THEN 'null_quantity' END,
      CASE WHEN total_amount IS NULL THEN 'null_total_amount' END,
      CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dimcustomer WHERE customer_id IS NOT NULL) THEN 'orphan_customer_id' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dimproduct WHERE product_id IS NOT NULL) THEN 'orphan_product_id' END,
      CASE WHEN salesperson_id IS NOT NULL AND salesperson_id NOT IN (SELECT salesperson_id FROM dimsalesperson WHERE salesperson_id IS NOT NULL) THEN 'orphan_salesperson_id' END,
      CASE WHEN date IS NOT NULL AND date NOT IN (SELECT date FROM dimdate WHERE date IS NOT NULL) THEN 'orphan_date' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM salesfact s)
SELECT sales_id, _fivetran_synced, reasons FROM f WHERE len(reasons) > 0
"""


def quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined sale rows per failure reason (a row with two reasons counts under both)."""
    screened = screen_sales(spark, tables_dir, TableStore(spark, run_folder(spark, "quarantine")))
    return (screened.select(F.explode("reasons").alias("reason"), "total_amount")
            .groupBy("reason").agg(F.count("*").alias("rows"),
                                   F.sum("total_amount").cast("decimal(28,2)").alias("amount")))


QUARANTINE_REASON_COUNTS_SQL = f"""
WITH q AS ({FACT_QUARANTINE_SQL.replace("SELECT sales_id, _fivetran_synced, reasons FROM f WHERE len(reasons) > 0",
                                        "SELECT total_amount, reasons FROM f WHERE len(reasons) > 0")})
SELECT reason, count(*) AS rows, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM (SELECT unnest(reasons) AS reason, total_amount FROM q) GROUP BY reason
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales delivered more than once, with distinct versions and first/last load time."""
    sales = RawTables(spark, tables_dir)["salesfact"]
    return quality.delivery_repeats(sales, "sales_id", views.RAW_LOAD_TIME)


DUPLICATE_DELIVERIES_SQL = """
WITH v AS (SELECT sales_id, customer_id, product_id, salesperson_id, date, quantity, total_amount,
                  _fivetran_synced, count(*) n FROM salesfact GROUP BY ALL)
SELECT sales_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, min(_fivetran_synced) AS first_loaded,
       max(_fivetran_synced) AS last_loaded
FROM v GROUP BY sales_id HAVING sum(n) >= 2
"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sale rows (and how much amount) arrived N days after the sale."""
    sales = RawTables(spark, tables_dir)["salesfact"]
    return quality.load_delay_profile(sales, "date", views.RAW_LOAD_TIME, "total_amount")


LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_diff('day', date, CAST(_fivetran_synced AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS rows, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount
FROM salesfact WHERE date IS NOT NULL AND _fivetran_synced IS NOT NULL GROUP BY 1
"""


def calendar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, repeated and inconsistent days of the date dimension."""
    return quality.calendar_issues(RawTables(spark, tables_dir)["dimdate"])


CALENDAR_AUDIT_SQL = """
WITH span AS (SELECT min(date) lo, max(date) hi FROM dimdate),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span WHERE lo IS NOT NULL)
SELECT date, 'missing' AS issue FROM days WHERE date NOT IN (SELECT date FROM dimdate WHERE date IS NOT NULL)
UNION ALL SELECT date, 'repeated' FROM dimdate WHERE date IS NOT NULL GROUP BY date HAVING count(*) > 1
UNION ALL SELECT DISTINCT date, 'year_mismatch' FROM dimdate WHERE date IS NOT NULL AND (year IS NULL OR year <> year(date))
UNION ALL SELECT DISTINCT date, 'month_mismatch' FROM dimdate WHERE date IS NOT NULL AND (month IS NULL OR month <> month(date))
UNION ALL SELECT DISTINCT date, 'day_mismatch' FROM dimdate WHERE date IS NOT NULL AND (day IS NULL OR day <> day(date))
"""


def customer_namesakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct customers whose names match once case, spacing and
    Unicode composition are ignored."""
    cust = RawTables(spark, tables_dir)["dimcustomer"].where(F.col("customer_name").isNotNull())
    keyed = cust.select(name_key("customer_name").alias("name_key"), "customer_id", "customer_name")
    return (keyed.groupBy("name_key")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("customer_name").alias("spellings"))
            .where(F.col("customers") >= 2))


# ---------------------------------------------------------------- seed

def seed_load(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the country-to-currency seed as a table, replacing any earlier copy."""
    store = store or TableStore(spark, run_folder(spark, "warehouse"))
    seed = RawTables(spark, tables_dir)["country_currency"].select("Country", "Currency",
                                                                   "Currency_Code")
    return store.replace("country_currency", seed)


SEED_LOAD_SQL = "SELECT Country, Currency, Currency_Code FROM country_currency"

CUSTOMER_NAMESAKES_SQL = r"""
WITH k AS (SELECT lower(trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'))) AS name_key,
                  customer_id, customer_name FROM dimcustomer WHERE customer_name IS NOT NULL)
SELECT name_key, count(DISTINCT customer_id) AS customers, count(DISTINCT customer_name) AS spellings
FROM k GROUP BY name_key HAVING count(DISTINCT customer_id) >= 2
"""


def discover_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of all raw tables that share values, with coverage and orphans, to declare references from."""
    raw = RawTables(spark, tables_dir)
    tables = {name: raw[name] for name in SALES_SCHEMA_TABLES}
    found = f"{run_folder(spark, 'relationships')}/found"
    with tasks_by_rows(spark, sum(rows.count() for rows in tables.values())):
        relationships.shared_values(tables).write.parquet(found)
    return spark.read.parquet(found)


_VALUES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS tab, col, value FROM (
  UNPIVOT (SELECT typeof(COLUMNS(*)) || ':' || CAST(COLUMNS(*) AS VARCHAR) AS "\\0" FROM {name}) ON COLUMNS(*) INTO NAME col VALUE value)"""
                                 for name in SALES_SCHEMA_TABLES)

DISCOVER_RELATIONSHIPS_SQL = f"""
WITH v AS (SELECT tab, col, value, count(*) AS n FROM ({_VALUES_SQL}) GROUP BY ALL),
c AS (SELECT tab, col, count(*) AS vals, sum(n) AS total, max(n) = 1 AS is_unique FROM v GROUP BY ALL),
m AS (SELECT a.tab AS ct, a.col AS cc, b.tab AS pt, b.col AS pc, count(*) AS matched, sum(a.n) AS covered
      FROM v a JOIN v b ON a.value = b.value AND a.tab <> b.tab GROUP BY ALL)
SELECT ct AS child_table, cc AS child_column, pt AS parent_table, pc AS parent_column, c.vals AS child_values,
       matched AS matched_values, CAST(c.total - covered AS BIGINT) AS orphan_rows, p.is_unique AS parent_unique
FROM m JOIN c ON c.tab = ct AND c.col = cc JOIN c p ON p.tab = pt AND p.col = pc
"""
