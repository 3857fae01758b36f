"""Jobs that compare what was built with what it was built from, and mend or explain the difference.

* ``sync_repair``: the daily sync only appends rows above the highest id, so it
  loses late deliveries and corrections.  This job finds and replaces them.
* ``mart_reconciliation``: the marts join with inner joins, so amounts drop out
  and repeat.  This job says how much, for every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import marts, views
from starmart.operators.cursors import INGESTION_TIME, with_ingestion_time
from starmart.operators.digests import differing_keys
from starmart.plans import replication
from starmart.sources.tables import RawTables
from starmart.storage import TableStore, run_folder, tasks_by_rows

# ---------------------------------------------------------------- warehouse copy against source


def compare_copy(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """``key, problem, source_rows, warehouse_rows`` of every key whose rows differ, as a stored table."""
    spark, folder = source.sparkSession, run_folder(source.sparkSession, "comparison")
    problem = F.when(F.col("right_rows") == 0, "missing").when(F.col("left_rows") == 0, "extra").otherwise("changed")
    with tasks_by_rows(spark, source.count() + copy.count()):
        found = differing_keys(source, copy.drop(INGESTION_TIME), key, folder)
        found.select(key, problem.alias("problem"), F.col("left_rows").alias("source_rows"),
                     F.col("right_rows").alias("warehouse_rows")).write.parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def repair_copy(source: DataFrame, store: TableStore, table: str, key: str, run_ts) -> DataFrame:
    """Make the warehouse's ``table`` hold the same rows as ``source``; return the report of ``compare_copy``.

    All rows of a reported key are replaced by the source's, stamped with
    ``run_ts``; other rows keep their stamp.  The repaired table is published
    as one new version.  Without differences nothing is written.
    """
    copy = store.read(table)
    report = compare_copy(source, copy, key)
    if not report.isEmpty():
        keys = report.select(key)
        fresh = with_ingestion_time(source.join(keys, key, "left_semi"), run_ts)
        store.replace(table, copy.join(keys, key, "left_anti").unionByName(fresh.select(copy.columns)))
    return report


def sync_repair(spark: SparkSession, tables_dir: str, synced=("2023-01-01 06:00:00", "2025-06-01 06:00:00")) -> DataFrame:
    """What two daily syncs left missing or outdated among the sales, after mending it.

    A second comparison makes sure that nothing differs any more.
    """
    sales, root = RawTables(spark, tables_dir)["salesfact"], run_folder(spark, "lake")
    store = TableStore(spark, run_folder(spark, "warehouse"))
    for run_ts in synced:
        replication.sync(replication.rows_delivered_by(sales, run_ts), root, store, "salesfact", run_ts)
    source = replication.rows_delivered_by(sales, synced[-1])
    report = repair_copy(source, store, "salesfact", "sales_id", synced[-1])
    if not repair_copy(source, store, "salesfact", "sales_id", synced[-1]).isEmpty():
        raise RuntimeError("the repaired sales still differ from their source")
    return report


SYNC_REPAIR_SQL = f"""
WITH warehouse AS (SELECT * EXCLUDE (Ingestion_Time) FROM ({replication.TWO_HOP_SYNC_SQL})),
source AS (SELECT * FROM salesfact WHERE _fivetran_synced IS NULL OR _fivetran_synced <= TIMESTAMP '2025-06-01 06:00:00'),
differing AS (SELECT sales_id FROM (FROM source EXCEPT ALL FROM warehouse)
              UNION SELECT sales_id FROM (FROM warehouse EXCEPT ALL FROM source)),
s AS (SELECT sales_id, count(*) AS n FROM source GROUP BY sales_id),
w AS (SELECT sales_id, count(*) AS n FROM warehouse GROUP BY sales_id)
SELECT d.sales_id, CASE WHEN w.n IS NULL THEN 'missing' WHEN s.n IS NULL THEN 'extra' ELSE 'changed' END AS problem,
       coalesce(s.n, 0) AS source_rows, coalesce(w.n, 0) AS warehouse_rows
FROM differing d LEFT JOIN s USING (sales_id) LEFT JOIN w USING (sales_id)
"""

# ---------------------------------------------------------------- marts against fact

# The keys that each mart joins the fact on.
MART_KEYS = {"mart_customer_monthly": ("date", "product_id", "customer_id"),
             "mart_salesperson_product": ("date", "product_id", "customer_id", "salesperson_id")}


def join_differences(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """``mart, year, month, fact_amount, dropped_amount, repeated_amount`` by the fact's own dates.

    ``dimensions`` holds the dimension table of each key.  A fact row matches
    as many joined rows as the product of the times its keys occur in the
    dimensions, so nothing is joined but these counts.
    """
    keys = list(dimensions)
    counted = fact.select(*keys, F.coalesce("total_amount", F.lit(0)).alias("_amount"))
    # The largest dimension comes first, while a sale holds nothing but its keys.
    for key, table in dimensions.items():
        times = table.groupBy(key).agg(F.count("*").alias(f"_times_{key}"))
        counted = counted.join(times, key, "left").withColumn(f"_times_{key}", F.coalesce(f"_times_{key}", F.lit(0)))
    rows = []
    for mart, joined in MART_KEYS.items():
        matches = F.lit(1)
        for key in joined:
            matches = matches * F.col(f"_times_{key}")
        rows.append(F.struct(F.lit(mart).alias("mart"), matches.alias("matches")))
    each = counted.select(F.year("date").alias("year"), F.month("date").alias("month"), "_amount", F.inline(F.array(*rows)))
    amount, repeats = F.col("_amount"), F.col("matches") - 1
    return each.groupBy("mart", "year", "month").agg(
        F.sum(amount).cast(marts.AMOUNT_SUM).alias("fact_amount"),
        F.sum(F.when(repeats < 0, amount).otherwise(0)).cast(marts.AMOUNT_SUM).alias("dropped_amount"),
        F.sum(F.when(repeats > 0, amount * repeats).otherwise(0)).cast(marts.AMOUNT_SUM).alias("repeated_amount"))


def reconcile(differences: DataFrame, mart_amounts: DataFrame) -> DataFrame:
    """``differences`` with the marts' own amounts; fails where they don't add up.

    ``mart_amounts`` has the columns ``mart, year, month, mart_amount``.
    """
    own = mart_amounts.toDF("_mart", "_year", "_month", "mart_amount")
    same = (F.col("mart") == F.col("_mart")) & F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
    joined = differences.join(own, same, "full")
    amounts = {c: F.coalesce(c, F.lit(0)).cast(marts.AMOUNT_SUM) for c in ("fact_amount", "dropped_amount", "repeated_amount", "mart_amount")}
    names = {c: F.coalesce(c, f"_{c}") for c in ("mart", "year", "month")}
    out = joined.select(*(c.alias(n) for n, c in (names | amounts).items()))
    right = F.col("fact_amount") - F.col("dropped_amount") + F.col("repeated_amount") == F.col("mart_amount")
    wrong = F.raise_error(F.format_string("%s doesn't add up with the fact in %s-%s", "mart", "year", "month")).cast(marts.AMOUNT_SUM)
    return out.withColumn("mart_amount", F.when(right, F.col("mart_amount")).otherwise(wrong))


def mart_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts that each mart's joins drop and repeat, month by month."""
    raw = RawTables(spark, tables_dir)
    fact = views.src_factsales(raw["salesfact"], ordered=False)
    customer, product, salesperson, date = (raw[t] for t in ("dimcustomer", "dimproduct", "dimsalesperson", "dimdate"))
    monthly = marts.customer_monthly_purchases(fact, customer, product, date, ordered=False).groupBy("year", "month").agg(
        F.sum("totalspent").alias("mart_amount"))
    daily = marts.sales_person_product(fact, salesperson, product, customer, date, ordered=False, by=marts.BY_CUSTOMER)
    daily = daily.groupBy(F.year("salesdate").alias("year"), F.month("salesdate").alias("month")).agg(F.sum("totalsalesamount").alias("mart_amount"))
    own = monthly.select(F.lit("mart_customer_monthly").alias("mart"), "*").unionByName(
        daily.select(F.lit("mart_salesperson_product").alias("mart"), "*"))
    dimensions = {"customer_id": customer, "date": date, "product_id": product, "salesperson_id": salesperson}
    return reconcile(join_differences(fact, dimensions), own)


MART_RECONCILIATION_SQL = """
WITH f AS (SELECT row_number() OVER () AS n, * FROM salesfact),
m AS (
  SELECT 'mart_customer_monthly' AS mart, f.n, count(*) AS matches FROM f
  JOIN dimcustomer USING (customer_id) JOIN dimproduct USING (product_id) JOIN dimdate d ON f.date = d.date GROUP BY f.n
  UNION ALL
  SELECT 'mart_salesperson_product', f.n, count(*) FROM f JOIN dimsalesperson USING (salesperson_id)
  JOIN dimcustomer USING (customer_id) JOIN dimproduct USING (product_id) JOIN dimdate d ON f.date = d.date GROUP BY f.n)
SELECT k.mart, year(f.date) AS year, month(f.date) AS month,
  CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(28,2)) AS fact_amount,
  CAST(coalesce(sum(total_amount) FILTER (m.matches IS NULL), 0) AS DECIMAL(28,2)) AS dropped_amount,
  CAST(coalesce(sum(total_amount * (m.matches - 1)), 0) AS DECIMAL(28,2)) AS repeated_amount,
  CAST(coalesce(sum(total_amount * m.matches), 0) AS DECIMAL(28,2)) AS mart_amount
FROM f CROSS JOIN (VALUES ('mart_customer_monthly'), ('mart_salesperson_product')) k(mart)
LEFT JOIN m ON m.mart = k.mart AND m.n = f.n GROUP BY ALL
"""
