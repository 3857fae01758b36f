"""Sales analytics over the current state of the fact.

Reports here start from one row per sale (its newest delivered version) and
attach dimension attributes from each key's newest dimension row.  Skewed
customers are handled by aggregating before any per-customer step: a hot
account becomes one row per (customer, day) or (customer, month) before a
window or join sees it.  Windows without a partition key run only over
aggregates whose size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import trim_lower
from starmart.operators.baskets import pair_counts
from starmart.operators.joins import skew_safe_join
from starmart.operators.views import RAW_LOAD_TIME, newest_rows
from starmart.storage import shared_root

AMOUNT_SUM = "decimal(28,2)"


def sum_amount(c: str = "total_amount") -> F.Column:
    return F.sum(c).cast(AMOUNT_SUM)


def newest_attribute(dim: DataFrame, key: str, attr: str, alias: str | None = None,
                     normalise: bool = True) -> DataFrame:
    """``key`` -> ``attr`` from each key's newest row (ties: greatest value, nulls lowest).

    With ``normalise`` the value is trimmed and lower-cased.
    """
    picked = newest_rows(dim.select(key, RAW_LOAD_TIME, attr), key, RAW_LOAD_TIME, (attr,))
    value = trim_lower(attr) if normalise else F.col(attr)
    return picked.select(key, value.alias(alias or attr))


def with_attribute(sales: DataFrame, dim: DataFrame, key: str, attr: str, alias: str | None = None,
                   normalise: bool = True) -> DataFrame:
    """Left-join each sale to its key's newest attribute; null for null or unknown keys."""
    return sales.join(newest_attribute(dim, key, attr, alias, normalise), key, "left")


def partial_totals(sales: DataFrame, *keys) -> DataFrame:
    """Sales count, quantity and amount per ``keys``: the grain at which dimension
    attributes are attached, so joins see one row per key and period instead of
    one per sale (a hot account becomes a handful of rows)."""
    return sales.groupBy(*keys).agg(F.count("*").alias("_sales"), F.sum("quantity").alias("_quantity"),
                                    F.sum("total_amount").alias("_amount"))


def _totals(prefix_sales: str = "sales"):
    return [F.sum("_sales").alias(prefix_sales), F.sum("_quantity").alias("quantity"),
            F.sum("_amount").cast(AMOUNT_SUM).alias("amount")]


def daily_summary(sales: DataFrame) -> DataFrame:
    """Per sale date (null included): sales, distinct customers, quantity, amount."""
    return sales.groupBy("date").agg(F.count("*").alias("sales"),
                                     F.count_distinct("customer_id").alias("customers"),
                                     F.sum("quantity").alias("quantity"),
                                     sum_amount().alias("amount"))


def by_category_month(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, quantity and amount per normalised category, year and month."""
    pre = partial_totals(sales, "product_id", F.year("date").alias("year"), F.month("date").alias("month"))
    return (with_attribute(pre, products, "product_id", "category")
            .groupBy("category", "year", "month").agg(*_totals()))


def currency_map(seed: DataFrame) -> DataFrame:
    """Normalised country -> smallest currency code among the seed rows that match it."""
    return (seed.where(F.col("Country").isNotNull())
            .groupBy(trim_lower("Country").alias("_country_key"))
            .agg(F.min("Currency_Code").alias("currency_code")))


def revenue_by_currency(sales: DataFrame, customers: DataFrame, seed: DataFrame) -> DataFrame:
    """Customers, sales and amount per customer currency and sale year.

    Sales are first totalled per customer and year; each such row is one
    distinct customer, so counting them counts customers exactly.
    """
    pre = partial_totals(sales, "customer_id", F.year("date").alias("year"))
    keyed = with_attribute(pre, customers, "customer_id", "country", "_country_key")
    priced = keyed.join(currency_map(seed), "_country_key", "left")
    return (priced.groupBy("currency_code", "year")
            .agg(F.count("customer_id").alias("customers"), F.sum("_sales").alias("sales"),
                 F.sum("_amount").cast(AMOUNT_SUM).alias("amount")))


def region_category_rollup(sales: DataFrame, salespeople: DataFrame, products: DataFrame) -> DataFrame:
    """Amount and quantity by region and category, region subtotals and a grand total."""
    pre = partial_totals(sales, "salesperson_id", "product_id")
    keyed = with_attribute(with_attribute(pre, products, "product_id", "category"),
                           salespeople, "salesperson_id", "region")
    g = F.col("_g")
    level = F.when(g == 0, "region_category").when(g == 1, "region").otherwise("total")
    return (keyed.rollup("region", "category")
            .agg(F.sum("_amount").cast(AMOUNT_SUM).alias("amount"), F.sum("_quantity").alias("quantity"),
                 F.grouping_id("region", "category").alias("_g"))
            .select(level.alias("level"), "region", "category", "amount", "quantity"))


def top_products_per_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the largest amount per month; ties by smaller id.

    The window runs over the product-month aggregate, one partition per month.
    """
    monthly = (sales.where(F.col("product_id").isNotNull() & F.col("date").isNotNull())
               .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "product_id")
               .agg(sum_amount().alias("amount")))
    w = Window.partitionBy("year", "month").orderBy(F.desc_nulls_last("amount"), F.asc("product_id"))
    return (monthly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", "month", F.col("rank").cast("int"), "product_id", "amount"))


def salesperson_ranks(sales: DataFrame, salespeople: DataFrame) -> DataFrame:
    """Rank salespeople within region and year by amount, equal amounts sharing a rank."""
    yearly = (sales.groupBy("salesperson_id", F.year("date").alias("year")).agg(sum_amount().alias("amount")))
    yearly = with_attribute(yearly, salespeople, "salesperson_id", "region")
    w = Window.partitionBy("region", "year").orderBy(F.desc_nulls_last("amount"))
    return yearly.withColumn("rank", F.rank().over(w).cast("int"))


def rfm(sales: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Recency (days to ``as_of``), frequency and monetary value per customer."""
    as_of_col = F.lit(str(as_of)).cast("date")
    return (sales.groupBy("customer_id")
            .agg(F.max("date").alias("last_date"), F.count("*").alias("frequency"),
                 sum_amount().alias("monetary"))
            .select("customer_id", "last_date",
                    F.datediff(as_of_col, "last_date").cast("int").alias("recency_days"),
                    "frequency", "monetary"))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Customers per first-purchase month and months since, with cohort size.

    Sales are first reduced to distinct (customer, month) pairs, so a hot
    account is at most one row per month from then on.
    """
    active = sales.select("customer_id", F.trunc("date", "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    since = (active.join(cohorts, "customer_id")
             .select("cohort_month", "customer_id",
                     F.months_between("month", "cohort_month").cast("int").alias("months_since")))
    return (since.groupBy("cohort_month", "months_since").agg(F.count("*").alias("customers"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "customers", "cohort_size"))


def running_customer_amount(sales: DataFrame) -> DataFrame:
    """Each sale with its customer's cumulative amount through the sale's date.

    The running sum runs over daily totals (one row per customer and day), and
    is joined back on (customer, day), a key a hot account spreads over all of
    its days.  Sales on one date share one value.
    """
    daily = sales.groupBy("customer_id", "date").agg(F.sum("total_amount").alias("_day"))
    w = Window.partitionBy("customer_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("customer_id", "date", F.sum("_day").over(w).cast(AMOUNT_SUM)
                           .alias("running_amount"))
    return sales.select("sales_id", "customer_id", "date").join(running, ["customer_id", "date"]) \
        .select("sales_id", "customer_id", "date", "running_amount")


def yoy_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly amount per category with the previous year's amount and the growth ratio."""
    pre = partial_totals(sales, "product_id", F.year("date").alias("year"))
    yearly = (with_attribute(pre, products, "product_id", "category").groupBy("category", "year")
              .agg(F.sum("_amount").cast(AMOUNT_SUM).alias("amount")))
    prev = yearly.select(F.col("category").alias("_c"), (F.col("year") + 1).alias("_y"),
                         F.col("amount").alias("prev_amount"))
    j = yearly.join(prev, F.col("category").eqNullSafe(F.col("_c")) & (F.col("year") == F.col("_y")),
                    "left")
    growth = F.when(F.col("prev_amount") != 0,
                    ((F.col("amount") - F.col("prev_amount")) / F.col("prev_amount")).cast("double"))
    return j.select("category", "year", "amount", "prev_amount", growth.alias("growth"))


def running_total(df: DataFrame, value: str, order, name: str) -> tuple[DataFrame, Decimal]:
    """``df`` with the sum of ``value`` up to each row in ``order``, which must be total; also the whole sum.

    Rows are dealt to partitions by ranges of ``order``, stored, and summed up
    within each.  Only the partitions' sums pass through the driver, which
    says what each one starts with.
    """
    shared_root(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    starts, total = [], Decimal(0)
    for part, amount in sorted(map(tuple, dealt.groupBy("_part").agg(F.sum(value)).collect())):
        starts.append((part, total))
        total += amount
    offsets = df.sparkSession.createDataFrame(starts, f"_part int, _start {AMOUNT_SUM}")
    within = F.sum(value).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return dealt.withColumn(name, within).join(offsets, "_part").withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_start"), total


def abc_classes(sales: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Pareto classes of products by amount: A up to 80 %, B up to 95 %, C the rest.

    The cumulative share needs one global order, see ``running_total``.
    """
    per_product = (sales.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum(F.coalesce("total_amount", F.lit(0))).cast(AMOUNT_SUM).alias("amount")))
    ranked, total = running_total(per_product, "amount", (F.desc("amount"), F.asc("product_id")), "_run")
    ranked = ranked.withColumn("_total", F.lit(total))
    before = F.col("_run") - F.col("amount")
    cls = (F.when(before < F.col("_total") * F.lit(a_share), "A")
           .when(before < F.col("_total") * F.lit(b_share), "B").otherwise("C"))
    share = F.when(F.col("_total") != 0, F.col("_run").cast("double") / F.col("_total").cast("double"))
    return ranked.select("product_id", "amount", share.alias("cum_share"), cls.alias("abc_class"))


def version_intervals(dim: DataFrame, key: str, loaded_at: str, attrs, tiebreak) -> DataFrame:
    """One row per key and load time (the winning row there), valid until the key's next load time."""
    picked = (dim.where(F.col(key).isNotNull() & F.col(loaded_at).isNotNull())
              .groupBy(key, loaded_at)
              .agg(F.max_by(F.struct(*[F.col(a) for a in attrs]),
                            F.struct(*[F.col(t) for t in tiebreak])).alias("_v")))
    w = Window.partitionBy(key).orderBy(loaded_at)
    return picked.select(key, F.col(loaded_at).alias("_from"), F.lead(loaded_at).over(w).alias("_to"),
                         *[F.col(f"_v.{a}").alias(a) for a in attrs])


def as_of_join(facts: DataFrame, dim: DataFrame, key: str, fact_time: str, dim_time: str, attrs,
               tiebreak) -> DataFrame:
    """Attach to each fact row the dimension attributes valid at ``fact_time``.

    The dimension is turned into non-overlapping validity intervals per key;
    each fact row matches at most one interval through an equi-join on the
    key with a range condition.  Rows of hot keys are salted and spread over
    many join partitions (their interval rows being few, they are copied),
    so an account with a third of the sales does not land in one task.
    """
    iv = version_intervals(dim, key, dim_time, attrs, tiebreak).withColumnRenamed(key, "_k")
    in_range = ((F.col(fact_time) >= F.col("_from")) &
                (F.col("_to").isNull() | (F.col(fact_time) < F.col("_to"))))
    return skew_safe_join(facts, iv, key, "_k", "left", in_range).drop("_k", "_from", "_to")


def price_changes(products: DataFrame, key: str = "product_id", loaded_at: str = "_fivetran_synced") -> DataFrame:
    """Consecutive versions of a product whose prices differ (null differs from any price)."""
    distinct = products.distinct()
    w = Window.partitionBy(key).orderBy(F.col(loaded_at).asc_nulls_first(), F.col("price").asc_nulls_first())
    paired = distinct.select(key, loaded_at, "price", F.lag("price").over(w).alias("old_price"),
                             F.row_number().over(w).alias("_n"))
    return (paired.where((F.col("_n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price")))
            .select(key, F.col(loaded_at).alias("changed_at"), "old_price", F.col("price").alias("new_price")))


# Products of one customer that are paired with as many others in one row.
PAIRED_PRODUCTS = 1_000


def cross_sell(sales: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` other products that most of its customers also bought.

    Products are numbered in the order of their ids, and each customer becomes
    one basket of numbers, whose pairs are counted by ``pair_counts``.  Products
    absent from ``products`` and rows without a customer or product are left out.
    """
    ids = products.select("product_id").dropna().distinct().withColumn("_one", F.lit(1))
    numbered, count = running_total(ids, "_one", (F.asc("product_id"),), "_number")
    numbered = numbered.select("product_id", (F.col("_number") - 1).cast("int").alias("_number"))
    baskets = (sales.select("customer_id", "product_id").dropna().join(numbered, "product_id")
               .groupBy("customer_id").agg(F.array_sort(F.collect_set("_number")).alias("members")))
    shared = pair_counts(baskets, int(count), PAIRED_PRODUCTS).withColumnRenamed("baskets", "shared_customers")
    both = F.array(F.struct(F.col("item"), F.col("other")), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))
    directed = shared.select("shared_customers", F.inline(F.when(F.col("item") == F.col("other"), F.slice(both, 1, 1)).otherwise(both)))
    # A product comes first in its own list, with the number of its customers.
    best = Window.partitionBy("item").orderBy(F.col("item") != F.col("other"), F.desc("shared_customers"), "other")
    ranked = directed.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k + 1)
    ranked = ranked.withColumn("customers", F.max(F.when(F.col("_rank") == 1, F.col("shared_customers"))).over(Window.partitionBy("item")))
    related = numbered.select(F.col("product_id").alias("related_product_id"), F.col("_number").alias("other"))
    return (ranked.where("_rank > 1").join(numbered.withColumnRenamed("_number", "item"), "item").join(related, "other")
            .select("product_id", (F.col("_rank") - 1).alias("position"), "related_product_id", "shared_customers", "customers"))
