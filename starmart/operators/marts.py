"""Star join and the two sales marts.

Both marts join the fact to the dimension tables with inner equi-joins, so a
fact row with a null or unknown key drops out and a dimension key stored twice
multiplies it.  They group by names, not ids, so namesakes merge.  Join
algorithms are left to Catalyst and adaptive execution: a dimension is
broadcast only when its measured size is under the broadcast threshold, and
otherwise the join shuffles.  In the marts adaptive execution splits a hot
account's part of that join; the star join salts the rows of hot customers
(found with a one-pass frequent-items sketch).  Output order is part of each
mart's definition and comes last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import frequent_keys, skew_safe_join

AMOUNT_SUM = "decimal(28,2)"


def _sum_amount(c: str) -> F.Column:
    return F.sum(c).cast(AMOUNT_SUM)


def star_join(fact: DataFrame, salesperson: DataFrame, product: DataFrame, customer: DataFrame,
              date: DataFrame) -> DataFrame:
    """Fact rows joined to their salesperson, product, customer and date rows."""
    f = fact.select("sales_id", "salesperson_id", "product_id", "customer_id", "date", "quantity",
                    "total_amount")
    sold = (f.join(salesperson.select("salesperson_id", "salesperson_name"), "salesperson_id")
            .join(product.select("product_id", "product_name"), "product_id"))
    cust = customer.select(F.col("customer_id").alias("_cid"), "customer_name")
    # Hot customers are looked for in the bare key column, before any join.
    hot = frequent_keys(fact.select("customer_id"), "customer_id")
    joined = skew_safe_join(sold, cust, "customer_id", "_cid", hot=hot).join(date.select("date"), "date")
    return joined.select("sales_id", "salesperson_name", "product_name", "customer_name", "date",
                         "quantity", "total_amount")


DAILY_ORDER = ("salesperson_name", "product_name", "date", "customer_name")
# The join leaves a customer's sales side by side; dealt out in this order they stay so, and take less room.
BY_CUSTOMER = ("customer_name", "date")
MONTHLY_ORDER = ("customer_name", "year", "month", "product_name")


def _ascending(keys) -> list[F.Column]:
    return [F.asc_nulls_last(c) for c in keys]


def _totals(rows: DataFrame, keys, quantity: str, amount: str, by=()) -> DataFrame:
    """Totals by ``keys``; with ``by``, some of them, the rows are dealt out in their order, so sorting moves none again."""
    dealt = rows.repartitionByRange(*_ascending(by)) if by else rows
    return dealt.groupBy(*keys).agg(F.sum("quantity").alias(quantity), _sum_amount("total_amount").alias(amount))


def sales_person_product(fact: DataFrame, salesperson: DataFrame, product: DataFrame,
                         customer: DataFrame, date: DataFrame, ordered: bool = True, by=()) -> DataFrame:
    """Total quantity and amount by salesperson, product, customer and day.

    Customers are joined first, while sales hold nothing but ids, as that join
    moves every sale; sales hardly share all four keys, so totals before it
    would not make them fewer.
    Ordered by salesperson name, product name, day and customer name, nulls
    last; the customer name makes the order total.  Without that, ``by`` names
    group columns in whose order the rows are to be dealt out.
    """
    sold = fact.select("salesperson_id", "product_id", "customer_id", "date", "quantity", "total_amount")
    named = (sold.join(customer.select("customer_id", "customer_name"), "customer_id")
             .join(date.select("date"), "date")
             .join(salesperson.select("salesperson_id", "salesperson_name"), "salesperson_id")
             .join(product.select("product_id", "product_name"), "product_id"))
    out = _totals(named, DAILY_ORDER, "totalquantitysold", "totalsalesamount", DAILY_ORDER if ordered else by)
    if ordered:
        out = out.orderBy(*_ascending(DAILY_ORDER))
    return out.select("salesperson_name", "product_name", "totalquantitysold", "totalsalesamount",
                      "customer_name", F.col("date").alias("salesdate"))


def customer_monthly_purchases(fact: DataFrame, customer: DataFrame, product: DataFrame,
                               date: DataFrame, ordered: bool = True, by=()) -> DataFrame:
    """Quantity and amount per customer name, product name, year and month.

    Year and month come from the matched date itself; the salesperson is not
    joined, so sales with an unknown salesperson still count.  Customers are
    joined first, while sales hold nothing but ids.
    A text date is cast first; a malformed one fails the query (ANSI cast)
    instead of grouping as null.  ``by`` is as in ``sales_person_product``.
    """
    day = F.col("date").cast("date")
    sold = fact.select("customer_id", "product_id", "date", "quantity", "total_amount")
    named = (sold.join(customer.select("customer_id", "customer_name"), "customer_id")
             .join(date.select("date"), "date")
             .join(product.select("product_id", "product_name"), "product_id")
             .select("customer_name", "product_name", F.year(day).alias("year"), F.month(day).alias("month"), "quantity", "total_amount"))
    out = _totals(named, ("customer_name", "product_name", "year", "month"), "totalquantitypurchased", "totalspent",
                  MONTHLY_ORDER if ordered else by)
    return order_customer_monthly(out) if ordered else out


def order_customer_monthly(df: DataFrame) -> DataFrame:
    return df.orderBy(*_ascending(MONTHLY_ORDER))
