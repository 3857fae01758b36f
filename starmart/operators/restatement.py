"""What a repeated monthly report said each time it ran, and how its figures changed since.

Running every report over the fact again would read each sale once per report.
Instead, a delivered version of a sale counts from the first report that sees it
until the first that sees a newer one.  It adds its amount to a month at the
former and takes it away at the latter, so two small entries stand for all
reports in between.  What is left after adding those up is a table of months,
whose running totals are the reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.views import newest_rows


def first_report(loaded_at: Column, first: dt.datetime) -> Column:
    """Number of the first report that sees a row loaded at ``loaded_at``; report 0 runs at ``first``, the others monthly."""
    run = F.make_timestamp_ntz(F.year(loaded_at), F.month(loaded_at), F.lit(first.day), F.lit(first.hour), F.lit(first.minute), F.lit(first.second))
    months = F.year(loaded_at) * 12 + F.month(loaded_at) - (first.year * 12 + first.month)
    return F.greatest(F.lit(0), months + (loaded_at > run).cast("int"))


def monthly_restatements(sales: DataFrame, first: dt.datetime, reports: int, loaded_at: str, tiebreak) -> DataFrame:
    """``report_date, year, month, sales, amount, change`` for each report and each month with a sale so far.

    A report sees the rows loaded by its run time and keeps the newest one of
    each ``sales_id``, ties decided by ``tiebreak``.  Rows without a load time or
    an id are never seen, current rows without a date are left out, and a null
    amount counts as 0.  A month that loses all its sales goes on with zeros.
    """
    if first.day > 28:
        raise ValueError("reports must run on a day that every month has")
    seen = sales.where(F.col("sales_id").isNotNull() & F.col(loaded_at).isNotNull()).withColumn(
        "_version", F.struct("sales_id", first_report(F.col(loaded_at), first).alias("report"))).drop("sales_id")
    # One row per sale and report at most, so that a sale delivered many times is small from here on.
    versions = newest_rows(seen.where(F.col("_version.report") < reports), "_version", loaded_at, tiebreak).select(
        "_version.*", F.trunc("date", "month").alias("sale_month"), F.coalesce("total_amount", F.lit(0)).cast("decimal(18,2)").alias("amount"))
    replaced = F.lead("report").over(Window.partitionBy("sales_id").orderBy("report"))
    entries = versions.withColumn("replaced", replaced).where("sale_month is not null").select("sale_month", F.inline(F.array(
        F.struct("report", F.lit(1).alias("sales"), "amount"),
        F.struct(F.col("replaced").alias("report"), F.lit(-1).alias("sales"), (-F.col("amount")).alias("amount")))))
    changes = entries.where("report is not null").groupBy("sale_month", "report").agg(
        F.sum("sales").alias("sales"), F.sum("amount").alias("change"))
    by_month = Window.partitionBy("sale_month").orderBy("report")
    totals = changes.select("sale_month", "report", "change", F.sum("sales").over(by_month).alias("sales"), F.sum("change").over(by_month).alias("amount"),
                            F.lead("report", 1, reports).over(by_month).alias("next"))
    # The totals hold until the month's next change.
    every = totals.withColumn("at", F.explode(F.sequence("report", F.col("next") - 1)))
    return every.select(F.add_months(F.lit(first.date()), F.col("at")).alias("report_date"), F.year("sale_month").alias("year"),
                        F.month("sale_month").alias("month"), "sales", F.col("amount").cast("decimal(28,2)").alias("amount"),
                        F.when(F.col("at") == F.col("report"), F.col("change")).otherwise(0).cast("decimal(28,2)").alias("change"))
