"""Daily and monthly sales series: anomaly flags and a seasonal forecast.

Series are aggregates with one row per day or per category and month, so
their size is set by the calendar, not by the number of sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Consistency constant turning a median absolute deviation into a standard deviation.
MAD_SCALE = 1.4826


def daily_amounts(sales: DataFrame) -> DataFrame:
    """Amount per day from the first to the last sale date, 0 on days without sales."""
    dated = sales.where(F.col("date").isNotNull())
    per_day = dated.groupBy("date").agg(F.sum("total_amount").cast("double").alias("amount"))
    span = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.join(per_day, "date", "left").select("date", F.coalesce("amount", F.lit(0.0)).alias("amount"))


def _median(arr: F.Column) -> F.Column:
    s = F.array_sort(arr)
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, F.floor(n / 2).cast("int"))
    return (lo + hi) / 2


def robust_anomalies(series: DataFrame, window_days: int = 28, threshold: float = 3.5) -> DataFrame:
    """Days whose amount departs from the previous ``window_days`` by a median rule.

    baseline = median of the window, mad = median absolute deviation from it,
    score = (amount - baseline) / (1.4826 mad); flagged when mad > 0 and
    |score| > ``threshold``.  Only days with a full window are scored.
    """
    w = Window.orderBy("date").rowsBetween(-window_days, -1)
    prior = series.select("date", "amount", F.collect_list("amount").over(w).alias("_w"))
    full = prior.where(F.size("_w") == window_days).withColumn("baseline", _median(F.col("_w")))
    dev = F.transform("_w", lambda x: F.abs(x - F.col("baseline")))
    scored = full.withColumn("mad", _median(dev)).withColumn(
        "score", (F.col("amount") - F.col("baseline")) / (F.lit(MAD_SCALE) * F.col("mad")))
    return (scored.where((F.col("mad") > 0) & (F.abs("score") > threshold))
            .select("date", "amount", "baseline", "mad", "score"))


def seasonal_forecast(monthly: DataFrame, group: str, train_end: tuple[int, int],
                      horizon: list[tuple[int, int]], years_back: int = 2) -> DataFrame:
    """Forecast per ``group`` and horizon month from the same months of earlier years.

    Each earlier year Y gives an estimate: amount(month, Y) times the ratio of
    the training year's year-to-date amount to year Y's over the same months
    (1 when year Y has none).  Estimates of the years that have the month are
    averaged; a group with none forecasts 0.  ``monthly`` has ``group, year,
    month, amount`` and only rows up to ``train_end`` are read.  Everything is
    one grouped aggregate per ``group`` followed by an explode over the
    horizon, so no join is needed and a null group is an ordinary group.
    """
    end_year, end_month = train_end
    train = monthly.where((F.col("year") < end_year) |
                          ((F.col("year") == end_year) & (F.col("month") <= end_month)))
    amt = F.col("amount").cast("double")

    def total(cond):
        return F.sum(F.when(cond, amt))

    aggs = [total((F.col("year") == end_year - b) & (F.col("month") <= end_month)).alias(f"_ytd{b}")
            for b in range(years_back + 1)]
    for b in range(1, years_back + 1):
        for i, (y, m) in enumerate(horizon):
            aggs.append(total((F.col("year") == y - b) & (F.col("month") == m)).alias(f"_p{b}_{i}"))
    stats = train.groupBy(group).agg(*aggs)
    rows = []
    for i, (y, m) in enumerate(horizon):
        ests = []
        for b in range(1, years_back + 1):
            ratio = F.when(F.coalesce(F.col(f"_ytd{b}"), F.lit(0.0)) != 0,
                           F.coalesce(F.col("_ytd0"), F.lit(0.0)) / F.col(f"_ytd{b}")).otherwise(F.lit(1.0))
            ests.append(F.col(f"_p{b}_{i}") * ratio)
        present = sum(F.when(e.isNotNull(), 1).otherwise(0) for e in ests)
        summed = sum(F.coalesce(e, F.lit(0.0)) for e in ests)
        value = F.when(present > 0, summed / present).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(y).alias("year"), F.lit(m).alias("month"), value.alias("forecast_amount")))
    return (stats.select(group, F.explode(F.array(*rows)).alias("_f"))
            .select(group, "_f.year", "_f.month", "_f.forecast_amount"))
