"""Data-quality operators: declared checks, freshness and audits of the raw tables.

Checks return the offending values or counts and never fail the pipeline;
callers decide what a failure means.  Every check reduces its table with a
partial+final aggregate before anything is joined, so a hot key costs one row
per partition, not one row per sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.clock import micros_between, ntz

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def as_text(c: str) -> F.Column:
    """A key value as text: integers in decimal, dates as yyyy-MM-dd."""
    return F.col(c).cast("string")


def duplicate_values(df: DataFrame, model: str, column: str) -> DataFrame:
    """Uniqueness check: one row per non-null value of ``column`` occurring twice or more."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                    as_text(column).alias("value"), F.col("count").alias("occurrences")))


def null_counts(df: DataFrame, model: str, columns) -> DataFrame:
    """Not-null checks for several columns of one table in a single scan.

    One ``count_if`` per column, then the one-row result is unpivoted.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return (counts.unpivot([], list(columns), "column_name", "failures")
            .select(F.lit(model).alias("model_name"), "column_name", "failures"))


def orphan_values(child: DataFrame, model: str, column: str, parent: DataFrame,
                  field: str) -> DataFrame:
    """Referential check: child values of ``column`` with no equal ``field`` in ``parent``.

    Null child values are ignored.  The child is first reduced to one row per
    value with its row count, so the anti join sees distinct keys only.
    """
    keys = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    parents = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull())
    return (keys.join(parents, column, "left_anti")
            .select(F.lit(model).alias("model_name"), F.lit(column).alias("column_name"),
                    as_text(column).alias("value"), "rows"))


def source_freshness(sources: dict[str, DataFrame], loaded_at: str, run_ts,
                     warn_after_us: int = HOUR_US, error_after_us: int = DAY_US) -> DataFrame:
    """Age of each source's newest load time at ``run_ts``, graded pass, warn or error.

    Ages strictly over ``error_after_us`` are errors, strictly over
    ``warn_after_us`` warnings; a source with no load time is an error.
    """
    parts = []
    for name, df in sources.items():
        parts.append(df.agg(F.max(loaded_at).alias("max_loaded_at"))
                     .select(F.lit(name).alias("source_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age_us = micros_between(F.col("max_loaded_at"), ntz(run_ts))
    return (out.withColumn("_age_us", age_us)
            .select("source_name", "max_loaded_at",
                    ((F.col("_age_us") - F.pmod("_age_us", F.lit(1_000_000))) / 1_000_000)
                    .cast("bigint").alias("age_seconds"),
                    F.when(F.col("_age_us").isNull() | (F.col("_age_us") > error_after_us), "error")
                    .when(F.col("_age_us") > warn_after_us, "warn").otherwise("pass").alias("status")))


def with_reasons(fact: DataFrame, null_columns, references, store) -> DataFrame:
    """Add ``reasons``: sorted, distinct 'null_<col>' and 'orphan_<col>' labels per row.

    ``references`` maps a fact column to a DataFrame of valid keys (one
    column named like the fact column).  For each reference the fact's
    distinct keys are anti-joined with it first, giving the orphan keys (a
    small set in practice).  Each set is written to ``store`` first, so its real
    size is known when it is joined back: Spark sends it to the fact rows if it
    is small, and the fact isn't shuffled.
    """
    flagged = fact
    labels = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in null_columns]
    for column, keys in references.items():
        mark = f"_orphan_{column}"
        valid = keys.select(column).where(F.col(column).isNotNull())
        orphans = (fact.select(column).where(F.col(column).isNotNull()).distinct()
                   .join(valid, column, "left_anti").withColumn(mark, F.lit(True)))
        orphans = store.replace(f"orphans_{column}", orphans)
        flagged = flagged.join(orphans, column, "left")
        labels.append(F.when(F.col(mark), F.lit(f"orphan_{column}")))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*labels))))
    return flagged.select(*fact.columns, reasons.alias("reasons"))


def delivery_repeats(sales: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """Keys delivered more than once: rows, distinct versions, first and last load time."""
    versions = sales.groupBy(*sales.columns).agg(F.count("*").alias("_n"))
    return (versions.groupBy(key)
            .agg(F.sum("_n").alias("rows"), F.count("*").alias("versions"),
                 F.min(loaded_at).alias("first_loaded"), F.max(loaded_at).alias("last_loaded"))
            .where(F.col("rows") >= 2))


def load_delay_profile(sales: DataFrame, date: str, loaded_at: str, amount: str) -> DataFrame:
    """Rows and amount per number of calendar days between sale date and load date."""
    return (sales.where(F.col(date).isNotNull() & F.col(loaded_at).isNotNull())
            .groupBy(F.datediff(F.to_date(loaded_at), F.col(date)).alias("lag_days"))
            .agg(F.count("*").alias("rows"), F.sum(amount).cast("decimal(28,2)").alias("amount")))


def calendar_issues(dates: DataFrame) -> DataFrame:
    """Missing days, repeated days and year/month/day fields contradicting the date.

    The span of days is generated from the table's least and greatest date, so
    its size is bounded by the calendar, not by the data.
    """
    span = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    present = dates.select("date").where(F.col("date").isNotNull()).distinct()
    missing = days.join(present, "date", "left_anti").select("date", F.lit("missing").alias("issue"))
    repeated = (dates.where(F.col("date").isNotNull()).groupBy("date").count()
                .where(F.col("count") > 1).select("date", F.lit("repeated").alias("issue")))
    parts = []
    for field, fn in (("year", F.year), ("month", F.month), ("day", F.dayofmonth)):
        bad = F.col(field).isNull() | (F.col(field) != fn("date"))
        parts.append(dates.where(F.col("date").isNotNull() & bad)
                     .select("date", F.lit(f"{field}_mismatch").alias("issue")))
    mismatches = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    return missing.unionByName(repeated).unionByName(mismatches)
