import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import storage
from starmart.operators import quality, relationships
from starmart.plans import checks
from tests.oracle import assert_matches

CASES = [
    (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    (checks.check_relationships, checks.CHECK_RELATIONSHIPS_SQL),
    (checks.check_suite, checks.CHECK_SUITE_SQL),
    (checks.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    (checks.fact_quarantine, checks.FACT_QUARANTINE_SQL),
    (checks.duplicate_deliveries, checks.DUPLICATE_DELIVERIES_SQL),
    (checks.late_arrival_profile, checks.LATE_ARRIVAL_PROFILE_SQL),
    (checks.calendar_audit, checks.CALENDAR_AUDIT_SQL),
    (checks.customer_namesakes, checks.CUSTOMER_NAMESAKES_SQL),
    (checks.seed_load, checks.SEED_LOAD_SQL),
    (checks.quarantine_reason_counts, checks.QUARANTINE_REASON_COUNTS_SQL),
    (checks.discover_relationships, checks.DISCOVER_RELATIONSHIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_unique_and_not_null_on_small_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    dup = quality.duplicate_values(df, "t", "k").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("1", 3)]
    nn = quality.null_counts(df, "t", ["k"]).collect()
    assert nn[0].failures == 2


def test_relationship_counts_rows_per_orphan_value(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    rows = quality.orphan_values(child, "f", "k", parent, "k").collect()
    assert [(r.value, r.rows) for r in rows] == [("9", 2)]


def test_freshness_boundaries(spark):
    run = dt.datetime(2025, 1, 1, 6, 0, 0)
    ages = [dt.timedelta(hours=1), dt.timedelta(hours=1, seconds=1), dt.timedelta(hours=24),
            dt.timedelta(hours=24, seconds=1)]
    sources = {}
    for i, a in enumerate(ages):
        ts = (run - a).isoformat(sep=" ")
        sources[f"s{i}"] = spark.range(1).select(F.lit(ts).cast("timestamp_ntz").alias("t"))
    sources["empty"] = spark.range(0).select(F.lit(None).cast("timestamp_ntz").alias("t"))
    out = {r.source_name: r.status for r in quality.source_freshness(sources, "t", run).collect()}
    assert out == {"s0": "pass", "s1": "warn", "s2": "warn", "s3": "error", "empty": "error"}


def test_quarantine_and_clean_partition_the_input(spark, odd_dir):
    from starmart.storage import TableStore, run_folder
    store = TableStore(spark, run_folder(spark, "test-quarantine"))
    q = checks.fact_quarantine(spark, odd_dir, store=store)
    clean = checks.clean_sales(spark, store)
    total = spark.read.parquet(f"{odd_dir}/salesfact.parquet").count()
    assert q.count() + clean.count() == total
    assert clean.where(F.col("customer_id").isNull()).count() == 0


def test_namesake_key_ignores_case_space_and_composition(spark):
    from starmart.functions.text import name_key
    # Made-up names for the test: the same name spelled four ways.
    names = ["José  Ortega", " josé ortega\t", "JOSÉ ORTEGA", "Jose Ortega"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(name_key("n")).collect()]
    assert keys[0] == keys[1] == keys[2] == "josé ortega"
    assert keys[3] == "jose ortega"


def test_relationships_of_small_tables(spark):
    long = "x" * 100
    tables = {"a": spark.createDataFrame([(1, "é", 0.0, [1]), (1, long, 2.0, [1]), (9, None, None, None)], "k long, t string, d double, l array<int>"),
              "b": spark.createDataFrame([(1, "e\u0301", -0.0), (2, long, 3.0), (3, long, 3.0)], "id long, t string, d double"),
              "c": spark.createDataFrame([], "id long"), "d": spark.createDataFrame([(1,)], "id int")}
    got = {tuple(r) for r in relationships.shared_values(tables).collect()}
    assert got == {("a", "k", "b", "id", 2, 1, 1, True), ("b", "id", "a", "k", 3, 1, 2, False),
                   ("a", "t", "b", "t", 2, 1, 1, False), ("b", "t", "a", "t", 2, 1, 1, True),
                   ("a", "d", "b", "d", 2, 1, 1, False), ("b", "d", "a", "d", 2, 1, 2, True)}


def test_larger_tables_are_searched_for_relationships_in_more_tasks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 100)
    search, setting = relationships.shared_values, "spark.sql.shuffle.partitions"
    before, used = spark.conf.get(setting), []
    monkeypatch.setattr(relationships, "shared_values", lambda tables: used.append(int(spark.conf.get(setting))) or search(tables))
    assert_matches(checks.discover_relationships(spark, odd_dir), odd_dir, checks.DISCOVER_RELATIONSHIPS_SQL)
    assert used[0] * 100 >= spark.read.parquet(f"{odd_dir}/salesfact.parquet").count() > int(before) * 100
    assert spark.conf.get(setting) == before
