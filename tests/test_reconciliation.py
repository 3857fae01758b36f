"""Comparing copies and marts with their sources."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.operators.digests import differing_keys
from starmart.plans import reconciliation as R
from starmart.storage import TableStore, run_folder
from tests.oracle import assert_matches

CASES = [(R.sync_repair, R.SYNC_REPAIR_SQL), (R.mart_reconciliation, R.MART_RECONCILIATION_SQL)]


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd_dir, sf_small, job, sql, tables):
    folder = odd_dir if tables == "odd" else sf_small
    assert_matches(job(spark, folder), folder, sql)


def test_differences_in_random_copies_are_found(spark):
    rng, schema = random.Random(2), "k bigint, a string, b string"
    rows = [(rng.choice((-1, 1)) * rng.randrange(40_000), rng.choice((None, "x", "")), rng.choice((None, "x"))) for _ in range(600)]
    other = [r for r in rows if rng.random() > 0.01] + [(r[0], r[2], r[1]) for r in rows if rng.random() < 0.01] + [rows[5], (99_999, None, None)]
    found = differing_keys(spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema), "k",
                           run_folder(spark, "test-digests"), widths=(4096, 64)).collect()

    def of(rows, k):
        return sorted((r for r in rows if r[0] == k), key=str)

    want = {(k, len(of(rows, k)), len(of(other, k))) for k in {r[0] for r in rows + other} if of(rows, k) != of(other, k)}
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_rows_are_dealt_out_once_by_range_to_be_compared(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        rows = spark.range(9000).selectExpr("id AS k", "id % 7 AS a")
        found = differing_keys(rows, rows.where("k % 100 > 0"), "k", run_folder(spark, "test-digests"), widths=(4096,))
        moved = re.findall(r"Exchange hashpartitioning\((\w+)", found._jdf.queryExecution().executedPlan().toString())
        assert set(moved) == {"_range"} and found.count() == 90
    finally:
        spark.conf.set(setting, before)


def test_repair_replaces_only_reported_keys(spark):
    schema = "id bigint, v string"
    store = TableStore(spark, run_folder(spark, "test-repair"))
    store.replace("t", spark.createDataFrame([(1, "a"), (2, "old"), (4, "gone"), (5, "e"), (5, "e")], schema).withColumn(
        "Ingestion_Time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))
    source = spark.createDataFrame([(1, "a"), (2, "new"), (2, "new"), (3, None), (5, "e"), (5, "e")], schema)
    report = R.repair_copy(source, store, "t", "id", "2024-02-02 00:00:00")
    assert sorted(map(tuple, report.collect())) == [(2, "changed", 2, 1), (3, "missing", 1, 0), (4, "extra", 0, 1)]
    rows = sorted((r.id, r.v, r.Ingestion_Time.month) for r in store.read("t").collect())
    assert rows == [(1, "a", 1), (2, "new", 2), (2, "new", 2), (3, None, 2), (5, "e", 1), (5, "e", 1)]
    version = store.current_path("t")
    assert R.repair_copy(source, store, "t", "id", "2024-03-03 00:00:00").collect() == []
    assert store.current_path("t") == version


def test_a_mart_that_lost_an_amount_fails_the_run(spark):
    schema = "mart string, year int, month int, fact_amount decimal(28,2), dropped_amount decimal(28,2), repeated_amount decimal(28,2)"
    differences = spark.createDataFrame([("m", 2024, 1, 10, 3, 1)], schema.replace("decimal(28,2)", "int"))
    amounts = "mart string, year int, month int, mart_amount int"
    assert R.reconcile(differences, spark.createDataFrame([("m", 2024, 1, 8)], amounts)).count() == 1
    for wrong in ([("m", 2024, 1, 7)], [], [("m", 2024, 1, 8), ("m", 2024, 2, 1)]):
        with pytest.raises(PySparkException, match="add up"):
            R.reconcile(differences, spark.createDataFrame(wrong, amounts)).collect()
