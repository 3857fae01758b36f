import datetime as dt
import os

import pytest

from starmart.operators.ranges import RangeTable
from starmart.operators.upsert import SchemaDriftError
from starmart.plans import models
from starmart.storage import TableStore, run_folder
from tests.oracle import assert_matches

SCHEMA = "fivetran_synced timestamp_ntz, sales_id bigint, quantity bigint"
T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def test_job_equals_the_plain_upsert(spark, odd_dir):
    out = models.fact_range_upsert(spark, odd_dir, rows_per_range=2_000)
    assert_matches(out, odd_dir, models.FACT_INCREMENTAL_SQL)


def test_only_touched_ranges_are_rewritten(spark):
    fact = RangeTable(TableStore(spark, run_folder(spark, "test-ranges")), "f", "sales_id")
    first = spark.createDataFrame([(T1, i, 1) for i in range(100)], SCHEMA)
    fact.build(first, rows_per_range=10)
    before = fact.folders()
    files = {r: sorted(os.listdir(f.removeprefix("file:"))) for r, f in before.items()}
    source = first.unionByName(spark.createDataFrame([(T2, 5, 9), (T2, 250, 9)], SCHEMA))
    out = fact.upsert(source, "fivetran_synced")
    after = fact.folders()
    assert {r for r in after if after[r] != before.get(r)} == {"0", "25"}
    assert {r: sorted(os.listdir(f.removeprefix("file:"))) for r, f in before.items()} == files
    assert out.count() == 101 and out.where("quantity = 9").count() == 2
    with pytest.raises(SchemaDriftError):
        fact.upsert(source.drop("quantity"), "fivetran_synced")
    assert fact.folders() == after


def test_a_table_that_starts_empty_keeps_its_columns(spark):
    table = RangeTable(TableStore(spark, run_folder(spark, "test-ranges")), "t", "id")
    rows = spark.createDataFrame([(5, "a")], "id bigint, v string")
    assert table.build(rows.limit(0), width=1).schema == rows.schema and table.read().count() == 0
    assert [tuple(r) for r in table.replace(rows, rows.select("id")).collect()] == [(5, "a")]
    assert table.replace(rows.limit(0), rows.select("id")).collect() == []
