import datetime as dt

from starmart.operators import upsert
from starmart.storage import TableStore, run_folder

SCHEMA = "fivetran_synced timestamp_ntz, sales_id bigint, quantity bigint"
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_empty_target_loads_everything(spark):
    store = TableStore(spark, run_folder(spark, "test-empty"))
    store.replace("f", spark.createDataFrame([], SCHEMA))
    src = spark.createDataFrame([(T1, 1, 1), (None, 2, 2)], SCHEMA)
    assert _rows(upsert.upsert_incremental(store, "f", src, "sales_id", "fivetran_synced")) == _rows(src)


def test_batch_duplicates_are_kept_and_ties_are_not_loaded(spark):
    store = TableStore(spark, run_folder(spark, "test-dups"))
    first = spark.createDataFrame([(T2, 1, 1), (T2, 2, 1)], SCHEMA)
    upsert.upsert_incremental(store, "f", first, "sales_id", "fivetran_synced", full_refresh=True)
    src = first.unionByName(spark.createDataFrame(
        [(T3, 1, 5), (T3, 1, 6), (T2, 3, 1), (None, 4, 1), (T1, 2, 9)], SCHEMA))
    out = upsert.upsert_incremental(store, "f", src, "sales_id", "fivetran_synced")
    assert _rows(out) == _rows(spark.createDataFrame([(T2, 2, 1), (T3, 1, 5), (T3, 1, 6)], SCHEMA))


def test_rerun_without_new_rows_keeps_the_stored_version(spark):
    store = TableStore(spark, run_folder(spark, "test-rerun"))
    src = spark.createDataFrame([(T1, 1, 1)], SCHEMA)
    upsert.upsert_incremental(store, "f", src, "sales_id", "fivetran_synced", full_refresh=True)
    before = store.current_path("f")
    upsert.upsert_incremental(store, "f", src, "sales_id", "fivetran_synced")
    assert store.current_path("f") == before


def test_a_failed_write_leaves_the_table_unchanged(spark):
    from pyspark.sql import functions as F
    store = TableStore(spark, run_folder(spark, "test-fail"))
    src = spark.createDataFrame([(T1, 1, 1), (T1, 2, 2)], SCHEMA)
    upsert.upsert_incremental(store, "f", src, "sales_id", "fivetran_synced", full_refresh=True)
    before = store.current_path("f")
    newer = spark.createDataFrame([(T2, 2, 5), (T2, 3, 6)], SCHEMA)
    # The batch fails while it is being written, after part of it may have landed.
    broken = newer.withColumn("quantity", F.when(F.col("sales_id") == 3, F.raise_error(F.lit("boom")))
                              .otherwise(F.col("quantity")).cast("bigint"))
    try:
        upsert.upsert_incremental(store, "f", src.unionByName(broken), "sales_id", "fivetran_synced")
    except Exception:
        pass
    else:
        raise AssertionError("the broken batch should fail")
    assert store.current_path("f") == before
    assert _rows(store.read("f")) == _rows(src)


def test_a_small_batch_leaves_the_stored_table_in_place(spark):
    store = TableStore(spark, run_folder(spark, "test-in-place"))
    stored = store.replace("f", spark.range(300_000).selectExpr("id AS sales_id", "uuid() AS note"))
    batch = spark.range(0, 900, 3).selectExpr("id AS sales_id", "'new' AS note")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        merged = upsert.replace_keys(stored, batch, "sales_id", store, "f")
        assert merged.where("note = 'new'").count() == 300 and merged.count() == 300_000
        plan = merged._jdf.queryExecution().executedPlan().toString()
        assert "Exchange hashpartitioning" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
