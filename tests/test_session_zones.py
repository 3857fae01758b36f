import datetime as dt

import pytest

from starmart.operators import history, upsert
from starmart.storage import TableStore, run_folder


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_loaded_soon_after_the_cursor_are_not_lost(spark, zone):
    schema = "fivetran_synced timestamp_ntz, sales_id bigint"
    store = TableStore(spark, run_folder(spark, "test-zone"))
    start = dt.datetime(2024, 3, 10, 1)
    first = spark.createDataFrame([(start, 1)], schema)
    upsert.upsert_incremental(store, "f", first, "sales_id", "fivetran_synced", full_refresh=True)
    later = spark.createDataFrame([(start, 1), (start + dt.timedelta(hours=1, minutes=30), 2),
                                   (start + dt.timedelta(hours=3), 3)], schema)
    out = upsert.upsert_incremental(store, "f", later, "sales_id", "fivetran_synced")
    assert sorted(r.sales_id for r in out.collect()) == [1, 2, 3]


def test_version_ids_differ_on_a_day_the_clocks_change(spark, zone):
    # In Los Angeles 02:30 does not exist on this day.
    rows = [(1, dt.datetime(2024, 3, 10, 2, 30)), (1, dt.datetime(2024, 3, 10, 3, 30)), (1, dt.datetime(2024, 3, 10, 3, 30, 0, 5))]
    ids = spark.createDataFrame(rows, "k bigint, at timestamp_ntz").select(history.version_id("k", "at").alias("id"))
    assert ids.distinct().count() == 3


def test_rows_that_differ_only_by_where_the_null_stands_are_a_tie(spark, zone):
    at = dt.datetime(2024, 1, 1)
    tied = spark.createDataFrame([(1, "A", None, at), (1, None, "A", at)], "k bigint, a string, b string, t timestamp_ntz")
    with pytest.raises(history.SnapshotSourceError):
        history.state_at(tied, "k", ("a", "b"), "t", "2024-02-01")
