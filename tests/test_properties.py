"""Property tests: the one-pass catch-ups equal running the days one after another,
and CSV round trips are lossless for any text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.functions.clock import daily_runs
from starmart.operators import history, upsert
from starmart.storage import TableStore, run_folder

FIRST = dt.datetime(2024, 1, 2, 6, 0, 0)
RUNS = 5
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

SALES = "fivetran_synced timestamp_ntz, sales_id bigint, quantity bigint"
row = st.tuples(st.one_of(st.none(), st.integers(0, 7 * 24)),  # load time, hours after 2024-01-01
                st.integers(1, 4), st.integers(-2, 5))


def _ts(hours):
    return None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=12))
def test_catch_up_upsert_equals_daily_runs(spark, rows):
    data = [(_ts(h), k, q) for h, k, q in rows]
    source = spark.createDataFrame(data, SALES)
    store = TableStore(spark, run_folder(spark, "prop-upsert"))
    start, total = daily_runs(FIRST, FIRST + dt.timedelta(days=RUNS - 1))
    for i in range(total):
        run_ts = start + dt.timedelta(days=i)
        as_of = source.where(source.fivetran_synced.isNull() | (source.fivetran_synced <= run_ts))
        upsert.upsert_incremental(store, "fact", as_of, "sales_id", "fivetran_synced", full_refresh=(i == 0))
    sequential = store.read("fact")
    one_pass = upsert.catch_up_upsert(None, source, "sales_id", "fivetran_synced", start, total)
    assert _sorted(sequential) == _sorted(one_pass)


DIM = "customer_id bigint, customer_name string, country string, _fivetran_synced timestamp_ntz"
dim_row = st.tuples(st.integers(1, 3), st.sampled_from(["a", "b"]), st.integers(0, 7 * 24))


@SETTINGS
@given(st.lists(dim_row, min_size=1, max_size=10, unique_by=lambda r: (r[0], r[2])))
def test_catch_up_history_equals_daily_snapshots(spark, rows):
    raw = spark.createDataFrame([(k, n, "x", _ts(h)) for k, n, h in rows], DIM)
    attrs = ("customer_name", "country")
    hist = None
    for i in range(RUNS):
        run_ts = FIRST + dt.timedelta(days=i)
        state = history.state_at(raw, "customer_id", attrs, "_fivetran_synced", run_ts)
        hist = history.snapshot(hist, state, "customer_id", attrs, run_ts)
        hist = hist.cache()
    one_pass = history.catch_up(None, raw, "customer_id", attrs, "_fivetran_synced", FIRST, RUNS)
    assert _sorted(hist) == _sorted(one_pass)


text = st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)),
               max_size=30)
