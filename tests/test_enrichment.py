"""Streamed sales completed with their customer, for several ways to batch and stop."""

import datetime as dt
import os
import random

import pytest

from starmart.storage import run_folder
from starmart.streaming import enrichment

SALES = "sales_id bigint, customer_id bigint, _fivetran_synced timestamp_ntz, quantity int"
CUSTOMERS = "customer_id bigint, _fivetran_synced timestamp_ntz, customer_name string, country string"
START = dt.datetime(2024, 1, 1)


def expected(sales, customers):
    out = []
    for number, customer, loaded, _ in sales:
        versions = [c for c in customers if c[0] == customer]
        if versions:
            first = min(c[1] for c in versions)
            released = max(loaded or first, first)
            now = max((c for c in versions if c[1] <= released), key=lambda c: (c[1], c[2] or "", c[3] or ""))
            out.append((number, customer, loaded, released, now[2], now[3]))
    return sorted(out, key=str)


def deliver(spark, folder, rows, schema, sizes, start=0):
    """Append ``rows``, in order of load time, to ``folder`` as files of ``sizes`` rows."""
    rows, local = sorted(rows, key=lambda r: (next(v for v in r if v is None or isinstance(v, dt.datetime)) or START)), folder.removeprefix("file:")
    os.makedirs(local, exist_ok=True)
    for i, size in enumerate(sizes):
        part, rows = rows[:size], rows[size:]
        made = run_folder(spark, "test-part")
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(made)
        name = next(n for n in os.listdir(made.removeprefix("file:")) if n.startswith("part-"))
        target = f"{local}/{start + i}.parquet"
        os.rename(f"{made.removeprefix('file:')}/{name}", target)
        os.utime(target, (1_600_000_000 + start + i,) * 2)


@pytest.mark.parametrize("files,stops", [(1, 2), (2, 0), (None, 0)])
def test_any_batching_gives_the_same_sales(spark, files, stops):
    rng = random.Random(8)

    def day():
        return START + dt.timedelta(days=rng.randrange(40))

    customers = [(rng.randrange(20), day(), rng.choice(("a", "b", "", None)), rng.choice(("x", "y", None))) for _ in range(40)]
    sales = [(i // 2, rng.choice((None, 1, rng.randrange(25))), None if rng.random() < 0.1 else day(), i) for i in range(200)]
    folder, state = run_folder(spark, "test-arrivals"), run_folder(spark, "test-state")
    deliver(spark, f"{folder}/s", sales, SALES, (50, 10, 70, 70))
    deliver(spark, f"{folder}/c", customers, CUSTOMERS, (25, 5, 10))
    schema = [spark.createDataFrame([], s).schema for s in (SALES, CUSTOMERS)]
    source = (f"{folder}/s", schema[0], f"{folder}/c", schema[1], state)
    for _ in range(stops):
        enrichment.run_sales_with_customer(spark, *source, max_files_per_trigger=files, max_batches=1)
    out = enrichment.run_sales_with_customer(spark, *source, max_files_per_trigger=files).collect()
    assert sorted(map(tuple, out), key=str) == expected(sales, customers)


def test_a_sale_waits_for_its_customer_over_several_runs(spark):
    folder, state = run_folder(spark, "test-arrivals"), run_folder(spark, "test-state")
    schema = [spark.createDataFrame([], s).schema for s in (SALES, CUSTOMERS)]
    source = (f"{folder}/s", schema[0], f"{folder}/c", schema[1], state)
    day = [START + dt.timedelta(days=i) for i in range(9)]
    first = [(1, 7, day[1], 1), (2, 8, day[1], 1), (3, 9, None, 1)], [(8, day[0], "h", None)]
    second = [(4, 7, day[3], 1)], [(9, day[4], "n", "x")]
    third = [(5, 8, day[5], 1)], [(7, day[6], "s", "y"), (8, day[7], "new", "y")]
    seen = ([], [])
    for i, rows in enumerate((first, second, third)):
        for kind, (name, columns) in enumerate((("s", SALES), ("c", CUSTOMERS))):
            deliver(spark, f"{folder}/{name}", rows[kind], columns, (len(rows[kind]),), start=i)
            seen[kind].extend(rows[kind])
        for _ in range(2):
            out = enrichment.run_sales_with_customer(spark, *source).collect()
            assert sorted(map(tuple, out), key=str) == expected(*seen)
