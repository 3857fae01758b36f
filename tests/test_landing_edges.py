import os

import pytest

from starmart.operators import approx
from starmart.plans import checks
from starmart.storage import TableStore, run_folder

RUN = "2025-06-01 06:00:00"


def _land(root, path, text, modified=None):
    full = f"{root.removeprefix('file:')}/landing/{path}"
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as file:
        file.write(text)
    if modified:
        os.utime(full, (modified, modified))


def test_a_half_written_append_is_not_read(spark):
    store = TableStore(spark, run_folder(spark, "test-append"))
    store.replace("t", spark.range(2))
    store.append("t", spark.range(2, 4))
    os.remove(f"{store.root.removeprefix('file:')}/t/append-00000001-00000001/_SUCCESS")
    assert store.read("t").count() == 2
    assert store.append("t", spark.range(5, 6)).count() == 3


def test_sample_does_not_depend_on_file_splits(spark, sf_small):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table = spark.read.parquet(f"{sf_small}/salesfact.parquet")
    folder = f"{run_folder(spark, 'test-sample')}/t"
    table.repartition(3).write.option("parquet.block.size", 16_384).parquet(folder)
    try:
        found = []
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(map(str, approx.sample_rows(spark.read.parquet(folder), 0.05).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and len(found[0]) > 0


def test_quarantine_of_clean_sales_is_empty(spark, sf_small):
    folder = run_folder(spark, "test-clean")
    for name in ("dimcustomer", "dimproduct", "dimsalesperson", "dimdate"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{sf_small}/salesfact.parquet").dropna()
    for name, key in (("dimcustomer", "customer_id"), ("dimproduct", "product_id"), ("dimsalesperson", "salesperson_id"), ("dimdate", "date")):
        sales = sales.join(spark.read.parquet(f"{sf_small}/{name}.parquet").select(key).distinct(), key)
    sales.write.parquet(f"{folder}/salesfact.parquet")
    store = TableStore(spark, run_folder(spark, "test-clean-store"))
    assert checks.fact_quarantine(spark, folder, store).count() == 0
    assert checks.clean_sales(spark, store).count() == sales.count()
