"""Compact landed CSV files: one table per landed folder with the newest record of every id.

The landing zone gains a small file per table and run.  ``compact`` merges the
files that it hasn't seen yet into the table compacted before, so each file is
read once.  A record keeps the file it came from, that file's modification time
and its place in it; of an id's records the greatest by (time, path, place)
stays, so merging in stages gives the same table as merging all files at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources import lake
from starmart.storage import TableStore, few_listing_tasks, run_concurrently

# Where a compacted record comes from: its file's modification time, the file, and its place there.
ORIGIN = ("_modified", "_file", "_place")


def _manifest(table: str) -> str:
    return f"{table}__compacted_files"


def landed_records(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """All records of ``files`` (``path, modified``) of one table as text, with their ``ORIGIN``."""
    rows = lake.read_files(spark, root, [r.path for r in files.select("path").collect()])
    # A file whose fields span lines is read by one task from top to bottom, so this number follows its order.
    placed = rows.withColumn("_place", F.monotonically_increasing_id())
    return placed.join(files.select(F.col("path").alias("_file"), F.col("modified").alias("_modified")), "_file")


def newest_records(records: DataFrame, key: str) -> DataFrame:
    """The newest record of each integer ``key``; records without one are an error.

    Spark keeps the best record per task before it shuffles, so an id that
    every file repeats costs one row per task.
    """
    columns = [c for c in records.columns if c not in ORIGIN]
    newest = records.groupBy(F.col(f"`{key}`").cast("bigint").alias("_id")).agg(F.max(F.struct(*ORIGIN, *(F.col(f"`{c}`") for c in columns))).alias("_row"))
    return newest.select(*(F.col("_row")[c].alias(c) for c in (*columns, *ORIGIN)))


def compact(spark: SparkSession, root: str, listing: DataFrame, store: TableStore) -> list[str]:
    """Merge the files of ``listing`` that are new or were uploaded again into the compacted tables.

    Every table folder becomes one table in ``store`` with its header's
    columns, as text, and ``ORIGIN``; its first column is the id.  A table is
    replaced once its new version is complete; the list of its merged files
    follows, so after a stop in between the same files are merged again, which
    changes nothing.  Returns the names of all compacted tables.
    """
    files = lake.table_files(listing).select("table_name", "path", "modified")
    tables = sorted(r.table_name for r in files.select("table_name").distinct().collect())

    def merge(table: str) -> str:
        pending, done = files.where(F.col("table_name") == table).drop("table_name"), store.read(_manifest(table))
        if done is not None:
            pending = pending.join(done, ["path", "modified"], "left_anti")
        if pending.isEmpty():
            return table
        records, before = landed_records(spark, root, pending), store.read(table)
        if before is not None:
            records = before.unionByName(records)
        store.replace(table, newest_records(records, next(c for c in records.columns if c not in ORIGIN)))
        store.append(_manifest(table), pending)
        return table

    with few_listing_tasks(spark):
        return run_concurrently(merge, tables)


def compacted_records(spark: SparkSession, store: TableStore, tables: list[str]) -> DataFrame:
    """``table_name, id, path, record`` of all compacted ``tables``; ``record`` holds the fields in header order."""
    out = [spark.createDataFrame([], "table_name string, id bigint, path string, record array<string>")]
    for table in tables:
        rows = store.read(table)
        fields = [F.col(f"`{c}`") for c in rows.columns if c not in ORIGIN]
        out.append(rows.select(F.lit(table).alias("table_name"), fields[0].cast("bigint").alias("id"),
                               F.col("_file").alias("path"), F.array(*fields).alias("record")))
    return reduce(DataFrame.unionByName, out)
