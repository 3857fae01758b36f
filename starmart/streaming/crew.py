"""Per-craft crew counts maintained as feed payloads arrive.

Exact distinct counts are not available as streaming aggregates, so each
count is its own streaming query of deduplication followed by a grouped
count: records over first copies of each feed, people over distinct (craft,
person) pairs and feeds over distinct (craft, feed) pairs.  Each query's
complete result is written as a new table version per micro-batch; the final
report joins the three small per-craft tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import name_key, trim_lower
from starmart.operators.records import expand_records
from starmart.storage import TableStore
from starmart.streaming.common import replace_each_batch, run_all
from starmart.streaming.sales import read_stream


def _usable(df: DataFrame) -> DataFrame:
    return expand_records(df).where(~F.col("fallback"))


def _same_craft(a: DataFrame, b: DataFrame):
    return a["craft_key"].eqNullSafe(b["craft_key"])


def crew_count_streams(feeds: DataFrame) -> dict[str, DataFrame]:
    """The three streaming aggregates: records, people and feeds per craft key."""
    records = (_usable(feeds.dropDuplicates(["feed_id"]))
               .groupBy(trim_lower("craft").alias("craft_key")).agg(F.count("*").alias("records")))
    pairs = _usable(feeds).select(trim_lower("craft").alias("craft_key"), "feed_id",
                                 name_key("name").alias("person"))
    people = (pairs.where(F.col("person").isNotNull()).select("craft_key", "person")
              .dropDuplicates(["craft_key", "person"]).groupBy("craft_key").agg(F.count("*").alias("people")))
    feeds_per_craft = (pairs.select("craft_key", "feed_id").dropDuplicates(["craft_key", "feed_id"])
                       .groupBy("craft_key").agg(F.count("*").alias("feeds")))
    return {"records": records, "people": people, "feeds": feeds_per_craft}


def crew_count_report(store: TableStore) -> DataFrame:
    """Join the three per-craft tables (a few rows each) into the report."""
    r, p, f = store.read("records"), store.read("people"), store.read("feeds")
    return (r.join(p, _same_craft(r, p), "left").join(f, _same_craft(r, f), "left")
            .select(r["craft_key"], "records", F.coalesce(p["people"], F.lit(0)).alias("people"),
                    F.coalesce(f["feeds"], F.lit(0)).alias("feeds")))


def run_crew_counts(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str,
                    max_files_per_trigger: int | None = None, max_batches: int | None = None) -> DataFrame:
    store = TableStore(spark, f"{state_dir}/tables")
    writers = []
    for name, agg in crew_count_streams(read_stream(spark, source_dir, schema, max_files_per_trigger)).items():
        writers.append(agg.writeStream.outputMode("complete")
                       .foreachBatch(replace_each_batch(store, name))
                       .option("checkpointLocation", f"{state_dir}/checkpoints/{name}"))
    run_all(writers, max_batches)
    return crew_count_report(store)
