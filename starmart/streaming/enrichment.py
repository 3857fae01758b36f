"""Complete streamed sales with their customer's name and country.

Sales and customers arrive as two streams in order of their load times.  A sale
is released at the later of its own load time and that of its customer's first
row, with the customer as known at that time.  Until then it waits, in a stored
table, however long that takes.

One query reads both streams.  A micro-batch may be ahead in one of them, so it
releases only what lies before the load time that both have passed; the rest
waits for the next one.  That makes the result the same for any batching.  Each
micro-batch writes what it releases and what still waits in a single commit, and
reads what its predecessors committed, so a stop at any time neither loses nor
repeats a sale.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import skew_safe_join
from starmart.operators.views import RAW_LOAD_TIME
from starmart.storage import list_dir, path_exists
from starmart.streaming.common import run
from starmart.streaming.sales import read_stream

SALE = ("sales_id", "customer_id", RAW_LOAD_TIME)
CUSTOMER = ("customer_id", RAW_LOAD_TIME, "customer_name", "country")
RESULT = (*SALE, "released_at", "customer_name", "country")
SEEN = ("sales_until", "customers_until")


def committed(spark: SparkSession, path: str) -> dict[tuple[int, int], str]:
    """The complete folders below ``path`` by micro-batch and step (0: the batch itself, 1: the end of a run)."""
    found = {}
    for name, is_dir in sorted(list_dir(spark, path)):
        if is_dir and name.startswith("epoch-") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            _, epoch, step, _ = name.split("-")
            found.setdefault((int(epoch), int(step)), f"{path}/{name}")
    return found


def commit(rows: DataFrame, path: str, epoch: int, step: int = 0) -> None:
    """Write ``rows`` as a new folder; an attempt that fails half-way is never read."""
    rows.write.parquet(f"{path}/epoch-{epoch:012d}-{step}-{uuid.uuid4().hex[:8]}")


def with_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``sales`` with ``released_at, customer_name, country``; all null while the customer is unknown.

    Of a customer's rows loaded by the release, the newest counts; ties go to
    the greatest name, then the greatest country, nulls lowest.
    """
    version = F.struct(F.col(RAW_LOAD_TIME).alias("loaded"), F.col("customer_name").alias("name"), F.col("country").alias("country"))
    known = customers.groupBy(F.col("customer_id").alias("_id")).agg(F.min(RAW_LOAD_TIME).alias("_first"), F.collect_set(version).alias("_versions"))
    # ``greatest`` skips the null load time of a sale, which counts as the earliest.
    released = F.when(F.col("_first").isNotNull(), F.greatest(RAW_LOAD_TIME, "_first"))
    joined = skew_safe_join(sales.select(*SALE), known, "customer_id", "_id", "left").withColumn("released_at", released)
    current = joined.withColumn("_now", F.array_max(F.filter("_versions", lambda v: v["loaded"] <= F.col("released_at"))))
    return current.select(*SALE, "released_at", F.col("_now.name").alias("customer_name"), F.col("_now.country").alias("country"))


def release_each_batch(state_dir: str):
    """A ``foreachBatch`` function that stores a micro-batch's customers, then the sales it releases and those that wait."""
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        done = committed(spark, f"{state_dir}/sales")
        if (epoch, 0) in done:
            return
        batch = batch.persist()
        sale = F.col("is_sale")
        commit(batch.where(~sale).select(*CUSTOMER), f"{state_dir}/customers", epoch)
        seen = batch.agg(F.max(F.when(sale, F.col(RAW_LOAD_TIME))).alias(SEEN[0]), F.max(F.when(~sale, F.col(RAW_LOAD_TIME))).alias(SEEN[1]))
        before = committed(spark, f"{state_dir}/seen")
        if epoch and (epoch - 1, 0) in before:
            seen = seen.unionByName(spark.read.parquet(before[epoch - 1, 0])).agg(*(F.max(c).alias(c) for c in SEEN))
        if (epoch, 0) not in before:
            commit(seen, f"{state_dir}/seen", epoch)
        both = [t for t in seen.first()]
        # A sale without a customer's id can never be completed.
        sales = batch.where(sale & F.col("customer_id").isNotNull()).select(*SALE)
        if done:
            sales = sales.unionByName(waiting(spark, done[max(done)]))
        customers = spark.read.parquet(*committed(spark, f"{state_dir}/customers").values())
        late = F.lit(True) if None in both else F.coalesce(F.col("released_at") >= F.lit(min(both)), F.lit(True))
        commit(with_customer(sales, customers).withColumn("waits", late), f"{state_dir}/sales", epoch)
        batch.unpersist()
    return write


def waiting(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).where("waits").select(*SALE)


def release_rest(spark: SparkSession, state_dir: str) -> None:
    """Release the sales whose customer is known, once everything delivered so far has been read.

    What is delivered later was loaded later, so it can't change them.
    """
    done = committed(spark, f"{state_dir}/sales")
    if not done:
        return
    last = max(done)
    customers = spark.read.parquet(*committed(spark, f"{state_dir}/customers").values())
    rest = with_customer(waiting(spark, done[last]), customers).withColumn("waits", F.col("released_at").isNull())
    if last[1] == 0 and not rest.where("NOT waits").isEmpty():
        commit(rest, f"{state_dir}/sales", last[0], 1)


def run_sales_with_customer(spark: SparkSession, sales_dir: str, sales_schema: T.StructType, customers_dir: str,
                            customers_schema: T.StructType, state_dir: str, max_files_per_trigger: int | None = None,
                            max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the stream over all delivered files; return every sale released so far.

    With ``max_batches`` it stops after so many micro-batches, and the sales
    that were read ahead of the other stream wait for the next run.
    """
    sales = read_stream(spark, sales_dir, sales_schema, max_files_per_trigger).select(
        F.lit(True).alias("is_sale"), *SALE, F.lit(None).cast("string").alias("customer_name"), F.lit(None).cast("string").alias("country"))
    customers = read_stream(spark, customers_dir, customers_schema, max_files_per_trigger).select(
        F.lit(False).alias("is_sale"), F.lit(None).cast("bigint").alias("sales_id"), *CUSTOMER)
    writer = sales.unionByName(customers).writeStream.foreachBatch(release_each_batch(state_dir)).option(
        "checkpointLocation", f"{state_dir}/checkpoint")
    run(writer, max_batches)
    if max_batches is None:
        release_rest(spark, state_dir)
    done = committed(spark, f"{state_dir}/sales")
    if not done:
        return with_customer(spark.createDataFrame([], sales_schema), spark.createDataFrame([], customers_schema))
    return spark.read.parquet(*done.values()).where("NOT waits").select(*RESULT)
