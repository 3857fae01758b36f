from pyspark.sql import functions as F

from starmart.operators.joins import frequent_keys, skew_safe_join


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_salted_join_equals_plain_join_on_a_hot_key(spark):
    # Customer 1 holds a third of the rows; customer 9 has no dimension row; one key is null.
    big = spark.range(0, 3000).select(F.col("id").alias("sale"),
                                      F.when(F.col("id") % 3 == 0, 1).when(F.col("id") == 5, None)
                                      .otherwise(F.col("id") % 50 + 2).cast("bigint").alias("cust"))
    big = big.unionByName(spark.createDataFrame([(99999, 9)], "sale bigint, cust bigint"))
    small = spark.createDataFrame([(k, f"c{k}") for k in range(1, 60) if k != 9] + [(1, "again")],
                                  "k bigint, name string")
    assert 1 in frequent_keys(big, "cust", 0.1)
    for how in ("inner", "left"):
        salted = skew_safe_join(big, small, "cust", "k", how, fanout=8)
        plain = big.join(small, F.col("cust") == F.col("k"), how)
        assert _rows(salted) == _rows(plain)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spread = (skew_safe_join(big, small, "cust", "k", fanout=8, hot=[1])
                  .where("cust = 1").select(F.spark_partition_id()).distinct().count())
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert spread > 1
