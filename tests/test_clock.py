import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.clock import epoch_micros, from_epoch_micros, hour_start, micros_between, run_index


def test_ntz_arithmetic_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    values = ["2024-03-10 02:30:00.123456", "2024-11-03 01:30:00.000001", "2021-01-02 06:00:00"]
    try:
        for zone in ("UTC", "America/Los_Angeles", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(v,) for v in values], "s string").select(
                F.col("s").cast("timestamp_ntz").alias("t"))
            rows = df.select(F.col("t").cast("string").alias("t"),
                             from_epoch_micros(epoch_micros(F.col("t"))).cast("string").alias("back"),
                             hour_start(F.col("t")).cast("string").alias("hour"),
                             epoch_micros(F.col("t")).alias("us")).collect()
            for r, v in zip(rows, values):
                assert r.back == r.t
                assert r.hour == v[:13] + ":00:00"
                want = dt.datetime.fromisoformat(v) - dt.datetime(1970, 1, 1)
                assert r.us == want // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_run_index_boundaries(spark):
    first = dt.datetime(2024, 1, 2, 6, 0, 0)
    vals = [None, "2024-01-01 00:00:00", "2024-01-02 06:00:00", "2024-01-02 06:00:00.000001",
            "2024-01-03 06:00:00", "2024-01-04 06:00:01"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(run_index(F.col("t"), first, 3)).collect()]
    assert got == [0, 0, 0, 1, 1, None]
    one_day = df.select(micros_between(F.lit("2024-01-01").cast("timestamp_ntz"),
                                       F.lit("2024-01-02").cast("timestamp_ntz"))).first()[0]
    assert one_day == 86_400_000_000
