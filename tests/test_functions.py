import datetime as dt

from pyspark.sql import functions as F

from lectern.functions import (
    NULL_KEY_TOKEN,
    calendar_key,
    minute_boundaries,
    month_start,
    packed_key,
    ratio,
    round2,
    surrogate_key,
    unpacked_key,
)
from lectern.plans import models


def test_minute_boundaries_count_crossings(spark):
    t = dt.datetime(2024, 1, 1, 10, 0, 59)
    rows = [(t, t + dt.timedelta(seconds=2)), (t, t), (t + dt.timedelta(minutes=5), t),
            (t, None), (dt.datetime(2024, 1, 1, 23, 59, 30), dt.datetime(2024, 1, 2, 0, 0, 30))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(minute_boundaries("s", "e")).collect()]
    assert got == [1, 0, -5, None, 1]




def test_rates_round_like_the_quotient(spark):
    df = spark.createDataFrame([(23, 40), (57, 100), (1, 0)], "k long, n long")
    got = [r[0] for r in df.select(round2(ratio("k", "n"))).collect()]
    assert got[:2] == [0.57, 0.57] and got[2] is None
    v = df.select((round2(ratio("k", "n")) * F.lit(100.0)).alias("v")).collect()[1][0]
    assert v in (56.99999999999999, 57.0)


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("abc", dt.date(2024, 1, 2)), (None, dt.date(2024, 1, 2))],
                               "a string, d date")
    got = df.select(surrogate_key("a"), surrogate_key("a", "d")).collect()
    import hashlib
    assert got[0][0] == hashlib.md5(b"abc").hexdigest()
    assert got[0][1] == hashlib.md5(b"abc-2024-01-02").hexdigest()
    assert got[1][0] is None
    assert got[1][1] == hashlib.md5(f"{NULL_KEY_TOKEN}-2024-01-02".encode()).hexdigest()


def test_calendar_and_month(spark):
    df = spark.createDataFrame([(dt.datetime(2031, 1, 1, 5),), (dt.datetime(2024, 2, 29, 23),),
                                (dt.datetime(2018, 12, 31, 23, 59),)], "t timestamp_ntz")
    got = df.select(calendar_key("t"), month_start("t")).collect()
    assert got[0][0] is None and got[2][0] is None
    assert got[1][0] == dt.datetime(2024, 2, 29) and got[1][1] == dt.date(2024, 2, 1)


def test_calendar_days(spark):
    cal = models.dim_date(spark)
    assert cal.count() == 4383
    r = cal.where(F.col("full_date") == "2021-01-03").collect()[0]
    assert (r.day_of_week_num, r.week_num, r.year, r.is_weekday) == (0, 53, 2021, False)
    r = cal.where(F.col("full_date") == "2024-01-01").collect()[0]
    assert (r.day_of_week_num, r.is_weekday, r.quarter_num) == (1, True, 1)


def test_packed_keys_come_back_in_half_the_length(spark):
    df = spark.createDataFrame([("USR1",), ("",), (None,)], "id string").select(surrogate_key("id").alias("k"))
    packed = df.select("k", packed_key("k").alias("p")).select("k", "p", unpacked_key("p").alias("back")).collect()
    assert [r.back for r in packed] == [r.k for r in packed] and packed[2].k is None
    assert [len(r.p) for r in packed[:2]] == [16, 16]
