import datetime as dt

import pytest
from pyspark.sql import functions as F

from wirestats.functions.dates import iso_to_ntz, parse_ymd, week_start
from wirestats.operators.usage import power_of_two_bucket


def test_power_of_two_buckets_are_exact(spark):
    values = [None, -5, -1, 0, 1, 2, 3, 4, 7, 8, 1000, 2 ** 49 - 1, 2 ** 49, 2 ** 62, 2 ** 63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    for row in df.select("c", power_of_two_bucket(F.col("c")).alias("b")).collect():
        c = row.c
        expected = None if c is None else (-1 if c < 0 else (0 if c == 0 else 1 << (c.bit_length() - 1)))
        assert row.b == expected, c


def test_iso_text_becomes_utc_wall_clock(spark):
    texts = ["2024-03-10T02:10:00.123Z", "2024-03-10T04:10:00+02:00", "2024-03-10T02:10:00", "not a date", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(iso_to_ntz(F.col("t")).alias("ts")).collect()]
    assert got == [dt.datetime(2024, 3, 10, 2, 10, 0, 123000), dt.datetime(2024, 3, 10, 2, 10),
                   dt.datetime(2024, 3, 10, 2, 10), None, None]


def test_week_starts_on_monday(spark):
    days = [dt.date(2024, 3, d) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for row in df.select("d", week_start(F.col("d")).alias("w")).collect():
        assert row.w == row.d - dt.timedelta(days=row.d.weekday())


def test_parse_ymd_rejects_malformed_text():
    assert parse_ymd("20240229") == dt.date(2024, 2, 29)
    for bad in ["2024229", "2024-02-29", "20230229", " 20240229", None]:
        with pytest.raises(ValueError):
            parse_ymd(bad)
