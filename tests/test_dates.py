"""Report-time date rules at their boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lendspark.functions import dates


def test_loan_age_boundary(spark):
    as_of = dt.datetime(2024, 5, 1, 9, 30)
    df = spark.createDataFrame([(dt.date(2024, 4, 1),), (dt.date(2024, 3, 31),), (dt.date(2024, 6, 1),)], "d date")
    rows = df.select("d", dates.days_since("d", as_of).alias("age"), dates.older_than("d", as_of, 30).alias("old")).collect()
    got = {r.d: (r.age, r.old) for r in rows}
    assert got == {dt.date(2024, 4, 1): (30, False), dt.date(2024, 3, 31): (31, True), dt.date(2024, 6, 1): (-31, False)}


def test_month_boundaries(spark):
    pairs = [(dt.date(2024, 1, 31), dt.date(2024, 2, 1), 1), (dt.date(2023, 12, 31), dt.date(2024, 1, 1), 1),
             (dt.date(2024, 1, 1), dt.date(2024, 1, 31), 0), (dt.date(2023, 10, 15), dt.date(2024, 5, 1), 7)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a date, b date")
    got = [r.m for r in df.select(dates.month_boundaries(F.col("a"), F.col("b")).alias("m")).collect()]
    assert got == [m for _, _, m in pairs]
    as_of = dt.datetime(2024, 5, 1)
    days = spark.createDataFrame([(dt.date(2023, 10, 1),), (dt.date(2023, 9, 30),), (dt.date(2025, 1, 1),)], "d date")
    kept = {r.d for r in days.where(dates.within_months("d", as_of, 7)).collect()}
    assert kept == {dt.date(2023, 10, 1), dt.date(2025, 1, 1)}
