"""Column functions: division rules, calendar buckets and date parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockledger.functions import div0
from stockledger.functions.calendar import as_of_week, months_of_weeks
from stockledger.sources.dates import date_from_text, timestamp_from_text

DIV0_CASES = [(6, 3, 2.0), (6, 0, 0.0), (0, 0, 0.0), (6, None, None), (None, 3, None), (None, 0, None)]


def test_div0_table(spark):
    df = spark.createDataFrame(DIV0_CASES, "a int, b int, expected double")
    for r in df.select(div0(F.col("a"), F.col("b")).alias("q"), "expected").collect():
        assert r.q == r.expected


def test_week_start_is_monday_and_52_weeks_is_364_days(spark):
    df = spark.createDataFrame([("2021-01-04",), ("2024-08-04",), ("2025-01-01",)], "d string").select(
        F.col("d").cast("date").alias("d")
    )
    from stockledger.functions.calendar import week_start, weeks_before

    rows = df.select(week_start("d").alias("w"), weeks_before(week_start("d"), 52).alias("p")).collect()
    assert rows[0].w == dt.date(2021, 1, 4) and rows[0].p == dt.date(2020, 1, 6)
    assert rows[1].w == dt.date(2024, 7, 29)
    assert rows[2].w == dt.date(2024, 12, 30)


def test_as_of_week_and_months():
    assert as_of_week("2024-08-04") == dt.date(2024, 7, 29)
    assert as_of_week(dt.date(2024, 7, 29)) == dt.date(2024, 7, 29)
    assert months_of_weeks([dt.date(2024, 7, 29)]) == [dt.date(2024, 7, 1), dt.date(2024, 8, 1)]


def test_text_dates_are_strict(spark):
    vals = ["2024-02-28", "2024-02-28 10:11:12", "2024-02-30", "2024-1-5", "2024-01-05T00:00:00", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(timestamp_from_text(F.col("s")).alias("t"), date_from_text(F.col("s")).alias("d")).collect()
    assert rows[0].t == dt.datetime(2024, 2, 28) and rows[0].d == dt.date(2024, 2, 28)
    assert rows[1].t == dt.datetime(2024, 2, 28, 10, 11, 12) and rows[1].d is None
    assert all(r.t is None and r.d is None for r in rows[2:])


def test_scan_fails_on_bad_date_text(spark):
    from stockledger.sources import typed_stock

    raw = spark.createDataFrame([("b", 1, "2024-13-01", None)], "brand string, sku bigint, reporting_date string, quantity decimal(12,2)")
    with pytest.raises(Exception, match="unparsable reporting_date"):
        typed_stock(raw, 2).collect()


def test_scan_requires_columns(spark):
    from stockledger.sources import typed_cost

    raw = spark.createDataFrame([(1, "2024-01-01")], "sku bigint, month_start_date string")
    with pytest.raises(ValueError, match="cost"):
        typed_cost(raw, 1)
