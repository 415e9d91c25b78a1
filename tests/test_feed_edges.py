"""Edges of the feeds: part-seconds, stray line breaks, late costs, stopped merges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.functions.calendar import as_of_week
from stockledger.operators.quality import late_snapshots
from stockledger.operators.sketches import heavy_keys
from stockledger.operators.timeseries import linear_forecast
from stockledger.plans import merge
from stockledger.sources.dates import date_from_text, timestamp_from_text
from stockledger.streaming.stock_stream import landing_glob, read_brand_week_values, stream_brand_week_value

STOCK = "brand string, sku long, reporting_date timestamp_ntz, quantity decimal(12,2), loaded_at timestamp_ntz"
COST = "sku long, month_start_date date, cost decimal(12,2), loaded_at timestamp_ntz"


def test_late_by_half_a_second(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(1, "b", 1, day, 1, day + dt.timedelta(days=7)), (1, "b", 2, day, 1, day + dt.timedelta(days=7, milliseconds=500))]
    stock = spark.createDataFrame(rows, "source int, brand string, sku long, reporting_date timestamp_ntz, quantity int, loaded_at timestamp_ntz")
    assert [(r.sku, r.delay_days) for r in late_snapshots(stock).collect()] == [(2, 7)]


def test_dates_with_a_final_line_break_are_no_dates(spark):
    df = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "t string")
    got = df.select(date_from_text(F.col("t")).alias("d"), timestamp_from_text(F.col("t")).alias("ts")).collect()
    assert got[0].d is None and got[0].ts is None and got[1].d == dt.date(2024, 1, 5)


def test_default_week_follows_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z, hours in (("Pacific/Kiritimati", 14), ("Etc/GMT+12", -12)):
            spark.conf.set("spark.sql.session.timeZone", z)
            day = (dt.datetime.now(dt.UTC) + dt.timedelta(hours=hours)).date()
            assert as_of_week(None) == day - dt.timedelta(days=day.weekday())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_heavy_keys_of_a_small_source_beside_a_large_one(spark):
    small = spark.range(2000).select(F.lit(1).alias("source"), F.when(F.col("id") < 40, 7).otherwise(F.col("id") + 1000).alias("sku"))
    large = spark.range(300_000).select(F.lit(2).alias("source"), F.col("id").alias("sku"))
    assert [tuple(r) for r in heavy_keys(small.union(large), "source", "sku").collect()] == [(1, 7, 40, 0.02)]


def test_forecast_by_hand(spark):
    monday = dt.date(2024, 1, 1)
    rows = [("b", monday + dt.timedelta(weeks=i), 100.0 + 5 * i) for i in range(60)] + [("one", monday, 9.0)]
    weekly = spark.createDataFrame(rows, "brand string, reporting_week date, inventory_value double")
    got = {(r.brand, r.horizon): r for r in linear_forecast(weekly).collect()}
    assert got["b", 1].forecast_value == pytest.approx(400) and got["b", 4].forecast_value == pytest.approx(415)
    assert got["b", 1].forecast_week == monday + dt.timedelta(weeks=60) and got["b", 1].history_points == 60
    assert got["one", 2].forecast_value == 9.0


def test_brand_week_stream_prices_stock_that_landed_before_its_cost(spark, tmp_path):
    stock, cost = str(tmp_path / "stock"), str(tmp_path / "cost")
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")

    def land(day, quantity):
        spark.createDataFrame([("b", 1, day, Decimal(quantity), day)], STOCK).write.mode("append").parquet(stock)

    def run():
        stream_brand_week_value(spark, {1: stock}, {1: cost}, table, progress)
        return {r.reporting_week: float(r.inventory_value) for r in read_brand_week_values(spark, table).collect()}

    spark.createDataFrame([], COST).write.parquet(cost)
    # A folder beside the landing folder is not read.
    spark.createDataFrame([("x", 1, dt.datetime(2024, 1, 1), Decimal(9), dt.datetime(2024, 1, 1))], STOCK).write.parquet(stock + "_old")
    land(dt.datetime(2024, 1, 2), 3)
    assert run() == {}
    spark.createDataFrame([(1, dt.date(2024, 1, 1), Decimal(5), dt.datetime(2024, 2, 9))], COST).write.mode("append").parquet(cost)
    assert run() == {dt.date(2024, 1, 1): 15.0}
    land(dt.datetime(2024, 1, 9), 2)
    assert run() == {dt.date(2024, 1, 1): 15.0, dt.date(2024, 1, 8): 10.0}
    assert landing_glob("/a/stock/") == "/a/stoc[k]"


def test_merge_finishes_a_batch_left_staged(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "merged")
    columns = "source int, sku long, cost int, cost_month date, loaded_at timestamp_ntz"
    batches = {n: spark.createDataFrame([(1, 1, 5, dt.date(2024, 1, 1), dt.datetime(2024, 1, d))], columns) for n, d in (("a", 1), ("b", 2))}
    publish = merge._publish

    def swap_without_record(spark, path, spec, batch_id):
        merge.overwrite_partitions(spark.read.parquet(f"{path}/_staging"), f"{path}/data", [spec.partition])
        raise RuntimeError("stopped")

    spec = merge.MergeSpec(keys=("source", "sku", "cost"), partition="cost_month", aggregates={"copies": ("count", None)})
    monkeypatch.setattr(merge, "_publish", swap_without_record)
    with pytest.raises(RuntimeError):
        merge.merge_batch(spark, table, spec, batches["a"], "a")
    monkeypatch.setattr(merge, "_publish", publish)
    for name in ("b", "a", "b"):
        merge.merge_batch(spark, table, spec, batches[name], name)
    assert [r.copies for r in merge.read_merged(spark, table).collect()] == [2]
