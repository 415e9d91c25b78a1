"""Approximate and distributed operators against brute-force answers."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stockledger import jobs
from stockledger.operators.ranking import running_sum
from stockledger.sources import read_sources, scan_weekly_stock


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_skus_bounds(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = {(r.source, r.sku): r for r in jobs.approx_heavy_skus_job(spark, base).collect()}
    stock = scan_weekly_stock(read_sources(spark, base))
    totals = {r.source: r.n for r in stock.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    exact = stock.where(F.col("sku").isNotNull()).groupBy("source", "sku").agg(F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        share = r.n / totals[r.source]
        if share >= 0.011:
            assert (r.source, r.sku) in got
        if share < 0.009:
            assert (r.source, r.sku) not in got
    exact_n = {(r.source, r.sku): r.n for r in exact}
    for key, row in got.items():
        assert abs(row.est_rows - exact_n[key]) <= 0.001 * totals[key[0]]
        assert row.est_share == pytest.approx(row.est_rows / totals[key[0]])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_sku_counts_within_bounds(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    exact = {(r.brand, r.reporting_week): r.sku_count for r in jobs.brand_sku_count_by_week_job(spark, base).collect()}
    approx = {(r.brand, r.reporting_week): r.approx_sku_count for r in jobs.approx_sku_count_by_brand_week_job(spark, base).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        if n <= 20:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    lines = jobs.sku_valuation_job(spark, base).where(
        (F.col("reporting_week") == F.lit("2026-03-30").cast("date")) & F.col("stock_value").isNotNull()
    )
    values = {}
    for r in lines.select("brand", "stock_value").collect():
        values.setdefault(r.brand, []).append(float(r.stock_value))
    rows = jobs.approx_stock_value_quantiles_job(spark, base).collect()
    assert {r.brand for r in rows} == set(values)
    for r in rows:
        v = sorted(values[r.brand])
        n = len(v)
        assert r.lines == n
        tol = max(1, 0.01 * n)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in v if x < est) + 1
            hi = sum(1 for x in v if x <= est)
            assert est in v
            assert lo - tol <= q * n <= hi + tol, (r.brand, q)


def test_running_sum_matches_window(spark):
    rnd = random.Random(5)
    # Made-up groups of very different sizes, one of them NULL, with ties.
    rows = [(g, rnd.randint(0, 40), i) for i in range(3000) for g in [rnd.choice(["a", "a", "a", "b", None, "c"])]]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = running_sum(df, "g", order, "v", "cum", partitions=7)
    w = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(map(tuple, got.select("g", "v", "k", "cum").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "v", "k", "cum").collect()), key=repr
    )


def test_forecast_and_decomposition_identities(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    dec = jobs.value_change_decomposition_job(spark, base).collect()
    assert dec
    for r in dec:
        assert r.quantity_effect + r.cost_effect == pytest.approx(r.value_change, rel=1e-9, abs=1e-6)
        py = float(r.inventory_py_value or 0)
        pw = float(r.inventory_pw_value or 0)
        assert r.value_change == pytest.approx(pw - py, rel=1e-9, abs=1e-6)
    fc = jobs.brand_value_forecast_job(spark, base)
    weekly = jobs.weekly_brand_valuation_job(spark, base)
    brands = {r.brand for r in weekly.where(F.col("inventory_value").isNotNull()).select("brand").distinct().collect()}
    got = fc.collect()
    assert {r.brand for r in got} == brands
    assert all(r.horizon in (1, 2, 3, 4) and r.forecast_value is not None for r in got)
