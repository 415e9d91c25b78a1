"""The growth report's rules on the hand-made fixture."""

import pytest

from stockledger.operators import growth
from stockledger.sources import scan_product_cost, scan_weekly_stock
from tests.fixtures import fixture_sources

D = None  # NULL in the expected tables

EXPECTED = {
    "2024-07-31": {
        ("plain", False): (100, 150, 0.5),
        ("edges", False): (20, 15, -0.25),
        ("dupes", False): (10, 24, 1.4),
        ("fanout", False): (20, 50, 1.5),
        ("scoped", False): (100, 80, -0.2),
        ("new", False): (D, 40, D),
        ("zero", False): (0, 30, 0.0),
        ("nullqty", False): (50, D, D),
        (None, False): (D, 1, D),
        ("Total", True): (300, 390, 0.3),
    },
    "2025-01-01": {
        ("newyear", False): (10, 20, 1.0),
        ("Total", True): (10, 20, 1.0),
    },
    "2024-01-02": {
        ("newyear", False): (D, 10, D),
        ("Total", True): (D, 10, D),
    },
    "2030-01-01": {},
}


@pytest.fixture(scope="module")
def tables(spark):
    src = fixture_sources(spark)
    return scan_weekly_stock(src), scan_product_cost(src)


def _num(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("as_of", sorted(EXPECTED))
def test_growth_summary_matches_hand_results(tables, as_of):
    stock, cost = tables
    rows = growth.growth_summary(stock, cost, as_of, 52).collect()
    got = {
        (r.brand, r.is_total): (_num(r.inventory_py_value), _num(r.inventory_pw_value), r.pw_py_percent)
        for r in rows
    }
    assert len(rows) == len(got)
    exp = EXPECTED[as_of]
    assert set(got) == set(exp)
    for key, (py, pw, g) in exp.items():
        gpy, gpw, gg = got[key]
        assert gpy == _num(py), key
        assert gpw == _num(pw), key
        if g is None:
            assert gg is None, key
        else:
            assert gg == pytest.approx(g, abs=1e-12), key


def test_stock_growth_has_report_columns(tables):
    stock, cost = tables
    df = growth.stock_growth(stock, cost, "2024-07-31", 52)
    assert df.columns == ["brand", "Stock Growth"]
    total = [r for r in df.collect() if r.brand == "Total"]
    assert len(total) == 1 and total[0]["Stock Growth"] == pytest.approx(0.3)


def test_real_brand_named_total_gives_second_row(spark, tables):
    stock, cost = tables
    extra = spark.createDataFrame(
        [(1, "Total", "A1", None, None, None)], stock.schema
    ).selectExpr("source", "brand", "sku", "TIMESTAMP_NTZ'2024-07-30 00:00:00' AS reporting_date",
                 "CAST(2 AS DECIMAL(12,2)) AS quantity", "loaded_at")
    rows = growth.growth_summary(stock.unionByName(extra), cost, "2024-07-31", 52).collect()
    labels = sorted((r.brand, r.is_total) for r in rows if r.brand == "Total")
    assert labels == [("Total", False), ("Total", True)]


def test_any_day_of_week_selects_same_report(tables):
    stock, cost = tables
    a = growth.growth_summary(stock, cost, "2024-07-29", 52).collect()
    b = growth.growth_summary(stock, cost, "2024-08-04", 52).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_duplicated_input_does_not_change_report(tables):
    stock, cost = tables
    a = growth.growth_summary(stock, cost, "2024-07-31", 52).collect()
    b = growth.growth_summary(stock.unionByName(stock), cost.unionByName(cost), "2024-07-31", 52).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_rounded_report_rounds_values(tables):
    stock, cost = tables
    rows = {r.brand: r for r in growth.rounded_report(stock, cost, "2024-07-31", 52).collect() if r.brand}
    assert float(rows["plain"]["On Current Week"]) == 150.0
    assert float(rows["edges"]["p/Y this week"]) == 20.0


def _growth_by_brand(rows):
    return {(r.brand, r.is_total): r.pw_py_percent for r in rows}


def test_growth_ignores_source_order_and_cost_scale(spark):
    from stockledger.sources import scan_product_cost as spc
    from stockledger.sources import scan_weekly_stock as sws
    from pyspark.sql import functions as F

    src = fixture_sources(spark)
    base = growth.growth_summary(sws(src), spc(src), "2024-07-31").collect()
    flipped = list(reversed(src))
    swapped = growth.growth_summary(sws(flipped), spc(flipped), "2024-07-31").collect()
    assert sorted(map(tuple, base), key=repr) == sorted(map(tuple, swapped), key=repr)
    scaled_cost = spc(src).withColumn("cost", (F.col("cost") * 3).cast("decimal(12,2)"))
    scaled = growth.growth_summary(sws(src), scaled_cost, "2024-07-31").collect()
    a, b = _growth_by_brand(base), _growth_by_brand(scaled)
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], abs=1e-12)


def test_growth_ignores_stock_outside_both_weeks(spark, tables):
    stock, cost = tables
    extra = spark.createDataFrame(
        [(1, "plain", "A1", None, None, None), (2, "other", "Z9", None, None, None)], stock.schema
    ).selectExpr("source", "brand", "sku", "TIMESTAMP_NTZ'2024-08-06 00:00:00' AS reporting_date",
                 "CAST(7 AS DECIMAL(12,2)) AS quantity", "loaded_at")
    a = growth.growth_summary(stock, cost, "2024-07-31").collect()
    b = growth.growth_summary(stock.unionByName(extra), cost, "2024-07-31").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_default_report_date_is_today(tables):
    import datetime as dt

    from stockledger.functions.calendar import as_of_week

    stock, cost = tables
    today = dt.date.today()
    assert as_of_week(None) == today - dt.timedelta(days=today.weekday())
    # The fixture has no stock in the current week, so today's report is empty.
    assert growth.growth_summary(stock, cost).count() == 0
