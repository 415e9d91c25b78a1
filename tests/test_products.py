"""Product brands and stock ages on cases worked out by hand."""

import datetime as dt
from decimal import Decimal

from stockledger.operators.products import product_brands, stock_aging

STOCK = "source int, brand string, sku long, reporting_date timestamp_ntz, quantity decimal(12,2), loaded_at timestamp_ntz"
COST = "source int, sku long, month_start_date date, cost decimal(12,2), loaded_at timestamp_ntz"


def test_a_product_takes_the_brand_of_most_rows_in_its_usual_spelling(spark):
    day = dt.datetime(2026, 3, 2)
    named = [("Acme", 1), ("Acme", 1), ("ACME ", 1), ("Bolt", 1), ("Bolt", 2), (None, 2), (None, 3)]
    stock = spark.createDataFrame([(1, b, sku, day, Decimal(1), day) for b, sku in named], STOCK)
    got = {r.sku: (r.brand, r.stock_rows, r.repaired_rows) for r in product_brands(stock).collect()}
    assert got == {1: ("Acme", 4, 2), 2: ("Bolt", 2, 1), 3: (None, 1, 0)}


def test_brand_keys_are_worked_out_once_per_spelling(spark, tmp_path):
    path, day = str(tmp_path / "stock"), dt.datetime(2026, 3, 2)
    named = [("Acme", 1), ("Acme", 1), (" acme", 1), (" acme", None), (" acme", None), ("", 2), (None, 2), (None, None)]
    spark.createDataFrame([(1, b, sku, day, None, day) for b, sku in named], STOCK).write.parquet(path)
    products = product_brands(spark.read.parquet(path))
    plan = products._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (key,) = [i for i, line in enumerate(plan) if "ArrowEvalPython" in line]
    assert "Aggregate" in plan[key + 1]
    assert sum("Relation" in line for line in plan) == 2
    # The usual spelling counts rows without a product too; an empty brand is a name, a missing one is not.
    assert {tuple(r) for r in products.collect()} == {(1, 1, "acme", " acme", 3, 2), (1, 2, "", "", 2, 1)}


def test_stock_leaves_in_the_order_it_came(spark):
    """10 received, 6 sold, 5 received, 2 sold: of the 7 left, 5 are of the second receipt."""
    counts = [(2, 10), (9, 4), (16, 9), (30, 7)]
    rows = [(1, "Acme", 1, dt.datetime(2026, 3, d), Decimal(q), dt.datetime(2026, 3, d)) for d, q in counts]
    cost = spark.createDataFrame([(1, 1, dt.date(2026, 3, 1), Decimal(3), dt.datetime(2026, 3, 1))], COST)
    got = stock_aging(spark.createDataFrame(rows, STOCK), cost, "2026-04-01").collect()
    assert {(r.received_week.day, r.age_weeks, r.units, r.stock_value) for r in got} == {(16, 2, 5, 15), (2, 4, 2, 6)}
