"""From the reported growth to the growth of corrected stock, one correction at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.operators import growth
from stockledger.operators.positions import weekly_stock_positions


def growth_bridge(
    stock: DataFrame, cost: DataFrame, brands: DataFrame, as_of=None, weeks_back: int = 52, compared: DataFrame | None = None
) -> DataFrame:
    """Five growth reports, each with one more flaw of the first one corrected.

    1 'reported' is the growth summary. 2 'brands' gives every product the one
    brand that ``brands(source, sku, brand)`` names. 3 'counts' values the
    latest count and cost instead of all. 4 'positions' also counts products
    whose last count is a few weeks old. 5 'all_brands' keeps brands that only
    the prior week had. What a step changes is the price of its flaw. The
    first three steps need the two weeks' stock alone, from a stored table if
    ``compared`` gives one. Returns
    ``step, correction, brand, is_total, inventory_py_value,
    inventory_pw_value, growth``.
    """
    current, prior = growth.report_weeks(as_of, weeks_back)
    compared = stock if compared is None else compared
    named = compared.drop("brand").join(brands.select("source", "sku", "brand"), ["source", "sku"], "left")
    positions = weekly_stock_positions(stock, cost, brands).where(F.col("reporting_week").isin(current, prior) & F.col("stock_value").isNotNull())
    reports = {
        "reported": growth.growth_summary(compared, cost, as_of, weeks_back),
        "brands": growth.growth_summary(named, cost, as_of, weeks_back),
        "counts": growth.latest_snapshot_growth(named, cost, as_of, weeks_back),
        "positions": growth.with_total(growth.per_brand_periods(positions, current, prior)),
        "all_brands": growth.with_total(growth.all_brand_periods(positions, current, prior)),
    }
    rows = [
        report.select(
            F.lit(step).alias("step"), F.lit(name).alias("correction"), "brand", "is_total", "inventory_py_value", "inventory_pw_value", F.col("pw_py_percent").alias("growth")
        )
        for step, (name, report) in enumerate(reports.items(), 1)
    ]
    return reduce(DataFrame.union, rows)
