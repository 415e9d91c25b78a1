"""Valuation lines and inventory value per brand and week.

A valuation line is a distinct ``(brand, sku, available_stock, reporting_week,
prod_cost, year)`` among costed snapshots of all sources; its value is
``available_stock * prod_cost``. Equal lines count once even when they come
from different days, cost rows or sources; lines that differ in quantity or
cost are all added. There is no "latest count" or "latest cost" selection:
this keeps the report's established numbers (see ``latest_snapshot_growth``
for the variant that resolves restatements).

Costs are de-duplicated on ``(source, sku, month, cost)`` before the join.
That cannot change the set of lines and keeps replayed cost rows from
multiplying the join output. The distinct on lines and the sum per brand and
week are hash aggregations with a map-side partial step, so a SKU counted many
times a day collapses before any row is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import (
    day_of,
    month_ranges,
    months_of_weeks,
    week_start,
    weeks_filter,
)
from stockledger.operators.costing import JOIN_KEYS, keyed_cost, keyed_stock

LINE_COLUMNS = ["brand", "sku", "available_stock", "reporting_week", "prod_cost", "year"]
VALUE_TYPE = "decimal(35,4)"


def limited_to_weeks(stock: DataFrame, cost: DataFrame, weeks: list[_dt.date]) -> tuple[DataFrame, DataFrame]:
    """Stock of the given weeks, and costs of the months those weeks touch.

    Both are ranges on the raw dates, which reach the Parquet scans. Tables
    written by the clean load are partitioned by week and month; filtering the
    partition columns too lets Spark skip whole folders.
    """
    months = months_of_weeks(weeks)
    stock = stock.where(weeks_filter("reporting_date", weeks))
    cost = cost.where(month_ranges("month_start_date", months))
    if "reporting_week" in stock.columns:
        stock = stock.where(F.col("reporting_week").isin(list(weeks))).drop("reporting_week")
    if "cost_month" in cost.columns:
        cost = cost.where(F.col("cost_month").isin(months)).drop("cost_month")
    return stock, cost


def costed_rows(
    stock: DataFrame,
    cost: DataFrame,
    weeks: list[_dt.date] | None = None,
    keep_source: bool = False,
    keep_arrival: bool = False,
) -> DataFrame:
    """Costed stock rows reduced to line columns (repeats kept).

    With ``weeks``, only those are read (:func:`limited_to_weeks`).
    ``keep_arrival`` adds ``known_at``: when both count and cost had landed.
    """
    if weeks:
        stock, cost = limited_to_weeks(stock, cost, weeks)
    s = keyed_stock(stock).select(
        "source",
        "sku",
        "_month",
        "brand",
        F.col("quantity").alias("available_stock"),
        week_start("reporting_date").alias("reporting_week"),
        F.year(day_of("reporting_date")).alias("year"),
        *([F.col("loaded_at").alias("_counted")] if keep_arrival else []),
    )
    # De-duplicated costs are shuffled once more for the join, so that both of
    # its sides come straight from a shuffle and a hot SKU's rows can be split.
    c = keyed_cost(cost).select("source", "sku", "_month", F.col("cost").alias("prod_cost"), F.col("loaded_at").alias("_priced"))
    if keep_arrival:
        c = c.groupBy("source", "sku", "_month", "prod_cost").agg(F.min("_priced").alias("_priced"))
    else:
        c = c.drop("_priced").distinct()
    cols = (["source"] if keep_source else []) + LINE_COLUMNS
    arrival = [F.greatest("_counted", "_priced").alias("known_at")] if keep_arrival else []
    return s.join(c, JOIN_KEYS, "inner").select(*cols, *arrival)


def with_line_value(lines: DataFrame) -> DataFrame:
    """Adds ``stock_value = available_stock * prod_cost`` (NULL if either is)."""
    return lines.withColumn("stock_value", F.col("available_stock") * F.col("prod_cost"))


def valuation_lines(
    stock: DataFrame,
    cost: DataFrame,
    weeks: list[_dt.date] | None = None,
    per_source: bool = False,
) -> DataFrame:
    """Distinct valuation lines with ``stock_value``.

    ``per_source`` keeps ``source`` in the line, so equal lines of two sources
    both count (used by the per-source reports).
    """
    return with_line_value(costed_rows(stock, cost, weeks, keep_source=per_source).distinct())


def lines_with_arrival(stock: DataFrame, cost: DataFrame, weeks: list[_dt.date] | None = None) -> DataFrame:
    """Distinct valuation lines with ``stock_value`` and ``known_at``, the moment the first data giving the line had landed."""
    rows = costed_rows(stock, cost, weeks, keep_arrival=True)
    return with_line_value(rows.groupBy(*LINE_COLUMNS).agg(F.min("known_at").alias("known_at")))


def sum_value(col: str = "stock_value") -> F.Column:
    """Sum skipping NULLs, NULL when all are NULL, as the report's value type."""
    return F.sum(col).cast(VALUE_TYPE)


def brand_week_value(lines: DataFrame) -> DataFrame:
    """``brand, reporting_week, inventory_value`` from valued lines."""
    return lines.groupBy("brand", "reporting_week").agg(sum_value().alias("inventory_value"))


def sku_valuation(stock: DataFrame, cost: DataFrame, weeks: list[_dt.date]) -> DataFrame:
    """Distinct valued lines of the given weeks."""
    return valuation_lines(stock, cost, weeks).select(
        *LINE_COLUMNS, F.col("stock_value").cast("decimal(25,4)").alias("stock_value")
    )


def weekly_total_value(lines: DataFrame) -> DataFrame:
    """``reporting_week, total_value, brands`` over all lines of each week."""
    return lines.groupBy("reporting_week").agg(
        sum_value().alias("total_value"), F.countDistinct("brand").alias("brands")
    )


def weekly_units(lines: DataFrame) -> DataFrame:
    """``brand, reporting_week, units, skus`` on the valuation lines."""
    return lines.groupBy("brand", "reporting_week").agg(
        F.sum("available_stock").cast("decimal(22,2)").alias("units"),
        F.countDistinct("sku").alias("skus"),
    )


def sku_count_by_week(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Distinct costed SKUs per brand and week."""
    rows = costed_rows(stock, cost).select("brand", "reporting_week", "sku").distinct()
    return rows.groupBy("brand", "reporting_week").agg(F.count("sku").alias("sku_count"))
