"""Attaching monthly unit costs to stock snapshots.

A snapshot takes every cost row of its own source with the same SKU whose
``month_start_date`` lies in the calendar month of the snapshot's raw
reporting date (not of its week start: one week can use two months' costs).
Snapshots without such a cost, or with a NULL SKU or date, drop out; no
earlier cost is carried forward.

The match is one equi-join on ``(source, sku, month)``. Writing the month into
the join key, instead of joining on SKU and filtering on the month afterwards,
keeps the join output to the matching pairs only. The join shuffles both sides
on that key unless adaptive execution finds one side small enough to
broadcast at run time; a hot SKU is spread over its months and split further
by the adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import day_of, month_start, week_start

JOIN_KEYS = ["source", "sku", "_month"]


def keyed_stock(stock: DataFrame) -> DataFrame:
    """Typed stock rows that can meet a cost, with their calendar month."""
    return stock.where(F.col("sku").isNotNull() & F.col("reporting_date").isNotNull()).withColumn(
        "_month", month_start("reporting_date")
    )


def keyed_cost(cost: DataFrame) -> DataFrame:
    """Typed cost rows that can meet stock, with the month they name."""
    return cost.where(F.col("sku").isNotNull() & F.col("month_start_date").isNotNull()).withColumn(
        "_month", month_start("month_start_date")
    )


def month_aligned_join(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Every (stock row, cost row) pair of one source, SKU and calendar month.

    Bag semantics: repeated stock or cost rows multiply the pairs. Output:
    ``source, sku, month_start_date, cost, brand, reporting_date (date), quantity``.
    """
    s = keyed_stock(stock).select("source", "sku", "_month", "brand", "reporting_date", "quantity")
    c = keyed_cost(cost).select("source", "sku", "_month", "month_start_date", "cost")
    return s.join(c, JOIN_KEYS, "inner").select(
        "source",
        "sku",
        "month_start_date",
        "cost",
        "brand",
        day_of("reporting_date").alias("reporting_date"),
        "quantity",
    )


def costed_stock(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Costed snapshots with calendar columns, one row per matched pair.

    Output: ``source, brand, reporting_week, sku, year, available_stock,
    cost_date, prod_cost``. ``year`` is the calendar year of the raw date,
    which can differ from the year of its week near New Year.
    """
    s = keyed_stock(stock).select(
        "source",
        "sku",
        "_month",
        "brand",
        week_start("reporting_date").alias("reporting_week"),
        F.year(day_of("reporting_date")).alias("year"),
        F.col("quantity").alias("available_stock"),
    )
    c = keyed_cost(cost).select(
        "source", "sku", "_month", F.col("month_start_date").alias("cost_date"), F.col("cost").alias("prod_cost")
    )
    return s.join(c, JOIN_KEYS, "inner").select(
        "source", "brand", "reporting_week", "sku", "year", "available_stock", "cost_date", "prod_cost"
    )
