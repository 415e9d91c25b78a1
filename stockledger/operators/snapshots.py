"""Resolving restated counts and costs by landing time.

The report adds every distinct count and cost it finds. These operators pick
one count per SKU-week and one cost per SKU-month instead, by ``loaded_at``,
for the variant of the report that resolves restatements, and carry the last
known cost into months that have none.

Each choice is an extreme of one ordered struct, so a single aggregation with a
map-side partial step makes it: a SKU counted many times a day is reduced
inside each task before its rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import day_of, month_start, week_start
from stockledger.operators.costing import keyed_cost, keyed_stock


def latest_weekly_snapshot(stock: DataFrame) -> DataFrame:
    """One count per ``(source, sku, reporting_week)``: the latest one.

    Order of preference: latest ``reporting_date``, then latest ``loaded_at``,
    then the largest quantity (NULL lowest), then the smallest brand string
    (NULL last). Times and quantities are turned round, so that the preferred
    row is the smallest in every part.
    """
    rows = keyed_stock(stock).withColumn("reporting_week", week_start("reporting_date"))
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    preference = F.struct(
        (origin - F.col("reporting_date")).alias("_date"),
        (origin - F.col("loaded_at")).alias("_landed"),
        F.col("quantity").isNull().alias("_uncounted"),
        (-F.col("quantity")).alias("_units"),
        F.col("brand").isNull().alias("_unnamed"),
        "brand",
        "reporting_date",
        "quantity",
        "loaded_at",
    )
    best = rows.groupBy("source", "sku", "reporting_week").agg(
        F.min(preference).alias("_best"), F.count(F.lit(1)).alias("rows_in_week")
    )
    return best.select(
        "source",
        "sku",
        "reporting_week",
        *[F.col(f"_best.{c}").alias(c) for c in ("brand", "reporting_date", "quantity", "loaded_at")],
        "rows_in_week",
    )


def latest_monthly_cost(cost: DataFrame) -> DataFrame:
    """One cost per ``(source, sku, cost_month)``: latest landed, then largest."""
    rows = keyed_cost(cost)
    best = rows.groupBy("source", "sku", F.col("_month").alias("cost_month")).agg(
        F.max(F.struct("loaded_at", "cost")).alias("_best")
    )
    return best.select("source", "sku", "cost_month", F.col("_best.cost").alias("cost"))


def carried_cost_months(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """For each stock ``(source, sku, month)``, the latest cost month not after it.

    An as-of match: the distinct stock months and cost months of each SKU are
    stacked and ordered, and each stock month takes the last cost month seen
    so far. The window's groups hold at most two rows per calendar month of a
    SKU (distinct months, not rows), so even the hottest SKU stays small.
    """
    stock_months = keyed_stock(stock).select("source", "sku", F.col("_month"), F.lit(1).alias("_kind")).distinct()
    cost_months = keyed_cost(cost).select("source", "sku", F.col("_month"), F.lit(0).alias("_kind")).distinct()
    stacked = stock_months.unionByName(cost_months)
    w = (
        Window.partitionBy("source", "sku")
        .orderBy("_month", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = stacked.withColumn(
        "cost_month", F.last(F.when(F.col("_kind") == 0, F.col("_month")), ignorenulls=True).over(w)
    )
    return carried.where((F.col("_kind") == 1) & F.col("cost_month").isNotNull()).select(
        "source", "sku", "_month", "cost_month"
    )


def carried_cost_rows(stock: DataFrame, cost: DataFrame, keep_source: bool = False) -> DataFrame:
    """Stock rows costed at their month's cost or the latest earlier one.

    Output has the valuation line columns, repeats kept.
    """
    mapping = carried_cost_months(stock, cost)
    s = keyed_stock(stock).select(
        "source",
        "sku",
        "_month",
        "brand",
        F.col("quantity").alias("available_stock"),
        week_start("reporting_date").alias("reporting_week"),
        F.year(day_of("reporting_date")).alias("year"),
    )
    c = (
        keyed_cost(cost)
        .select("source", "sku", F.col("_month").alias("cost_month"), F.col("cost").alias("prod_cost"))
        .distinct()
    )
    cols = (["source"] if keep_source else []) + [
        "brand",
        "sku",
        "available_stock",
        "reporting_week",
        "prod_cost",
        "year",
    ]
    # Costs meet their months first, so that stock is shuffled for one join only.
    priced = mapping.join(c, ["source", "sku", "cost_month"]).select("source", "sku", "_month", "prod_cost")
    return s.join(priced, ["source", "sku", "_month"]).select(*cols)


def latest_resolved_rows(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Latest counts priced at the latest cost of their month: ``brand,
    reporting_week, stock_value`` (counts without such a cost vanish)."""
    snaps = latest_weekly_snapshot(stock).withColumn("cost_month", month_start("reporting_date"))
    rows = snaps.join(latest_monthly_cost(cost), ["source", "sku", "cost_month"], "inner")
    return rows.select("brand", "reporting_week", (F.col("quantity") * F.col("cost")).alias("stock_value"))


def restatement_impact(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Per brand and week: reported value minus the value after resolving restatements.

    ``reported_value`` adds all distinct valuation lines (the report's rule);
    ``latest_value`` prices one latest count per SKU-week at one latest cost
    per SKU-month. ``restatement_effect`` is their difference (NULL when
    either is NULL). One row per brand and week present in either; both
    inputs are one row per brand and week, so the full outer join is small.
    """
    from stockledger.operators.valuation import VALUE_TYPE, brand_week_value, valuation_lines

    reported = brand_week_value(valuation_lines(stock, cost)).select(
        F.col("brand").alias("_rb"), F.col("reporting_week").alias("_rw"), F.col("inventory_value").alias("reported_value")
    )
    latest = latest_resolved_rows(stock, cost).groupBy("brand", "reporting_week").agg(
        F.sum("stock_value").cast(VALUE_TYPE).alias("latest_value")
    )
    cond = F.col("_rb").eqNullSafe(F.col("brand")) & (F.col("_rw") == F.col("reporting_week"))
    joined = reported.join(latest, cond, "full_outer")
    in_reported = F.col("_rw").isNotNull()
    return joined.select(
        F.when(in_reported, F.col("_rb")).otherwise(F.col("brand")).alias("brand"),
        F.coalesce("_rw", "reporting_week").alias("reporting_week"),
        "reported_value",
        "latest_value",
        (F.col("reported_value") - F.col("latest_value")).cast(VALUE_TYPE).alias("restatement_effect"),
    )
