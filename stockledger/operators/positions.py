"""Weekly stock positions of every product, and counts far out of line with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import day_of, month_start, week_start
from stockledger.operators.costing import keyed_stock
from stockledger.operators.products import product_brands
from stockledger.operators.snapshots import latest_monthly_cost, latest_weekly_snapshot

MAX_CARRIED_WEEKS = 8
NEIGHBOURS = 4
OUT_OF_LINE = 5

_PRODUCT = ["source", "sku"]


def weekly_stock_positions(stock: DataFrame, cost: DataFrame, brands: DataFrame | None = None, max_weeks: int = MAX_CARRIED_WEEKS) -> DataFrame:
    """One row per product and week: its count, or the last one of up to ``max_weeks`` weeks before.

    Counts are the latest of their week. ``brand`` is the product's one brand,
    from a stored table of :func:`product_brands` if ``brands`` gives one, ``unit_cost`` the latest cost of the last month that has one, up to the
    month in which the count, carried on week by week, now falls.
    """
    last_week = keyed_stock(stock).agg(F.max(week_start("reporting_date"))).scalar()
    counts = latest_weekly_snapshot(stock).where("quantity IS NOT NULL").select(*_PRODUCT, "reporting_week", "reporting_date", "quantity")
    following = F.date_sub(F.lead("reporting_week").over(Window.partitionBy(*_PRODUCT).orderBy("reporting_week")), 7)
    until = F.least(F.coalesce(following, last_week), last_week, F.date_add("reporting_week", 7 * max_weeks))
    rows = counts.withColumn("until", until).withColumn("weeks_carried", F.explode(F.sequence(F.lit(0), F.floor(F.datediff("until", "reporting_week") / 7).cast("int"))))
    moved = F.col("weeks_carried") * 7
    rows = rows.withColumn("month", month_start(F.date_add(day_of("reporting_date"), moved)))

    # A cost holds until the month of the next one, so stock finds it by an exact month.
    costs = latest_monthly_cost(cost)
    next_month = F.lead("cost_month").over(Window.partitionBy(*_PRODUCT).orderBy("cost_month"))
    end = F.coalesce(F.add_months(next_month, -1), F.greatest("cost_month", month_start(F.date_add(last_week, 6))))
    costs = costs.withColumn("end", end).select(*_PRODUCT, F.explode(F.expr("sequence(cost_month, end, INTERVAL 1 MONTH)")).alias("month"), F.col("cost").alias("unit_cost"))
    brands = (product_brands(stock) if brands is None else brands).select(*_PRODUCT, "brand")
    return rows.join(costs, [*_PRODUCT, "month"], "left").join(brands, _PRODUCT, "left").select(
        *_PRODUCT,
        F.date_add("reporting_week", moved).alias("reporting_week"),
        "brand",
        "quantity",
        "weeks_carried",
        "unit_cost",
        (F.col("quantity") * F.col("unit_cost")).cast("decimal(25,4)").alias("stock_value"),
    )


def suspect_counts(stock: DataFrame, cost: DataFrame, neighbours: int = NEIGHBOURS, factor: int = OUT_OF_LINE) -> DataFrame:
    """Counts at least ``factor`` times the median of their neighbours, or at most that part of it.

    A count's neighbours are up to ``neighbours`` weekly counts before and
    after it; with fewer than ``neighbours`` in all, or a median that is not
    positive, it isn't judged. ``value_effect`` prices the difference at the
    latest cost of the count's month.
    """
    counts = latest_weekly_snapshot(stock).where("quantity IS NOT NULL")
    in_order = Window.partitionBy(*_PRODUCT).orderBy("reporting_week")
    near = F.concat(*[F.collect_list("quantity").over(in_order.rowsBetween(a, b)) for a, b in ((-neighbours, -1), (1, neighbours))])
    rows = counts.withColumn("near", F.sort_array(near)).where(F.size("near") >= neighbours)
    size = F.size("near")
    low, high = (F.element_at("near", F.floor(x / 2).cast("int")) for x in (size + 1, size + 2))
    usual = ((low + high) * F.lit(0.5).cast("decimal(2,1)")).cast("decimal(13,3)")
    rows = rows.withColumn("usual_quantity", usual).where("usual_quantity > 0").where((F.col("quantity") >= factor * F.col("usual_quantity")) | (factor * F.col("quantity") <= F.col("usual_quantity")))
    rows = rows.withColumn("cost_month", month_start("reporting_date")).join(latest_monthly_cost(cost), [*_PRODUCT, "cost_month"], "left")
    effect = (F.col("quantity") - F.col("usual_quantity")) * F.col("cost")
    return rows.select(*_PRODUCT, "reporting_week", "brand", "quantity", "usual_quantity", effect.cast("decimal(27,5)").alias("value_effect"))
