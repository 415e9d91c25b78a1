"""Checks on the raw feeds: what the valuation drops, repeats or splits.

Each check is a join or aggregation over the typed tables; none of them
changes the valuation. They explain its numbers: stock without a cost
vanishes, restated costs multiply value, replayed rows are stored twice,
late rows change weeks already reported, and brand spellings split a brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.calendar import day_of, month_start, week_start
from stockledger.operators.costing import JOIN_KEYS, keyed_cost, keyed_stock


def cost_keys(cost: DataFrame) -> DataFrame:
    """Distinct ``(source, sku, _month)`` that have at least one cost row."""
    return keyed_cost(cost).select(*JOIN_KEYS).distinct()


def stock_keys(stock: DataFrame) -> DataFrame:
    """Distinct ``(source, sku, _month)`` that have at least one stock row."""
    return keyed_stock(stock).select(*JOIN_KEYS).distinct()


def uncosted_stock(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Stock rows (repeats kept) whose source has no cost for that SKU and month."""
    return (
        keyed_stock(stock)
        .join(keyed_cost(cost).select(*JOIN_KEYS), JOIN_KEYS, "left_anti")
        .select(
            "source",
            "brand",
            "sku",
            day_of("reporting_date").alias("reporting_date"),
            F.col("_month").alias("cost_month"),
            "quantity",
        )
    )


def unmatched_costs(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Cost rows (repeats kept) that no stock row of their source uses.

    Rows with a NULL SKU or month can never match and are always listed.
    """
    keyed = cost.withColumn("_month", month_start("month_start_date"))
    return keyed.join(stock_keys(stock), JOIN_KEYS, "left_anti").select(
        "source", "sku", "month_start_date", "cost"
    )


def cost_coverage_by_month(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """Share of stock rows per source and month that find a cost."""
    # Stock is counted per SKU and month first: a hot SKU is one row a month.
    counted = keyed_stock(stock).groupBy(*JOIN_KEYS).agg(F.count(F.lit(1)).alias("_n"))
    flagged = counted.join(cost_keys(cost).withColumn("_has_cost", F.lit(1)), JOIN_KEYS, "left")
    return (
        flagged.groupBy("source", F.col("_month").alias("stock_month"))
        .agg(
            F.sum("_n").alias("stock_rows"),
            F.sum(F.when(F.col("_has_cost") == 1, F.col("_n")).otherwise(0)).alias("costed_rows"),
        )
        .withColumn("coverage", F.col("costed_rows") / F.col("stock_rows"))
    )


def _cost_months(cost: DataFrame) -> DataFrame:
    return keyed_cost(cost).withColumnRenamed("_month", "cost_month")


def restated_costs(cost: DataFrame) -> DataFrame:
    """SKU-months of a source with two or more distinct non-NULL costs."""
    return (
        _cost_months(cost)
        .groupBy("source", "sku", "cost_month")
        .agg(
            F.countDistinct("cost").alias("distinct_costs"),
            F.min("cost").alias("min_cost"),
            F.max("cost").alias("max_cost"),
            F.count(F.lit(1)).alias("cost_rows"),
        )
        .where(F.col("distinct_costs") >= 2)
    )


def cross_source_price_gap(cost: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """SKU-months costed by both sources, with each source's price range."""
    rows = _cost_months(cost).where(F.col("cost").isNotNull() & F.col("source").isin(first, second))
    one, two = F.col("source") == first, F.col("source") == second
    agg = rows.groupBy("sku", "cost_month").agg(
        F.min(F.when(one, F.col("cost"))).alias("s1_min_cost"),
        F.max(F.when(one, F.col("cost"))).alias("s1_max_cost"),
        F.min(F.when(two, F.col("cost"))).alias("s2_min_cost"),
        F.max(F.when(two, F.col("cost"))).alias("s2_max_cost"),
    )
    same = (
        (F.col("s1_min_cost") == F.col("s1_max_cost"))
        & (F.col("s2_min_cost") == F.col("s2_max_cost"))
        & (F.col("s1_min_cost") == F.col("s2_min_cost"))
    )
    return agg.where(F.col("s1_min_cost").isNotNull() & F.col("s2_min_cost").isNotNull()).withColumn(
        "same_price", same
    )


def duplicate_snapshots(stock: DataFrame) -> DataFrame:
    """Stock rows stored two or more times with identical values, per source."""
    cols = ["source", "brand", "sku", "reporting_date", "quantity", "loaded_at"]
    return stock.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def late_snapshots(stock: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Stock rows that landed more than ``max_delay_days`` after their count."""
    # Timestamps without zone: the difference is taken on the wall-clock
    # values, so no time zone or daylight-saving change can alter it.
    delay_s = F.timestamp_diff("SECOND", F.col("reporting_date"), F.col("loaded_at"))
    latest = F.col("reporting_date") + F.make_dt_interval(days=F.lit(max_delay_days))
    return stock.where(
        F.col("reporting_date").isNotNull() & (F.col("loaded_at") > latest)
    ).select(
        "source",
        "brand",
        "sku",
        "reporting_date",
        "loaded_at",
        "quantity",
        F.floor(delay_s / 86400).cast("int").alias("delay_days"),
    )


def negative_stock(stock: DataFrame) -> DataFrame:
    """Per source, brand and week: rows with negative quantity and their sum."""
    return (
        stock.where(F.col("reporting_date").isNotNull() & (F.col("quantity") < 0))
        .groupBy("source", "brand", week_start("reporting_date").alias("reporting_week"))
        .agg(
            F.count(F.lit(1)).alias("negative_rows"),
            F.sum("quantity").cast("decimal(22,2)").alias("negative_units"),
        )
    )


def stock_date_coverage(stock: DataFrame) -> DataFrame:
    """Per source and brand: first and last week, weeks present and missing."""
    weekly = stock.where(F.col("reporting_date").isNotNull()).withColumn(
        "_week", week_start("reporting_date")
    )
    agg = weekly.groupBy("source", "brand").agg(
        F.min("_week").alias("first_week"),
        F.max("_week").alias("last_week"),
        F.countDistinct("_week").alias("weeks_present"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    span = F.datediff("last_week", "first_week") / 7 + 1
    return agg.select(
        "source",
        "brand",
        "first_week",
        "last_week",
        "weeks_present",
        (span.cast("bigint") - F.col("weeks_present")).alias("missing_weeks"),
        "last_loaded_at",
    )


def sku_lifecycle(stock: DataFrame) -> DataFrame:
    """Per source and SKU: first and last date, active weeks, last quantity.

    ``last_quantity`` is the largest quantity counted on the last date; the
    maximum of ``(date, quantity)`` pairs finds it in one aggregation.
    """
    rows = keyed_stock(stock).select(
        "source",
        "sku",
        day_of("reporting_date").alias("_day"),
        week_start("reporting_date").alias("_week"),
        "quantity",
    )
    agg = rows.groupBy("source", "sku").agg(
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
        F.countDistinct("_week").alias("active_weeks"),
        F.max(F.struct("_day", "quantity")).alias("_last"),
    )
    return agg.select(
        "source",
        "sku",
        "first_date",
        "last_date",
        "active_weeks",
        F.col("_last.quantity").alias("last_quantity"),
    )


def sku_cost_history(cost: DataFrame) -> DataFrame:
    """Monthly cost range per source and SKU, with the change from the month before.

    The previous calendar month is found by an equi-join on the month shifted
    by one, not by the previous row, so a gap month gives a NULL change.
    """
    monthly = (
        _cost_months(cost)
        .where(F.col("cost").isNotNull())
        .groupBy("source", "sku", "cost_month")
        .agg(F.min("cost").alias("min_cost"), F.max("cost").alias("max_cost"))
    )
    prev = monthly.select(
        "source",
        "sku",
        F.add_months("cost_month", 1).alias("cost_month"),
        F.col("max_cost").alias("_prev_max"),
    )
    return monthly.join(prev, ["source", "sku", "cost_month"], "left").select(
        "source",
        "sku",
        "cost_month",
        "min_cost",
        "max_cost",
        (F.col("max_cost") - F.col("_prev_max")).cast("decimal(13,2)").alias("change_vs_prev_month"),
    )


def calendar_columns(stock: DataFrame) -> DataFrame:
    """Calendar buckets of every distinct stock date."""
    days = stock.where(F.col("reporting_date").isNotNull()).select(
        day_of("reporting_date").alias("reporting_date")
    ).distinct()
    week = week_start("reporting_date")
    return days.select(
        "reporting_date",
        week.alias("reporting_week"),
        month_start("reporting_date").alias("reporting_month"),
        F.year("reporting_date").alias("year"),
        F.date_add(week, -364).alias("prior_year_week"),
    )


def brand_name_variants(stock: DataFrame) -> DataFrame:
    """Stored brand strings whose normalized key is shared with another string.

    The rows are first reduced to one per distinct stored string with its row
    count; only those few strings are normalized.
    """
    from stockledger.functions.text import brand_key

    spellings = (
        stock.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("brand_key", brand_key("brand"))
    )
    shared = (
        spellings.groupBy("brand_key")
        .agg(F.count(F.lit(1)).alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("brand_key")
    )
    return spellings.join(shared, "brand_key", "left_semi").select("brand", "brand_key", "row_count")
