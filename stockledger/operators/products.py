"""Products: the brand each one belongs to, and how old its stock is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import as_of_week, month_start
from stockledger.functions.text import brand_key
from stockledger.operators.snapshots import latest_monthly_cost, latest_weekly_snapshot


def product_brands(stock: DataFrame) -> DataFrame:
    """One brand and one spelling per ``(source, sku)``, to repair stock rows with.

    ``brand_key`` is the normalized brand that most of the product's rows name,
    ``brand`` the spelling that most rows of all products use for that key;
    ties go to the smallest string. Both are NULL for a product never named.
    ``repaired_rows`` counts the rows whose stored brand differs from ``brand``.

    Rows are counted per product and spelling before anything is joined, so a
    product with very many rows is a few rows by then.
    """
    spellings = stock.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("n")).withColumn("brand_key", brand_key("brand"))
    # A join on the key would count the spellings twice, and its null filter would work out the key of every stock row.
    usual = F.min(F.struct(-F.col("n"), "brand")).over(Window.partitionBy("brand_key"))["brand"]
    keys = spellings.select("brand", "brand_key", usual.alias("usual"))

    counts = stock.where(F.col("sku").isNotNull()).groupBy("source", "sku", "brand").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(keys, "brand", "left").groupBy("source", "sku", "brand_key", "usual").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("brand") == F.col("usual"), F.col("n")).otherwise(0)).alias("exact")
    )
    choice = F.when(F.col("brand_key").isNotNull(), F.struct(-F.col("n"), "brand_key", "usual", "exact"))
    products = named.groupBy("source", "sku").agg(F.sum("n").alias("stock_rows"), F.min(choice).alias("c"))
    return products.select(
        "source",
        "sku",
        "c.brand_key",
        F.col("c.usual").alias("brand"),
        "stock_rows",
        F.coalesce(F.col("stock_rows") - F.col("c.exact"), F.lit(0)).alias("repaired_rows"),
    )


def stock_aging(stock: DataFrame, cost: DataFrame, as_of=None) -> DataFrame:
    """The stock on hand in the week of ``as_of``, split by the week it was received.

    A product's first weekly count and every rise over the count before it are
    receipts. Units leave in the order they came, so what is on hand are the
    newest receipts. Weeks without a count are skipped and negative counts are
    0. Units are priced at the latest cost of the current count's month; the
    value is NULL without one.

    The windows hold one row per product and week, however often it is counted.
    """
    current = as_of_week(as_of)
    counts = latest_weekly_snapshot(stock).where((F.col("reporting_week") <= F.lit(current)) & F.col("quantity").isNotNull())
    counts = counts.withColumn("units", F.greatest("quantity", F.lit(0).cast("decimal(12,2)")))

    by_week = Window.partitionBy("source", "sku").orderBy("reporting_week")
    rise = F.col("units") - F.coalesce(F.lag("units").over(by_week), F.lit(0))
    newer = Window.partitionBy("source", "sku").orderBy(F.desc("reporting_week")).rowsBetween(Window.unboundedPreceding, -1)
    receipts = counts.select("source", "sku", "reporting_week", F.greatest(rise, F.lit(0)).alias("received"))
    receipts = receipts.withColumn("newer", F.coalesce(F.sum("received").over(newer), F.lit(0)))

    on_hand = counts.where((F.col("reporting_week") == F.lit(current)) & (F.col("units") > 0))
    on_hand = on_hand.select("source", "sku", "brand", F.col("units").alias("on_hand"), month_start("reporting_date").alias("cost_month"))
    priced = on_hand.join(latest_monthly_cost(cost), ["source", "sku", "cost_month"], "left")
    left = F.least("received", F.col("on_hand") - F.col("newer")).cast("decimal(12,2)")
    rows = receipts.where("received > 0").join(priced, ["source", "sku"]).withColumn("units", left).where("units > 0")
    return rows.select(
        "source",
        "sku",
        F.col("reporting_week").alias("received_week"),
        "brand",
        (F.datediff(F.lit(current), "reporting_week") / 7).cast("int").alias("age_weeks"),
        "units",
        (F.col("units") * F.col("cost")).cast("decimal(25,4)").alias("stock_value"),
    )
