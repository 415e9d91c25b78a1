"""Comparing inventory value of a current week with an earlier week.

The current week is the Monday-to-Sunday week holding ``as_of`` (days after
``as_of`` included); the prior week starts ``weeks_back`` whole weeks earlier
(52 weeks is 364 days, which need not carry the same week number).

Report rules, kept deliberately:

* Brands present in the current week drive the report. A new brand shows NULL
  growth but adds its current value to the total; a brand with no current
  lines is left out, and its prior value does not reach the total either (so
  the total growth overstates when a brand is discontinued; see
  :func:`growth_all_brands` for the variant that keeps such brands).
* A zero prior value gives growth 0; a missing one gives NULL.
* The NULL brand is a group of its own but never matches a prior value.
* The total is a ratio of sums, not a mean of brand rates. An empty current
  week gives no rows at all, not a total row of NULLs.

Both weeks are read in one pass: stock is filtered on the two date ranges,
costed, de-duplicated and summed with one conditional aggregate per week, and
the brand rows and the total come from one ``rollup`` over the per-brand rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.functions.arith import div0, growth_rate
from stockledger.functions.calendar import as_of_week, shift_weeks
from stockledger.operators.valuation import VALUE_TYPE, brand_week_value, valuation_lines

TOTAL_LABEL = "Total"
SUMMARY_COLUMNS = ["brand", "is_total", "inventory_py_value", "inventory_pw_value", "pw_py_percent"]


def report_weeks(as_of, weeks_back: int = 52) -> tuple[_dt.date, _dt.date]:
    """``(current_week, prior_week)`` Mondays for a report date."""
    current = as_of_week(as_of)
    return current, shift_weeks(current, weeks_back)


def period_lines(stock: DataFrame, cost: DataFrame, as_of, weeks_back: int = 52, per_source: bool = False):
    """Valued lines of the current and the prior week, with both Mondays."""
    current, prior = report_weeks(as_of, weeks_back)
    return valuation_lines(stock, cost, [current, prior], per_source=per_source), current, prior


def per_brand_periods(lines: DataFrame, current: _dt.date, prior: _dt.date, keys=("brand",)) -> DataFrame:
    """One row per key with a current-week line: current and prior values.

    A key whose current lines all have NULL value stays (with a NULL value);
    presence is decided by the count of current lines, not by the sum.
    The prior value of a NULL key is NULL, as a NULL never matches.
    """
    week = F.col("reporting_week")
    is_cur = week == F.lit(current)
    is_pri = week == F.lit(prior)
    agg = lines.groupBy(*keys).agg(
        F.sum(F.when(is_cur, F.col("stock_value"))).cast(VALUE_TYPE).alias("inventory_pw_value"),
        F.sum(F.when(is_pri, F.col("stock_value"))).cast(VALUE_TYPE).alias("_py"),
        F.count(F.when(is_cur, F.lit(1))).alias("_n_cur"),
    )
    key_known = F.lit(True)
    for k in keys:
        key_known = key_known & F.col(k).isNotNull()
    return agg.where(F.col("_n_cur") > 0).select(
        *keys,
        F.when(key_known, F.col("_py")).alias("inventory_py_value"),
        "inventory_pw_value",
    )


def all_brand_periods(lines: DataFrame, current: _dt.date, prior: _dt.date) -> DataFrame:
    """Current and prior value of every brand with a line in either week, the NULL brand included."""
    week = F.col("reporting_week")
    return lines.groupBy("brand").agg(
        F.sum(F.when(week == F.lit(current), F.col("stock_value"))).cast(VALUE_TYPE).alias("inventory_pw_value"),
        F.sum(F.when(week == F.lit(prior), F.col("stock_value"))).cast(VALUE_TYPE).alias("inventory_py_value"),
    )


def compare_periods(per_brand: DataFrame) -> DataFrame:
    """Adds the ratio ``pw_py_stock`` and the growth ``pw_py_percent``."""
    pw, py = F.col("inventory_pw_value"), F.col("inventory_py_value")
    return per_brand.select(
        "brand",
        "inventory_py_value",
        "inventory_pw_value",
        div0(pw, py).alias("pw_py_stock"),
        growth_rate(pw, py).alias("pw_py_percent"),
    )


def with_total(per_brand: DataFrame) -> DataFrame:
    """Brand rows plus a ``Total`` row of summed values, growth from the sums.

    ``is_total`` tells the computed total from a real brand named 'Total'.
    An empty input yields no rows.
    """
    rolled = per_brand.rollup("brand").agg(
        F.grouping("brand").alias("_g"),
        F.sum("inventory_py_value").cast(VALUE_TYPE).alias("inventory_py_value"),
        F.sum("inventory_pw_value").cast(VALUE_TYPE).alias("inventory_pw_value"),
    )
    is_total = F.col("_g") == 1
    pw, py = F.col("inventory_pw_value"), F.col("inventory_py_value")
    return rolled.select(
        F.when(is_total, F.lit(TOTAL_LABEL)).otherwise(F.col("brand")).alias("brand"),
        is_total.alias("is_total"),
        "inventory_py_value",
        "inventory_pw_value",
        growth_rate(pw, py).alias("pw_py_percent"),
    )


def growth_summary(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Prior and current value and growth per current brand, plus the total."""
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back)
    return with_total(per_brand_periods(lines, current, prior))


def stock_growth(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """The growth report: ``brand`` and ``Stock Growth`` (a fraction, 0.3 = 30%)."""
    return growth_summary(stock, cost, as_of, weeks_back).select(
        "brand", F.col("pw_py_percent").alias("Stock Growth")
    )


def rounded_report(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """The report with both values rounded to whole units for display."""
    return growth_summary(stock, cost, as_of, weeks_back).select(
        "brand",
        F.round("inventory_py_value", 0).alias("p/Y this week"),
        F.round("inventory_pw_value", 0).alias("On Current Week"),
        F.col("pw_py_percent").alias("Stock Growth"),
    )


def brand_valuation(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Inventory value per brand for the current and the prior week."""
    lines, _, _ = period_lines(stock, cost, as_of, weeks_back)
    return brand_week_value(lines)


def period_comparison(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Both values, their ratio and growth per current brand (no total)."""
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back)
    return compare_periods(per_brand_periods(lines, current, prior))


def growth_all_brands(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Growth per brand present in either week, plus a total over both weeks.

    Unlike :func:`growth_summary`, a brand with only prior lines keeps a row
    (NULL current value) and its prior value counts in the total; the NULL
    brand holds both weeks' NULL-brand values.
    """
    return with_total(all_brand_periods(*period_lines(stock, cost, as_of, weeks_back)))


def source_growth(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Growth per source, lines de-duplicated within each source."""
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back, per_source=True)
    rows = per_brand_periods(lines, current, prior, keys=("source",))
    pw, py = F.col("inventory_pw_value"), F.col("inventory_py_value")
    return rows.select("source", "inventory_py_value", "inventory_pw_value", growth_rate(pw, py).alias("growth"))


def brand_growth_rank(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Brands ranked by growth, highest first; ties share a rank (1, 1, 3).

    The ranking window has no partition key, but it runs over one row per
    brand after the aggregation, so the single task it needs stays small.
    """
    from pyspark.sql import Window

    rows = growth_summary(stock, cost, as_of, weeks_back).where(~F.col("is_total"))
    w = Window.orderBy(F.col("pw_py_percent").desc_nulls_last())
    return rows.select(
        "brand",
        F.col("pw_py_percent").alias("growth"),
        F.when(F.col("pw_py_percent").isNotNull(), F.rank().over(w)).cast("int").alias("growth_rank"),
    )


def new_and_discontinued(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Non-NULL brands with lines in only one of the two weeks."""
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back)
    week = F.col("reporting_week")
    per_brand = lines.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.when(week == F.lit(current), 1)).alias("_nc"),
        F.count(F.when(week == F.lit(prior), 1)).alias("_np"),
        F.sum(F.col("stock_value")).cast(VALUE_TYPE).alias("inventory_value"),
    )
    status = F.when((F.col("_nc") > 0) & (F.col("_np") == 0), "new").when(
        (F.col("_np") > 0) & (F.col("_nc") == 0), "discontinued"
    )
    return per_brand.select("brand", status.alias("status"), "inventory_value").where(F.col("status").isNotNull())


def sku_yoy_growth(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Value change per brand and SKU, and its share of the brand's prior value."""
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back)
    per_sku = per_brand_periods(lines, current, prior, keys=("brand", "sku"))
    # The brand's prior value as in the growth report (a NULL brand has none).
    brand_prior = per_brand_periods(lines, current, prior).select(
        "brand", F.col("inventory_py_value").alias("_brand_py")
    )
    sku_py = F.when(F.col("brand").isNotNull(), F.col("inventory_py_value"))
    joined = per_sku.withColumn("inventory_py_value", sku_py).join(brand_prior, "brand", "left")
    change = (F.col("inventory_pw_value") - F.col("inventory_py_value")).cast(VALUE_TYPE)
    return joined.select(
        "brand",
        "sku",
        F.col("inventory_py_value").alias("sku_py_value"),
        F.col("inventory_pw_value").alias("sku_pw_value"),
        change.alias("value_change"),
        div0(change, F.col("_brand_py")).alias("share_of_brand_prior"),
    )


def value_change_decomposition(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """Split each brand's value change into a quantity and a unit-cost effect.

    Per SKU, with units ``U`` and value ``V`` summed over its distinct lines
    of a week and the average unit cost ``P = V / U``: the quantity effect is
    ``(U1 - U0) * P0`` and the cost effect ``(P1 - P0) * U1``, which add up to
    ``V1 - V0``. A SKU held in only one of the weeks, or with zero units in
    one, puts its whole change into the quantity effect. The effects are
    summed per brand (every brand with lines in either week; NULL values count
    as 0) and reported as doubles.
    """
    lines, current, prior = period_lines(stock, cost, as_of, weeks_back)
    week = F.col("reporting_week")
    cur, pri = week == F.lit(current), week == F.lit(prior)
    qty = F.col("available_stock")
    val = F.col("stock_value")
    per_sku = lines.where(val.isNotNull()).groupBy("brand", "sku").agg(
        F.sum(F.when(cur, qty)).alias("u1"),
        F.sum(F.when(cur, val)).alias("v1"),
        F.sum(F.when(pri, qty)).alias("u0"),
        F.sum(F.when(pri, val)).alias("v0"),
    )
    u1, v1 = F.col("u1").cast("double"), F.col("v1").cast("double")
    u0, v0 = F.col("u0").cast("double"), F.col("v0").cast("double")
    both = F.col("u1").isNotNull() & F.col("u0").isNotNull() & (u1 != 0) & (u0 != 0)
    p0, p1 = v0 / u0, v1 / u1
    change = F.coalesce(v1, F.lit(0.0)) - F.coalesce(v0, F.lit(0.0))
    q_eff = F.when(both, (u1 - u0) * p0).otherwise(change)
    c_eff = F.when(both, (p1 - p0) * u1).otherwise(F.lit(0.0))
    return per_sku.groupBy("brand").agg(
        F.sum("v0").cast(VALUE_TYPE).alias("inventory_py_value"),
        F.sum("v1").cast(VALUE_TYPE).alias("inventory_pw_value"),
        F.sum(change).alias("value_change"),
        F.sum(q_eff).alias("quantity_effect"),
        F.sum(c_eff).alias("cost_effect"),
    )


def latest_snapshot_growth(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """The growth report on one latest count per SKU-week and one latest cost.

    Counts come from :func:`~stockledger.operators.snapshots.latest_weekly_snapshot`
    and costs from :func:`~stockledger.operators.snapshots.latest_monthly_cost`;
    each chosen count takes its source's chosen cost for its month, and the
    values are added without further de-duplication. Brands, totals and NULL
    rules are those of :func:`growth_summary`.
    """
    from stockledger.functions.calendar import month_start
    from stockledger.operators.snapshots import latest_monthly_cost, latest_weekly_snapshot
    from stockledger.operators.valuation import limited_to_weeks

    current, prior = report_weeks(as_of, weeks_back)
    stock, cost = limited_to_weeks(stock, cost, [current, prior])
    snaps, costs = latest_weekly_snapshot(stock), latest_monthly_cost(cost)
    rows = snaps.withColumn("cost_month", month_start("reporting_date")).join(
        costs, ["source", "sku", "cost_month"], "inner"
    )
    valued = rows.select("brand", "reporting_week", (F.col("quantity") * F.col("cost")).alias("stock_value"))
    return with_total(per_brand_periods(valued, current, prior))


def with_brand_keys(stock: DataFrame) -> DataFrame:
    """Stock rows with ``brand`` replaced by its normalized key.

    Keys are computed once per distinct stored spelling (an aggregation, then
    the normalization UDF on those few strings) and joined back; adaptive
    execution broadcasts the spelling table when its measured size allows,
    and otherwise splits a large brand's partitions. NULL brands stay NULL.
    """
    from stockledger.functions.text import brand_key

    spellings = stock.where(F.col("brand").isNotNull()).select("brand").distinct()
    keys = spellings.select(F.col("brand").alias("_spelling"), brand_key("brand").alias("_key"))
    joined = stock.join(keys, stock["brand"] == keys["_spelling"], "left")
    return joined.withColumn("brand", F.col("_key")).drop("_spelling", "_key")


def brand_key_growth(stock: DataFrame, cost: DataFrame, as_of=None, weeks_back: int = 52) -> DataFrame:
    """The growth summary with brand spellings merged by their normalized key.

    Spellings that differ only in case, surrounding white space or Unicode
    form count as one brand, reported under the key (trimmed, NFC, lower
    case). All other rules are those of :func:`growth_summary`.
    """
    from stockledger.functions.calendar import weeks_filter

    current, prior = report_weeks(as_of, weeks_back)
    in_weeks = stock.where(weeks_filter("reporting_date", [current, prior]))
    return growth_summary(with_brand_keys(in_weeks), cost, as_of, weeks_back)
