"""Weekly value series per brand: smoothing, month ends and a trend forecast.

The series has one row per brand and week, so windows over a brand's weeks
hold a few hundred rows at most, whatever the size of the stock tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.operators.valuation import VALUE_TYPE

EPOCH_MONDAY = "1970-01-05"


def _epoch() -> F.Column:
    return F.lit(EPOCH_MONDAY).cast("date")


def _week_number(col: str = "reporting_week") -> F.Column:
    return (F.datediff(F.col(col), _epoch()) / 7).cast("int")


def moving_average(weekly: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean of non-NULL values over the current and ``weeks - 1`` earlier weeks.

    The frame is a range of calendar weeks, so a missing week shortens the
    mean instead of reaching further back.
    """
    w = Window.partitionBy("brand").orderBy(_week_number()).rangeBetween(-(weeks - 1), 0)
    return weekly.withColumn(
        f"moving_avg_{weeks}w", F.avg(F.col("inventory_value").cast("double")).over(w)
    )


def month_end_values(weekly: DataFrame) -> DataFrame:
    """Rows of each month's last week: the week whose Monday is the month's last."""
    week = F.col("reporting_week")
    last_monday = F.month(F.date_add(week, 7)) != F.month(week)
    return weekly.where(last_monday).select(
        "brand", F.trunc(week, "month").alias("month"), "reporting_week", "inventory_value"
    )


def linear_forecast(weekly: DataFrame, horizon: int = 4) -> DataFrame:
    """Least-squares trend per brand over its whole history.

    The fit uses Spark's ``regr_slope``/``regr_intercept`` aggregates on the
    week number. Forecasts are produced for the ``horizon`` weeks
    after the brand's last week with a value; brands with fewer than two
    valued weeks are forecast flat at their last value.
    """
    wk = _week_number()
    valued = weekly.where(F.col("inventory_value").isNotNull()).withColumn("_wk", wk)
    y = F.col("inventory_value").cast("double")
    x = F.col("_wk").cast("double")
    fit = valued.groupBy("brand").agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("history_points"),
        F.max("_wk").alias("_last_wk"),
        F.max_by(y, x).alias("_last_value"),
    )
    steps = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("_last_wk") + F.col("horizon")
    trend = F.col("intercept") + F.col("slope") * target.cast("double")
    value = F.when(F.col("slope").isNotNull(), trend).otherwise(F.col("_last_value"))
    return steps.select(
        "brand",
        F.date_add(_epoch(), (target * 7).cast("int")).alias("forecast_week"),
        F.col("horizon").cast("int").alias("horizon"),
        value.alias("forecast_value"),
        "slope",
        "history_points",
    )
