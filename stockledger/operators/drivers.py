"""Segments of stock that drive the change in inventory value between two weeks.

A segment fixes any of five attributes of the valuation lines. Testing every
combination for every product would multiply the lines by 32. But a segment
can't change the total by more than the changes inside it, taken without their
signs. So a product or brand whose changes stay below the threshold is never
part of a reported segment: such values are merged first, and only the few rows
that are left are combined in every way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.operators.valuation import VALUE_TYPE, valuation_lines

ATTRIBUTES = ("source", "brand", "sku", "cost_band", "presence")
MIN_SHARE = "0.01"


def growth_drivers(stock: DataFrame, cost: DataFrame, current: _dt.date, prior: _dt.date, min_share: str = MIN_SHARE) -> DataFrame:
    """Segments whose change is at least ``min_share`` of the prior week's value, up or down.

    Returns the attributes (``NULL`` where left open), ``prior_value``,
    ``current_value`` and ``contribution``. ``cost_band`` is by the product's
    highest cost: 'low' below 10, 'mid' below 50, else 'high'. ``presence``
    tells whether the product has lines in both weeks ('both') or only one
    ('new', 'gone'). Of segments that hold the same lines only the one fixing
    most attributes is given. A missing brand can't be fixed. There are no
    rows if the prior week has no positive value.
    """
    lines = valuation_lines(stock, cost, [current, prior], per_source=True).where("stock_value IS NOT NULL")
    is_current = F.col("reporting_week") == F.lit(current)

    def value(chosen) -> F.Column:
        return F.sum(F.when(chosen, F.col("stock_value")).otherwise(0)).cast("decimal(38,4)")

    cells = lines.groupBy("source", "brand", "sku").agg(
        value(~is_current).alias("prior"), value(is_current).alias("current"), F.max("prod_cost").alias("cost"), F.max(is_current).alias("now"), F.max(~is_current).alias("then")
    )
    product = Window.partitionBy("source", "sku")
    highest, now, then = (F.max(c).over(product) for c in ("cost", "now", "then"))
    cells = cells.select(
        "source", "brand", "sku", "prior", "current",
        F.when(highest < 10, "low").when(highest < 50, "mid").otherwise("high").alias("cost_band"),
        F.when(now & then, "both").when(now, "new").otherwise("gone").alias("presence"),
        F.abs(F.col("current") - F.col("prior")).alias("moved"),
    )
    total = cells.agg(F.sum("prior").cast("decimal(38,4)")).scalar()
    least = (total * F.lit(min_share).cast("decimal(4,3)")).cast("decimal(38,7)")
    for attribute in ("sku", "brand"):
        # By now the rows of one brand are few: all its light products are one row a band.
        possible = F.sum("moved").over(Window.partitionBy(attribute))
        cells = cells.withColumn(attribute, F.when(possible >= least, F.col(attribute)))
        cells = cells.groupBy(*ATTRIBUTES).agg(*[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("prior", "current", "moved")])

    fixed = {a: F.grouping(a) == 0 for a in ATTRIBUTES}
    values = cells.select("*", *[F.col(a).alias(f"_{a}") for a in ATTRIBUTES])
    segments = values.cube(*ATTRIBUTES).agg(
        F.sum("prior").cast(VALUE_TYPE).alias("prior_value"),
        F.sum("current").cast(VALUE_TYPE).alias("current_value"),
        # An attribute that is fixed needs a value; one left open must differ between lines, else fixing it holds the same.
        *[F.when(is_fixed, F.max(f"_{a}").isNotNull()).otherwise((F.min(f"_{a}") != F.max(f"_{a}")) | F.max(F.col(f"_{a}").isNull())).alias(f"_{a}") for a, is_fixed in fixed.items()],
    )
    change = (F.col("current_value") - F.col("prior_value")).cast("decimal(38,4)")
    for a in ATTRIBUTES:
        segments = segments.where(F.coalesce(f"_{a}", F.lit(True)))
    return segments.where((total > 0) & (F.abs(change) >= least)).select(
        *ATTRIBUTES, "prior_value", "current_value", (change.cast("double") / total.cast("double")).alias("contribution")
    )
