"""Current-week breakdowns: shares, rankings, ABC classes and rollups.

Per-brand orderings over SKUs never put a whole brand into one task.
Top-k uses a rank filter, which Spark evaluates as a partial per-task limit
before the shuffle. ABC classes need an exact running total over a brand's
SKUs, computed as a distributed prefix sum (see :func:`running_sum`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockledger.functions.arith import div0
from stockledger.operators.valuation import VALUE_TYPE, sum_value


def sku_values(lines: DataFrame) -> DataFrame:
    """``brand, sku, sku_value`` summed over lines, NULL values left out."""
    return (
        lines.groupBy("brand", "sku")
        .agg(sum_value().alias("sku_value"))
        .where(F.col("sku_value").isNotNull())
    )


def top_k_skus(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most valuable SKUs per brand (ties by SKU ascending)."""
    w = Window.partitionBy("brand").orderBy(F.col("sku_value").desc(), F.col("sku").asc())
    ranked = sku_values(lines).withColumn("value_rank", F.row_number().over(w))
    return ranked.where(F.col("value_rank") <= k).select(
        "brand", F.col("value_rank").cast("int").alias("value_rank"), "sku", "sku_value"
    )


def running_sum(df: DataFrame, group: str, order: list, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Exact running total of ``value`` within ``group`` in the given order.

    Distributed prefix sum: rows are range-partitioned on ``(group, *order)``
    so each task holds a contiguous slice of the global order; each slice's
    running totals are computed per group, the slice totals (one row per task
    and group it touches) are added up in slice order to give each slice its
    offset, and every row adds its slice's offset. No group, however large,
    has to fit into one task.

    The sliced rows are checkpointed (written to the session's checkpoint
    folder) before they are used twice: range bounds come from sampling, and
    two evaluations could sample different bounds and so disagree on slices.
    This also makes the step survive the loss of an executor. The call runs
    one job for the checkpoint.
    """
    from stockledger.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(group)] + list(order)
    sliced = df.repartitionByRange(n, *order_cols).withColumn("_slice", F.spark_partition_id())
    in_slice = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.withColumn("_local", F.sum(value).over(in_slice)).checkpoint(eager=True)
    totals = local.groupBy("_slice", group).agg(F.sum(value).alias("_slice_total"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_slice_total").over(before), F.lit(0))).select(
        F.col("_slice").alias("_o_slice"), F.col(group).alias("_o_group"), "_offset"
    )
    # NULL is a group of its own, so the group key is matched null-safely.
    # The offsets table has at most one row per slice and group a slice
    # touches (about slices + groups rows), so it is broadcast.
    cond = (F.col("_slice") == F.col("_o_slice")) & F.col(group).eqNullSafe(F.col("_o_group"))
    joined = local.join(F.broadcast(offsets), cond, "inner")
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop(
        "_slice", "_local", "_offset", "_o_slice", "_o_group"
    )


def abc_classes(lines: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """A/B/C class of each SKU by cumulative share of its brand's value.

    A SKU is 'A' while the share accumulated before it is below ``a_share``,
    'B' below ``b_share``, else 'C'. Brands whose total is not positive get
    no rows.
    """
    values = sku_values(lines)
    brand_totals = values.groupBy(F.col("brand").alias("_b")).agg(F.sum("sku_value").alias("_brand_total"))
    positive = values.join(
        brand_totals.where(F.col("_brand_total") > 0), F.col("brand").eqNullSafe(F.col("_b")), "inner"
    ).select("brand", "sku", "sku_value", "_brand_total")
    cum = running_sum(positive, "brand", [F.col("sku_value").desc(), F.col("sku").asc()], "sku_value", "_cum")
    share = F.col("_cum").cast("double") / F.col("_brand_total").cast("double")
    own = F.col("sku_value").cast("double") / F.col("_brand_total").cast("double")
    before = share - own
    cls = F.when(before < a_share, "A").when(before < b_share, "B").otherwise("C")
    return cum.select(
        "brand",
        "sku",
        F.col("sku_value").cast(VALUE_TYPE).alias("sku_value"),
        share.alias("cumulative_share"),
        cls.alias("abc_class"),
    )


def brand_shares(lines: DataFrame) -> DataFrame:
    """Each brand's value and share of all brands' value.

    The grand total is a window over one row per brand (a few dozen rows), not
    over lines.
    """
    per_brand = lines.groupBy("brand").agg(sum_value().alias("inventory_value"))
    total = F.sum("inventory_value").over(Window.partitionBy())
    return per_brand.select("brand", "inventory_value", div0(F.col("inventory_value"), total).alias("share"))


def value_rollup(lines: DataFrame) -> DataFrame:
    """Value by source and brand, with per-source subtotals and a grand total.

    Lines are summed per source and brand first; the rollup then runs over
    those few rows instead of tripling every line.
    """
    per_brand = lines.groupBy("source", "brand").agg(sum_value().alias("_v"))
    rolled = per_brand.rollup("source", "brand").agg(
        F.grouping_id("source", "brand").alias("_gid"), sum_value("_v").alias("inventory_value")
    )
    level = F.when(F.col("_gid") == 0, "source_brand").when(F.col("_gid") == 1, "source").otherwise("all")
    return rolled.select(level.alias("level"), "source", "brand", "inventory_value")
