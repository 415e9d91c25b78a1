"""Approximate answers that stay cheap over the whole history.

* Distinct SKU counts use mergeable HLL sketches. At 2^14 buckets (16 KB per
  group) a sketch's relative standard error is about 0.8%, so a 5% error is
  about six standard errors away; a sketch that has seen few values holds them
  as an exact list, so small counts come out exact.
* Quantiles use Spark's Greenwald-Khanna summaries with a bounded rank error.
* Heavy hitters are counted over all rows; pre-aggregation keeps that cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_count(lines: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Approximate distinct ``value`` per ``keys`` from an HLL sketch."""
    return lines.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).alias(out)
    )


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per ``key``."""
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, list(quantiles), QUANTILE_ACCURACY)
    agg = df.where(F.col(value).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return agg.select(key, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_keys(rows: DataFrame, group: str, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of their group's rows, counted over all rows.

    NULL keys count towards the group's rows but are not listed. The counts
    are pre-aggregated in each task, so a heavy key is never gathered.
    """
    counts = rows.groupBy(group, key).agg(F.count(F.lit(1)).alias("est_rows"))
    totals = counts.groupBy(group).agg(F.sum("est_rows").alias("_total"))
    return counts.join(totals, group).where(F.col(key).isNotNull() & (F.col("est_rows") >= F.col("_total") * min_share)).select(
        group, key, "est_rows", (F.col("est_rows") / F.col("_total")).alias("est_share")
    )
