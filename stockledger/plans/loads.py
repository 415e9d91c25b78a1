"""Clean loads: typed tables of usable rows and a quarantine of the rest.

Every input row lands in exactly one of the two tables, with the first
applicable reason in the quarantine. After writing, the job reads both tables
back and checks that their row counts add up to the input's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockledger.functions.calendar import month_start, week_start
from stockledger.plans.storage import write_balanced
from stockledger.sources.dates import date_from_text, timestamp_from_text
from stockledger.sources.tables import COST_COLUMNS, STOCK_COLUMNS, Source, require_columns

DATE_TYPES = (T.StringType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _check_types(raw: DataFrame, checks: dict[str, tuple], what: str) -> None:
    for col, allowed in checks.items():
        dtype = raw.schema[col].dataType
        if not isinstance(dtype, allowed):
            raise TypeError(f"{what}: column {col} has unsupported type {dtype.simpleString()}")


def _stock_with_reason(raw: DataFrame, source_id: int) -> DataFrame:
    dtype = raw.schema["reporting_date"].dataType
    c = F.col("reporting_date")
    if isinstance(dtype, T.StringType):
        parsed = timestamp_from_text(c)
        as_text = c
    else:
        parsed = c.cast("timestamp_ntz")
        as_text = F.date_format(parsed, "yyyy-MM-dd HH:mm:ss")
    reason = (
        F.when(F.col("sku").isNull(), "null_sku").when(c.isNull(), "null_date").when(parsed.isNull(), "bad_date")
    )
    loaded = F.col("loaded_at").cast("timestamp_ntz") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp_ntz")
    return raw.select(
        F.lit(source_id).cast("int").alias("source"),
        F.col("brand").cast("string").alias("brand"),
        F.col("sku").alias("sku"),
        parsed.alias("reporting_ts"),
        as_text.alias("reporting_text"),
        F.col("quantity").alias("quantity"),
        loaded.alias("loaded_at"),
        reason.alias("reason"),
    )


def stock_load_frames(sources: list[Source]) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` stock rows of all sources, lazily."""
    frames = []
    for s in sources:
        require_columns(s.stock, STOCK_COLUMNS, f"stock table of source {s.source_id}")
        _check_types(
            s.stock,
            {"reporting_date": DATE_TYPES, "quantity": (T.NumericType,), "sku": (T.IntegralType, T.StringType)},
            f"stock table of source {s.source_id}",
        )
        frames.append(_stock_with_reason(s.stock, s.source_id))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    clean = rows.where(F.col("reason").isNull()).select(
        "source",
        "brand",
        "sku",
        F.col("reporting_ts").alias("reporting_date"),
        "quantity",
        "loaded_at",
        week_start("reporting_ts").alias("reporting_week"),
    )
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        "source",
        "brand",
        "sku",
        F.col("reporting_text").alias("reporting_date"),
        "quantity",
        "loaded_at",
        "reason",
    )
    return clean, quarantine


def _cost_with_reason(raw: DataFrame, source_id: int) -> DataFrame:
    dtype = raw.schema["month_start_date"].dataType
    c = F.col("month_start_date")
    if isinstance(dtype, T.StringType):
        parsed = date_from_text(c)
        as_text = c
    else:
        parsed = c.cast("date")
        as_text = F.date_format(parsed, "yyyy-MM-dd")
    reason = (
        F.when(F.col("sku").isNull(), "null_sku").when(c.isNull(), "null_month").when(parsed.isNull(), "bad_month")
    )
    loaded = F.col("loaded_at").cast("timestamp_ntz") if "loaded_at" in raw.columns else F.lit(None).cast("timestamp_ntz")
    return raw.select(
        F.lit(source_id).cast("int").alias("source"),
        F.col("sku").alias("sku"),
        parsed.alias("month_date"),
        as_text.alias("month_text"),
        F.col("cost").alias("cost"),
        loaded.alias("loaded_at"),
        reason.alias("reason"),
    )


def cost_load_frames(sources: list[Source]) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` cost rows of all sources, lazily."""
    frames = []
    for s in sources:
        require_columns(s.cost, COST_COLUMNS, f"cost table of source {s.source_id}")
        _check_types(
            s.cost,
            {"month_start_date": DATE_TYPES, "cost": (T.NumericType,), "sku": (T.IntegralType, T.StringType)},
            f"cost table of source {s.source_id}",
        )
        frames.append(_cost_with_reason(s.cost, s.source_id))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    clean = rows.where(F.col("reason").isNull()).select(
        "source",
        "sku",
        F.col("month_date").alias("month_start_date"),
        "cost",
        "loaded_at",
        month_start("month_date").alias("cost_month"),
    )
    quarantine = rows.where(F.col("reason").isNotNull()).select(
        "source",
        "sku",
        F.col("month_text").alias("month_start_date"),
        "cost",
        "loaded_at",
        "reason",
    )
    return clean, quarantine


def _count_rows(sources: list[Source], which: str) -> int:
    total = 0
    for s in sources:
        total += getattr(s, which).count()
    return total


def load_clean(
    spark: SparkSession,
    sources: list[Source],
    out_dir: str,
    kind: str,
) -> tuple[DataFrame, DataFrame]:
    """Writes ``{out_dir}/clean`` and ``{out_dir}/quarantine`` and checks counts.

    ``kind`` is 'stock' (clean table partitioned by ``reporting_week``) or
    'cost' (partitioned by ``cost_month``). Returns both tables as read back.
    """
    if kind == "stock":
        clean, quarantine = stock_load_frames(sources)
        part = "reporting_week"
    elif kind == "cost":
        clean, quarantine = cost_load_frames(sources)
        part = "cost_month"
    else:
        raise ValueError(f"unknown load kind: {kind}")
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    write_balanced(clean, clean_path, part)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    clean_back = spark.read.parquet(clean_path)
    quarantine_back = spark.read.parquet(quarantine_path)
    expected = _count_rows(sources, kind)
    written = clean_back.count() + quarantine_back.count()
    if written != expected:
        raise RuntimeError(f"{kind} load wrote {written} rows for {expected} input rows")
    return clean_back, quarantine_back
