"""The raw tables of a source and their typed, source-tagged form.

A source is one pair of tables: weekly stock snapshots and monthly unit costs.
Costs only ever price stock of their own source, so every typed row carries a
``source`` id and every join includes it.

Loaders deliver dates in different physical types (timestamps, dates or ISO
text); the typed relations fix one type per column and fail loudly on text
that is not a date, rather than letting stock vanish from the valuation.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.sources.dates import to_date, to_timestamp_ntz

STOCK_COLUMNS = ("brand", "sku", "reporting_date", "quantity")
COST_COLUMNS = ("sku", "month_start_date", "cost")
DEFAULT_SOURCES = (1, 2)


@dataclass(frozen=True)
class Source:
    """One source's raw stock and cost tables."""

    source_id: int
    stock: DataFrame
    cost: DataFrame


def stock_table_path(base_dir: str, source_id: int) -> str:
    """Location of a source's stock table under ``base_dir``."""
    return os.path.join(base_dir, f"brand{source_id}_weekly_stock.parquet")


def cost_table_path(base_dir: str, source_id: int) -> str:
    """Location of a source's cost table under ``base_dir``."""
    return os.path.join(base_dir, f"brand{source_id}_prod_cost.parquet")


def read_sources(
    spark: SparkSession, base_dir: str, source_ids: tuple[int, ...] = DEFAULT_SOURCES
) -> list[Source]:
    """Read the stock and cost tables of every source under ``base_dir``."""
    return [
        Source(
            sid,
            spark.read.parquet(stock_table_path(base_dir, sid)),
            spark.read.parquet(cost_table_path(base_dir, sid)),
        )
        for sid in source_ids
    ]


def read_named_sources(spark: SparkSession, tables: dict[int, tuple[str, str]]) -> list[Source]:
    """Sources from catalog tables or views: source id to the names of its stock and cost table."""
    return [Source(sid, spark.table(stock), spark.table(cost)) for sid, (stock, cost) in tables.items()]


def require_columns(df: DataFrame, columns: tuple[str, ...], what: str) -> None:
    """Raise ``ValueError`` naming any of ``columns`` missing from ``df``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")


def _loaded_at(df: DataFrame) -> Column:
    if "loaded_at" in df.columns:
        return F.col("loaded_at").cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def typed_stock(raw: DataFrame, source_id: int, strict: bool = True) -> DataFrame:
    """Stock rows as ``source, brand, sku, reporting_date, quantity, loaded_at``.

    ``reporting_date`` becomes a timestamp without zone: stored timestamps as
    they are, 'YYYY-MM-DD' text as midnight and 'YYYY-MM-DD HH:MM:SS' with its
    time. Extra columns are ignored; rows are neither filtered nor merged.
    """
    require_columns(raw, STOCK_COLUMNS, f"stock table of source {source_id}")
    dtype = raw.schema["reporting_date"].dataType
    return raw.select(
        F.lit(source_id).cast("int").alias("source"),
        F.col("brand").cast("string").alias("brand"),
        F.col("sku").alias("sku"),
        to_timestamp_ntz(F.col("reporting_date"), dtype, "reporting_date", strict).alias(
            "reporting_date"
        ),
        F.col("quantity").alias("quantity"),
        _loaded_at(raw).alias("loaded_at"),
    )


def typed_cost(raw: DataFrame, source_id: int, strict: bool = True) -> DataFrame:
    """Cost rows as ``source, sku, month_start_date, cost, loaded_at``.

    ``month_start_date`` becomes a date with its day of month kept; any day
    names its whole month when costs are matched.
    """
    require_columns(raw, COST_COLUMNS, f"cost table of source {source_id}")
    dtype = raw.schema["month_start_date"].dataType
    return raw.select(
        F.lit(source_id).cast("int").alias("source"),
        F.col("sku").alias("sku"),
        to_date(F.col("month_start_date"), dtype, "month_start_date", strict).alias(
            "month_start_date"
        ),
        F.col("cost").alias("cost"),
        _loaded_at(raw).alias("loaded_at"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_weekly_stock(sources: list[Source], strict: bool = True) -> DataFrame:
    """Typed stock rows of all sources, stacked (no shuffle, repeats kept)."""
    return _union([typed_stock(s.stock, s.source_id, strict) for s in sources])


def scan_product_cost(sources: list[Source], strict: bool = True) -> DataFrame:
    """Typed cost rows of all sources, stacked (no shuffle, repeats kept)."""
    return _union([typed_cost(s.cost, s.source_id, strict) for s in sources])


@dataclass(frozen=True)
class CleanTables:
    """Paths of the stock and the cost table that a clean load wrote."""

    stock: str
    cost: str


def read_clean_tables(spark: SparkSession, stock_path: str, cost_path: str) -> tuple[DataFrame, DataFrame]:
    """Typed stock and cost rows from the tables a clean load wrote.

    The rows are already validated and typed, and the tables are partitioned
    by ``reporting_week`` and ``cost_month``; the valuation filters those
    columns, so a report over a few weeks reads only their folders.
    """
    stock = spark.read.parquet(stock_path).select(
        "source", "brand", "sku", "reporting_date", "quantity", "loaded_at", "reporting_week"
    )
    cost = spark.read.parquet(cost_path).select(
        "source", "sku", "month_start_date", "cost", "loaded_at", "cost_month"
    )
    return stock, cost
