"""Readers for the raw stock and cost tables of each source."""

from stockledger.sources.tables import (
    COST_COLUMNS,
    STOCK_COLUMNS,
    CleanTables,
    Source,
    cost_table_path,
    read_clean_tables,
    read_named_sources,
    read_sources,
    scan_product_cost,
    scan_weekly_stock,
    stock_table_path,
    typed_cost,
    typed_stock,
)

__all__ = [
    "COST_COLUMNS",
    "STOCK_COLUMNS",
    "CleanTables",
    "Source",
    "cost_table_path",
    "read_clean_tables",
    "read_named_sources",
    "read_sources",
    "scan_product_cost",
    "scan_weekly_stock",
    "stock_table_path",
    "typed_cost",
    "typed_stock",
]
