"""Inventory valuation and growth reporting on Spark.

Weekly stock snapshots are priced at their source's monthly unit cost, valued
per SKU and brand, and compared across weeks (year over year by default).
Every step is a lazy DataFrame-to-DataFrame function built from Spark's
built-in operators, so Catalyst can push filters into the Parquet scans and
plan the joins and aggregations for the cluster it runs on.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
