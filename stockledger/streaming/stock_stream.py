"""Costing, validating and valuing stock snapshots as they land.

Stock tables are read as file streams (new files in a landing folder become
new micro-batches, oldest first); cost tables are lookup data. The costing
stream uses the cost files present when it starts, the valuing stream those
present at each micro-batch.
Each query keeps its progress in a checkpoint folder, and every sink is
exactly-once: the file sink commits through its own log, and the
``foreachBatch`` sinks write each micro-batch into a folder named by its batch
id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it. A backlog is taken up in several batches, of at
most ``MAX_FILES`` files of each source.

Late snapshots need no watermark: the brand-week values recompute the weeks a
batch touches from all lines stored so far, so a row landing months late
still changes its week, and a replayed row (an equal line) changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.calendar import as_of_week, day_of, week_start
from stockledger.operators.costing import costed_stock, keyed_cost, keyed_stock
from stockledger.operators.valuation import LINE_COLUMNS, VALUE_TYPE, brand_week_value, with_line_value
from stockledger.plans.loads import _stock_with_reason
from stockledger.plans.storage import overwrite_partitions, read_or_none
from stockledger.sources.tables import typed_cost, typed_stock
from stockledger.streaming import batches

MAX_FILES = 1000


def landing_glob(path: str) -> str:
    """Stream path for exactly one landing folder or file, as the pattern a single file needs."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stock_stream(spark: SparkSession, stock_paths: dict[int, str], max_files: int | None = None) -> list:
    """One raw file stream per source: ``[(source_id, streaming DataFrame)]``."""
    out = []
    for sid, path in sorted(stock_paths.items()):
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        out.append((sid, reader.parquet(landing_glob(path))))
    return out


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _static_cost(spark: SparkSession, cost_paths: dict[int, str]) -> DataFrame:
    return _union([typed_cost(spark.read.parquet(p), sid) for sid, p in sorted(cost_paths.items())])


def stream_costed_stock(
    spark: SparkSession,
    stock_paths: dict[int, str],
    cost_paths: dict[int, str],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = MAX_FILES,
):
    """Appends costed stock rows to the Parquet table at ``out_path``.

    A stream-static inner join on ``(source, sku, month)``; rows keep their
    repeats. Returns the started query (already finished with ``available_now``).
    """
    streams = [typed_stock(raw, sid) for sid, raw in read_stock_stream(spark, stock_paths, max_files)]
    costed = costed_stock(_union(streams), _static_cost(spark, cost_paths))
    writer = costed.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start(out_path)
    if available_now:
        query.awaitTermination()
    return query


def stream_stock_validation(
    spark: SparkSession,
    stock_paths: dict[int, str],
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = MAX_FILES,
):
    """Routes landing stock rows to a clean table and a quarantine table.

    Reasons are those of the clean load ('null_sku', 'null_date', 'bad_date').
    Each micro-batch writes ``batch_id=<n>`` folders in both tables.
    """
    rows = _union([_stock_with_reason(raw, sid) for sid, raw in read_stock_stream(spark, stock_paths, max_files)])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clean = batch.where(F.col("reason").isNull()).select(
            "source",
            "brand",
            "sku",
            F.col("reporting_ts").alias("reporting_date"),
            "quantity",
            "loaded_at",
            week_start("reporting_ts").alias("reporting_week"),
        )
        bad = batch.where(F.col("reason").isNotNull()).select(
            "source", "brand", "sku", F.col("reporting_text").alias("reporting_date"), "quantity", "loaded_at", "reason"
        )
        clean.write.mode("overwrite").parquet(f"{clean_path}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_batched_table(spark: SparkSession, path: str) -> DataFrame | None:
    """All micro-batch folders of a ``foreachBatch`` table, without ``batch_id``."""
    df = read_or_none(spark, path)
    return None if df is None else df.drop("batch_id")


def _stock_lines(stock: DataFrame) -> DataFrame:
    """What the valuation needs of each snapshot."""
    return keyed_stock(stock).select(
        "source",
        "sku",
        "_month",
        "brand",
        F.col("quantity").alias("available_stock"),
        week_start("reporting_date").alias("reporting_week"),
        F.year(day_of("reporting_date")).alias("year"),
    )


def stream_brand_week_value(
    spark: SparkSession,
    stock_paths: dict[int, str],
    cost_paths: dict[int, str],
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = MAX_FILES,
):
    """Keeps inventory value per brand and week up to date as stock lands.

    Per micro-batch: the landed rows are reduced to stock lines and stored in
    ``{table_path}/lines`` by week. The weeks they touch, and those of months
    whose costs changed since the last batch, are valued from all stored lines
    at today's costs and replace those weeks in ``{table_path}/values``. A run
    that ends also takes up costs that landed without stock.
    """
    streams = [typed_stock(raw, sid) for sid, raw in read_stock_stream(spark, stock_paths, max_files)]
    stock = _union(streams)
    lines_path, values_path, costs_path = (f"{table_path}/{t}" for t in ("lines", "values", "costs"))

    schema = _stock_lines(stock).schema

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(_stock_lines(batch).distinct(), lines_path, batch_id, "reporting_week")
        stored = batches.read_batch(spark, lines_path, schema, batch_id)
        revalue({r[0] for r in stored.select("reporting_week").distinct().collect()}, batch_id)

    def revalue(weeks: set, last: int) -> None:
        raw = keyed_cost(_static_cost(spark, cost_paths))
        counts = {r[0]: r[1] for r in raw.groupBy("_month").count().collect()}
        before = read_or_none(spark, costs_path)
        known = {} if before is None else {r[0]: r[1] for r in before.collect()}
        for month in [m for m, n in counts.items() if known.get(m) != n]:
            weeks |= {as_of_week(month + _dt.timedelta(days=d)) for d in range(31)}
        if not weeks:
            return
        cost = raw.select("source", "sku", "_month", F.col("cost").alias("prod_cost")).distinct()
        stored = batches.read_batches(spark, lines_path, schema, last).where(F.col("reporting_week").isin(list(weeks)))
        lines = stored.join(cost, ["source", "sku", "_month"]).select(*LINE_COLUMNS).distinct()
        overwrite_partitions(brand_week_value(with_line_value(lines)), values_path, ["reporting_week"])
        rows = spark.createDataFrame(list(counts.items()), "month date, n long")
        rows.coalesce(1).write.mode("overwrite").parquet(costs_path)

    writer = stock.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        last = batches.last_batch(spark, checkpoint)
        if last >= 0:
            revalue(set(), last)
    return query


def read_brand_week_values(spark: SparkSession, table_path: str) -> DataFrame:
    """Current value per brand and week."""
    schema = f"brand string, inventory_value {VALUE_TYPE}, reporting_week date"
    return spark.read.schema(schema).parquet(f"{table_path}/values").select("brand", "reporting_week", "inventory_value")
