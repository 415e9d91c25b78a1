"""Alerts for products that have gone four weeks without a new count.

A count keeps its product current from its landing until 28 days after its
date; a product is missing between such spans. ``loaded_at`` is the clock, for
each source its own. A micro-batch moves the clock on and raises the alerts
whose spell starts in between. All it needs from earlier batches are counts
that had not run out yet, which are stored by the week in which they do, and
the alerts that are still open.

Each batch writes folders of its own in ``counts``, ``alerts`` and ``clock`` and
reads those of earlier batches only, so a batch that is repeated after a stop
replaces its own output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.functions.calendar import week_start
from stockledger.sources.tables import typed_stock
from stockledger.streaming import batches
from stockledger.streaming.stock_stream import read_stock_stream

DAYS = 28
_COUNTS = "source int, sku long, landed timestamp_ntz, counted timestamp_ntz, until timestamp_ntz, week date"
_ALERTS = "source int, sku long, missing_from timestamp_ntz, last_count timestamp_ntz, found_at timestamp_ntz"
_CLOCK = "source int, now timestamp_ntz"
_PRODUCT = ["source", "sku"]


def spells(spans: DataFrame) -> DataFrame:
    """Spells without a current count: ``source, sku, missing_from, last_count, found_at``.

    ``spans(source, sku, landed, counted, until)`` are counts. One that had run
    out when it landed only matters as the first of its product, which is
    missing from then on. The last spell of a product has no ``found_at`` yet.
    """
    # Later landings of one count add nothing, so they go before a product's rows meet.
    spans = spans.groupBy(*_PRODUCT, "counted", "until").agg(F.min("landed").alias("landed"))
    in_order = Window.partitionBy(*_PRODUCT).orderBy("landed", F.desc("counted"))
    spans = spans.withColumn("no", F.row_number().over(in_order)).where("no = 1 OR until > landed")
    spans = spans.withColumn("end", F.struct(F.greatest("until", "landed").alias("at"), "counted"))
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    broken = spans.withColumn("before", before).where("landed > before.at").select(*_PRODUCT, "before", F.col("landed").alias("found_at"))
    last = spans.groupBy(*_PRODUCT).agg(F.max("end").alias("before")).withColumn("found_at", F.lit(None).cast("timestamp_ntz"))
    return broken.union(last).select(*_PRODUCT, F.col("before.at").alias("missing_from"), F.col("before.counted").alias("last_count"), "found_at")


def stream_missing_counts(
    spark: SparkSession, stock_paths: dict[int, str], table_path: str, checkpoint: str, available_now: bool = True, max_files: int | None = None
):
    """Raises and closes alerts under ``table_path`` as stock lands, in the order of ``loaded_at``.

    Rows without a SKU or date only move the clock. Returns the started query
    (already finished with ``available_now``).
    """
    stock = reduce(DataFrame.unionByName, [typed_stock(raw, sid) for sid, raw in read_stock_stream(spark, stock_paths, max_files)])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts, alerts, clock = (f"{table_path}/{t}" for t in ("counts", "alerts", "clock"))
        until = (F.col("counted") + F.expr(f"INTERVAL {DAYS} DAYS")).alias("until")
        # A product counted many times is one row for each landing.
        landed = batch.groupBy(*_PRODUCT, F.col("loaded_at").alias("landed")).agg(F.max("reporting_date").alias("counted")).select("*", until)
        batches.write_batch(landed.withColumn("week", week_start("until")), counts, batch_id, "week")

        before = {r.source: r.now for r in batches.read_batches(spark, clock, _CLOCK, batch_id - 1).groupBy("source").agg(F.max("now").alias("now")).collect()}
        new = batches.read_batch(spark, counts, _COUNTS, batch_id)
        stored = batches.read_batches(spark, counts, _COUNTS, batch_id - 1)
        now = before | {r.source: max(r.now, before.get(r.source, r.now)) for r in new.groupBy("source").agg(F.max("landed").alias("now")).collect()}
        batches.write_batch(spark.createDataFrame(list(now.items()), _CLOCK).coalesce(1), clock, batch_id)

        raised = [spark.createDataFrame([], _ALERTS)]
        for source, at in now.items():
            since = before.get(source)
            own = F.col("source") == source
            spans = new.where(own & F.col("sku").isNotNull() & F.col("counted").isNotNull())
            started = F.col("missing_from") < F.lit(at)
            if since is not None:
                valid = (F.col("week") >= week_start(F.lit(since))) & (F.col("until") >= F.lit(since)) & (F.col("until") > F.col("landed"))
                still_open = _alerts(batches.read_batches(spark, alerts, _ALERTS, batch_id - 1)).where(own & F.col("found_at").isNull())
                # An open alert stands for the counts before it.
                still_open = still_open.select(*_PRODUCT, F.col("missing_from").alias("landed"), F.col("last_count").alias("counted"), F.col("missing_from").alias("until"))
                spans = spans.select(still_open.columns).union(stored.where(own & valid & F.col("sku").isNotNull()).select(still_open.columns)).union(still_open)
                started &= (F.col("missing_from") >= F.lit(since)) | F.col("found_at").isNotNull()
            raised.append(spells(spans).where(started))
        batches.write_batch(reduce(DataFrame.union, raised), alerts, batch_id)

    writer = stock.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _alerts(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*_PRODUCT, "missing_from").agg(F.max("last_count").alias("last_count"), F.max("found_at").alias("found_at"))


def read_missing_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Every alert once: ``source, sku, missing_from, last_count, found_at``, the last NULL while it is open.

    Reads each batch's own folder in ``alerts``, so none of them may be removed.
    """
    return _alerts(batches.read_all(spark, f"{table_path}/alerts", _ALERTS))
