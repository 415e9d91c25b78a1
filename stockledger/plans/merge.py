"""Replay-safe merges of landed batches into keyed tables.

A merged table holds one row per key with running aggregates (earliest and
latest landing time, number of stored copies). Merging a batch:

1. reads only the table partitions the batch touches (partition pruning on
   the partition column);
2. combines them with the batch by key in one aggregation, whose map side
   shrinks a batch full of replayed rows before it is shuffled;
3. writes the combined partitions to the table's staging folder, sorted so
   that neighbouring rows compress well there and in the shuffle that
   follows, then swaps them into the table with a dynamic partition overwrite;
4. records the batch id, so running the same batch again is a no-op.

Each step can be repeated after a failure without counting a batch twice
(see :func:`merge_batch`).

A key seen again in a later batch keeps one row: only its aggregates move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.plans.storage import overwrite_partitions, read_or_none


@dataclass(frozen=True)
class MergeSpec:
    """How a merged table is keyed and partitioned, and what it aggregates.

    ``aggregates`` maps an output column to ``(function, input column)``
    with function 'min', 'max' or 'count'; the merged value of 'count' is the
    sum of the counts.
    """

    keys: tuple[str, ...]
    partition: str
    aggregates: dict


def _as_merged(spec: MergeSpec, batch: DataFrame) -> DataFrame:
    """Each row of ``batch`` as a merged row of its own."""
    values = []
    for name, (fn, col) in spec.aggregates.items():
        if fn not in ("min", "max", "count"):
            raise ValueError(f"unsupported aggregate {fn}")
        values.append((F.lit(1).cast("long") if fn == "count" else F.col(col)).alias(name))
    return batch.select(*spec.keys, spec.partition, *values)


def _combine_aggregates(spec: MergeSpec) -> list:
    out = []
    for name, (fn, _) in spec.aggregates.items():
        if fn == "min":
            out.append(F.min(name).alias(name))
        elif fn == "max":
            out.append(F.max(name).alias(name))
        else:
            out.append(F.sum(name).alias(name))
    return out


def combine(spec: MergeSpec, current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The merged rows of the partitions that ``batch`` touches, from those of ``current`` and the batch."""
    rows = _as_merged(spec, batch)
    if current is not None:
        # Weeks or months, few enough for a list, which prunes the table's partitions.
        touched = [r[0] for r in batch.select(spec.partition).distinct().collect()]
        rows = current.where(F.col(spec.partition).isin(touched)).select(*rows.columns).unionByName(rows)
    return rows.groupBy(*spec.keys, spec.partition).agg(*_combine_aggregates(spec))


def merged_batch_ids(spark: SparkSession, table_path: str) -> set[str]:
    """Ids of the batches already merged into the table."""
    done = read_or_none(spark, f"{table_path}/_batches")
    if done is None:
        return set()
    return {r.batch_id for r in done.select("batch_id").distinct().collect()}


def _staged_batch(spark: SparkSession, table_path: str) -> str | None:
    staged = read_or_none(spark, f"{table_path}/_staged")
    if staged is None:
        return None
    rows = staged.collect()
    return rows[0].batch_id if rows else None


def merge_batch(spark: SparkSession, table_path: str, spec: MergeSpec, batch: DataFrame, batch_id: str) -> bool:
    """Merges ``batch`` into the table at ``table_path``; False if already merged.

    Steps, each safe to repeat after a failure: (1) the combined content of
    the touched partitions is written to ``_staging`` and ``_staged`` records
    which batch it holds; (2) the staged partitions replace the table's; (3)
    ``_batches`` records the batch. A rerun after a failure in (2) or (3)
    finds the batch staged and repeats (2) from the staged rows rather than
    combining the batch with a table that may already contain it. A batch left
    staged by a failed run is finished before another one is merged.
    """
    merged = merged_batch_ids(spark, table_path)
    if batch_id in merged:
        return False
    staging, staged = f"{table_path}/_staging", _staged_batch(spark, table_path)
    if staged not in (None, batch_id, *merged):
        _publish(spark, table_path, spec, staged)
    if staged != batch_id:
        combined = combine(spec, read_or_none(spark, f"{table_path}/data"), batch)
        combined.sortWithinPartitions(spec.partition, *spec.keys).write.mode("overwrite").option("compression", "zstd").parquet(staging)
        spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("overwrite").parquet(
            f"{table_path}/_staged"
        )
    _publish(spark, table_path, spec, batch_id)
    return True


def _publish(spark: SparkSession, table_path: str, spec: MergeSpec, batch_id: str) -> None:
    """Steps 2 and 3 of a merge, from the staged rows of ``batch_id``."""
    rows = spark.read.parquet(f"{table_path}/_staging").hint("rebalance", spec.partition)
    overwrite_partitions(rows, f"{table_path}/data", [spec.partition])
    spark.createDataFrame([(batch_id,)], "batch_id string").write.mode("append").parquet(f"{table_path}/_batches")


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table's content."""
    return spark.read.parquet(f"{table_path}/data")


STOCK_MERGE = MergeSpec(
    keys=("source", "brand", "sku", "reporting_date", "quantity"),
    partition="reporting_week",
    aggregates={"first_loaded_at": ("min", "loaded_at"), "copies": ("count", None)},
)

COST_MERGE = MergeSpec(
    keys=("source", "sku", "cost"),
    partition="cost_month",
    aggregates={"first_loaded_at": ("min", "loaded_at"), "last_loaded_at": ("max", "loaded_at")},
)
