"""Small helpers for the Parquet tables the jobs write.

Tables are plain Parquet folders. Replacing part of a table uses Spark's
dynamic partition overwrite, which swaps exactly the partitions a write
produces when the job commits. A write never reads the partitions it
replaces: new content is first written to a staging folder of the table, so
the overwrite reads from there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replaces the partitions of ``path`` present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_balanced(df: DataFrame, path: str, partition_col: str, mode: str = "overwrite") -> None:
    """Writes ``df`` partitioned by ``partition_col`` in few, evenly sized files.

    The ``rebalance`` hint clusters rows by the partition column in one
    shuffle; adaptive execution then splits partitions that are too large
    (a big week, a hot SKU or a run of identical rows is spread over several
    tasks) and merges small ones, so each folder gets a few files of a
    reasonable size, without a sampling pass over the input.
    """
    df.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col).parquet(path)
