"""Session settings the jobs rely on, and the shared folder for their tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the valuation is written for. Adaptive execution re-plans joins
# from measured sizes (a side under the broadcast threshold is broadcast, the
# rest sort-merge joined), sizes shuffle partitions from the data, and splits
# skewed join partitions such as a hot SKU's; table writes rely on it to
# rebalance partitioned output. 256 MB scan splits and shuffle partitions keep
# tasks well inside executor memory at any data size. Timestamps are stored
# without zone, so the session zone only affects conversions at the edges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Sets :data:`RECOMMENDED_CONF` on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``) for job tables.

    Raises when the cluster names none: job tables must live where every
    executor can reach them and where they survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/stockledger/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points the context's checkpoint folder at the shared folder if unset.

    ``DataFrame.checkpoint`` writes to the context's folder; it is taken from
    ``spark.checkpoint.dir`` when the cluster sets it at start-up, and set
    here from the session setting otherwise.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = shared_dir(spark)
    sc.setCheckpointDir(path)
    return path
