"""Tables that grow by one micro-batch at a time and stay quick to read.

Every batch writes a folder of its own, so one that is repeated after a stop
replaces its own rows. Read that way, a stream of one-minute batches has half a
million folders after a year. So each ``MERGED`` batches are also written as one
folder of the next level, and each ``MERGED`` of those again. A reader takes the
few largest folders that together hold all batches up to the one it names.

Nothing is deleted. A retention job may remove folders that a higher level holds
as well, once the stream has committed the batch that completed the higher one,
but not from tables read with :func:`read_all`, which needs every batch's own folder.
Tables are sets of rows; merging drops repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGED = 32


def folders(last: int) -> list[tuple[int, int]]:
    """Level and last batch of the folders that hold batches 0 to ``last``, each batch once."""
    found, held, level = [], 0, 0
    while MERGED ** (level + 1) <= last + 1:
        level += 1
    while level >= 0:
        while held + MERGED**level <= last + 1:
            held += MERGED**level
            found.append((level, held - 1))
        level -= 1
    return found


def _folder(path: str, level: int, last: int) -> str:
    return f"{path}/level={level}/last={last}"


def _read(spark: SparkSession, path: str, schema, some: list[tuple[int, int]]) -> DataFrame:
    if not some:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*[_folder(path, *f) for f in some])
    return rows.drop("level", "last")


def read_batches(spark: SparkSession, path: str, schema, last: int) -> DataFrame:
    """Rows of batches 0 to ``last``; none for -1."""
    return _read(spark, path, schema, folders(last))


def read_batch(spark: SparkSession, path: str, schema, batch_id: int) -> DataFrame:
    """Rows of one batch."""
    return _read(spark, path, schema, [(0, batch_id)])


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of every batch, for readers that don't know the last one; lists a folder for each."""
    return spark.read.schema(schema).parquet(f"{path}/level=0").drop("last")


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_col: str | None = None) -> None:
    """Stores a batch, and merges the folders that it completes."""

    def write(df: DataFrame, level: int) -> None:
        df = df.hint("rebalance", partition_col) if partition_col else df
        writer = df.write.mode("overwrite")
        writer = writer.partitionBy(partition_col) if partition_col else writer
        writer.parquet(_folder(path, level, batch_id))

    write(rows, 0)
    level = 1
    while (batch_id + 1) % MERGED**level == 0:
        size = MERGED ** (level - 1)
        parts = [(level - 1, batch_id - i * size) for i in reversed(range(MERGED))]
        write(_read(rows.sparkSession, path, rows.schema, parts).distinct(), level)
        level += 1


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch a stream has finished, -1 before the first; Spark keeps the commits of the last hundred."""
    commits = spark.read.text(f"{checkpoint}/commits").select(F.max(F.col("_metadata.file_name").cast("long")))
    last = commits.first()[0]
    return -1 if last is None else last
