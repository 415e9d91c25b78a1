"""Small steps the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockledger.session import new_run_dir


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def whole_text(name: str = "text") -> Column:
    """The column as text, a null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone, whatever other columns ``docs`` has."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, compression: str = "snappy", partition_by: str | None = None) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts the lineage: a lost executor costs the tasks of the running stage,
    not the steps before this table, and Python steps above it run once. The
    shuffle files of the write go when it ends, since nothing reads them again.
    """
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", compression).parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_range_heads(df: DataFrame, range_column: str, order: list[str]) -> DataFrame:
    """``df`` with the first row of each range repeated in the range before it, marked by ``_copy``.

    ``range_column`` numbers consecutive ranges of ``order``, small enough for
    a task each; the last range comes before the first. Feeds :func:`with_next`.
    """
    # One row per range: few enough for one task and for a broadcast.
    heads = df.groupBy(range_column).agg(F.min(F.struct(*order)).alias("_head"))
    before, last = Window.orderBy(range_column), Window.orderBy(F.desc(range_column))
    heads = heads.select("_head", F.coalesce(F.lag(range_column).over(before), F.first(range_column).over(last)).alias("_before"))
    same = F.lit(True)
    for c in order:
        same &= F.col(c).eqNullSafe(F.col("_head")[c])
    copies = df.join(F.broadcast(heads), same).withColumn(range_column, F.col("_before")).select(*df.columns, F.lit(True).alias("_copy"))
    return df.withColumn("_copy", F.lit(False)).unionByName(copies)


def with_next(rows: DataFrame, range_column: str, order: list[str], columns: list[str]) -> DataFrame:
    """Rows with ``next``, a struct of ``columns`` of the row that follows in ``order``; after the last comes the first.

    ``rows`` come from :func:`with_range_heads`: ranges are put in order
    separately, and a range's last row is followed by the copy it holds.
    """
    following = F.lead(F.struct(*columns)).over(Window.partitionBy(range_column).orderBy("_copy", *order))
    return rows.withColumn("next", following).where(~F.col("_copy")).drop("_copy")
