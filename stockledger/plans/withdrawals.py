"""Brand-week values from which a faulty load can be taken back.

The table keeps the distinct stock and cost rows of every load, marked with the
landing they came with, and a log of which loads count. A valuation line stands as long as a stock row and a cost
row of loads that count still give it, so withdrawing a load never touches what
other loads support as well. Nothing is added or subtracted: a change writes
its line to the log, then values the weeks that the load can have changed from
the rows that now count. Repeating either step gives the same table, so a
change that was stopped is finished by the next call.

Folders under the table's path: ``stock`` and ``cost`` by month, ``values`` by
``reporting_week``, ``log`` and ``valued``. Rows of a landing that was
stopped before it was logged are never read.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.calendar import as_of_week, day_of, months_of_weeks, week_start
from stockledger.operators.costing import keyed_cost, keyed_stock
from stockledger.operators.valuation import LINE_COLUMNS, VALUE_TYPE, sum_value, with_line_value
from stockledger.plans.storage import overwrite_partitions, read_or_none, write_balanced

_LOG = "change long, load string, landing string, counts boolean"
_STOCK = "source int, sku long, brand string, available_stock decimal(12,2), year int, reporting_week date, landing string, month date"
_COST = "source int, sku long, prod_cost decimal(12,2), landing string, month date"
_VALUES = f"brand string, inventory_value {VALUE_TYPE}, lines long, reporting_week date"


def land_loads(spark: SparkSession, table_path: str, stock: DataFrame, cost: DataFrame) -> list[str]:
    """Lands all loads found in typed ``stock`` and ``cost`` rows, each with its name in a column ``load``.

    Loads that count already are left alone; withdrawn ones count again, with
    the rows given now. Returns the names of the loads that were landed.
    """
    finish_changes(spark, table_path)
    counting = {name for name, (_, counts) in _loads(spark, table_path).items() if counts}
    new = sorted({r.load for r in stock.select("load").union(cost.select("load")).distinct().collect()} - counting)
    if not new:
        return []
    call = uuid.uuid4().hex
    landing = F.concat_ws("/", F.lit(call), "load").alias("landing")
    month = F.col("_month").alias("month")
    rows = keyed_stock(stock.where(F.col("load").isin(new))).select(
        "source", "sku", "brand", F.col("quantity").alias("available_stock"), F.year(day_of("reporting_date")).alias("year"), week_start("reporting_date").alias("reporting_week"), landing, month
    )
    costs = keyed_cost(cost.where(F.col("load").isin(new))).select("source", "sku", F.col("cost").alias("prod_cost"), landing, month)
    write_balanced(rows.distinct(), f"{table_path}/stock", "month", "append")
    write_balanced(costs.distinct(), f"{table_path}/cost", "month", "append")
    _change(spark, table_path, {name: f"{call}/{name}" for name in new}, True)
    return new


def withdraw_load(spark: SparkSession, table_path: str, load: str) -> bool:
    """Takes ``load`` out of the table; False if it does not count anyway."""
    finish_changes(spark, table_path)
    landing, counts = _loads(spark, table_path).get(load, (None, False))
    if counts:
        _change(spark, table_path, {load: landing}, False)
    return counts


def read_values(spark: SparkSession, table_path: str) -> DataFrame:
    """``brand, reporting_week, inventory_value, lines``: value and number of distinct valuation lines."""
    values = spark.read.schema(_VALUES).parquet(f"{table_path}/values")
    return values.where("lines > 0").select("brand", "reporting_week", "inventory_value", "lines")


def finish_changes(spark: SparkSession, table_path: str) -> None:
    """Values the weeks of changes that were logged but stopped before their end."""
    log, valued = read_or_none(spark, f"{table_path}/log"), read_or_none(spark, f"{table_path}/valued")
    if log is None:
        return
    open_changes = log if valued is None else log.join(valued, "change", "left_anti")
    landings: dict[int, list[str]] = {}
    for r in open_changes.collect():
        landings.setdefault(r.change, []).append(r.landing)
    for change in sorted(landings):
        _value_again(spark, table_path, landings[change])
        _append(spark, [(change,)], "change long", f"{table_path}/valued")


def _append(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _loads(spark: SparkSession, table_path: str) -> dict[str, tuple[str, bool]]:
    """Every load ever landed: the landing that its rows are marked with, and whether it counts now."""
    log = read_or_none(spark, f"{table_path}/log")
    latest = [] if log is None else log.groupBy("load").agg(F.max(F.struct("change", "landing", "counts")).alias("last")).collect()
    return {r.load: (r.last.landing, r.last.counts) for r in latest}


def _change(spark: SparkSession, table_path: str, landings: dict[str, str], counts: bool) -> None:
    log = read_or_none(spark, f"{table_path}/log")
    change = 1 + (0 if log is None else log.agg(F.max("change")).first()[0])
    _append(spark, [(change, load, landing, counts) for load, landing in landings.items()], _LOG, f"{table_path}/log")
    finish_changes(spark, table_path)


def _value_again(spark: SparkSession, table_path: str, landings: list[str]) -> None:
    """Replaces the values of the weeks that ``landings`` change, and of no others."""
    stock = spark.read.schema(_STOCK).parquet(f"{table_path}/stock")
    cost = spark.read.schema(_COST).parquet(f"{table_path}/cost")
    changed = F.col("landing").isin(landings)
    weeks = {r[0] for r in stock.where(changed).select("reporting_week").distinct().collect()}
    for (month,) in cost.where(changed).select("month").distinct().collect():
        weeks |= {as_of_week(month + _dt.timedelta(days=d)) for d in range(31)}
    if not weeks:
        return
    weeks = sorted(weeks)
    counting = F.col("landing").isin([landing for landing, counts in _loads(spark, table_path).values() if counts])
    in_weeks, in_months = F.col("reporting_week").isin(weeks), F.col("month").isin(months_of_weeks(weeks))
    stock = stock.where(in_months & in_weeks & counting)
    cost = cost.where(in_months & counting).select("source", "sku", "month", "prod_cost").distinct()
    lines = with_line_value(stock.join(cost, ["source", "sku", "month"]).select(*LINE_COLUMNS).distinct())
    now = lines.groupBy("brand", "reporting_week").agg(sum_value().alias("inventory_value"), F.count(F.lit(1)).alias("lines"))
    # Stands for a week without lines, whose folder an overwrite could not empty.
    none = spark.createDataFrame([(None, None, 0, w) for w in weeks], _VALUES)
    staged = f"{table_path}/staged_values"
    now.select(*none.columns).union(none).write.mode("overwrite").parquet(staged)
    now = spark.read.schema(_VALUES).parquet(staged)
    before = read_or_none(spark, f"{table_path}/values")
    if before is not None:
        before = spark.read.schema(_VALUES).parquet(f"{table_path}/values").where(in_weeks)
        signed = now.withColumn("n", F.lit(1)).union(before.withColumn("n", F.lit(-1)))
        changed = signed.groupBy(*now.columns).agg(F.sum("n").alias("n")).where("n <> 0").select("reporting_week").distinct()
        now = now.where(F.col("reporting_week").isin([r[0] for r in changed.collect()]))
    overwrite_partitions(now.repartition("reporting_week"), f"{table_path}/values", ["reporting_week"])
