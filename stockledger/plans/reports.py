"""Report tables: published weekly reports and the full growth history.

``publish_growth_report`` replaces one report week of the report table per
run (dynamic partition overwrite), so rerunning a week replaces its rows.

``backfill_growth_history`` computes the report for every week of the history
without one job per week: weekly brand values are computed once and written
as a small intermediate table, which is joined to itself 52 weeks back. Weeks
are recorded as they are written, so a stopped run resumes at the first one
missing. When stock or costs have landed since, the next run starts over.

``refresh_growth_history`` keeps a history current month by month and keeps
what each month changed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockledger.functions.arith import growth_rate
from stockledger.functions.calendar import as_of_week, month_start, shift_weeks, week_start
from stockledger.operators import growth
from stockledger.operators.valuation import VALUE_TYPE, lines_with_arrival, valuation_lines
from stockledger.plans.storage import overwrite_partitions, read_or_none

HISTORY_SCHEMA = (
    "report_week date, brand string, is_total boolean, inventory_py_value decimal(35,4), "
    "inventory_pw_value decimal(35,4), stock_growth double"
)
REPORT_COLUMNS = ["report_week", "brand", "is_total", "inventory_py_value", "inventory_pw_value", "stock_growth"]


def _as_report_rows(summary: DataFrame, report_week: _dt.date) -> DataFrame:
    return summary.select(
        F.lit(report_week).alias("report_week"),
        "brand",
        "is_total",
        "inventory_py_value",
        "inventory_pw_value",
        F.col("pw_py_percent").alias("stock_growth"),
        F.lit(True).alias("_row"),
    )


def _empty_week_marker(spark: SparkSession, report_week: _dt.date) -> DataFrame:
    # A run that finds no current stock must still replace its week, so it
    # writes one marker row, which readers of the table skip.
    return spark.createDataFrame(
        [(report_week, None, None, None, None, None, False)],
        f"{HISTORY_SCHEMA}, _row boolean",
    )


def publish_growth_report(
    spark: SparkSession, stock: DataFrame, cost: DataFrame, table_path: str, as_of, weeks_back: int = 52
) -> None:
    """Runs the report for ``as_of`` and replaces its week in the report table."""
    report_week = as_of_week(as_of)
    rows = _as_report_rows(growth.growth_summary(stock, cost, as_of, weeks_back), report_week)
    staging = f"{table_path}/_staging"
    rows.unionByName(_empty_week_marker(spark, report_week)).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    has_rows = staged.where(F.col("_row")).limit(1).count() > 0
    out = staged.where(F.col("_row") | F.lit(not has_rows))
    overwrite_partitions(out, table_path, ["report_week"])


def read_report_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The report rows of a report table (marker rows of empty weeks skipped)."""
    return spark.read.parquet(table_path).where(F.col("_row")).select(*REPORT_COLUMNS)


def history_weeks(weekly: DataFrame) -> list[_dt.date]:
    """Every Monday from the first to the last week of a weekly value table."""
    bounds = weekly.agg(F.min("reporting_week").alias("lo"), F.max("reporting_week").alias("hi")).collect()[0]
    if bounds.lo is None:
        return []
    n = (bounds.hi - bounds.lo).days // 7
    return [bounds.lo + _dt.timedelta(days=7 * i) for i in range(n + 1)]


def weekly_brand_values(stock: DataFrame, cost: DataFrame) -> DataFrame:
    """``brand, reporting_week, value``: one row per brand and week with lines."""
    lines = valuation_lines(stock, cost)
    return lines.groupBy("brand", "reporting_week").agg(F.sum("stock_value").cast(VALUE_TYPE).alias("value"))


def growth_rows_from_values(
    weekly: DataFrame, weeks: list[_dt.date] | None, weeks_back: int = 52, per: tuple[str, ...] = ()
) -> DataFrame:
    """The growth report of every week in ``weeks`` (all if ``None``), as ``REPORT_COLUMNS``.

    ``weekly`` has one row per brand and week holding lines (its value may be
    NULL); a brand is reported for a week when it has such a row, and its
    prior value is its row ``weeks_back`` weeks earlier (never for NULL).
    Columns named in ``per`` separate independent histories and are kept.
    """
    of_current = of_prior = F.lit(True)
    if weeks is not None:
        of_current = F.col("reporting_week").isin(weeks)
        of_prior = F.col("reporting_week").isin([shift_weeks(w, weeks_back) for w in weeks])
    current = weekly.where(of_current).select(
        *per, F.col("reporting_week").alias("report_week"), "brand", F.col("value").alias("inventory_pw_value")
    )
    prior = weekly.where(of_prior & F.col("brand").isNotNull()).select(
        *per,
        F.date_add("reporting_week", 7 * weeks_back).alias("report_week"),
        "brand",
        F.col("value").alias("inventory_py_value"),
    )
    keys = [*per, "report_week", "brand"]
    rolled = current.join(prior, keys, "left").rollup(*keys).agg(
        F.grouping_id(*keys).alias("_gid"),
        F.sum("inventory_py_value").cast(VALUE_TYPE).alias("inventory_py_value"),
        F.sum("inventory_pw_value").cast(VALUE_TYPE).alias("inventory_pw_value"),
    )
    is_total = F.col("_gid") == 1
    return rolled.where(F.col("_gid") < 2).select(
        *per,
        "report_week",
        F.when(is_total, F.lit(growth.TOTAL_LABEL)).otherwise(F.col("brand")).alias("brand"),
        is_total.alias("is_total"),
        "inventory_py_value",
        "inventory_pw_value",
        growth_rate(F.col("inventory_pw_value"), F.col("inventory_py_value")).alias("stock_growth"),
    )


def weekly_growth_rows(
    stock: DataFrame, cost: DataFrame, weeks: list[_dt.date], weeks_back: int = 52
) -> DataFrame:
    """The growth report of every week in ``weeks``, straight from the sources."""
    priors = [shift_weeks(w, weeks_back) for w in weeks]
    lines = valuation_lines(stock, cost, sorted(set(weeks) | set(priors)))
    weekly = lines.groupBy("brand", "reporting_week").agg(F.sum("stock_value").cast(VALUE_TYPE).alias("value"))
    return growth_rows_from_values(weekly, weeks, weeks_back)


def landed_state(stock: DataFrame, cost: DataFrame) -> str:
    """Names what has landed: the number of rows and the latest landing of both feeds."""
    return " ".join(f"{r[0]}/{r[1]}" for df in (stock, cost) for r in df.agg(F.count(F.lit(1)), F.max("loaded_at")).collect())


def completed_weeks(spark: SparkSession, table_path: str, landed: str) -> set[_dt.date]:
    """Report weeks already written from the feeds as ``landed`` names them."""
    done = read_or_none(spark, f"{table_path}/_done")
    if done is None:
        return set()
    return {r.report_week for r in done.where(F.col("landed") == landed).select("report_week").distinct().collect()}


def backfill_growth_history(
    spark: SparkSession,
    stock: DataFrame,
    cost: DataFrame,
    table_path: str,
    weeks_back: int = 52,
    chunk_weeks: int = 520,
    stop_after_chunks: int | None = None,
) -> int:
    """Writes the report of every history week; resumes after a stop.

    The weekly brand values are computed in one pass over the sources and
    written to ``{table_path}/_weekly`` (one row per brand and week), which
    also cuts the lineage; report weeks are then derived from that small
    table, up to ``chunk_weeks`` in one write. A rerun on unchanged feeds
    reuses the weekly table and skips written weeks; once rows have landed, a
    rerun replaces all weeks. Returns the number of writes by this call;
    ``stop_after_chunks`` ends the call early (as a stopped run would).
    """
    weekly_path, landed = f"{table_path}/_weekly", landed_state(stock, cost)
    valued = read_or_none(spark, f"{table_path}/_weekly_done")
    if valued is None or valued.first().landed != landed:
        # One row per brand and week: small at any data size, so one folder.
        weekly_brand_values(stock, cost).write.mode("overwrite").parquet(weekly_path)
        spark.createDataFrame([(landed,)], "landed string").write.mode("overwrite").parquet(f"{table_path}/_weekly_done")
    weekly = spark.read.parquet(weekly_path)
    done = completed_weeks(spark, table_path, landed)
    weeks = [w for w in history_weeks(weekly) if w not in done]
    written = 0
    for i in range(0, len(weeks), chunk_weeks):
        if stop_after_chunks is not None and written >= stop_after_chunks:
            break
        chunk = weeks[i : i + chunk_weeks]
        rows = growth_rows_from_values(weekly, chunk, weeks_back).repartition("report_week")
        overwrite_partitions(rows, f"{table_path}/data", ["report_week"])
        record = spark.createDataFrame([(w, landed) for w in chunk], "report_week date, landed string")
        record.coalesce(1).write.mode("append").parquet(f"{table_path}/_done")
        written += 1
    return written


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The backfilled history rows (``REPORT_COLUMNS``)."""
    return spark.read.parquet(f"{table_path}/data").select(*REPORT_COLUMNS)


_KEY = ["report_week", "brand", "is_total"]
_VALUES = ["inventory_py_value", "inventory_pw_value"]


def refresh_growth_history(
    spark: SparkSession, stock: DataFrame, cost: DataFrame, table_path: str, weeks_back: int = 52, stop_after: int | None = None
) -> int:
    """Brings a history of growth reports up to date, one landing month at a time.

    A month's stock and costs are one batch, to be refreshed once all of it has
    landed. Each batch writes the report rows that it creates or changes as one
    folder, ``{table_path}/rows/landed=<month>``, and touches nothing else;
    :func:`read_refreshed_history` gives the latest version of every row.

    Only the weeks that new stock or new costs can change are valued again, as
    increases per brand, week and landing month. A batch depends on those
    alone, so one that was stopped can be repeated. Returns
    the number of batches written; ``stop_after`` ends the call early.
    """
    done = read_or_none(spark, f"{table_path}/rows")
    finished = [] if done is None else [r.landed for r in done.select("landed").distinct().collect()]
    landed = F.trunc("loaded_at", "month").alias("landed")
    new_stock, new_cost = (df.withColumn("landed", landed).where(~F.col("landed").isin(finished)) for df in (stock, cost))
    months = sorted(r.landed for r in new_stock.select("landed").union(new_cost.select("landed")).distinct().collect())
    if not months:
        return 0

    weeks = _weeks_to_value(new_stock, new_cost) if finished else None
    lines = lines_with_arrival(stock, cost, weeks).withColumn("landed", F.trunc("known_at", "month"))
    added = lines.where(F.col("landed").isin(months)).groupBy("landed", "brand", "reporting_week").agg(F.sum("stock_value").cast(VALUE_TYPE).alias("value"))
    overwrite_partitions(added.repartition("landed"), f"{table_path}/_added", ["landed"])
    added = spark.read.schema(added.schema).parquet(f"{table_path}/_added")
    changed = _changes_by_month(added, months, weeks_back).persist()
    # Ends each batch, so that one without changes is known to be finished.
    end = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(HISTORY_SCHEMA)])
    for month in months[:stop_after]:
        rows = changed.where(F.col("landed") == F.lit(month)).drop("landed")
        rows.unionByName(end).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/rows/landed={month}")
    changed.unpersist()
    return len(months[:stop_after])


def _changes_by_month(added: DataFrame, months: list[_dt.date], weeks_back: int) -> DataFrame:
    """The report rows that each of ``months`` creates or changes, with the month as ``landed``.

    ``added`` holds a row per brand, week and landing month. Each counts in the
    reports of its own and all later months, so their number does not grow
    with the data. The day before the first month gives the reports to start from.
    """
    cuts = F.array(*[F.lit(m) for m in [months[0] - _dt.timedelta(days=1), *months]])
    standing = added.withColumn("landed", F.explode(F.filter(cuts, lambda m: m >= F.col("landed"))))
    values = standing.groupBy("landed", "brand", "reporting_week").agg(F.sum("value").cast(VALUE_TYPE).alias("value"))
    rows = growth_rows_from_values(values, None, weeks_back, per=("landed",))
    figures, by_month = F.struct(*_VALUES), Window.partitionBy(*_KEY).orderBy("landed")
    rows = rows.withColumn("_before", F.lag(figures).over(by_month)).where(~figures.eqNullSafe(F.col("_before")))
    return rows.where(F.col("landed") >= F.lit(months[0])).drop("_before")


def _weeks_to_value(new_stock: DataFrame, new_cost: DataFrame) -> list[_dt.date]:
    """Weeks with new counts, and weeks of the months with new costs."""
    counted = new_stock.where("reporting_date IS NOT NULL").select(week_start("reporting_date").alias("w")).distinct()
    months = new_cost.where("month_start_date IS NOT NULL").select(month_start("month_start_date").alias("m")).distinct()
    priced = months.select(F.explode(F.sequence(week_start("m"), F.last_day("m"), F.expr("INTERVAL 7 DAYS"))).alias("w"))
    return sorted(r.w for r in counted.union(priced).distinct().collect())


def read_refreshed_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The refreshed history (``REPORT_COLUMNS``) with ``last_changed``, the landing month that last changed the row."""
    rows = spark.read.schema(f"{HISTORY_SCHEMA}, landed date").parquet(f"{table_path}/rows").where("report_week IS NOT NULL")
    latest = rows.groupBy(*_KEY).agg(F.max(F.struct("landed", *_VALUES, "stock_growth")).alias("r"))
    return latest.select(*_KEY, *[f"r.{c}" for c in _VALUES], "r.stock_growth", F.col("r.landed").alias("last_changed"))


def report_revisions(stock: DataFrame, cost: DataFrame, weeks_back: int = 52) -> DataFrame:
    """Every week's growth report as it stood when the week ended, beside today's.

    Returns ``report_week, brand, is_total, first_value, final_value,
    first_growth, final_growth``, one row per row of today's reports. First
    figures use only counts and costs that had landed before the Monday after
    the report week, for both compared weeks; they are NULL where that report
    had no such row.

    Each line is valued once. Its week then counts as the current week of one
    report and as the prior week of another, so no week is joined to another.
    """
    known, week, value = F.col("known_at"), F.col("reporting_week"), F.col("stock_value")

    def by_end_of(days: int) -> Column:
        return known < F.date_add(week, days + 7).cast("timestamp_ntz")

    weekly = lines_with_arrival(stock, cost).groupBy("brand", "reporting_week").agg(
        F.sum(value).alias("final"),
        F.sum(F.when(by_end_of(0), value)).alias("first"),
        F.count_if(by_end_of(0)).alias("n_first"),
        F.sum(F.when(by_end_of(7 * weeks_back), value)).alias("first_prior"),
    )
    money, none = "decimal(38,4)", F.lit(None)
    current = F.struct(
        week.alias("report_week"), F.lit(1).alias("current"), F.col("n_first").alias("n_first"),
        F.col("final").cast(money).alias("final_pw"), F.col("first").cast(money).alias("first_pw"),
        none.cast(money).alias("final_py"), none.cast(money).alias("first_py"),
    )
    prior = F.struct(
        F.date_add(week, 7 * weeks_back).alias("report_week"), F.lit(0).alias("current"), F.lit(0).cast("long").alias("n_first"),
        none.cast(money).alias("final_pw"), none.cast(money).alias("first_pw"),
        F.col("final").cast(money).alias("final_py"), F.col("first_prior").cast(money).alias("first_py"),
    )
    # A NULL brand has no prior value.
    roles = weekly.select("brand", F.explode(F.when(F.col("brand").isNull(), F.array(current)).otherwise(F.array(current, prior))).alias("r"))
    brands = roles.select("brand", "r.*").groupBy("report_week", "brand").agg(
        F.max("current").alias("current"), F.max("n_first").alias("n_first"), *[F.max(c).alias(c) for c in ("final_pw", "first_pw", "final_py", "first_py")]
    )
    reported = brands.where("current = 1").withColumn("first_py", F.when(F.col("n_first") > 0, F.col("first_py")))
    rows = reported.rollup("report_week", "brand").agg(
        F.grouping_id("report_week", "brand").alias("level"), *[F.sum(c).cast(VALUE_TYPE).alias(c) for c in ("final_pw", "first_pw", "final_py", "first_py")]
    )
    is_total = F.col("level") == 1
    return rows.where("level < 2").select(
        "report_week",
        F.when(is_total, F.lit(growth.TOTAL_LABEL)).otherwise(F.col("brand")).alias("brand"),
        is_total.alias("is_total"),
        F.col("first_pw").alias("first_value"),
        F.col("final_pw").alias("final_value"),
        growth_rate(F.col("first_pw"), F.col("first_py")).alias("first_growth"),
        growth_rate(F.col("final_pw"), F.col("final_py")).alias("final_growth"),
    )
