"""Report jobs: each reads the source tables under a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``: ``base_dir`` holds the stock table
``brand{n}_weekly_stock`` and the cost table ``brand{n}_prod_cost`` of each
source (sources 1 and 2 by default). Reports also take, in its place, the
:class:`~stockledger.sources.CleanTables` of a clean load or a list of sources
read by table name. Jobs tied to a report week take
``as_of``; the scheduled report runs for :data:`REPORT_AS_OF`.

Jobs are lazy except where noted (the ABC classes checkpoint once, and the table and streaming jobs
write their tables); the caller triggers the final action.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.functions.calendar import midnight
from stockledger.operators import breaks, bridge, costing, drivers, growth, positions, products, quality, ranking, sketches, snapshots, timeseries, valuation
from stockledger.operators.growth import report_weeks
from stockledger.sources import CleanTables, Source, read_clean_tables, read_sources, scan_product_cost, scan_weekly_stock

# The report date of the scheduled run; pass ``as_of`` to report another week.
REPORT_AS_OF = "2026-04-01"
YEAR_WEEKS = 52
# The landing month whose loads were faulty.
WITHDRAWN_MONTH = "2025-11"


def load(spark: SparkSession, base_dir: str | CleanTables | list[Source]) -> tuple[DataFrame, DataFrame]:
    """Typed stock and cost rows of every source in a folder, of clean tables, or of given sources."""
    if isinstance(base_dir, CleanTables):
        return read_clean_tables(spark, base_dir.stock, base_dir.cost)
    sources = read_sources(spark, base_dir) if isinstance(base_dir, str) else base_dir
    return scan_weekly_stock(sources), scan_product_cost(sources)


# --- scans and building blocks -------------------------------------------------


def scan_weekly_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sources' stock snapshots as one typed, source-tagged relation."""
    return load(spark, base_dir)[0]


def scan_product_cost_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sources' monthly unit costs as one typed, source-tagged relation."""
    return load(spark, base_dir)[1]


def calendar_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week, month, year and prior-year week of every distinct stock date."""
    return quality.calendar_columns(load(spark, base_dir)[0])


def month_aligned_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stock row paired with every cost of its source, SKU and month."""
    stock, cost = load(spark, base_dir)
    return costing.month_aligned_join(stock, cost)


def newest_first_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost-matched snapshots, newest count date first."""
    stock, cost = load(spark, base_dir)
    return costing.month_aligned_join(stock, cost).orderBy(F.col("reporting_date").desc())



def costed_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costed snapshots of all sources with their calendar columns."""
    stock, cost = load(spark, base_dir)
    return costing.costed_stock(stock, cost)


def current_week_filter_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Costed snapshots of the week holding ``as_of``."""
    stock, cost = load(spark, base_dir)
    current, _ = report_weeks(as_of)
    return _costed_in_weeks(stock, cost, [current])


def prior_week_filter_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Costed snapshots of the week 52 weeks before the week of ``as_of``."""
    stock, cost = load(spark, base_dir)
    _, prior = report_weeks(as_of, YEAR_WEEKS)
    return _costed_in_weeks(stock, cost, [prior])


def _costed_in_weeks(stock: DataFrame, cost: DataFrame, weeks) -> DataFrame:
    return costing.costed_stock(*valuation.limited_to_weeks(stock, cost, weeks))


# --- the growth report ---------------------------------------------------------


def stock_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The year-over-year growth report: ``brand, Stock Growth``."""
    stock, cost = load(spark, base_dir)
    return growth.stock_growth(stock, cost, as_of, YEAR_WEEKS)


def growth_summary_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Prior and current value and growth per current brand, plus the total."""
    stock, cost = load(spark, base_dir)
    return growth.growth_summary(stock, cost, as_of, YEAR_WEEKS)


def grand_total_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Only the total row of the growth report."""
    return growth_summary_job(spark, base_dir, as_of).where(F.col("is_total")).drop("is_total")


def rounded_report_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The growth report with both values rounded to whole units."""
    stock, cost = load(spark, base_dir)
    return growth.rounded_report(stock, cost, as_of, YEAR_WEEKS)


def sku_valuation_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Distinct valued lines of the current and the prior-year week."""
    stock, cost = load(spark, base_dir)
    return valuation.sku_valuation(stock, cost, list(report_weeks(as_of, YEAR_WEEKS)))


def brand_valuation_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Value per brand for the current and the prior-year week."""
    stock, cost = load(spark, base_dir)
    return growth.brand_valuation(stock, cost, as_of, YEAR_WEEKS)


def period_comparison_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Current and prior value, ratio and growth per current brand."""
    stock, cost = load(spark, base_dir)
    return growth.period_comparison(stock, cost, as_of, YEAR_WEEKS)


def week_over_week_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The growth report against the previous week."""
    stock, cost = load(spark, base_dir)
    return growth.growth_summary(stock, cost, as_of, 1)


def quarter_over_quarter_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The growth report against the week 13 weeks earlier."""
    stock, cost = load(spark, base_dir)
    return growth.growth_summary(stock, cost, as_of, 13)


def growth_all_brands_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Growth keeping brands of either week, so discontinued stock counts."""
    stock, cost = load(spark, base_dir)
    return growth.growth_all_brands(stock, cost, as_of, YEAR_WEEKS)


def source_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Year-over-year growth per source."""
    stock, cost = load(spark, base_dir)
    return growth.source_growth(stock, cost, as_of, YEAR_WEEKS)


def sku_yoy_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Year-over-year value change per brand and SKU."""
    stock, cost = load(spark, base_dir)
    return growth.sku_yoy_growth(stock, cost, as_of, YEAR_WEEKS)


def brand_growth_rank_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Brands ranked by year-over-year growth."""
    stock, cost = load(spark, base_dir)
    return growth.brand_growth_rank(stock, cost, as_of, YEAR_WEEKS)


def new_and_discontinued_brands_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Brands present in only one of the two compared weeks."""
    stock, cost = load(spark, base_dir)
    return growth.new_and_discontinued(stock, cost, as_of, YEAR_WEEKS)


def value_change_decomposition_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each brand's value change split into quantity and unit-cost effects."""
    stock, cost = load(spark, base_dir)
    return growth.value_change_decomposition(stock, cost, as_of, YEAR_WEEKS)


def latest_snapshot_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Growth from one latest count per SKU-week and one latest cost per SKU-month."""
    stock, cost = load(spark, base_dir)
    return growth.latest_snapshot_growth(stock, cost, as_of, YEAR_WEEKS)


def brand_key_growth_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The growth summary with brand spellings merged by normalized key."""
    stock, cost = load(spark, base_dir)
    return growth.brand_key_growth(stock, cost, as_of, YEAR_WEEKS)


# --- current-week breakdowns ---------------------------------------------------


def _current_lines(spark: SparkSession, base_dir: str, as_of, per_source: bool = False) -> DataFrame:
    stock, cost = load(spark, base_dir)
    current, _ = report_weeks(as_of)
    return valuation.valuation_lines(stock, cost, [current], per_source=per_source)


def brand_value_share_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Each brand's share of the current week's total value."""
    return ranking.brand_shares(_current_lines(spark, base_dir, as_of))


def top_skus_by_value_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The ten most valuable SKUs of each brand in the current week."""
    return ranking.top_k_skus(_current_lines(spark, base_dir, as_of), 10)


def abc_classification_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """A/B/C class of each brand's SKUs by cumulative value share.

    Runs one job when called: the range-sliced SKU values are checkpointed
    before the running totals are offset (see ``ranking.running_sum``).
    """
    return ranking.abc_classes(_current_lines(spark, base_dir, as_of))


def value_rollup_source_brand_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Current value by source and brand with subtotals and a grand total."""
    return ranking.value_rollup(_current_lines(spark, base_dir, as_of, per_source=True))


def approx_stock_value_quantiles_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Approximate median and upper percentiles of line values per brand."""
    return sketches.approx_quantiles(_current_lines(spark, base_dir, as_of), "brand", "stock_value")


# --- weekly history ------------------------------------------------------------


def _all_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    stock, cost = load(spark, base_dir)
    return valuation.valuation_lines(stock, cost)


def weekly_brand_valuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Value per brand for every week of the history."""
    return valuation.brand_week_value(_all_lines(spark, base_dir))


def weekly_total_valuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total value of all brands per week, with the number of brands."""
    return valuation.weekly_total_value(_all_lines(spark, base_dir))


def weekly_brand_units_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and distinct SKUs per brand and week on the valuation lines."""
    return valuation.weekly_units(_all_lines(spark, base_dir))


def brand_sku_count_by_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct costed SKUs per brand and week."""
    stock, cost = load(spark, base_dir)
    return valuation.sku_count_by_week(stock, cost)


def approx_sku_count_by_brand_week_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct costed SKUs per brand and week (HLL sketches)."""
    stock, cost = load(spark, base_dir)
    rows = valuation.costed_rows(stock, cost)
    return sketches.approx_distinct_count(rows, ["brand", "reporting_week"], "sku", "approx_sku_count")


def brand_value_moving_average_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-week moving average of each brand's weekly value."""
    return timeseries.moving_average(weekly_brand_valuation_job(spark, base_dir), 4)


def brand_month_end_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's value in the last week of every month."""
    return timeseries.month_end_values(weekly_brand_valuation_job(spark, base_dir))


def brand_value_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-week trend forecast of each brand's weekly value."""
    return timeseries.linear_forecast(weekly_brand_valuation_job(spark, base_dir))


def brand_value_levels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The levels each brand's weekly value has had, to tell lasting moves from noise."""
    return breaks.value_levels(weekly_brand_valuation_job(spark, base_dir))


def carried_cost_valuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly brand value with missing months priced at the last earlier cost."""
    stock, cost = load(spark, base_dir)
    lines = valuation.with_line_value(snapshots.carried_cost_rows(stock, cost).distinct())
    return valuation.brand_week_value(lines)


def restatement_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand and week, how much restated counts and costs move the value."""
    stock, cost = load(spark, base_dir)
    return snapshots.restatement_impact(stock, cost)


def latest_weekly_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One latest count per source, SKU and week."""
    return snapshots.latest_weekly_snapshot(load(spark, base_dir)[0])


# --- feed quality --------------------------------------------------------------


def uncosted_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows without a cost for their source, SKU and month."""
    stock, cost = load(spark, base_dir)
    return quality.uncosted_stock(stock, cost)


def unmatched_costs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost rows no stock row of their source uses."""
    stock, cost = load(spark, base_dir)
    return quality.unmatched_costs(stock, cost)


def cost_coverage_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of stock rows per source and month that find a cost."""
    stock, cost = load(spark, base_dir)
    return quality.cost_coverage_by_month(stock, cost)


def cross_source_price_gap_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU-months costed by both sources, with both price ranges."""
    return quality.cross_source_price_gap(load(spark, base_dir)[1])


def restated_costs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKU-months with more than one distinct cost in a source."""
    return quality.restated_costs(load(spark, base_dir)[1])


def sku_cost_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly cost range per source and SKU, change from the month before."""
    return quality.sku_cost_history(load(spark, base_dir)[1])


def duplicate_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows stored more than once with identical values."""
    return quality.duplicate_snapshots(load(spark, base_dir)[0])


def stock_date_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last week, weeks present and missing, last load per brand."""
    return quality.stock_date_coverage(load(spark, base_dir)[0])


def late_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows landed more than a week after their count."""
    return quality.late_snapshots(load(spark, base_dir)[0])


def brand_name_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand spellings that differ only in case, white space or Unicode form."""
    return quality.brand_name_variants(load(spark, base_dir)[0])


def negative_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks in which a brand reports negative quantities."""
    return quality.negative_stock(load(spark, base_dir)[0])


def sku_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last date, active weeks and last quantity of every SKU."""
    return quality.sku_lifecycle(load(spark, base_dir)[0])


def approx_heavy_skus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs holding at least about 1% of their source's stock rows.

    Runs one count action to size the sample.
    """
    stock = load(spark, base_dir)[0].select("source", "sku")
    return sketches.heavy_keys(stock, "source", "sku", min_share=0.01)


# --- jobs that write tables ------------------------------------------------------
#
# Each call writes into a fresh folder under the cluster's shared folder
# (``spark.checkpoint.dir``) and returns the written table as read back. The
# plan functions they call take explicit paths, for scheduled runs that keep
# one table across runs.


def _out(spark: SparkSession, name: str) -> str:
    from stockledger.session import new_run_dir

    return new_run_dir(spark, name)


def publish_weekly_brand_valuation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes weekly brand values as a table partitioned by ``reporting_week``.

    A week holds one row per brand, so each week folder gets one small file.
    """
    from stockledger.plans.storage import write_balanced

    path = _out(spark, "weekly_brand_valuation")
    write_balanced(weekly_brand_valuation_job(spark, base_dir), path, "reporting_week")
    return spark.read.parquet(path).select("brand", "reporting_week", "inventory_value")


def publish_costed_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes costed stock as a table partitioned by ``reporting_week``."""
    from stockledger.plans.storage import write_balanced

    path = _out(spark, "costed_stock")
    write_balanced(costed_stock_job(spark, base_dir), path, "reporting_week")
    return spark.read.parquet(path).select(
        "source", "brand", "reporting_week", "sku", "year", "available_stock", "cost_date", "prod_cost"
    )


def stock_clean_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads clean stock (partitioned by week); returns the quarantine rows."""
    from stockledger.plans.loads import load_clean

    _, quarantine = load_clean(spark, read_sources(spark, base_dir), _out(spark, "stock_clean_load"), "stock")
    return quarantine.select("source", "brand", "sku", "reporting_date", "quantity", "loaded_at", "reason")


def cost_clean_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads clean costs (partitioned by cost month); returns the quarantine rows."""
    from stockledger.plans.loads import load_clean

    _, quarantine = load_clean(spark, read_sources(spark, base_dir), _out(spark, "cost_clean_load"), "cost")
    return quarantine.select("source", "sku", "month_start_date", "cost", "loaded_at", "reason")


def _landing_batches(df: DataFrame) -> list:
    """Landing years present in ``df`` (the merge batches), oldest first."""
    q = F.trunc("loaded_at", "year")
    return [r[0] for r in df.select(q.alias("q")).distinct().orderBy("q").collect()]


def _landed_in(year: dt.date) -> Column:
    """A range on the raw column, which reaches the Parquet scan."""
    return (F.col("loaded_at") >= midnight(year)) & (F.col("loaded_at") < midnight(year.replace(year=year.year + 1)))


def stock_snapshot_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges all stock rows, one landing year per batch, into a keyed table.

    The last batch is merged a second time to show that a replayed batch
    changes nothing.
    """
    from stockledger.functions.calendar import week_start as _week
    from stockledger.plans.merge import STOCK_MERGE, merge_batch, read_merged

    stock = load(spark, base_dir)[0].where(F.col("sku").isNotNull() & F.col("reporting_date").isNotNull())
    stock = stock.withColumn("reporting_week", _week("reporting_date"))
    path = _out(spark, "stock_snapshot_merge")
    years = _landing_batches(stock)
    for q in years + years[-1:]:
        batch = stock.where(_landed_in(q))
        merge_batch(spark, path, STOCK_MERGE, batch, f"landed-{q.isoformat()}")
    return read_merged(spark, path).select(
        "source", "brand", "sku", "reporting_date", "quantity", "first_loaded_at", "copies"
    )


def cost_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges all cost rows, one landing year per batch, into a keyed table."""
    from stockledger.functions.calendar import month_start as _month
    from stockledger.plans.merge import COST_MERGE, merge_batch, read_merged

    cost = load(spark, base_dir)[1].where(F.col("sku").isNotNull() & F.col("month_start_date").isNotNull())
    cost = cost.withColumn("cost_month", _month("month_start_date"))
    path = _out(spark, "cost_merge")
    years = _landing_batches(cost)
    for q in years + years[-1:]:
        batch = cost.where(_landed_in(q))
        merge_batch(spark, path, COST_MERGE, batch, f"landed-{q.isoformat()}")
    return read_merged(spark, path).select(
        "source", "sku", "cost_month", "cost", "first_loaded_at", "last_loaded_at"
    )


PUBLISH_RUNS = ("2026-03-04", "2026-04-01", "2026-04-01")


def publish_growth_report_job(spark: SparkSession, base_dir: str, runs=PUBLISH_RUNS) -> DataFrame:
    """Publishes the growth report for each ``as_of`` in ``runs`` into one table."""
    from stockledger.plans.reports import publish_growth_report, read_report_table

    stock, cost = load(spark, base_dir)
    path = _out(spark, "publish_growth_report")
    for as_of in runs:
        publish_growth_report(spark, stock, cost, path, as_of, YEAR_WEEKS)
    return read_report_table(spark, path)


def growth_report_backfill_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the growth report of every week of the history as one table."""
    from stockledger.plans.reports import backfill_growth_history, read_history

    stock, cost = load(spark, base_dir)
    path = _out(spark, "growth_report_backfill")
    backfill_growth_history(spark, stock, cost, path, YEAR_WEEKS)
    return read_history(spark, path)


def growth_history_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the growth history landing month by landing month; returns it with each row's last change."""
    from stockledger.plans.reports import read_refreshed_history, refresh_growth_history

    stock, cost = load(spark, base_dir)
    path = _out(spark, "growth_history_refresh")
    refresh_growth_history(spark, stock, cost, path, YEAR_WEEKS)
    return read_refreshed_history(spark, path)


def report_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every week's report as it stood at the week's end, beside today's."""
    from stockledger.plans.reports import report_revisions

    return report_revisions(*load(spark, base_dir), YEAR_WEEKS)


def product_brands_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the product table: one brand and spelling per source and SKU."""
    path = _out(spark, "product_brands")
    table = products.product_brands(load(spark, base_dir)[0])
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def stock_aging_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The report week's stock on hand by the week it was received."""
    return products.stock_aging(*load(spark, base_dir), as_of)


def growth_drivers_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Segments that drive the year-over-year change, from whole sources down to single products."""
    return drivers.growth_drivers(*load(spark, base_dir), *report_weeks(as_of, YEAR_WEEKS))


def withdraw_load_job(spark: SparkSession, base_dir: str, month: str = WITHDRAWN_MONTH) -> DataFrame:
    """Lands all rows by landing month, then takes one month back out of the brand-week values."""
    from stockledger.plans.withdrawals import land_loads, read_values, withdraw_load

    path = _out(spark, "withdraw_load")
    stock, cost = (rows.withColumn("load", F.date_format("loaded_at", "yyyy-MM")) for rows in load(spark, base_dir))
    land_loads(spark, path, stock, cost)
    withdraw_load(spark, path, month)
    return read_values(spark, path)


def growth_bridge_job(spark: SparkSession, base_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """How the reported growth turns into the growth of corrected stock.

    Writes the product table and the stock of the two weeks once for all steps.
    """
    stock, cost = load(spark, base_dir)
    in_weeks, _ = valuation.limited_to_weeks(stock, cost, list(report_weeks(as_of, YEAR_WEEKS)))
    path = _out(spark, "compared_stock")
    in_weeks.write.parquet(path)
    compared = spark.read.schema(in_weeks.schema).parquet(path)
    return bridge.growth_bridge(stock, cost, product_brands_job(spark, base_dir), as_of, YEAR_WEEKS, compared)


def suspect_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts far out of line with the product's neighbouring counts, with the value at stake."""
    return positions.suspect_counts(*load(spark, base_dir))


def weekly_stock_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every product's weekly position as a table partitioned by ``reporting_week``."""
    from stockledger.plans.storage import write_balanced

    path = _out(spark, "weekly_stock_positions")
    table = positions.weekly_stock_positions(*load(spark, base_dir))
    write_balanced(table, path, "reporting_week")
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def _paths(base_dir: str):
    from stockledger.sources.tables import DEFAULT_SOURCES, cost_table_path, stock_table_path

    return (
        {s: stock_table_path(base_dir, s) for s in DEFAULT_SOURCES},
        {s: cost_table_path(base_dir, s) for s in DEFAULT_SOURCES},
    )


def stream_costed_stock_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Costs the landed stock as a stream and returns the appended table."""
    from stockledger.streaming.stock_stream import stream_costed_stock

    stock_paths, cost_paths = _paths(base_dir)
    root = _out(spark, "stream_costed_stock")
    stream_costed_stock(spark, stock_paths, cost_paths, f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_stock_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates the landed stock as a stream; returns the quarantine table."""
    from stockledger.streaming.stock_stream import read_batched_table, stream_stock_validation

    stock_paths, _ = _paths(base_dir)
    root = _out(spark, "stream_stock_validation")
    stream_stock_validation(spark, stock_paths, f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint")
    return read_batched_table(spark, f"{root}/quarantine").select(
        "source", "brand", "sku", "reporting_date", "quantity", "loaded_at", "reason"
    )


def stream_brand_week_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values brand-weeks as stock lands; returns the current values."""
    from stockledger.streaming.stock_stream import read_brand_week_values, stream_brand_week_value

    stock_paths, cost_paths = _paths(base_dir)
    root = _out(spark, "stream_brand_week_value")
    stream_brand_week_value(spark, stock_paths, cost_paths, f"{root}/table", f"{root}/checkpoint")
    return read_brand_week_values(spark, f"{root}/table")


def stream_missing_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raises alerts as stock lands for products not counted for four weeks; returns all alerts."""
    from stockledger.streaming.missing_counts import read_missing_counts, stream_missing_counts

    root = _out(spark, "stream_missing_counts")
    stream_missing_counts(spark, _paths(base_dir)[0], f"{root}/table", f"{root}/checkpoint")
    return read_missing_counts(spark, f"{root}/table")
