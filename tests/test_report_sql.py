"""Each report job against its plain-SQL statement, at scale factor 0.01."""

import os

import pytest

from stockledger import jobs
from stockledger.operators import report_sql as R
from tests.compare import assert_same_bag, duckdb_rows

PAIRS = {
    "stock_growth": (jobs.stock_growth_job, R.STOCK_GROWTH_SQL),
    "growth_summary": (jobs.growth_summary_job, R.GROWTH_SUMMARY_SQL),
    "brand_key_growth": (jobs.brand_key_growth_job, R.BRAND_KEY_GROWTH_SQL),
    "grand_total": (jobs.grand_total_job, R.GRAND_TOTAL_SQL),
    "rounded_report": (jobs.rounded_report_job, R.ROUNDED_REPORT_SQL),
    "week_over_week_growth": (jobs.week_over_week_growth_job, R.WEEK_OVER_WEEK_GROWTH_SQL),
    "quarter_over_quarter_growth": (jobs.quarter_over_quarter_growth_job, R.QUARTER_OVER_QUARTER_GROWTH_SQL),
    "scan_weekly_stock": (jobs.scan_weekly_stock_job, R.SCAN_WEEKLY_STOCK_SQL),
    "scan_product_cost": (jobs.scan_product_cost_job, R.SCAN_PRODUCT_COST_SQL),
    "calendar_columns": (jobs.calendar_columns_job, R.CALENDAR_COLUMNS_SQL),
    "month_aligned_join": (jobs.month_aligned_join_job, R.MONTH_ALIGNED_JOIN_SQL),
    "newest_first_stock": (jobs.newest_first_stock_job, R.NEWEST_FIRST_STOCK_SQL),
    "costed_stock": (jobs.costed_stock_job, R.COSTED_STOCK_SQL),
    "current_week_filter": (jobs.current_week_filter_job, R.CURRENT_WEEK_FILTER_SQL),
    "prior_week_filter": (jobs.prior_week_filter_job, R.PRIOR_WEEK_FILTER_SQL),
    "sku_valuation": (jobs.sku_valuation_job, R.SKU_VALUATION_SQL),
    "brand_valuation": (jobs.brand_valuation_job, R.BRAND_VALUATION_SQL),
    "period_comparison": (jobs.period_comparison_job, R.PERIOD_COMPARISON_SQL),
    "growth_all_brands": (jobs.growth_all_brands_job, R.GROWTH_ALL_BRANDS_SQL),
    "source_growth": (jobs.source_growth_job, R.SOURCE_GROWTH_SQL),
    "sku_yoy_growth": (jobs.sku_yoy_growth_job, R.SKU_YOY_GROWTH_SQL),
    "brand_growth_rank": (jobs.brand_growth_rank_job, R.BRAND_GROWTH_RANK_SQL),
    "new_and_discontinued_brands": (jobs.new_and_discontinued_brands_job, R.NEW_AND_DISCONTINUED_BRANDS_SQL),
    "latest_snapshot_growth": (jobs.latest_snapshot_growth_job, R.LATEST_SNAPSHOT_GROWTH_SQL),
    "brand_value_share": (jobs.brand_value_share_job, R.BRAND_VALUE_SHARE_SQL),
    "top_skus_by_value": (jobs.top_skus_by_value_job, R.TOP_SKUS_BY_VALUE_SQL),
    "abc_classification": (jobs.abc_classification_job, R.ABC_CLASSIFICATION_SQL),
    "value_rollup_source_brand": (jobs.value_rollup_source_brand_job, R.VALUE_ROLLUP_SOURCE_BRAND_SQL),
    "weekly_brand_valuation": (jobs.weekly_brand_valuation_job, R.WEEKLY_BRAND_VALUATION_SQL),
    "weekly_total_valuation": (jobs.weekly_total_valuation_job, R.WEEKLY_TOTAL_VALUATION_SQL),
    "weekly_brand_units": (jobs.weekly_brand_units_job, R.WEEKLY_BRAND_UNITS_SQL),
    "brand_sku_count_by_week": (jobs.brand_sku_count_by_week_job, R.BRAND_SKU_COUNT_BY_WEEK_SQL),
    "brand_value_moving_average": (jobs.brand_value_moving_average_job, R.BRAND_VALUE_MOVING_AVERAGE_SQL),
    "brand_month_end_value": (jobs.brand_month_end_value_job, R.BRAND_MONTH_END_VALUE_SQL),
    "carried_cost_valuation": (jobs.carried_cost_valuation_job, R.CARRIED_COST_VALUATION_SQL),
    "latest_weekly_snapshot": (jobs.latest_weekly_snapshot_job, R.LATEST_WEEKLY_SNAPSHOT_SQL),
    "restatement_impact": (jobs.restatement_impact_job, R.RESTATEMENT_IMPACT_SQL),
    "uncosted_stock": (jobs.uncosted_stock_job, R.UNCOSTED_STOCK_SQL),
    "unmatched_costs": (jobs.unmatched_costs_job, R.UNMATCHED_COSTS_SQL),
    "cost_coverage_by_month": (jobs.cost_coverage_by_month_job, R.COST_COVERAGE_BY_MONTH_SQL),
    "cross_source_price_gap": (jobs.cross_source_price_gap_job, R.CROSS_SOURCE_PRICE_GAP_SQL),
    "restated_costs": (jobs.restated_costs_job, R.RESTATED_COSTS_SQL),
    "sku_cost_history": (jobs.sku_cost_history_job, R.SKU_COST_HISTORY_SQL),
    "duplicate_snapshots": (jobs.duplicate_snapshots_job, R.DUPLICATE_SNAPSHOTS_SQL),
    "stock_date_coverage": (jobs.stock_date_coverage_job, R.STOCK_DATE_COVERAGE_SQL),
    "late_snapshots": (jobs.late_snapshots_job, R.LATE_SNAPSHOTS_SQL),
    "negative_stock": (jobs.negative_stock_job, R.NEGATIVE_STOCK_SQL),
    "sku_lifecycle": (jobs.sku_lifecycle_job, R.SKU_LIFECYCLE_SQL),
    "publish_costed_stock": (jobs.publish_costed_stock_job, R.COSTED_STOCK_SQL),
    "publish_weekly_brand_valuation": (jobs.publish_weekly_brand_valuation_job, R.WEEKLY_BRAND_VALUATION_SQL),
    "stock_clean_load": (jobs.stock_clean_load_job, R.STOCK_QUARANTINE_SQL),
    "cost_clean_load": (jobs.cost_clean_load_job, R.COST_QUARANTINE_SQL),
    "stock_snapshot_merge": (jobs.stock_snapshot_merge_job, R.STOCK_SNAPSHOT_MERGE_SQL),
    "cost_merge": (jobs.cost_merge_job, R.COST_MERGE_SQL),
    "publish_growth_report": (jobs.publish_growth_report_job, R.PUBLISH_GROWTH_REPORT_SQL),
    "growth_report_backfill": (jobs.growth_report_backfill_job, R.GROWTH_REPORT_BACKFILL_SQL),
    "growth_history_refresh": (jobs.growth_history_refresh_job, R.GROWTH_HISTORY_REFRESH_SQL),
    "report_revisions": (jobs.report_revisions_job, R.REPORT_REVISIONS_SQL),
    "product_brands": (jobs.product_brands_job, R.PRODUCT_BRANDS_SQL),
    "stock_aging": (jobs.stock_aging_job, R.STOCK_AGING_SQL),
    "growth_drivers": (jobs.growth_drivers_job, R.GROWTH_DRIVERS_SQL),
    "withdraw_load": (jobs.withdraw_load_job, R.WITHDRAW_LOAD_SQL),
    "growth_bridge": (jobs.growth_bridge_job, R.GROWTH_BRIDGE_SQL),
    "suspect_counts": (jobs.suspect_counts_job, R.SUSPECT_COUNTS_SQL),
    "weekly_stock_positions": (jobs.weekly_stock_positions_job, R.WEEKLY_STOCK_POSITIONS_SQL),
    "stream_missing_counts": (jobs.stream_missing_counts_job, R.STREAM_MISSING_COUNTS_SQL),
    "stream_costed_stock": (jobs.stream_costed_stock_job, R.STREAM_COSTED_STOCK_SQL),
    "stream_stock_validation": (jobs.stream_stock_validation_job, R.STREAM_STOCK_VALIDATION_SQL),
    "stream_brand_week_value": (jobs.stream_brand_week_value_job, R.STREAM_BRAND_WEEK_VALUE_SQL),
}

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    job, sql = PAIRS[name]
    df = job(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols
    assert_same_bag(df.collect(), expected)


def test_newest_first_is_ordered(spark, data_dir):
    rows = jobs.newest_first_stock_job(spark, os.path.join(data_dir, "sf0.01")).collect()
    dates = [r.reporting_date for r in rows]
    assert all(a >= b for a, b in zip(dates, dates[1:]))
