"""Physical plans: filters reach the scans, costing joins on the month, no Python."""

import os

import pytest

from stockledger import jobs
from stockledger.plans.loads import load_clean
from stockledger.plans.merge import MergeSpec, combine
from stockledger.sources import CleanTables, read_named_sources, read_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_flagship_pushes_week_ranges_and_prunes_columns(spark, base):
    plan = _plan(jobs.stock_growth_job(spark, base))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    stock_scan = [line for line in scans if "brand1_weekly_stock" in line][0]
    cost_scan = [line for line in scans if "brand1_prod_cost" in line][0]
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(reporting_date," in stock_scan
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(month_start_date," in cost_scan
    assert all("loaded_at" not in line.split("ReadSchema")[1] for line in scans)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_costing_joins_on_source_sku_and_month(spark, base):
    df = jobs.weekly_brand_valuation_job(spark, base)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_lines = [line for line in plan.splitlines() if "Join Inner" in line]
    assert join_lines and all("_month" in line and "source" in line and "sku" in line for line in join_lines)


def test_the_bridge_reads_the_compared_weeks_from_the_source_once(spark, base):
    plan = _plan(jobs.growth_bridge_job(spark, base))
    scans = [line.split("Location")[1] for line in plan.splitlines() if "FileScan parquet" in line and "quantity" in line.split("ReadSchema")[1]]
    # Positions need all weeks; they feed the last two of the five reports.
    assert sum("brand1_weekly_stock" in line for line in scans) == 2
    assert sum("compared_stock" in line for line in scans) == 3


def test_a_batch_meets_its_table_in_one_shuffle(spark):
    spec = MergeSpec(("sku",), "week", {"first": ("min", "at"), "copies": ("count", None)})
    current = spark.createDataFrame([(1, 1, 5, 2), (2, 1, 7, 1), (3, 2, 1, 1)], "sku int, week int, first int, copies long")
    merged = combine(spec, current, spark.createDataFrame([(1, 1, 4), (1, 1, 9), (None, 1, 3)], "sku int, week int, at int"))
    assert _plan(merged).count("Exchange hashpartitioning") == 1
    assert _rows(merged) == sorted([(1, 1, 4, 4), (2, 1, 7, 1), (None, 1, 3, 1)], key=repr)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_over_clean_tables_prune_partitions(spark, base, tmp_path):
    sources = read_sources(spark, base)
    load_clean(spark, sources, str(tmp_path / "stock"), "stock")
    load_clean(spark, sources, str(tmp_path / "cost"), "cost")
    clean = CleanTables(str(tmp_path / "stock/clean"), str(tmp_path / "cost/clean"))
    for job in (jobs.stock_growth_job, jobs.growth_summary_job, jobs.current_week_filter_job, jobs.latest_snapshot_growth_job):
        df = job(spark, clean)
        scans = [line for line in _plan(df).splitlines() if "FileScan parquet" in line]
        for column in ("reporting_week", "cost_month"):
            assert any(f"PartitionFilters: [{column}" in x or f"PartitionFilters: [isnotnull({column}" in x for x in scans), (job, column)
        assert _rows(df) == _rows(job(spark, base))


def test_report_over_tables_by_name(spark, base):
    names = {}
    for s in read_sources(spark, base):
        names[s.source_id] = f"counts_{s.source_id}", f"prices_{s.source_id}"
        s.stock.createOrReplaceTempView(names[s.source_id][0])
        s.cost.createOrReplaceTempView(names[s.source_id][1])
    assert _rows(jobs.growth_summary_job(spark, read_named_sources(spark, names))) == _rows(jobs.growth_summary_job(spark, base))
