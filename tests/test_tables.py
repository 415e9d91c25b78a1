"""Table jobs: clean loads, replay-safe merges, report publishing and backfill."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from stockledger.functions.calendar import week_start
from stockledger.operators.growth import growth_summary
from stockledger.plans.loads import load_clean
from stockledger.plans.merge import STOCK_MERGE, merge_batch, read_merged
from stockledger.plans.reports import (
    backfill_growth_history,
    publish_growth_report,
    read_history,
    read_refreshed_history,
    read_report_table,
    refresh_growth_history,
)
from stockledger.sources import read_sources, scan_product_cost, scan_weekly_stock


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


@pytest.fixture(scope="module")
def small(spark, data_dir):
    src = read_sources(spark, os.path.join(data_dir, "sf0.001"))
    return src, scan_weekly_stock(src), scan_product_cost(src)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_load_accounts_for_every_row(spark, data_dir, out_dir):
    src = read_sources(spark, os.path.join(data_dir, "odd"))
    clean, quarantine = load_clean(spark, src, out_dir, "stock")
    total = sum(s.stock.count() for s in src)
    assert clean.count() + quarantine.count() == total
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"null_sku", "null_date", "bad_date"}
    assert os.path.isdir(out_dir + "/clean") and any(
        d.startswith("reporting_week=") for d in os.listdir(out_dir + "/clean")
    )


def test_clean_load_rejects_bad_text_dates(spark, out_dir):
    from stockledger.sources import Source

    # Made-up rows: one good count, one impossible date, one wrong format.
    stock = spark.createDataFrame(
        [("b", 1, "2024-02-28", 1.0), ("b", 2, "2024-02-30", 1.0), ("b", 3, "2024/02/01", 1.0), ("b", None, None, 1.0)],
        "brand string, sku bigint, reporting_date string, quantity double",
    ).withColumn("quantity", F.col("quantity").cast("decimal(12,2)"))
    cost = spark.createDataFrame([(1, "2024-02-01", None)], "sku bigint, month_start_date string, cost decimal(12,2)")
    clean, quarantine = load_clean(spark, [Source(2, stock, cost)], out_dir, "stock")
    assert clean.count() == 1
    got = sorted(((r.sku, r.reason) for r in quarantine.collect()), key=repr)
    assert got == sorted([(None, "null_sku"), (2, "bad_date"), (3, "bad_date")], key=repr)


def test_merge_is_replay_safe(spark, small, out_dir):
    _, stock, _ = small
    rows = stock.where(F.col("sku").isNotNull() & F.col("reporting_date").isNotNull()).withColumn(
        "reporting_week", week_start("reporting_date")
    )
    first = rows.where(F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    second = rows.where(F.col("loaded_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    assert merge_batch(spark, out_dir, STOCK_MERGE, first, "a")
    assert merge_batch(spark, out_dir, STOCK_MERGE, second, "b")
    assert not merge_batch(spark, out_dir, STOCK_MERGE, second, "b")
    keys = list(STOCK_MERGE.keys)
    expected = rows.groupBy(*keys).agg(F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("copies"))
    got = read_merged(spark, out_dir).select(*keys, "first_loaded_at", "copies")
    assert _bag(got) == _bag(expected)
    # The same rows landed again under a new batch id: no new rows, only copies move.
    assert merge_batch(spark, out_dir, STOCK_MERGE, second, "c")
    again = read_merged(spark, out_dir)
    assert again.count() == expected.count()
    assert again.agg(F.sum("copies")).collect()[0][0] == rows.count() + second.count()


def test_publish_replaces_its_week(spark, small, out_dir):
    _, stock, cost = small
    publish_growth_report(spark, stock, cost, out_dir, "2026-04-01")
    publish_growth_report(spark, stock, cost, out_dir, "2026-03-04")
    publish_growth_report(spark, stock, cost, out_dir, "2026-04-01")
    table = read_report_table(spark, out_dir)
    weeks = sorted(r.report_week for r in table.select("report_week").distinct().collect())
    assert weeks == [dt.date(2026, 3, 2), dt.date(2026, 3, 30)]
    once = growth_summary(stock, cost, "2026-04-01").collect()
    got = table.where(F.col("report_week") == F.lit(dt.date(2026, 3, 30))).drop("report_week")
    assert _bag(got) == sorted((tuple(r) for r in once), key=repr)
    # A rerun of 2026-04-01 on a feed with no stock that week leaves the week empty.
    publish_growth_report(spark, stock.where(F.col("reporting_date") < F.lit("2026-01-01").cast("timestamp_ntz")), cost, out_dir, "2026-04-01")
    weeks = sorted(r.report_week for r in read_report_table(spark, out_dir).select("report_week").distinct().collect())
    assert weeks == [dt.date(2026, 3, 2)]


def test_backfill_resumes_without_loss_or_repeats(spark, small, out_dir, tmp_path):
    _, stock, cost = small
    wrote = backfill_growth_history(spark, stock, cost, out_dir, chunk_weeks=40, stop_after_chunks=2)
    assert wrote == 2
    rest = backfill_growth_history(spark, stock, cost, out_dir, chunk_weeks=40)
    assert rest >= 1
    assert backfill_growth_history(spark, stock, cost, out_dir, chunk_weeks=40) == 0
    resumed = read_history(spark, out_dir)
    fresh_dir = str(tmp_path / "fresh")
    backfill_growth_history(spark, stock, cost, fresh_dir, chunk_weeks=40)
    assert _bag(resumed) == _bag(read_history(spark, fresh_dir))
    for week in (dt.date(2024, 1, 1), dt.date(2025, 6, 30), dt.date(2026, 3, 30)):
        one = growth_summary(stock, cost, week).collect()
        got = resumed.where(F.col("report_week") == F.lit(week)).drop("report_week")
        assert len(got.collect()) == len(one)
        assert _bag(got) == sorted((tuple(r) for r in one), key=repr)


def test_merge_rerun_after_failure_before_recording(spark, small, out_dir):
    """A merge that swapped its partitions in but did not record the batch
    (as if the job died there) is finished by a rerun without double counting."""
    from stockledger.plans import merge as M

    _, stock, _ = small
    rows = stock.where(F.col("sku").isNotNull() & F.col("reporting_date").isNotNull()).withColumn(
        "reporting_week", week_start("reporting_date")
    )
    assert merge_batch(spark, out_dir, STOCK_MERGE, rows, "a")
    before = _bag(read_merged(spark, out_dir))
    # Simulate the failure: forget the record of batch "a" (staging still holds it).
    spark.createDataFrame([("other",)], "batch_id string").write.mode("overwrite").parquet(out_dir + "/_batches")
    assert "a" not in M.merged_batch_ids(spark, out_dir)
    assert merge_batch(spark, out_dir, STOCK_MERGE, rows, "a")
    assert _bag(read_merged(spark, out_dir)) == before


def _landed_before(df, day):
    return df.where(F.col("loaded_at") < F.lit(day).cast("timestamp_ntz"))


def test_backfill_starts_over_when_rows_have_landed(spark, small, out_dir, tmp_path):
    _, stock, cost = small
    early = _landed_before(stock, "2025-06-01"), _landed_before(cost, "2025-06-01")
    assert backfill_growth_history(spark, *early, out_dir) == 1
    assert backfill_growth_history(spark, *early, out_dir) == 0
    assert backfill_growth_history(spark, stock, cost, out_dir) == 1
    fresh_dir = str(tmp_path / "fresh")
    backfill_growth_history(spark, stock, cost, fresh_dir)
    assert _bag(read_history(spark, out_dir)) == _bag(read_history(spark, fresh_dir))


def test_history_refresh_goes_on_and_keeps_what_did_not_change(spark, small, out_dir, tmp_path):
    """Stopped and continued, and fed month by month, the history is the same as in one go."""
    _, stock, cost = small
    early = _landed_before(stock, "2023-05-01"), _landed_before(cost, "2023-05-01")
    later = _landed_before(stock, "2023-08-01"), _landed_before(cost, "2023-08-01")
    assert refresh_growth_history(spark, *early, out_dir, stop_after=2) == 2
    assert refresh_growth_history(spark, *early, out_dir) > 0
    assert refresh_growth_history(spark, *early, out_dir) == 0
    assert refresh_growth_history(spark, *later, out_dir) == 3
    once, plain = str(tmp_path / "once"), str(tmp_path / "plain")
    refresh_growth_history(spark, *later, once)
    backfill_growth_history(spark, *later, plain)
    got = read_refreshed_history(spark, out_dir)
    assert _bag(got) == _bag(read_refreshed_history(spark, once))
    assert _bag(got.drop("last_changed")) == _bag(read_history(spark, plain))
    assert got.select("last_changed").distinct().count() > 3
