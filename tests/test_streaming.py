"""Streaming jobs: a stop and restart over landing files loses and repeats nothing."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from stockledger.operators.costing import costed_stock
from stockledger.operators.valuation import brand_week_value, valuation_lines
from stockledger.plans.loads import stock_load_frames
from stockledger.sources import read_sources, scan_product_cost, scan_weekly_stock
from stockledger.streaming.stock_stream import (
    read_batched_table,
    read_brand_week_values,
    stream_brand_week_value,
    stream_costed_stock,
    stream_stock_validation,
)
from stockledger.operators.report_sql import STREAM_MISSING_COUNTS_SQL
from stockledger.streaming import batches, missing_counts
from tests.compare import assert_same_bag, duckdb_rows

EARLY_YEARS = (2023, 2024)
LATE_YEARS = (2025, 2026, 2027)


def _land(base_dir, land_dir, source, years, replay_of=None):
    """Writes the source's stock rows landed in ``years`` as one file per year."""
    table = pq.read_table(os.path.join(base_dir, f"brand{source}_weekly_stock.parquet"))
    folder = os.path.join(land_dir, f"stock{source}")
    os.makedirs(folder, exist_ok=True)
    for y in years:
        part = table.filter(pc.equal(pc.year(table["loaded_at"]), y))
        pq.write_table(part, os.path.join(folder, f"landed-{y}.parquet"))
    if replay_of is not None:
        part = table.filter(pc.equal(pc.year(table["loaded_at"]), replay_of))
        pq.write_table(part, os.path.join(folder, f"replayed-{replay_of}.parquet"))
    return folder


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _cost_paths(base):
    return {s: os.path.join(base, f"brand{s}_prod_cost.parquet") for s in (1, 2)}


def test_costed_stock_stream_restarts_exactly_once(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    paths = {s: _land(odd, land, s, EARLY_YEARS) for s in (1, 2)}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_costed_stock(spark, paths, _cost_paths(odd), out, ckpt)
    for s in (1, 2):
        _land(odd, land, s, LATE_YEARS)
    stream_costed_stock(spark, paths, _cost_paths(odd), out, ckpt)
    src = read_sources(spark, odd)
    expected = costed_stock(scan_weekly_stock(src), scan_product_cost(src))
    got = spark.read.parquet(out).select(*expected.columns)
    assert_same_bag(got.collect(), expected.collect())


def test_validation_stream_routes_every_row_once(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    paths = {s: _land(odd, land, s, EARLY_YEARS) for s in (1, 2)}
    clean, bad, ckpt = str(tmp_path / "clean"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    stream_stock_validation(spark, paths, clean, bad, ckpt)
    for s in (1, 2):
        _land(odd, land, s, LATE_YEARS)
    stream_stock_validation(spark, paths, clean, bad, ckpt)
    exp_clean, exp_bad = stock_load_frames(read_sources(spark, odd))
    got_bad = read_batched_table(spark, bad).select(*exp_bad.columns)
    assert_same_bag(got_bad.collect(), exp_bad.collect())
    assert read_batched_table(spark, clean).count() == exp_clean.count()


def test_brand_week_stream_counts_late_rows_and_ignores_replays(spark, odd, tmp_path):
    land = str(tmp_path / "land")
    paths = {s: _land(odd, land, s, EARLY_YEARS) for s in (1, 2)}
    table, ckpt = str(tmp_path / "values"), str(tmp_path / "ckpt")
    stream_brand_week_value(spark, paths, _cost_paths(odd), table, ckpt)
    for s in (1, 2):
        _land(odd, land, s, LATE_YEARS, replay_of=2024)
    stream_brand_week_value(spark, paths, _cost_paths(odd), table, ckpt)
    src = read_sources(spark, odd)
    expected = brand_week_value(valuation_lines(scan_weekly_stock(src), scan_product_cost(src)))
    got = read_brand_week_values(spark, table).select(*expected.columns)
    assert_same_bag(got.collect(), expected.collect())


def test_missing_counts_are_raised_once_over_stops_and_repeated_batches(spark, odd, tmp_path):
    """One year's rows land at a time; each batch after the first is begun, lost and repeated."""
    land, table, ckpt = (str(tmp_path / n) for n in ("land", "table", "ckpt"))
    years, raised = (2023, 2024, 2025, 2026), set()
    for year in years:
        paths = {s: _land(odd, land, s, (year,)) for s in (1, 2)}
        missing_counts.stream_missing_counts(spark, paths, table, ckpt)
        commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda f: (len(f), f))
        last = [f for f in commits if f.isdigit()][-1]
        os.rename(os.path.join(ckpt, "commits", last), str(tmp_path / f"lost-{year}"))
        crc = os.path.join(ckpt, "commits", f".{last}.crc")
        if os.path.exists(crc):
            os.rename(crc, str(tmp_path / f"lost-{year}.crc"))
        missing_counts.stream_missing_counts(spark, paths, table, ckpt)
        now = {(r.source, r.sku, r.missing_from) for r in missing_counts.read_missing_counts(spark, table).collect()}
        assert raised <= now
        raised = now
    _, expected = duckdb_rows(odd, STREAM_MISSING_COUNTS_SQL)
    assert_same_bag(missing_counts.read_missing_counts(spark, table).collect(), expected)


def test_every_batch_is_in_exactly_one_of_few_folders(monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 4)
    for last in range(-1, 300):
        held = [b for level, end in batches.folders(last) for b in range(end - 4**level + 1, end + 1)]
        assert held == list(range(last + 1))
        assert len(batches.folders(last)) <= 3 * 5


def test_merged_batches_hold_the_rows_of_all_and_survive_a_repeat(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 2)
    path, schema = str(tmp_path / "table"), "n int, week int"
    for b in (0, 1, 2, 3, 3, 4):
        batches.write_batch(spark.createDataFrame([(b, b % 2), (-1, 0)], schema), path, b, "week")
    assert sorted(os.listdir(os.path.join(path, "level=2"))) == ["last=3"]
    for last in range(-1, 5):
        rows = {tuple(r) for r in batches.read_batches(spark, path, schema, last).collect()}
        assert rows == {(b, b % 2) for b in range(last + 1)} | ({(-1, 0)} if last >= 0 else set())


def test_brand_week_stream_takes_up_a_backlog_in_several_batches(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "MERGED", 2)
    paths = {s: _land(odd, str(tmp_path / "land"), s, EARLY_YEARS + LATE_YEARS) for s in (1, 2)}
    table, ckpt = str(tmp_path / "values"), str(tmp_path / "ckpt")
    stream_brand_week_value(spark, paths, _cost_paths(odd), table, ckpt, max_files=1)
    assert batches.last_batch(spark, ckpt) == 4
    src = read_sources(spark, odd)
    expected = brand_week_value(valuation_lines(scan_weekly_stock(src), scan_product_cost(src)))
    assert_same_bag(read_brand_week_values(spark, table).select(*expected.columns).collect(), expected.collect())
