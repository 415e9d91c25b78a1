"""Jobs against their SQL statements on randomly generated source tables.

The tables are made up for the test: a few brands (with a NULL brand, a
brand named 'Total' and a variant spelling), a few SKUs shared by both
sources, counts around the compared weeks and a New Year, repeated and
restated rows, NULLs in every column, and source-2 dates as text in both
accepted forms.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockledger import jobs
from stockledger.operators import report_sql as R
from tests.compare import assert_same_bag, duckdb_rows

BRANDS = ["North", "South", "Total", "north ", None, "Ēast"]
DAYS = (
    [dt.date(2025, 3, 24) + dt.timedelta(days=i) for i in range(21)]
    + [dt.date(2026, 3, 23) + dt.timedelta(days=i) for i in range(21)]
    + [dt.date(2025, 12, 27) + dt.timedelta(days=i) for i in range(10)]
)


def _maybe(rnd, value, p=0.06):
    return None if rnd.random() < p else value


def _stock_rows(rnd, n):
    rows = []
    for _ in range(n):
        day = rnd.choice(DAYS)
        ts = dt.datetime.combine(day, dt.time(rnd.choice([0, 0, 0, 9, 23]), rnd.choice([0, 30]), 0))
        rows.append(
            {
                "brand": _maybe(rnd, rnd.choice(BRANDS)),
                "sku": _maybe(rnd, rnd.randint(1, 12)),
                "reporting_date": _maybe(rnd, ts),
                "quantity": _maybe(rnd, Decimal(rnd.choice([0, 1, 2, 5, 10, -3, 7])) + Decimal("0.50") * rnd.randint(0, 1)),
                "loaded_at": ts + dt.timedelta(days=rnd.randint(1, 60), hours=rnd.randint(0, 23)),
            }
        )
    rows += [dict(r) for r in rnd.sample(rows, n // 8)]  # landed twice
    return rows


def _cost_rows(rnd):
    rows = []
    months = sorted({d.replace(day=1) for d in DAYS})
    for sku in range(1, 13):
        for m in months:
            if rnd.random() < 0.15:
                continue  # no cost that month
            for _ in range(rnd.choice([1, 1, 1, 2])):  # sometimes restated
                rows.append(
                    {
                        "sku": _maybe(rnd, sku, 0.03),
                        "month_start_date": _maybe(rnd, m.replace(day=rnd.choice([1, 1, 1, 15])), 0.03),
                        "cost": _maybe(rnd, Decimal(rnd.randint(1, 40)) + Decimal("0.25"), 0.03),
                        "loaded_at": dt.datetime.combine(m, dt.time()) - dt.timedelta(days=rnd.randint(-20, 12)),
                    }
                )
    rows += [dict(r) for r in rnd.sample(rows, len(rows) // 10)]
    return rows


def _write(folder, name, rows, text_dates):
    date_col = "reporting_date" if "reporting_date" in rows[0] else "month_start_date"
    cols = list(rows[0])
    data = {c: [r[c] for r in rows] for c in cols}
    types = {
        "brand": pa.string(),
        "sku": pa.int64(),
        "quantity": pa.decimal128(12, 2),
        "cost": pa.decimal128(12, 2),
        "loaded_at": pa.timestamp("us"),
        "reporting_date": pa.timestamp("us"),
        "month_start_date": pa.date32(),
    }
    if text_dates:
        if date_col == "reporting_date":
            data[date_col] = [
                None if v is None else (v.strftime("%Y-%m-%d") if v.time() == dt.time() else v.strftime("%Y-%m-%d %H:%M:%S"))
                for v in data[date_col]
            ]
        else:
            data[date_col] = [None if v is None else v.isoformat() for v in data[date_col]]
        types[date_col] = pa.string()
    table = pa.table({c: pa.array(data[c], type=types[c]) for c in cols})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _make_tables(folder, seed):
    rnd = random.Random(seed)
    for source in (1, 2):
        _write(folder, f"brand{source}_weekly_stock", _stock_rows(rnd, 160), text_dates=source == 2)
        _write(folder, f"brand{source}_prod_cost", _cost_rows(rnd), text_dates=source == 2)


CASES = {
    "growth_summary": (jobs.growth_summary_job, R.GROWTH_SUMMARY_SQL),
    "growth_all_brands": (jobs.growth_all_brands_job, R.GROWTH_ALL_BRANDS_SQL),
    "latest_snapshot_growth": (jobs.latest_snapshot_growth_job, R.LATEST_SNAPSHOT_GROWTH_SQL),
    "weekly_brand_valuation": (jobs.weekly_brand_valuation_job, R.WEEKLY_BRAND_VALUATION_SQL),
    "carried_cost_valuation": (jobs.carried_cost_valuation_job, R.CARRIED_COST_VALUATION_SQL),
    "abc_classification": (jobs.abc_classification_job, R.ABC_CLASSIFICATION_SQL),
    "top_skus_by_value": (jobs.top_skus_by_value_job, R.TOP_SKUS_BY_VALUE_SQL),
    "sku_yoy_growth": (jobs.sku_yoy_growth_job, R.SKU_YOY_GROWTH_SQL),
    "growth_drivers": (jobs.growth_drivers_job, R.GROWTH_DRIVERS_SQL),
    "growth_bridge": (jobs.growth_bridge_job, R.GROWTH_BRIDGE_SQL),
    "suspect_counts": (jobs.suspect_counts_job, R.SUSPECT_COUNTS_SQL),
    "weekly_stock_positions": (jobs.weekly_stock_positions_job, R.WEEKLY_STOCK_POSITIONS_SQL),
    "stream_missing_counts": (jobs.stream_missing_counts_job, R.STREAM_MISSING_COUNTS_SQL),
    "withdraw_load": (jobs.withdraw_load_job, R.WITHDRAW_LOAD_SQL),
    "restatement_impact": (jobs.restatement_impact_job, R.RESTATEMENT_IMPACT_SQL),
}


@pytest.fixture(scope="module", params=[1, 2, 3])
def random_tables(request, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp(f"random{request.param}"))
    _make_tables(folder, request.param)
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_random_tables(spark, random_tables, name):
    job, sql = CASES[name]
    got = job(spark, random_tables).collect()
    _, want = duckdb_rows(random_tables, sql)
    assert len(want) > 1
    assert_same_bag(got, want)
