"""Withdrawn loads: after any mix of changes the table equals a full recomputation over the loads that count."""

import datetime as dt
import glob
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockledger.operators.valuation import sum_value, valuation_lines
from stockledger.plans import withdrawals as w

STOCK = "load string, source int, brand string, sku long, reporting_date timestamp_ntz, quantity decimal(12,2), loaded_at timestamp_ntz"
COST = "load string, source int, sku long, month_start_date date, cost decimal(12,2), loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def rows(spark):
    """Loads a to d, made up so that most lines are supported by several of them."""
    rng, at = random.Random(4), dt.datetime(2025, 1, 1)
    stock = [
        (rng.choice("abcd"), rng.choice([1, 2]), rng.choice(["x", "y", None]), rng.choice([1, 2, None]), dt.datetime(2025, rng.choice([1, 4]), rng.randint(1, 12)), Decimal(rng.choice([1, 2])), at)
        for _ in range(90)
    ]
    stock.append(("d", 1, "only d", 9, dt.datetime(2025, 9, 9), None, at))
    cost = [(rng.choice("abcd"), s, k, dt.date(2025, m, 3), Decimal(rng.choice([3, 4])), at) for s in (1, 2) for k in (1, 2) for m in (1, 4, 8) for _ in range(2)]
    cost.append(("a", 1, 9, dt.date(2025, 9, 1), Decimal(5), at))
    return spark.createDataFrame(stock, STOCK), spark.createDataFrame(cost, COST)


def _expected(rows, loads):
    stock, cost = (df.where(F.col("load").isin(list(loads))).drop("load") for df in rows)
    lines = valuation_lines(stock, cost).groupBy("brand", "reporting_week").agg(sum_value(), F.count("*"))
    return [tuple(r) for r in lines.collect()]


def _check(spark, path, rows, loads):
    got = [tuple(r) for r in w.read_values(spark, path).collect()]
    assert sorted(map(str, got)) == sorted(map(str, _expected(rows, loads)))


def _files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/values/reporting_week=*/*.parquet")}


def test_any_mix_of_changes_equals_recomputation(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    stock, cost = rows
    first = [df.where("load < 'd'") for df in rows]
    assert w.land_loads(spark, path, *first) == ["a", "b", "c"]
    _check(spark, path, rows, "abc")
    assert w.land_loads(spark, path, stock, cost) == ["d"]
    _check(spark, path, rows, "abcd")
    assert w.withdraw_load(spark, path, "d")
    _check(spark, path, rows, "abc")
    files = _files(path)
    assert not w.withdraw_load(spark, path, "d") and not w.withdraw_load(spark, path, "never landed")
    assert _files(path) == files
    assert w.land_loads(spark, path, stock, cost) == ["d"]
    _check(spark, path, rows, "abcd")
    assert w.withdraw_load(spark, path, "a")
    _check(spark, path, rows, "bcd")


def test_weeks_without_a_change_keep_their_files(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    stock, cost = rows
    w.land_loads(spark, path, stock.where("load < 'd'"), cost)
    copy = stock.where("load = 'a'").withColumn("load", F.lit("again"))
    before = _files(path)
    assert w.land_loads(spark, path, copy, cost.limit(0)) == ["again"]
    assert _files(path) == before
    assert w.withdraw_load(spark, path, "again")
    assert _files(path) == before


def test_a_stopped_withdrawal_is_finished_once(spark, rows, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    w.land_loads(spark, path, *rows)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(w, "_value_again", stop)
        with pytest.raises(KeyboardInterrupt):
            w.withdraw_load(spark, path, "b")
    assert not w.withdraw_load(spark, path, "b")
    _check(spark, path, rows, "acd")
