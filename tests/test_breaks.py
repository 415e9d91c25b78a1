"""Levels of a weekly series: the pruned search against trying every split, and planted breaks."""

import datetime as dt
from functools import cache

import numpy as np
import pytest

from stockledger.operators.breaks import level_starts, noise, value_levels


def _cheapest(values, price, min_weeks):
    """Lowest cost over all splits."""

    @cache
    def cost(end):
        if end == 0:
            return -price
        parts = [s for s in range(end - min_weeks + 1) if s == 0 or s >= min_weeks]
        return min((cost(s) + price + ((values[s:end] - values[s:end].mean()) ** 2).sum() for s in parts), default=np.inf)

    return cost(len(values))


@pytest.mark.parametrize("seed", range(60))
def test_pruned_search_is_as_good_as_trying_every_split(seed):
    rng = np.random.default_rng(seed)
    n, min_weeks = int(rng.integers(1, 60)), int(rng.integers(1, 6))
    values = np.repeat(rng.normal(0, 5, 60), rng.integers(1, 12, 60))[:n] + rng.normal(0, 1, n)
    price = float(rng.choice([0.0, 1.0, 5.0, 30.0]))
    starts = level_starts(values, price, min_weeks)
    parts = np.split(values, starts[1:])
    assert starts[0] == 0 and (len(parts) == 1 or min(map(len, parts)) >= min_weeks)
    got = sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(parts) - 1)
    if n >= min_weeks:
        assert got == pytest.approx(_cheapest(values, price, min_weeks), abs=1e-6)


def test_planted_breaks_are_found_and_steady_brands_have_none(spark):
    rng, first = np.random.default_rng(1), dt.date(2024, 1, 1)
    series = {
        "moved": np.r_[np.full(60, 1000.0), np.full(50, 1500.0), np.full(40, 700.0)] + rng.normal(0, 30, 150),
        "steady": 1000 + rng.normal(0, 30, 150),
        "constant": np.full(150, 5.0),
        "zero": np.r_[np.zeros(20), np.full(20, 8.0)],
        "short": np.array([3.0]),
        None: np.array([1.0, 9.0, 1.0]),
    }
    rows = [(b, first + dt.timedelta(weeks=i), float(v)) for b, values in series.items() for i, v in enumerate(values)]
    rows += [("short", first + dt.timedelta(weeks=1), None), ("unvalued", first, None)]
    found = {}
    for r in value_levels(spark.createDataFrame(rows, "brand string, reporting_week date, inventory_value double")).orderBy("first_week").collect():
        found.setdefault(r.brand, []).append(r)
    assert {b: [r.weeks for r in levels] for b, levels in found.items()} == {
        "moved": [60, 50, 40], "steady": [150], "constant": [150], "zero": [20, 20], "short": [1], None: [3]
    }
    assert [r.first_week for r in found["moved"]] == [first + dt.timedelta(weeks=w) for w in (0, 60, 110)]
    assert found["moved"][0].growth is None and found["moved"][1].growth == pytest.approx(0.5, abs=0.05)
    assert found["zero"][1].growth is None
    assert noise(series["steady"]) == pytest.approx(30, rel=0.25)
