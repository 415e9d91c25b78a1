"""Weeks in which a brand's inventory value moves to another level and stays there.

A brand's weeks are split so that the squared distances to the mean of each part,
plus a fixed price for every part, are as small as possible. The search is exact.
A start of a part that has fallen behind by more than it could ever make up is
dropped, so steady histories cost little more than one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WEEKS = 4
PENALTY = 3.0

LEVELS = "brand string, first_week date, last_week date, weeks int, mean_value double, growth double"


def noise(values: np.ndarray) -> float:
    """Standard deviation of the values around their level, from the usual step between weeks.

    Few breaks hardly move a median. The floor of a thousandth of the usual value
    keeps a series that hardly ever changes from breaking at every cent.
    """
    steps = np.abs(np.diff(values))
    return max(1.4826 * np.median(steps) / np.sqrt(2), np.median(np.abs(values)) / 1000) if len(steps) else 0.0


def level_starts(values: np.ndarray, price: float, min_weeks: int = MIN_WEEKS) -> list[int]:
    """Where each part of the cheapest split starts; parts have at least ``min_weeks`` values, or all of them."""
    n = len(values)
    if n < 2 * min_weeks:
        return [0]
    sums, squares = (np.r_[0.0, np.cumsum(x)] for x in (values - values.mean(), (values - values.mean()) ** 2))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -price
    starts, dropped = np.array([0]), np.full(n + 1, n + 1)
    for end in range(min_weeks, n + 1):
        starts = starts[dropped[starts] > end]
        size = end - starts
        total = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / size
        at = np.argmin(total)
        best[end], start[end] = total[at] + price, starts[at]
        # A part may only start here once it can be long enough, so a worse start is needed until then.
        behind = starts[total > best[end]]
        dropped[behind] = np.minimum(dropped[behind], end + min_weeks)
        if end + 1 >= 2 * min_weeks:
            starts = np.append(starts, end + 1 - min_weeks)
    found = [start[n]]
    while found[-1]:
        found.append(start[found[-1]])
    return [int(s) for s in reversed(found)]


def value_levels(weekly: DataFrame, min_weeks: int = MIN_WEEKS, penalty: float = PENALTY) -> DataFrame:
    """One row per brand and level: ``brand, first_week, last_week, weeks, mean_value, growth``.

    ``weekly`` has one row per ``brand`` and ``reporting_week``, so a brand's rows
    are as many as the weeks of the history, whatever the size of the stock tables.
    Weeks without a value are left out. ``growth`` is against the level before:
    NULL for the first, and after one whose mean is 0. A break has to lower the
    squared distances by ``penalty`` times the noise's variance times the logarithm
    of the number of weeks; a higher ``penalty`` finds fewer breaks.
    """

    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("reporting_week")
        values, weeks = rows["value"].to_numpy(), rows["reporting_week"].to_numpy()
        starts = level_starts(values, penalty * noise(values) ** 2 * np.log(len(values)), min_weeks)
        ends = [*starts[1:], len(values)]
        means = pd.Series([values[a:b].mean() for a, b in zip(starts, ends, strict=True)])
        before = means.shift().replace(0, np.nan)
        return pd.DataFrame(
            {
                "brand": rows["brand"].iloc[0],
                "first_week": weeks[starts],
                "last_week": weeks[[e - 1 for e in ends]],
                "weeks": np.diff([*starts, len(values)]),
                "mean_value": means,
                "growth": (means - before) / before.abs(),
            }
        ).astype({"growth": object}).where(lambda d: d.notna(), None)

    valued = weekly.where("inventory_value IS NOT NULL").select("brand", "reporting_week", F.col("inventory_value").cast("double").alias("value"))
    return valued.groupBy("brand").applyInPandas(levels, LEVELS)
