"""Calendar buckets used by the valuation.

Weeks start on Monday (ISO 8601). A timestamp's week and month come from its
calendar day, so the time of day never moves a row across a bucket.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def day_of(col: Column | str) -> Column:
    """Calendar day of a date or timestamp column (time of day dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def week_start(col: Column | str) -> Column:
    """Monday on or before the day of ``col``."""
    return F.trunc(day_of(col), "week")


def month_start(col: Column | str) -> Column:
    """First day of the month of ``col``."""
    return F.trunc(day_of(col), "month")


def weeks_before(week: Column, weeks: int) -> Column:
    """The week starting ``weeks`` whole weeks (7 days each) before ``week``."""
    return F.date_add(week, -DAYS_PER_WEEK * int(weeks))


def as_of_week(as_of: str | _dt.date | None) -> _dt.date:
    """Monday of the week holding ``as_of`` (today when ``None``)."""
    if as_of is None:
        # The day it is in the session's time zone.
        day = SparkSession.active().range(1).select(F.current_date()).first()[0]
    elif isinstance(as_of, _dt.datetime):
        day = as_of.date()
    elif isinstance(as_of, _dt.date):
        day = as_of
    else:
        day = _dt.date.fromisoformat(str(as_of)[:10])
    return day - _dt.timedelta(days=day.weekday())


def shift_weeks(week: _dt.date, weeks: int) -> _dt.date:
    """``week`` moved back by ``weeks`` whole weeks."""
    return week - _dt.timedelta(days=DAYS_PER_WEEK * int(weeks))


def midnight(day: _dt.date) -> Column:
    """Midnight of ``day`` as a timestamp without zone.

    Built from text so that neither the Python process's nor the session's
    time zone can shift it.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def week_range(col: Column | str, week: _dt.date) -> Column:
    """True when ``col`` falls in the seven days starting ``week``.

    Written as a half-open range on the raw value rather than as
    ``week_start(col) == week`` so that Parquet can skip row groups with it
    (a function of the column is not pushed to the scan).
    """
    c = F.col(col) if isinstance(col, str) else col
    end = week + _dt.timedelta(days=DAYS_PER_WEEK)
    return (c >= midnight(week)) & (c < midnight(end))


def months_of_weeks(weeks: list[_dt.date]) -> list[_dt.date]:
    """First days of every month touched by the given weeks, sorted."""
    months = set()
    for w in weeks:
        for d in range(DAYS_PER_WEEK):
            day = w + _dt.timedelta(days=d)
            months.add(day.replace(day=1))
    return sorted(months)


def month_ranges(col: Column | str, months: list[_dt.date]) -> Column:
    """True when the date ``col`` lies in one of ``months`` (as pushable ranges)."""
    c = F.col(col) if isinstance(col, str) else col
    spans = _merge_spans([(m, (m.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)) for m in months])
    cond = F.lit(False)
    for lo, hi in spans:
        cond = cond | ((c >= F.lit(lo)) & (c < F.lit(hi)))
    return cond


def _merge_spans(spans: list[tuple]) -> list[tuple]:
    out: list[list] = []
    for lo, hi in sorted(spans):
        if out and lo <= out[-1][1]:
            out[-1][1] = max(out[-1][1], hi)
        else:
            out.append([lo, hi])
    return [tuple(x) for x in out]


def weeks_filter(col: Column | str, weeks: list[_dt.date]) -> Column:
    """True when ``col`` falls in any of the given weeks.

    Consecutive weeks are merged into one half-open range, so a run of weeks
    costs one pair of comparisons that Parquet can use to skip row groups.
    """
    c = F.col(col) if isinstance(col, str) else col
    spans = _merge_spans([(w, w + _dt.timedelta(days=DAYS_PER_WEEK)) for w in weeks])
    cond = F.lit(False)
    for lo, hi in spans:
        cond = cond | ((c >= midnight(lo)) & (c < midnight(hi)))
    return cond
