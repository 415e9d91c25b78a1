"""Column expressions shared by the operators."""

from stockledger.functions.calendar import (
    as_of_week,
    day_of,
    month_start,
    week_range,
    week_start,
    weeks_before,
)
from stockledger.functions.arith import div0, growth_rate

__all__ = [
    "as_of_week",
    "day_of",
    "month_start",
    "week_range",
    "week_start",
    "weeks_before",
    "div0",
    "growth_rate",
]
