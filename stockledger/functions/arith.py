"""Division rules of the growth report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div0(a: Column, b: Column) -> Column:
    """``a / b`` as a double, 0 when ``b`` is 0, NULL when either side is NULL.

    ``div0(NULL, 0)`` is NULL: a missing numerator stays missing. Both sides are
    cast to double only for the division, so sums and differences keep their
    exact decimal values up to this point.
    """
    a_d = a.cast("double")
    b_d = b.cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b_d == 0, F.lit(0.0))
        .otherwise(F.try_divide(a_d, b_d))
    )


def growth_rate(current: Column, prior: Column) -> Column:
    """Relative change ``(current - prior) / prior`` with the ``div0`` rules.

    The difference is taken in the decimal input type before the division.
    """
    return div0(current - prior, prior)
