"""Strict parsing of the date and timestamp text some loaders deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted text forms: 'YYYY-MM-DD' and 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def timestamp_from_text(c: Column) -> Column:
    """Timestamp (no zone) of an accepted text form; NULL for anything else.

    The pattern check rejects forms Spark's cast would also take (single-digit
    months, a 'T' separator, zones); the cast rejects impossible days such as
    February 30.
    """
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def date_from_text(c: Column) -> Column:
    """Date of a 'YYYY-MM-DD' text; NULL for anything else."""
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def to_timestamp_ntz(c: Column, dtype: T.DataType, name: str, strict: bool = True) -> Column:
    """Cast a date-like column of any stored type to a timestamp without zone.

    Text goes through :func:`timestamp_from_text`; with ``strict`` a non-NULL
    text that does not parse raises an error instead of silently dropping stock.
    """
    if isinstance(dtype, T.StringType):
        parsed = timestamp_from_text(c)
        if not strict:
            return parsed
        return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"unparsable {name}: "), c))
        )
    return c.cast("timestamp_ntz")


def to_date(c: Column, dtype: T.DataType, name: str, strict: bool = True) -> Column:
    """Cast a date-like column of any stored type to a date (day kept)."""
    if isinstance(dtype, T.StringType):
        parsed = date_from_text(c)
        if not strict:
            return parsed
        return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"unparsable {name}: "), c))
        )
    return c.cast("date")
