"""Brand-name normalization.

Spark has no Unicode normalization function, so the key is computed in an
Arrow-batched pandas UDF. It is applied to distinct brand strings only (after
an aggregation), never per stock row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_brand(value: str | None) -> str | None:
    """Matching key of one brand string: stripped, NFC, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def _brand_key(s: pd.Series) -> pd.Series:
    return s.map(lambda v: normalize_brand(v) if isinstance(v, str) else None)


def brand_key(col: Column | str) -> Column:
    """Matching key of a brand column (see :func:`normalize_brand`)."""
    c = F.col(col) if isinstance(col, str) else col
    return _brand_key(c)
