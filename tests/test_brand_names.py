"""Brand spelling variants against a plain-Python grouping of the stored strings."""

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from stockledger import jobs
from stockledger.functions.text import normalize_brand


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_variants_match_python_grouping(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    counts = Counter()
    for t in ("brand1_weekly_stock", "brand2_weekly_stock"):
        for (brand,) in duckdb.sql(f"SELECT brand FROM '{base}/{t}.parquet' WHERE brand IS NOT NULL").fetchall():
            counts[brand] += 1
    by_key = defaultdict(set)
    for brand in counts:
        by_key[normalize_brand(brand)].add(brand)
    expected = sorted(
        (b, k, counts[b]) for k, spellings in by_key.items() if len(spellings) >= 2 for b in spellings
    )
    got = sorted(tuple(r) for r in jobs.brand_name_variants_job(spark, base).collect())
    assert got == expected
    assert expected  # the tables do carry variant spellings


def test_normalize_brand_rules():
    # Made-up spellings of one brand: case, surrounding space, decomposed accent.
    assert normalize_brand(" Café Lunée ") == normalize_brand("CAFÉ LUNÉE") == "café lunée"
    assert normalize_brand(None) is None
