"""Results do not depend on the session time zone."""

import os

import pytest

from stockledger import jobs
from stockledger.operators import report_sql as R
from tests.compare import assert_same_bag, duckdb_rows

CASES = {
    "late_snapshots": (jobs.late_snapshots_job, R.LATE_SNAPSHOTS_SQL),
    "growth_summary": (jobs.growth_summary_job, R.GROWTH_SUMMARY_SQL),
    "stock_clean_load": (jobs.stock_clean_load_job, R.STOCK_QUARANTINE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_answer_in_a_zone_with_daylight_saving(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = job(spark, base).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    _, want = duckdb_rows(base, sql)
    assert_same_bag(got, want)
