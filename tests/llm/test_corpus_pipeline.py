"""The corpus pipeline over whole small tables, and over tables with odd rows."""

import os

import pytest

import corpus_pipeline
from stockledger.llm.rows import written


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_the_columns_and_drops_rows_only(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, base), name)
        assert 0 < docs.count() <= before.count()
        assert docs.join(before, "doc_id", "left_anti").count() == 0
        assert docs.columns == columns or name == "pieces"


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(f"{word}{i}" for i in range(50)) for word in ("river", "moon", "ink"))
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (1, c), (None, c), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (1, c), (None, "alone")], key=str)
