"""Prepares a folder of documents for language-model training, in stages.

Low-quality documents go, one document of each near-duplicate group stays,
documents with benchmark passages go, secrets are cut out, and what is left is
encoded into SentencePiece ids. ``run`` writes each stage's result to the
cluster's shared folder and reads it for the next, so a lost executor costs
the running stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.decontaminate import find_benchmark
from stockledger.llm.pieces import Pieces, encode_documents, model_path
from stockledger.llm.quality import learn_quality, score_quality
from stockledger.llm.queries import held_out
from stockledger.llm.rows import read_table, written
from stockledger.llm.secrets import redact_secrets, scan_secrets
from stockledger.llm.simhash import one_of_each_group
from stockledger.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents scored 0.5 or more by a classifier learned from ``labels``."""
    space = learn_quality(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return score_quality(docs, space).where("score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    found = find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select(docs.columns)


def cut_out_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, secrets replaced by a mark and ``n_chars`` counted anew."""
    found = scan_secrets(docs, new_run_dir(spark, "secret_ledger"))
    return redact_secrets(docs, found).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of all documents."""
    return encode_documents(docs, Pieces.read(model_path())).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", cut_out_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
