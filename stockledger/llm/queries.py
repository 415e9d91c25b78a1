"""Jobs that run the text operators over a folder of corpus tables."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockledger.llm.decontaminate import find_benchmark
from stockledger.llm.filter_audit import audit_filters, failed_sets
from stockledger.llm.pages import extract_text
from stockledger.llm.pieces import Pieces, decode_documents, encode_documents, model_path
from stockledger.llm.quality import learn_quality, score_quality
from stockledger.llm.repeats import remove_repeats
from stockledger.llm.rows import id_and_text, read_table
from stockledger.llm.secrets import RULES, scan_secrets
from stockledger.llm.simhash import near_duplicate_groups
from stockledger.llm.source_audit import compare_sources, term_counts
from stockledger.llm.syncmers import fingerprint_edits
from stockledger.llm.token_counts import MergeCounter, count_tokens
from stockledger.llm.token_files import Encoder, read_token_files, tokenizer_path, write_token_files
from stockledger.llm.urls import filter_urls, path_of
from stockledger.session import new_run_dir

# Documents of more tokens do not fit the context of the model to be trained.
TOKEN_LIMIT = 4096


def held_out() -> Column:
    """Documents kept from training, to measure the classifier on."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = id_and_text(read_table(spark, base_dir, "documents"))
    space = learn_quality(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return score_quality(docs, space).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets per document: counts by kind and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, base_dir, "documents"), new_run_dir(spark, "secret_ledger"))
    spans = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages per document: words hit and items found."""
    docs = id_and_text(read_table(spark, base_dir, "documents"))
    found = find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every document, by the SentencePiece model in ``TOKENIZER_DIR``."""
    pieces = Pieces.read(model_path())
    encoded = encode_documents(read_table(spark, base_dir, "documents"), pieces)
    return decode_documents(encoded, pieces).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Syncmer fingerprints of every document and of an edited version of it."""
    return fingerprint_edits(read_table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to keep, by their address.

    A page whose path ends in a document's number shows that document and
    takes its label: bad if of low quality or toxic. Other pages have none.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(path_of("url"), r"/(\d{1,18})(?:\.html|/)?$", 1)
    shown = pages.select("page_id", number.try_cast("bigint").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, base_dir, "labels").select("doc_id", bad.alias("bad"))
    return filter_urls(pages, shown.join(labels, "doc_id").select("page_id", "bad"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents' token ids to files and describes each document as read back from them."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, base_dir, "documents"), Encoder(tokenizer_path()), path)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(np.asarray(x.values, "<u4").tobytes()) for x in ids], pa.int64())

    read = read_token_files(spark, path)
    return read.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), checksum("ids").alias("ids_crc32"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that occur earlier in the corpus."""
    found = remove_repeats(read_table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document, by the SentencePiece model in ``TOKENIZER_DIR``."""
    counted = count_tokens(read_table(spark, base_dir, "documents"), MergeCounter.read(model_path()))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms mark each source."""
    return compare_sources(*term_counts(read_table(spark, base_dir, "documents")))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove from each source, at each step of all 120 orders."""
    return audit_filters(failed_sets(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")))
