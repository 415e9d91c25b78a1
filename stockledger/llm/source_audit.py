"""How the sources of each language differ in the words they use.

A vocabulary per language, of all terms in enough of its documents, turns the
documents of each source into sparse vectors, which add up to exact counts.
Smoothed shares of the terms, as whole billionths, are then compared between
every two sources, and between a source and its whole language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockledger.llm.rows import whole_text, written

MIN_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
_NO_CAP = (1 << 31) - 1
# Shares compared in one task at a time: sources of the language times terms.
_BLOCK_CELLS = 1 << 16
# What is no letter becomes a space, A to Z small; every byte of a letter beyond ASCII stays.
_LETTERS = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def coded_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs of letters in small letters, text after text, as numbers, where each text's begin, and the term of each number.

    A text that starts or ends with others has an empty term there.
    """
    text = pa.concat_arrays([text])  # without an offset into a larger array
    _, offsets, data = text.buffers()
    letters = pa.py_buffer((data.to_pybytes() if data else b"").translate(_LETTERS))
    terms = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(text), offsets, letters))
    coded = terms.flatten().dictionary_encode()
    return coded.indices.to_numpy(), terms.offsets.to_numpy(), coded.dictionary


def documents_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``term, docs``: in how many texts of a batch each term stands."""
    for b in batches:
        codes, starts, terms = coded_terms(b["text"])
        docs = np.zeros(len(terms), np.int64)
        for start, end in pairwise(starts):
            docs[codes[start:end]] += 1  # once, however often the text repeats the term
        yield pa.record_batch({"term": terms, "docs": pa.array(docs)})


def terms_by_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``part, n, terms``: the terms that a batch's documents of a source have ``n`` times in all, each once."""
    for b in batches:
        codes, starts, terms = coded_terms(b["text"])
        parts = b["part"].dictionary_encode()
        pairs = np.repeat(parts.indices.to_numpy().astype(np.int64) * len(terms), np.diff(starts))
        pairs += codes
        found = pc.value_counts(pa.array(pairs))
        part, code = np.divmod(found.field("values").to_numpy(), max(len(terms), 1))
        n = found.field("counts").to_numpy()
        order = np.lexsort((n, part))
        part, n = part[order], n[order]
        first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(n, prepend=0) != 0))
        lists = pa.ListArray.from_arrays(pa.array([*first, len(n)], pa.int32()), terms.take(pa.array(code[order])))
        yield pa.record_batch({"part": parts.dictionary.take(pa.array(part[first])), "n": pa.array(n[first]), "terms": lists})


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Groups ``lang, part, docs`` and their counts ``lang, part, term, n`` of terms in ``min_docs`` documents of the language.

    ``part`` is the source; nulls are empty strings. Each language has a
    vocabulary of its own, which passes through the driver: terms in so many
    documents, not all strings of the corpus. Groups without such terms have no counts.
    """
    spark = docs.sparkSession
    lang, part = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source"))
    docs = docs.select(lang.alias("lang"), part.alias("part"), whole_text().alias("text")).withColumn("key", F.md5("lang"))
    docs = written(docs, "texts_by_language", partition_by="key")
    groups = written(docs.groupBy("key", "lang", "part").agg(F.count(F.lit(1)).alias("docs")), "term_groups")
    found = []
    for key, name in groups.groupBy("key", "lang").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).select("key", "lang").collect():
        own = docs.where(F.col("key") == key)
        # A vocabulary needs a term's documents only: a row for each, and none beyond min_docs, which no longer matter.
        # Counted before, a term reaches the fit from one task, not from all. Every text gets the empty term, so no vocabulary is ever empty.
        docs_of = own.select(F.concat(F.lit(" "), "text").alias("text")).mapInArrow(documents_by_term, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
        rows = docs_of.select(F.explode(F.array_repeat(F.array("term"), F.least("docs", F.lit(min_docs)).cast("int"))).alias("terms"))
        model = CountVectorizer(inputCol="terms", outputCol="v", minDF=min_docs, vocabSize=_NO_CAP).fit(rows)
        # The vector of terms that a source has n times, n times over, is the sum of its documents' vectors.
        vectors = model.transform(own.select("part", "text").mapInArrow(terms_by_frequency, "part string, n long, terms array<string>"))
        counts = vectors.select("part", "n", F.explode(F.unwrap_udt("v")["indices"]).alias("at")).groupBy("part", "at").agg(F.sum("n").alias("n"))
        vocabulary = spark.createDataFrame(pa.table({"at": pa.array(range(len(model.vocabulary)), pa.int32()), "term": pa.array(model.vocabulary, pa.string())}))
        found.append(written(counts.join(vocabulary, "at").where("term <> ''").select(F.lit(name).alias("lang"), "part", "term", "n"), "term_counts"))
    empty = spark.createDataFrame([], "lang string, part string, term string, n long")
    return groups.drop("key"), reduce(DataFrame.union, found, empty)


def _share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term counted ``n`` times, in whole billionths and never 0."""
    over = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", over, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def compare_sources(groups: DataFrame, counts: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` from what :func:`term_counts` returns.

    Part ``pair``: how far the shares of all terms of the language lie apart
    from those of each other source, in sum. Part ``term``: the ``top_terms``
    terms whose share exceeds the language's by most. Ties rank by item.
    """
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    kept = whole.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "part").agg(F.sum("n").alias("total"))
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("parts"))
    groups = groups.select("lang", "part").join(totals, ["lang", "part"], "left").join(sizes, "lang").join(kept, "lang", "left").fillna(0)
    shares = counts.join(groups, ["lang", "part"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    whole = whole.join(kept, "lang").select("lang", "term", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"))
    return _pairs(groups, shares).union(_terms(whole, shares, top_terms))


def _ranked(df: DataFrame, kind: str) -> DataFrame:
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.select("lang", "source", F.lit(kind).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))


def _terms(whole: DataFrame, shares: DataFrame, top_terms: int) -> DataFrame:
    more = F.col("share") - F.col("lang_share")
    found = shares.join(whole, ["lang", "term"]).select("lang", F.col("part").alias("source"), F.col("term").alias("item"), more.alias("value"))
    return _ranked(found.where("value > 0"), "term").where(F.col("rank") <= top_terms)


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Terms are dealt into blocks; each adds up the differences of its terms for all pairs of sources."""
    blocks = F.floor(F.col("terms") * F.col("parts") / _BLOCK_CELLS) + 1
    rows = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "part", "term", "share")
    # What a source without a term has there; one row for each source and block.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), "part", F.lit(None).cast("string").alias("term"), absent.alias("share"))

    def differences(block: pd.DataFrame) -> pd.DataFrame:
        none = block.term.isna()
        parts = block[none].sort_values("part")
        here = block[~none]
        codes, terms = pd.factorize(here.term)
        table = np.repeat(parts.share.to_numpy()[:, None], len(terms), 1)
        table[np.searchsorted(parts.part.to_numpy(), here.part.to_numpy()), codes] = here.share.to_numpy()
        names, lang = parts.part.to_numpy(), block.lang.iloc[0]
        apart = [pd.DataFrame({"lang": lang, "source": names[i], "item": names[i + 1 :], "value": np.abs(table[i + 1 :] - table[i]).sum(1)}) for i in range(len(names))]
        return pd.concat(apart)

    half = absent.union(rows).groupBy("lang", "block").applyInPandas(differences, "lang string, source string, item string, value long")
    half = half.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return _ranked(half.union(half.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")), "pair")
