"""Near-duplicate documents by SimHash fingerprints and covering masks.

Every document gets a 64-bit fingerprint in which similar texts differ in few
bits. To find all pairs within a radius without comparing all pairs, the bits
are covered by structured masks: bit ``i`` carries a non-zero vector of
``radius + 1`` bits, and the mask of vector ``v`` keeps the bits whose vector
has an odd overlap with ``v``. For any ``radius`` differing bits some ``v`` is
orthogonal to all of their vectors, so that mask keeps none of them and the
pair agrees on its masked value: no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.components import connected_components
from stockledger.llm.rows import id_and_text, whole_text, written

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1 << 16
# Buckets up to this size compare their members directly.
_SMALL_BUCKET = 64


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text: bitwise majority over its shingles' hashes.

    ASCII letters are lower-cased and ASCII white space separates words. A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words)), strict=False))
    n, votes = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashes if n - start <= _BLOCK else islice(hashes, _BLOCK), np.uint64, min(_BLOCK, n - start))
        votes += np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks (signed 64-bit) of which one keeps none of any ``radius`` given bits."""
    vectors = range(1, 1 << (radius + 1))
    masks = [sum(1 << i for i in range(64) if ((i % len(vectors) + 1) & v).bit_count() % 2) for v in vectors]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    A null text is an empty one; empty texts share fingerprint 0 and link like
    others. Rows repeated with one id keep their number. Equal fingerprints
    are merged before anything is compared, so copies cost no pairs.
    """
    prints = _grouped(docs, shingle_words, max_bits)
    groups = written(prints.groupBy("root").agg(F.min("doc_id").alias("component_id")), "simhash_groups")
    return prints.join(groups, "root").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs(doc_id, text)`` per group of near duplicates: the smallest id, then the smallest hash of id and text.

    Holds for repeated ids too, with equal or different texts. A null id is
    the largest.
    """
    ids = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = _grouped(docs).groupBy("root").agg(F.min(ids)["row"].alias("_row")).select("_row")
    return docs.withColumn("_row", _row_hash()).join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def _row_hash() -> Column:
    return F.unhex(F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")), F.lit(" "), whole_text()), 256))


def _grouped(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, row, fp, root`` for every row: the hash of id and text, the fingerprint, and the smallest one reachable over links."""

    @F.arrow_udf("long")
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in text.cast(pa.binary()).to_pylist()], pa.int64())

    prints = written(id_and_text(docs).select("doc_id", _row_hash().alias("row"), fingerprint("text").alias("fp")), "simhash")
    links = near_links(written(prints.select("fp").distinct(), "simhash_nodes"), max_bits)
    roots = connected_components(links.toDF("a", "b")).toDF("fp", "root")
    return prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(fp, other)`` that connect all distinct ``prints(fp)`` within ``max_bits`` of each other.

    Small buckets of equal masked values compare their members. At the default
    radius of two bits the work of a large bucket stays in proportion to its
    members: each names the values one bit away from it, members that share
    such a value are within two bits, and at most 65 fingerprints can share
    one. Other radii compare directly at any bucket size.
    """
    masks = covering_masks(max_bits)
    keyed = prints.select(
        "fp", F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])).alias("k")
    ).select("fp", "k.t", "k.key")
    sizes = keyed.groupBy("t", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(keyed.join(sizes, ["t", "key"]), "simhash_buckets")
    small = members if max_bits != 2 else members.where(F.col("n") <= _SMALL_BUCKET)
    pairs = small.alias("x").join(
        small.alias("y"),
        (F.col("x.t") == F.col("y.t")) & (F.col("x.key") == F.col("y.key")) & (F.col("x.fp") < F.col("y.fp"))
        & (F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= max_bits),
    ).select(F.col("x.fp").alias("fp"), F.col("y.fp").alias("other"))
    if max_bits == 2:
        flips = [0] + [1 << i if i < 63 else -(1 << 63) for i in range(64)]
        near = members.where(F.col("n") > _SMALL_BUCKET).select("fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(b)) for b in flips])).alias("middle"))
        shared = near.groupBy("middle").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
        star = shared.select(F.array_min("fps").alias("fp"), F.explode("fps").alias("other")).where("fp <> other")
        pairs = pairs.union(star)
    return pairs.distinct()
