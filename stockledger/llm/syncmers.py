"""Document fingerprints from closed syncmers, in built-in functions only.

A text is read as tokens (words, long ones in parts). Of every ``TOKENS``
consecutive tokens those are anchors whose smallest inner pair, by hash, is the
first or the last one. Whether a run of tokens is an anchor depends on the run
alone, so texts that share a passage share its anchors wherever it stands, and
any ``2 * TOKENS - 3`` tokens in a row hold one at least. The fingerprint is
every anchor with its position: common anchors show which passages two texts
share and where, and their share tells how alike the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import id_and_text, with_next, with_range_heads, written

# Even. About 2 of TOKENS - 1 runs are anchors, so longer runs make smaller fingerprints.
TOKENS = 8


def anchor_positions(pairs: Column) -> Column:
    """Token positions of the anchors, given the hashes of all neighbouring token pairs."""
    last = TOKENS - 2
    runs = F.when(F.size(pairs) > last, F.sequence(F.lit(0), F.size(pairs) - 1 - last)).otherwise(F.array().cast("array<int>"))
    return F.filter(runs, lambda i: F.least(pairs[i], pairs[i + last]) <= F.least(*[pairs[i + k] for k in range(1, last)]))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the anchors of column ``text`` as ``name``, an array of numbers in text order.

    The upper 32 bits of a number are the anchor's hash, the lower ones the
    position of its first token. Texts too short to have an anchor have one,
    the whole of them; empty and blank ones have none.
    """
    tokens = F.transform(F.regexp_extract_all(text, F.lit(r"\S{1,8}"), F.lit(0)), lambda t: F.xxhash64(t))
    df = df.withColumn("_tokens", tokens)
    follow = F.slice("_tokens", F.lit(2), F.greatest(F.size("_tokens") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("_tokens", F.lit(1), F.greatest(F.size("_tokens") - 1, F.lit(0))), follow, lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_pairs", pairs)
    p, upper = F.col("_pairs"), F.lit(-1 << 32)
    df = df.withColumn("_anchors", F.transform(anchor_positions(p), lambda i: F.xxhash64(*[p[i + k] for k in range(0, TOKENS - 1, 2)]).bitwiseAND(upper) + i))
    whole = F.when(F.size("_tokens") > 0, F.array(F.xxhash64("_tokens").bitwiseAND(upper))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, F.when(F.size("_anchors") > 0, F.col("_anchors")).otherwise(whole)).drop("_tokens", "_pairs", "_anchors")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of common anchors, wherever they stand, 0 to 1; two texts without anchors are alike."""
    a, b = (F.transform(f, lambda x: F.shiftright(x, 32)) for f in (a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def as_text(fingerprint: str) -> Column:
    """16 hexadecimal digits per anchor: 8 of its hash, 8 of its position."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited text is the document with its second half (rounded down)
    replaced by as much of the next document's start. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. A null text is an empty one; a lone document follows itself.
    Rows repeated with one id follow each other in the order of their texts' hashes.
    """
    docs, order = id_and_text(docs).withColumn("content", F.xxhash64("text")), ["doc_id", "content"]
    # Spark draws the ranges from the ids that there are, so each holds about as many documents.
    ranged = written(docs.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "documents_in_order", "zstd")
    # Fingerprints are made after the shuffle, which carries texts only.
    rows = with_range_heads(ranged, "range", order).repartition("range")
    df = with_next(with_fingerprint(rows, "text", "f"), "range", order, ["text", "f"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 2)"), F.coalesce(F.substring("next.text", F.lit(1), half), F.lit("")))
    df = df.select("doc_id", F.length("text").cast("long").alias("n_chars"), "f", F.col("next.f").alias("next_f"), edited.alias("edited"))
    df = with_fingerprint(df, "edited", "e")
    return df.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("f").alias("fingerprint"), as_text("e").alias("edited_fingerprint"),
        likeness("f", "e").alias("near_edited"), likeness("f", F.coalesce("next_f", F.array().cast("array<bigint>"))).alias("near_next"),
    )
