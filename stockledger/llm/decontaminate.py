"""Benchmark passages in a corpus, by a prefix-filtered set join.

A benchmark item is the set of its windows of ten consecutive words, and a
window is the set of its five-word shingles. A text that holds a window holds
all of its shingles, so it is enough to join texts and windows on one of them,
the one that is rarest in the corpus. The shingle's place in the window says
where the window would lie; it must lie inside the text, and the ten words
there are compared exactly.

Before the join, one pass over the texts keeps only runs of words long enough
for a window whose shingles all occur in the benchmark, by a bit table of
fixed size. What is stored and shuffled grows with the benchmark text found
in the corpus, not with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import whole_text, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# The bit table has 2 to the power of this many bits (16 MB), whatever the benchmark's size.
TABLE_BITS = 27
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Lower-cases ASCII letters and turns ASCII characters other than letters and digits into spaces.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, ASCII lower-cased."""
    return text.translate(_FOLD).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per shingle of consecutive words, for windows of ``length`` words.

    Windows shorter than a shingle are one shingle. Windows of different
    lengths have hashes of their own.
    """
    size = min(SHINGLE_WORDS, length)
    out = np.full(max(0, len(hashes) - size + 1), length, np.uint64)
    for i in range(size):
        out = (out + hashes[i : i + len(out)]) * _ODD
    return (out ^ (out >> np.uint64(32))) * _ODD


def find_benchmark(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, table_bits: int = TABLE_BITS) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions) and ``item_ids`` (sorted strings).

    ``items`` has ``item_id`` and ``text``; an item of fewer words than a
    window is one window. Null texts have no words and neither hit nor are
    hit; a null ``item_id`` is the empty string. All columns and rows of
    ``docs`` stay; columns with the three new names are replaced. What the
    first pass finds in repeated texts meets the benchmark once.
    """
    windows = written(_item_windows(items, window_words), "benchmark_windows")
    runs = written(_runs_of_known_shingles(docs, windows, table_bits), "benchmark_runs")
    found = written(_items_found(runs, windows), "benchmark_found")

    none = {"hit_words": "array<int>", "item_ids": "array<string>"}
    new = {c: F.coalesce(F.col(f"_found.{c}"), F.array().cast(t)) for c, t in none.items()}
    found = found.select("text_key", F.struct(*none).alias("_found"))
    # Words are counted before the join, so a caller that needs no texts has none shuffled.
    counted = docs.withColumns({"n_words": F.regexp_count(whole_text(), F.lit(WORD)), "_key": _text_key()})
    return counted.join(found, F.col("_key") == F.col("text_key"), "left").withColumns(new).drop("_key", "text_key", "_found")


def _text_key() -> Column:
    return F.unhex(F.sha2(whole_text(), 256))


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """``item_id, length, window, shingles`` for every window of every item."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"].cast(pa.binary()), strict=True):
                words = words_of(text.as_py())
                length = min(window_words, len(words))
                shingles = shingle_hashes(word_hashes(words), length).view(np.int64) if words else []
                starts = range(len(words) - length + 1 if words else 0)
                each = length - min(SHINGLE_WORDS, length) + 1
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([item_id.as_py()] * len(starts), pa.string()),
                    "length": pa.array([length] * len(starts), pa.int32()),
                    "window": pa.array([b" ".join(words[i : i + length]) for i in starts], pa.binary()).cast(pa.string()),
                    "shingles": pa.array([shingles[i : i + each] for i in starts], pa.list_(pa.int64())),
                })

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), whole_text().alias("text"))
    return named.mapInArrow(split, "item_id string, length int, window string, shingles array<long>")


def _bit_table(windows: DataFrame, table_bits: int) -> np.ndarray:
    """A table with the bit of every benchmark shingle set: that of the hash's first ``table_bits`` bits.

    Its words are made in Spark, so the driver receives the table and never the shingles.
    """
    bit = F.shiftrightunsigned("shingle", 64 - table_bits)
    bits = windows.select(F.explode("shingles").alias("shingle")).select(bit.alias("bit"))
    filled = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(max(1, 1 << (table_bits - 6)), np.int64)
    table[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return table.view(np.uint64)


def _runs_of_known_shingles(docs: DataFrame, windows: DataFrame, table_bits: int) -> DataFrame:
    """Places in texts that may hold windows: ``text_key, length, first, words, shingles``, once per different text.

    All shingles of a run are, by the bit table, in the benchmark, and a run
    has room for a window of ``length`` words. ``first`` is the position of its first word.
    """
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())  # at most one per window size
    table = docs.sparkSession.sparkContext.broadcast(_bit_table(windows, table_bits))
    shift, low = np.uint64(64 - table_bits), np.uint64(63)

    def runs(text: bytes) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
        words = words_of(text)
        hashes = word_hashes(words)
        for length in lengths:
            size = min(SHINGLE_WORDS, length)
            shingles = shingle_hashes(hashes, length)
            bit = shingles >> shift
            known = (table.value[bit >> np.uint64(6)] >> (bit & low)) & np.uint64(1)
            edges = np.flatnonzero(np.diff(known.astype(np.int8), prepend=0, append=0))
            for start, end in edges.reshape(-1, 2).tolist():
                if end - start > length - size:
                    yield length, start, words[start : end + size - 1], shingles[start:end].view(np.int64)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch["text_key"], batch["text"].cast(pa.binary()), strict=True)
            rows = [(key.as_py(), *run) for key, text in texts for run in runs(text.as_py())]
            keys, sizes, firsts, words, shingles = zip(*rows, strict=True) if rows else [()] * 5
            ends = np.cumsum([0, *map(len, words)])
            yield pa.RecordBatch.from_pydict({
                "text_key": pa.array(keys, pa.binary()),
                "length": pa.array(sizes, pa.int32()),
                "first": pa.array(firsts, pa.int32()),
                "words": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(list(chain(*words)), pa.binary()).cast(pa.string())),
                "shingles": pa.array(shingles, pa.list_(pa.int64())),
            })

    texts = docs.select(_text_key().alias("text_key"), whole_text().alias("text"))
    return texts.mapInArrow(search, "text_key binary, length int, first int, words array<string>, shingles array<long>").distinct()


def _items_found(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """``text_key, hit_words, item_ids`` of the texts that hold a window."""
    # A run's words are cut to those a window around the shingle can cover, before they meet the windows.
    before = F.least("at", F.col("length") - F.least("length", F.lit(SHINGLE_WORDS)))
    places = runs.select("text_key", "length", "first", "words", F.posexplode("shingles").alias("at", "shingle"))
    around = places.select(
        "text_key", "length", "shingle", (F.col("first") + F.col("at")).alias("position"), before.alias("before"),
        F.slice("words", F.col("at") - before + 1, before + F.col("length")).alias("around"),
    )

    counts = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    shingles = windows.select("length", "window", "shingles").distinct().select("length", "window", F.posexplode("shingles").alias("offset", "shingle"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")
    # A window with a shingle that no text has is in no text.
    prefixes = shingles.join(counts, "shingle", "left").groupBy("length", "window").agg(rarest).where("rarest.n > 0")
    prefixes = prefixes.select("length", "window", "rarest.offset", "rarest.shingle")

    there = F.slice("around", F.greatest(F.col("before") - F.col("offset"), F.lit(0)) + 1, F.col("length"))
    held = around.join(prefixes, ["length", "shingle"]).where("offset <= before").where(F.array_join(there, " ") == F.col("window"))
    held = written(held.select("text_key", "window", "length", (F.col("position") - F.col("offset")).alias("start")), "benchmark_held")

    covered = F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("length") - 1)))
    hits = held.groupBy("text_key").agg(F.array_sort(F.array_distinct(covered)).alias("hit_words"))
    owners = windows.select("window", "item_id").distinct()
    ids = held.select("text_key", "window").distinct().join(owners, "window").groupBy("text_key").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return hits.join(ids, "text_key")
