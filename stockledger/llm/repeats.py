"""Removal of repeated byte strings across a corpus, by column-wise suffix sorting.

Every string of ``LENGTH`` bytes that also starts earlier in the corpus is
removed. Comparing all strings is out of reach, so each is filed under a seed:
the ``SEED`` bytes within it whose hash is smallest. Equal strings have equal
seeds, neighbouring strings mostly share one, and strings of seeds that occur
once need no look.

The text around each occurrence of a repeated seed forms a small document, all
of one seed aligned at it. These documents are sorted together in the manner of
a collection's Burrows-Wheeler transform: from the last column to the first,
each round puts one more symbol in front of every document, updates their
order, and with it the length of the prefix each shares with the one before.
Documents that share ``LENGTH`` symbols from a column on hold the same string
there, and all but the earliest lose it. Between rounds of Spark stages the
documents lie in Parquet files in the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import id_and_text, written

LENGTH = 100
SEED = 32
_SEEDS = LENGTH - SEED + 1
_BLOCK = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
# Seeds with more different surroundings than this are compared string by string instead of in one task.
LARGEST_GROUP = 5_000
_SORTED_ROWS = 10_000
# Bytes of strings a Python worker gathers before it hands them on.
_HANDED_ON = 4 << 20


def seeds_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of a text: hash, place, and the first and last start of the strings filed under that place."""
    raw, found = np.frombuffer(text, np.uint8), []
    for begin in range(0, len(raw) - LENGTH + 1, _BLOCK):
        h, factor, width = raw[begin : begin + _BLOCK + LENGTH - 1].astype(np.uint64), 0x9E3779B97F4A7C15, 1
        while width < SEED:
            h = h[:-width] * np.uint64(factor) + h[width:]
            factor, width = factor * factor % (1 << 64), 2 * width
        h = (h ^ h >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        # The leftmost of equal hashes is the smallest.
        least = h & ~_PLACE | np.arange(len(h), dtype=np.uint64)
        width = 1
        while 2 * width <= _SEEDS:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < _SEEDS:
            least = np.minimum(least[: width - _SEEDS], least[_SEEDS - width :])
        first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        last = np.r_[first[1:], len(least)] - 1
        found.append(((least[first] >> np.uint64(21)).astype(np.int64), (least[first] & _PLACE).astype(np.int64) + begin, first + begin, last + begin))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def repeated_starts(groups: np.ndarray, texts: list[bytes], leads: np.ndarray) -> np.ndarray:
    """Which strings of aligned texts occur in an earlier one of the same group.

    Texts are in corpus order within ascending ``groups``; ``leads[i]`` is how
    far before its seed text ``i`` starts. Returns a row per text and a column
    per distance, the largest first, true where the string that starts there
    is repeated.
    """
    n, width = len(texts), _SEEDS - 1 + LENGTH
    symbols = np.full((width, n), 256, np.int16)
    lengths = np.array([len(t) for t in texts])
    row = np.repeat(np.arange(n), lengths)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(_SEEDS - 1 - leads, lengths)
    symbols[column, row] = np.frombuffer(b"".join(texts), np.uint8)
    begins = _SEEDS - 1 - leads
    _, groups = np.unique(groups, return_inverse=True)
    order, shared, repeated = np.arange(n), np.zeros(n + 1, np.int64), np.zeros((n, _SEEDS), bool)
    for at in range(width - 1, -1, -1):
        key = groups[order] * 257 + symbols[at, order]
        move = np.argsort(key, kind="stable")
        same = np.r_[False, key[move[1:]] == key[move[:-1]]]
        # What two texts share after the new symbol is the least shared between any two from one to the other.
        spans = np.stack([move[:-1][same[1:]] + 1, move[1:][same[1:]] + 1], 1).ravel()
        order, new = order[move], np.zeros(n + 1, np.int64)
        if len(spans):
            new[:-1][same] = 1 + np.minimum.reduceat(shared, spans)[::2]
        shared = new
        if at < _SEEDS:
            starts = np.flatnonzero(shared[:n] < LENGTH)
            earliest = np.repeat(np.minimum.reduceat(order, starts), np.diff(np.r_[starts, n]))
            holds = (at >= begins[order]) & (at <= (begins + lengths - LENGTH)[order])
            repeated[order, at] = holds & (order != earliest)
    return repeated


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, spans, kept`` for every row of ``docs(doc_id, text)``.

    Texts are UTF-8 bytes, a null text is an empty one. ``spans`` are the
    removed ranges, in order and apart; ``kept`` is the rest. A string counts
    as earlier in a smaller ``doc_id`` or further left in the same document.
    Rows with one id are documents of their own, in the order of their texts'
    hashes; null ids come first.
    """
    if docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL").isEmpty():
        return _remove_repeats(docs)
    order = ["doc_id", "content"]
    docs = id_and_text(docs).withColumn("content", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    docs = written(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("no")), "numbered_texts", "zstd")
    found = _remove_repeats(docs.select(F.col("no").alias("doc_id"), "text")).withColumnRenamed("doc_id", "no")
    return found.join(docs.select("no", "doc_id"), "no").select("doc_id", *[c for c in found.columns if c != "no"])


def _remove_repeats(docs: DataFrame) -> DataFrame:
    """The same for ids that are unique and not null."""

    @F.arrow_udf("array<long>")
    def seeds(text: pa.Array) -> pa.Array:
        return pa.array([seeds_of(t.as_py())[0] for t in text.cast(pa.binary())], pa.list_(pa.int64()))

    docs = id_and_text(docs)
    found = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", seeds("text").alias("seeds"))
    often = written(found.select(F.explode("seeds").alias("seed")).groupBy("seed").count().where("count > 1").select("seed"), "seeds")
    wanted = found.select("doc_id", F.explode(F.array_distinct("seeds")).alias("seed")).join(often, "seed").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))
    wanted = written(wanted, "seeds_by_document")
    places = docs.join(wanted, "doc_id").select("doc_id", "text", "seeds").mapInArrow(_surroundings, "doc_id long, seed long, lead int, start int, around binary, content long")
    # Neighbouring surroundings overlap, which this compression finds.
    places = written(places, "surroundings", compression="zstd")

    # Equal surroundings: all but the earliest go as a whole, and only that one is compared further.
    place = F.struct("doc_id", "start")
    kinds = written(places.groupBy("seed", "content").agg(F.min(place).alias("earliest")), "kinds")
    # Copies are known by their hash, so their join is spared the surroundings.
    ranges = places.select("seed", "content", "doc_id", "start", (F.col("start") + F.octet_length("around")).alias("stop"))
    copies = ranges.join(kinds, ["seed", "content"]).where(place != F.col("earliest")).select("doc_id", "start", "stop")
    several = kinds.groupBy("seed").count().where("count > 1")
    mixed = kinds.join(several, "seed").select("seed", "content", "earliest.*", "count")
    mixed = written(places.join(mixed, ["seed", "content", "doc_id", "start"]), "mixed_surroundings")
    small = mixed.where(F.col("count") <= LARGEST_GROUP).select("seed", "doc_id", "start", "lead", "around")
    small = small.repartition("seed").sortWithinPartitions("seed", "doc_id", "start")
    parts = small.mapInArrow(_compare, "doc_id long, start int, stop int")
    removed = copies.union(parts).union(_compare_large(mixed.where(F.col("count") > LARGEST_GROUP)))
    spans = written(removed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("found")), "repeats")

    @F.arrow_udf("struct<spans:array<struct<start:int,stop:int>>,kept:binary>")
    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        starts, stops, kept = [], [], []
        for t, spans in zip(text.cast(pa.binary()), found, strict=True):
            start, stop = merged_spans(spans.values)
            edges, t = [0, *np.stack([start, stop], 1).ravel().tolist(), None], t.as_py()
            kept.append(b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            starts.append(start)
            stops.append(stop)
        ends = np.cumsum([0, *map(len, starts)]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int32), *x])) for x in (starts, stops)], ["start", "stop"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), spans), pa.array(kept, pa.binary())], ["spans", "kept"])

    return docs.join(spans, "doc_id", "left").select("doc_id", F.octet_length("text").alias("n_bytes"), cut("text", "found").alias("c")).select("doc_id", "n_bytes", "c.*")


def merged_spans(found: pa.StructArray | None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the ranges that ``found`` covers, in order and apart."""
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    start, stop = (found.field(c).to_numpy() for c in ("start", "stop"))
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    apart = start[1:] > stop[:-1]
    return start[np.r_[True, apart]], stop[np.r_[apart, True]]


def _in_parts(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of some megabytes from columns that come a text at a time, the strings last but one."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else [x for part in c for x in part] for c in zip(*held, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    for columns in rows:
        held.append(columns)
        size += sum(map(len, columns[-2]))
        if size >= _HANDED_ON:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each wanted seed of each document, with its hash."""
    schema = pa.schema([("doc_id", pa.int64()), ("seed", pa.int64()), ("lead", pa.int32()), ("start", pa.int32()), ("around", pa.binary()), ("content", pa.int64())])

    def rows() -> Iterator[tuple]:
        for b in batches:
            for doc_id, text, wanted in zip(*(b.column(c) for c in ("doc_id", "text", "seeds")), strict=True):
                t = text.as_py().encode()
                found = seeds_of(t)
                chosen = np.isin(found[0], wanted.values.to_numpy())
                seed, place, first, last = (x[chosen] for x in found)
                around = [t[a : z + LENGTH] for a, z in zip(first.tolist(), last.tolist(), strict=True)]
                content = [xxhash.xxh64_intdigest(x) - (1 << 63) for x in around]
                yield np.full(len(seed), doc_id.as_py()), seed, (place - first).astype(np.int32), first.astype(np.int32), around, content

    return _in_parts(rows(), schema)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed ranges from surroundings sorted by seed and place, some seeds at a time."""
    held: pa.Table | None = None

    def compared(t: pa.Table) -> pa.RecordBatch:
        seed, lead, start = (t.column(c).to_numpy() for c in ("seed", "lead", "start"))
        repeated = np.pad(repeated_starts(seed, t.column("around").to_pylist(), lead), ((0, 0), (1, 1))).astype(np.int8)
        row, first = np.nonzero(np.diff(repeated) == 1)
        _, after = np.nonzero(np.diff(repeated) == -1)
        at = start[row] - (_SEEDS - 1 - lead[row])
        columns = [t.column("doc_id").to_numpy()[row], (at + first).astype(np.int32), (at + after - 1 + LENGTH).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "stop"])

    for b in batches:
        t = pa.Table.from_batches([b])
        held = t if held is None else pa.concat_tables([held, t])
        if held.num_rows >= _SORTED_ROWS:
            seed = held.column("seed").to_numpy()
            if whole := int(np.searchsorted(seed, seed[-1])):
                yield compared(held.slice(0, whole))
                held = held.slice(whole)
    if held is not None and held.num_rows:
        yield compared(held)


def _compare_large(mixed: DataFrame) -> DataFrame:
    """Removed ranges for seeds with very many surroundings, from the earliest place of each single string."""

    single = mixed.select("doc_id", "start", "around").mapInArrow(_strings, "doc_id long, string binary, start int")
    place = F.struct("doc_id", "start")
    earliest = single.groupBy("string").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return single.join(earliest, "string").where(place != F.col("earliest")).select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A 128-bit hash of each string in the surroundings, with its place."""
    schema = pa.schema([("doc_id", pa.int64()), ("string", pa.binary()), ("start", pa.int32())])

    def rows() -> Iterator[tuple]:
        for b in batches:
            for doc_id, start, around in zip(*(b.column(c) for c in ("doc_id", "start", "around")), strict=True):
                t, n = around.as_py(), len(around.as_py()) - LENGTH + 1
                yield np.full(n, doc_id.as_py()), [xxhash.xxh3_128_digest(t[i : i + LENGTH]) for i in range(n)], start.as_py() + np.arange(n, dtype=np.int32)

    return _in_parts(rows(), schema)
