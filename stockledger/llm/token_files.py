"""Token-id files, compressed by a static range asymmetric numeral system.

One table of id frequencies, counted over all documents, serves all files. The
ids of a run of whole documents form a block; many coder states take turns at
its ids, so numpy advances them together. A block starts with the states
needed to decode it (its checkpoint) and a checksum, and can be read without
any other block. Blocks are rows of a Parquet table, in ascending ``doc_id``.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockledger.llm.rows import id_and_text, written

END_ID = 1
BLOCK_IDS = 1 << 18
STATES = 1024
_SCALE = 20
_LOW = np.uint64(1 << 31)
_HEAD = struct.Struct("<4sIIII")
_MAGIC = b"rIDs"
# Bytes of words and ids a task remembers, about how many bytes of texts it splits at a time,
# and words the tokenizer gets at once: what it returns of a word is far larger than the ids.
_KNOWN_BYTES = 1 << 26
_TEXT_BYTES = 1 << 24
_BATCH_WORDS = 1 << 12
_PAST_LATIN = "\u0250"
BLOCKS = "part int, block int, doc_ids array<long>, lengths array<int>, data binary"


class Encoder:
    """Ids of texts by a word-based tokenizer file; each distinct word is encoded once.

    No token reaches over white space, so a text's ids are those of its words.
    Known words and their ids are kept in arrays, since as Python objects they
    would take several times the memory.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.__setstate__(f.read())

    def __getstate__(self):
        return self.source

    def __setstate__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.source, self.merged, self.tokenizer = source, {}, Tokenizer.from_str(source)
        self._forget()
        # Whether plain words may go straight to the merges, their final marks apart.
        self.letters = self._plain_letters()
        self.direct = self._ids("Abcé.,!") == self._merged("Abcé") + self._ids(".,!")

    @property
    def size(self) -> int:
        return max(self.tokenizer.get_vocab_size(), END_ID + 1)

    @property
    def id_type(self) -> np.dtype:
        """The smallest type that holds every id."""
        return np.min_scalar_type(self.size - 1)

    def _forget(self) -> None:
        # The ids of word i are table[ends[i] : ends[i + 1]]; word 0, a null, stands for the end of a text.
        self.known, self.table, self.ends = pa.array([None], pa.string()), np.array([END_ID], "<u4"), np.array([0, 1], np.int32)

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _plain_letters(self) -> dict[int, str]:
        """What the merges see of each Latin letter; a word of such letters is what its letters are."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if not normal or not split:
            return {}
        lower = {c: normal.normalize_str(c) for c in map(chr, range(ord(_PAST_LATIN))) if c.isalpha()}
        return {ord(c): "".join(x for x, _ in split.pre_tokenize_str(n)) for c, n in lower.items()}

    def _merged(self, word: str) -> bytes:
        seen = word.translate(self.letters)
        if seen not in self.merged:
            self.merged[seen] = array("I", [t.id for t in self.tokenizer.model.tokenize(seen)]).tobytes()
        return self.merged[seen]

    def _learn(self, new: pa.Array) -> None:
        """Adds new words and their ids to those known."""
        words, marked, others = new.to_numpy(zero_copy_only=False).tolist(), {}, []
        found = [b""] * len(words)
        for i, w in enumerate(words):
            letters = w.rstrip(string.punctuation)
            if self.direct and letters.isalpha() and (letters.isascii() or max(letters) < _PAST_LATIN and "İ" not in letters):
                marks = w[len(letters) :]
                if marks not in marked:
                    marked[marks] = self._ids(marks)
                found[i] = self._merged(letters) + marked[marks]
            else:
                others.append(i)
        for at in range(0, len(others), _BATCH_WORDS):
            some = others[at : at + _BATCH_WORDS]
            for i, e in zip(some, self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False), strict=True):
                found[i] = array("I", e.ids).tobytes()
        self.merged.clear()
        self.known = pa.concat_arrays([self.known, new])
        self.table = np.concatenate([self.table, np.frombuffer(b"".join(found), "<u4")])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int32, len(found)) // 4, dtype=np.int32)])

    def ids(self, text: pa.Array) -> list[np.ndarray]:
        """The ids of each text, followed by the end id."""
        if self.known.nbytes + self.table.nbytes + self.ends.nbytes > _KNOWN_BYTES:
            self._forget()
        words = pc.split_pattern(pc.replace_substring(text.cast(pa.string()), "\n", " "), " ")
        coded = words.flatten().dictionary_encode()
        at, code = pc.index_in(coded.dictionary, value_set=self.known), coded.indices.to_numpy()
        is_new, n_known = at.is_null(), len(self.known)
        self._learn(coded.dictionary.filter(is_new))
        at = pc.replace_with_mask(at, is_new, pa.array(np.arange(n_known, len(self.known)), pa.int32())).to_numpy()

        # Each text's words, then its end.
        stops = np.cumsum(pc.list_value_length(words).to_numpy())
        rows = np.insert(at[code], stops, 0)
        ids = pa.ListArray.from_arrays(pa.array(self.ends), pa.array(self.table)).take(pa.array(rows))
        ends = ids.offsets.to_numpy()[stops + np.arange(1, len(stops) + 1)]
        return np.split(ids.values.to_numpy(), ends[:-1])


class Coder:
    """Packs and unpacks ids under one frequency table."""

    def __init__(self, counts: np.ndarray):
        """``counts[i]`` is how often id ``i`` occurs; every id stays encodable."""
        room = (1 << _SCALE) - len(counts)
        share = np.floor(counts * (room / max(1, counts.sum()))).astype(np.int64)
        share[np.argmax(counts)] += room - share.sum()
        self.width = (share + 1).astype(np.uint64)
        self.start = np.cumsum(self.width, dtype=np.uint64) - self.width
        self.owner = np.repeat(np.arange(len(counts), dtype=np.uint32), self.width.astype(np.int64))

    def pack(self, ids: np.ndarray) -> bytes:
        states = np.full(min(STATES, max(1, len(ids))), _LOW, np.uint64)
        scale, word, out = np.uint64(_SCALE), np.uint64(32), []
        for at in range((len(ids) - 1) // len(states) * len(states), -1, -len(states)) if len(ids) else ():
            some = ids[at : at + len(states)]
            x, width = states[: len(some)], self.width[some]
            full = x >= width << np.uint64(63 - _SCALE)
            out.append(x[full].astype("<u4"))
            x = np.where(full, x >> word, x)
            q, r = np.divmod(x, width)
            states[: len(some)] = (q << scale) + r + self.start[some]
        body = states.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(out))
        return _HEAD.pack(_MAGIC, len(ids), len(states), zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body

    def unpack(self, data: bytes) -> np.ndarray:
        magic, n, n_states, ids_sum, body_sum = _HEAD.unpack_from(data)
        if magic != _MAGIC or zlib.crc32(memoryview(data)[_HEAD.size :]) != body_sum:
            raise ValueError("damaged block of token ids")
        states = np.frombuffer(data, "<u8", n_states, _HEAD.size).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=_HEAD.size + 8 * n_states).astype(np.uint64)
        ids, read, mask = np.empty(n, "<u4"), 0, np.uint64((1 << _SCALE) - 1)
        for at in range(0, n, n_states):
            x = states[: min(n_states, n - at)]
            slot = x & mask
            some = self.owner.take(slot.view(np.int64))
            ids[at : at + len(x)] = some
            x >>= np.uint64(_SCALE)
            x *= self.width.take(some)
            x += slot
            x -= self.start.take(some)
            empty = np.flatnonzero(x < _LOW)
            x[empty] = x[empty] << np.uint64(32) | words[read : read + len(empty)]
            read += len(empty)
        if zlib.crc32(ids.tobytes()) != ids_sum:
            raise ValueError("block decoded with another frequency table")
        return ids


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_ids(raw: DataFrame, size: int) -> np.ndarray:
    """How often each of ``size`` ids occurs in the blocks of :func:`id_blocks`."""
    counts = np.zeros(size, np.int64)
    # At most one row per id of the vocabulary.
    for r in raw.select(F.inline(F.arrays_zip("used", "times"))).groupBy("used").agg(F.sum("times").alias("n")).collect():
        counts[r.used] = r.n
    return counts


def id_blocks(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Blocks of plain ids, of whole documents in ascending ``doc_id``; a block ends when it reaches ``BLOCK_IDS``.

    Ids are of the encoder's ``id_type``. Each block comes with the ids it has
    (``used``) and how often (``times``).
    """
    shared, id_type = docs.sparkSession.sparkContext.broadcast(encoder), encoder.id_type
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("data", pa.binary()), ("used", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            data = np.concatenate(ids)
            times = np.bincount(data)
            used = np.flatnonzero(times)
            row = {"part": part, "block": block, "doc_ids": doc_ids, "lengths": [len(x) for x in ids], "data": data.astype(id_type).tobytes()}
            return pa.RecordBatch.from_pylist([row | {"used": used.tolist(), "times": times[used].tolist()}], schema)

        for b in batches:
            run = np.cumsum(pc.binary_length(b.column("text")).to_numpy(), dtype=np.int64) // _TEXT_BYTES
            starts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], b.num_rows], strict=True):
                some = b.slice(start, end - start)
                for key, x in zip(some.column("doc_id").to_pylist(), shared.value.ids(some.column("text")), strict=True):
                    doc_ids.append(key)
                    ids.append(x)
                    size += len(x)
                    if size >= BLOCK_IDS:
                        yield full()
                        block, doc_ids, ids, size = block + 1, [], [], 0
                # Arrow would keep what the split words took.
                pa.default_memory_pool().release_unused()
        if ids:
            yield full()

    return docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, f"{BLOCKS}, used array<int>, times array<long>")


def write_token_files(docs: DataFrame, encoder: Encoder, path: str) -> None:
    """Writes the ids of every row of ``docs(doc_id, text)`` to ``path``, with the frequency table that decodes them.

    Null texts are empty; an empty text has the end id alone. Rows repeated
    with one id are written one after the other.
    """
    spark = docs.sparkSession
    raw = written(id_blocks(id_and_text(docs), encoder), "token_ids", compression="zstd")
    counts = count_ids(raw, encoder.size)
    spark.createDataFrame(pa.table({"id": np.arange(len(counts)), "n": counts})).coalesce(1).write.parquet(f"{path}/frequencies")
    coder, id_type = spark.sparkContext.broadcast(Coder(counts)), encoder.id_type

    @F.arrow_udf("binary")
    def pack(data: pa.Array) -> pa.Array:
        return pa.array([coder.value.pack(np.frombuffer(x.as_buffer(), id_type)) for x in data], pa.binary())

    # The blocks are dense already.
    raw.drop("used", "times").withColumn("data", pack("data")).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files; ``start`` counts the ids before it."""
    # One row per id of the vocabulary.
    frequencies = spark.read.parquet(f"{path}/frequencies").orderBy("id").collect()
    coder = spark.sparkContext.broadcast(Coder(np.array([r.n for r in frequencies], np.int64)))
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part: few enough for one task.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("p"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("part").orderBy("block")), F.lit(0))
    starts = sizes.select("part", "block", inside.alias("b")).join(parts, "part").select("part", "block", (F.col("b") + F.col("p")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                row = {c: b.column(c)[i] for c in ("doc_ids", "lengths", "start", "data")}
                ends = np.cumsum([0, *row["lengths"].as_py()])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(coder.value.unpack(row["data"].as_py()).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(ends[:-1] + row["start"].as_py()), ids], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(unpack, "doc_id long, start long, ids array<int>")
