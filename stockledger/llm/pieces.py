"""SentencePiece encoding and decoding, giant documents in parallel chunks.

The best segmentation of a text maximises the sum of its pieces' scores, a
path search in max-plus algebra. A document longer than a chunk is cut; each
chunk yields a matrix with the best score from every piece boundary just after
its start to every one just after its end. The matrices combine associatively
into the boundaries the best path passes, and each chunk is then segmented on
its own between its two boundaries. The ids are those of the uncut text.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from stockledger.llm.rows import id_and_text, written

CHUNK_CHARS = 32768
_SPACE = "▁"
_NORMAL, _USER_DEFINED = 1, 4
_BPE = 2


@dataclass
class Pieces:
    """A model file's pieces with scores that add up to a text's log-likelihood.

    Files of type "unigram" keep their scores. Files of type "bpe" score a
    piece by its rank; it becomes a log-likelihood by Zipf's law. Scores are
    rounded to 1/64, so that sums over a chunk are exact and do not depend on
    where a text is cut.
    """

    proto: bytes
    scores: dict[str, float]
    unknown: float
    longest: int
    _processor: SentencePieceProcessor | None = field(default=None, repr=False)

    @staticmethod
    def read(path: str) -> Pieces:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        ranked = model.trainer_spec.model_type == _BPE
        for p in model.pieces:
            p.score = round(64 * (-math.log(2 - p.score) if ranked else p.score)) / 64
        model.trainer_spec.model_type = 1
        # The leading space is added by encode(), once for a whole text.
        model.normalizer_spec.add_dummy_prefix = False
        scores = {p.piece: p.score for p in model.pieces if p.type in (_NORMAL, _USER_DEFINED)}
        least = min(p.score for p in model.pieces if p.type == _NORMAL)
        return Pieces(model.SerializeToString(), scores, least - 10, max(map(len, scores)))

    def __getstate__(self):
        return self.__dict__ | {"_processor": None}

    @property
    def processor(self) -> SentencePieceProcessor:
        if self._processor is None:
            self._processor = SentencePieceProcessor(model_proto=self.proto)
        return self._processor

    def encode(self, text: str) -> list[int]:
        return self.processor.encode(text)

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)[1:]

    def cuts(self, text: str, size: int) -> list[int]:
        """Chunk starts: before a space where one is near, since no piece reaches over a word's end."""
        at = [0]
        while len(text) - at[-1] > size:
            end = at[-1] + size
            near = text.rfind(" ", end - size // 4, end)
            at.append(near if near > at[-1] and text[near - 1] not in (" ", _SPACE) else end)
        return at

    def transfer(self, text: str, ahead: str) -> np.ndarray:
        """Best scores from boundary offsets after the chunk's start (rows) to those after its end.

        ``ahead`` is the text that follows, as far as a piece can reach. Where
        a word starts every path has a boundary, so only the text before the
        first and after the last such place is searched; what lies between
        adds the same to all paths and is left out.
        """
        whole, size = (text + ahead).replace(" ", _SPACE), self.longest
        first = next((i for i in range(size, len(text)) if whole[i] == _SPACE != whole[i - 1]), None)
        if first is not None:
            last = next(i for i in range(len(text) - 1, 0, -1) if whole[i] == _SPACE != whole[i - 1])
            into = self._search(whole, 0, first, first)[:, first : first + 1]
            return into + self._search(whole, last, len(whole), len(text), 1)[:1, len(text) - last :][:, :size]
        return self._search(whole, 0, len(whole), len(text))[:, len(text) :][:, :size]

    def _search(self, whole: str, start: int, stop: int, border: int, entries: int | None = None) -> np.ndarray:
        """Best scores from the first offsets after ``start`` to every offset up to ``stop``, pieces starting before ``border``."""
        n, entries = stop - start, min(entries or self.longest, stop - start + 1)
        best = np.full((n + self.longest + 1, self.longest), -np.inf)
        best[np.arange(entries), np.arange(entries)] = 0
        for i in range(border - start):
            for k in range(1, min(self.longest, n - i) + 1):
                score = self.scores.get(whole[start + i : start + i + k])
                if score is None and k == 1:
                    score = self.unknown
                if score is not None:
                    np.maximum(best[i + k], best[i] + score, out=best[i + k])
        return best.T


def boundaries(matrices: list[np.ndarray]) -> list[int]:
    """Offsets after each chunk's start at which the best path enters it; the text's end is offset 0."""
    size = matrices[0].shape[0]
    reach = [np.where(np.arange(size) == 0, 0.0, -np.inf)]
    for m in matrices:
        step = (reach[-1][:, None] + m).max(0)
        reach.append(step - step.max())
    at = [0]
    for m, before in zip(reversed(matrices), reversed(reach[:-1]), strict=True):
        at.append(int(np.argmax(before + m[:, at[-1]])))
    return at[::-1]


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, pieces: Pieces, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``.

    Null and empty texts have no ids. Rows repeated with one id keep their
    number. A giant text that occurs in several documents is encoded once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    docs = id_and_text(docs)
    giant = F.length("text") > chunk_chars
    short = docs.where(~giant).select("doc_id", _encoder(shared)(F.when(F.length("text") > 0, F.concat(F.lit(" "), "text")).otherwise("")).alias("ids"))
    keyed = docs.where(giant).withColumn("key", F.sha2("text", 256))
    encoded = _encode_giants(keyed.select("key", "text").dropDuplicates(["key"]), shared, chunk_chars)
    return short.union(keyed.select("key", "doc_id").join(encoded, "key").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``; exact but for a literal U+2581, which becomes a space."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(x.as_py() or []) for x in ids], pa.string())

    return encoded.withColumn("decoded", decode("ids"))


def _encoder(shared: Broadcast):
    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        # One text at a time: lists of Python numbers take many times the room of the ids.
        return pa.array([np.array(shared.value.encode(t.as_py()), np.int32) for t in text], pa.list_(pa.int32()))

    return encode


def _encode_giants(texts: DataFrame, shared: Broadcast, chunk_chars: int) -> DataFrame:
    """``key, ids`` of distinct long ``texts(key, text)``."""

    @F.arrow_udf("array<struct<no:int,text:string,ahead:string>>")
    def cut(text: pa.Array) -> pa.Array:
        out = []
        for t in text.to_pylist():
            at = shared.value.cuts(t := " " + t, chunk_chars)
            out.append([{"no": i, "text": t[a:b], "ahead": t[b : b + shared.value.longest]} for i, (a, b) in enumerate(zip(at, [*at[1:], len(t)], strict=True))])
        return pa.array(out, pa.list_(pa.struct([("no", pa.int32()), ("text", pa.string()), ("ahead", pa.string())])))

    @F.arrow_udf("array<double>")
    def transfer(text: pa.Array, ahead: pa.Array) -> pa.Array:
        size, out = shared.value.longest, []
        for t, a in zip(text.to_pylist(), ahead.to_pylist(), strict=True):
            m = shared.value.transfer(t, a)
            out.append(np.pad(m, ((0, size - m.shape[0]), (0, size - m.shape[1])), constant_values=-np.inf).ravel())
        return pa.array(out, pa.list_(pa.float64()))

    def borders(group: pd.DataFrame) -> pd.DataFrame:
        group, size = group.sort_values("no"), shared.value.longest
        at = boundaries([np.asarray(m).reshape(size, size) for m in group.m])
        return pd.DataFrame({"key": group.key, "no": group.no, "enter": at[:-1], "leave": at[1:]})

    chunks = written(texts.select("key", F.explode(cut("text")).alias("c")).select("key", "c.*"), "chunks")
    matrices = chunks.select("key", "no", transfer("text", "ahead").alias("m"))
    path = matrices.groupBy("key").applyInPandas(borders, "key string, no int, enter int, leave int")
    own = F.expr("substring(concat(text, ahead), enter + 1, length(text) + leave - enter)")
    ids = chunks.join(path, ["key", "no"]).select("key", "no", _encoder(shared)(own).alias("ids"))
    in_order = F.array_sort(F.collect_list(F.struct("no", "ids")))
    return ids.groupBy("key").agg(F.flatten(F.transform(in_order, lambda c: c["ids"])).alias("ids"))
