"""Token counts by byte-pair merging, without making any token ids.

The symbols of a text are its characters; the adjacent pair of the lowest rank
is merged until no pair is in the vocabulary. Pairs wait in a heap, symbols
form a linked list, so a merge costs the logarithm of the text's length. The
count is the number of first symbols less the number of merges.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from stockledger.llm.rows import whole_text

_SPACE = "▁"
_NORMAL, _BPE = 1, 2
_SPECIAL = (2, 3, 6)  # unknown, control and byte pieces never take part in merges
# Strings whose counts a task remembers, and how long they may be.
_KNOWN, _KNOWN_CHARS = 1 << 19, 64


class MergeCounter:
    """Counts tokens as the SentencePiece library does for a model of type "bpe" with byte fallback.

    Raises ValueError for models with other merging or normalisation rules.
    """

    def __init__(self, proto: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(proto)
        normal, trained = model.normalizer_spec, model.trainer_spec
        if trained.model_type != _BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
            raise ValueError("needs a model of type bpe with byte fallback and leading spaces")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.escape_whitespaces:
            raise ValueError("needs a model that keeps texts as they are, spaces escaped")
        if any(p.type not in (_NORMAL, *_SPECIAL) for p in model.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        self.proto, self.prefix = proto, " " if normal.add_dummy_prefix else ""
        self.ranks = {p.piece.replace(_SPACE, " "): -p.score for p in model.pieces if p.type == _NORMAL}
        # No merge reaches over a place that no piece holds: before a word's spaces, or beside some control characters.
        merged = [p for p in self.ranks if len(p) > 1]
        inner = set("".join(merged))
        apart = "".join(re.escape(c) for c in map(chr, range(32)) if c not in inner)
        words = rf" *[^ {apart}]+| +|[{apart}]" if apart else r" *[^ ]+| +"
        self.parts = re.compile("(?s:.+)" if any(re.search("[^ ] ", p) for p in merged) else words)
        self.known: dict[str, int] = {}

    @staticmethod
    def read(path: str) -> MergeCounter:
        with open(path, "rb") as f:
            return MergeCounter(f.read())

    def __reduce__(self):
        return MergeCounter, (self.proto,)

    def count(self, text: str) -> int:
        """The number of tokens of ``text``; an empty text has none."""
        if not text:
            return 0
        if len(self.known) > _KNOWN:
            self.known.clear()
        known, total = self.known, 0
        for part in self.parts.findall(self.prefix + text.replace(_SPACE, " ")):
            n = known.get(part)
            if n is None:
                n = self.merge(part)
                if len(part) <= _KNOWN_CHARS:
                    known[part] = n
            total += n
        return total

    def merge(self, part: str) -> int:
        """First symbols less merges. A character without a piece is as many symbols as it has bytes."""
        ranks, symbols, n = self.ranks, list(part), len(part)
        count = sum(1 if c in ranks else len(c.encode()) for c in symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, 2) for i in range(n - 1) if (pair := part[i : i + 2]) in ranks]
        heapify(heap)
        while heap:
            _, i, size = heappop(heap)
            j = after[i]
            # Pairs that lost a symbol to another merge are still in the heap.
            if not symbols[i] or j == n or len(symbols[i]) + len(symbols[j]) != size:
                continue
            symbols[i] += symbols[j]
            symbols[j] = ""
            count -= 1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := symbols[i] + symbols[k]) in ranks:
                    heappush(heap, (ranks[pair], i, len(pair)))
            if (h := before[i]) >= 0 and (pair := symbols[h] + symbols[i]) in ranks:
                heappush(heap, (ranks[pair], h, len(pair)))
        return count


def count_tokens(docs: DataFrame, counter: MergeCounter) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs(doc_id, text)``, repeated rows included.

    ``n_bytes`` is the text's length in UTF-8. A null text is an empty one, without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    @F.arrow_udf("long")
    def count(text: pa.Array) -> pa.Array:
        return pa.array([shared.value.count(t.as_py()) for t in text], pa.int64())

    return docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), count(whole_text()).alias("n_tokens"))
