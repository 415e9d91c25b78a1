"""Document quality by nearest-neighbour voting in a latent semantic space.

Texts are counted by hashed byte trigrams, weighted by inverse document
frequency and projected onto the leading singular directions of a labelled
sample. The sample's vectors go to every task, where each document's cosine
with all of them is one matrix product; its nearest neighbours vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.rows import id_and_text, whole_text

# At most this many labelled documents, half of each label where there are enough, define the space and vote.
MAX_LABELLED = 4000
FEATURES = 2048
DIMENSIONS = 64
NEIGHBOURS = 25
_BLOCK = 1 << 20


def trigram_counts(text: bytes) -> np.ndarray:
    """Damped, length-normalised counts of the text's byte trigrams in ``FEATURES`` hash bins."""
    raw, counts = np.frombuffer(text, np.uint8), np.zeros(FEATURES, np.int64)
    for at in range(0, max(0, len(raw) - 2), _BLOCK):
        b = raw[at : at + _BLOCK + 2].astype(np.uint32)
        codes = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761) >> 21
        counts += np.bincount(codes, minlength=FEATURES)
    v = np.log1p(counts).astype(np.float32)
    return v / (np.linalg.norm(v) or 1)


@dataclass(frozen=True)
class Space:
    """Labelled vectors in the latent space; ``prior`` is the share of label 1 among all labels."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    def place(self, features: np.ndarray) -> np.ndarray:
        z = (features * self.weights) @ self.directions
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest neighbours."""
        if not len(self.labels):
            return np.full(len(texts), self.prior)
        features = np.stack([trigram_counts(t) for t in texts])
        likeness = self.place(features) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(likeness, near, 1), 0) ** 4 * self.votes[near]
        total = weight.sum(1)
        share = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-9)
        return np.clip(np.where(features.any(1) & (total > 1e-9), share, self.prior), 0, 1)


def fit_space(features: np.ndarray, labels: np.ndarray, prior: float) -> Space:
    """The latent space of the labelled sample, by a truncated singular value decomposition."""
    if not len(labels):
        return Space(*[np.zeros(0, np.float32)] * 5, prior)
    weights = np.log((1 + len(features)) / (1 + (features > 0).sum(0))).astype(np.float32) + 1
    x = features * weights
    basis = np.random.default_rng(0).standard_normal((x.shape[1], DIMENSIONS + 16), np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(x.T @ (x @ basis))
    _, _, top = np.linalg.svd(x @ basis, full_matrices=False)
    directions = (basis @ top.T)[:, :DIMENSIONS]
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    space = Space(weights, directions, np.zeros(0), labels, np.where(labels == 1, prior / share, (1 - prior) / (1 - share)).astype(np.float32), prior)
    return Space(weights, directions, space.place(features), labels, space.votes, prior)


def learn_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Space:
    """Fits the space to ``labels(doc_id, quality)`` of ``docs``, on at most ``max_labelled`` of them.

    Null labels and labels without a document are left out. Without any label
    every text scores 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality")).distinct()
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    by_chance = F.xxhash64("doc_id"), F.col("doc_id")
    sample = None
    for q in (0, 1):
        room = max(max_labelled // 2, max_labelled - sizes.get(1 - q, 0))
        part = known.where(F.col("quality") == q).orderBy(*by_chance).limit(room)
        sample = part if sample is None else sample.union(part)

    @F.arrow_udf("binary")
    def counted(text: pa.Array) -> pa.Array:
        return pa.array([trigram_counts(t).astype(np.float16).tobytes() for t in text.cast(pa.binary()).to_pylist()], pa.binary())

    # The sample is at most max_labelled rows of two numbers.
    rows = id_and_text(docs).join(F.broadcast(sample), "doc_id").select("doc_id", "quality", counted("text").alias("v")).collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality))
    features = np.array([np.frombuffer(r.v, np.float16) for r in rows], np.float32).reshape(len(rows), FEATURES)
    prior = sizes.get(1, 0) / sum(sizes.values()) if sizes else 0.5
    return fit_space(features, np.array([r.quality for r in rows], np.float32), prior)


def score_quality(docs: DataFrame, space: Space) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 is likelier), replacing a column of that name.

    Null and empty texts, and texts of under three bytes, score the share of
    label 1 among all labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(space)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        texts = text.cast(pa.binary()).to_pylist()
        return pa.array(np.concatenate([shared.value.score(texts[i : i + 256]) for i in range(0, len(texts), 256)] or [np.zeros(0)]), pa.float64())

    return docs.withColumn("score", score(whole_text()))
