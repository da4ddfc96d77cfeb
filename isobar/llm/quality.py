"""Text quality by nearest-neighbour voting in a latent-semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from isobar.llm.common import blocks, in_training_part, labelled_sample, on_arrays, table, text_buffers, word_bounds

#: Labelled documents kept as neighbours: the bound on what every task receives.
LABELLED_DOCS = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
#: Scores from here on predict good quality.
THRESHOLD = 0.3
#: Hashed character patterns, and all terms: five more count repeated words.
PATTERNS = 2000
TERMS = PATTERNS + 5
BLOCK_BYTES = 2_500_000

#: Byte classes whose sequences tell prose from lists, symbols and shouting: letters by case,
#: digits, blanks, line ends; every other ASCII character is a class of its own.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[97:123] = _CLASS[128:] = 97
_CLASS[65:91] = 65
_CLASS[48:58] = 48
_CLASS[[9, 11, 12]] = 32
_CLASS[13] = 10


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed terms for each text: character patterns and repeated words."""
    data, ends = text_buffers(texts)
    n = len(texts)
    if not len(data):
        return np.zeros((n, TERMS), np.float32)
    kind = np.concatenate([_CLASS[data], [32, 32]])  # blanks after the last text
    text = np.repeat(np.arange(n), np.diff(ends))
    shape = ((kind[:-2] * 128 + kind[1:-1]) * 128 + kind[2:]) * 2654435761 % 4294967296 * PATTERNS >> 32
    counts = np.bincount(text * TERMS + shape, minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    start, stop, owner = word_bounds(data, ends)
    if len(start):
        word = _word_hashes(data, start, stop)
        for slot, back in enumerate((1, 2, 3, 4)):
            same = (word[back:] == word[:-back]) & (owner[back:] == owner[:-back])
            counts[:, PATTERNS + slot] = np.bincount(owner[back:][same], minlength=n)
        seen = np.lexsort((word, owner))
        again = np.zeros(len(word), bool)
        again[1:] = (word[seen][1:] == word[seen][:-1]) & (owner[seen][1:] == owner[seen][:-1])
        long = (stop - start)[seen] > 6
        counts[:, PATTERNS + 4] = np.bincount(owner[seen][again & long], minlength=n)
    return counts


def _word_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A hash of each word, from the sum of its bytes' values times powers of an odd number."""
    power = np.uint64(0x100000001B3)
    size = stop - start
    begin = np.concatenate([[0], np.cumsum(size)[:-1]])
    place = np.arange(size.sum()) - np.repeat(begin, size)
    at = place + np.repeat(start, size)
    weights = np.cumprod(np.full(64, power, np.uint64))
    return np.add.reduceat((data[at].astype(np.uint64) + np.uint64(1)) * weights[place & 63], begin)


@dataclass
class QualityModel:
    """Term weights, latent directions and the labelled vectors that vote."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, texts: pa.Array) -> np.ndarray:
        return _unit(_weighted(term_counts(texts), self.idf) @ self.axes)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Mean label of the nearest labelled vectors, weighted by cosine; always within 0 and 1."""
        scores = [np.zeros(0)]
        for a, b in blocks(texts, BLOCK_BYTES):
            for c in range(a, b, 2000):
                scores.append(self._vote(self.latent(texts.slice(c, min(b, c + 2000) - c))))
        return np.concatenate(scores)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        near = vectors @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, 1), 0).astype(np.float64) ** 4 + 1e-9
        return np.clip((weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Term shares of a text, damped by the square root, times the terms' rarity."""
    return np.sqrt(counts / np.maximum(counts[:, : PATTERNS].sum(axis=1, keepdims=True), 1)) * idf


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """Model of labelled texts."""
    texts = pa.array([text for text, _ in sample], pa.string())
    return fit_counts(np.frombuffer(b"".join(_packed_counts(texts).to_pylist()), np.float32), [label for _, label in sample])


def _packed_counts(texts: pa.Array) -> pa.Array:
    """Each text's term counts as the bytes of single-precision numbers."""
    return pa.array([row.tobytes() for a, b in blocks(texts, BLOCK_BYTES) for row in term_counts(texts.slice(a, b - a))], pa.binary())


def fit_counts(counts: np.ndarray, labels: list[int]) -> QualityModel:
    """Latent-semantic space of the labelled texts' term counts, and their vectors in it."""
    counts = counts.reshape(-1, TERMS)
    idf = np.log((1 + len(labels)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    matrix = _weighted(counts, idf)
    _, axes = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    axes = axes[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return QualityModel(idf, axes, _unit(matrix @ axes), np.array(labels, np.float64))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """`docs` with the quality score of each whole text; null and empty texts get a score, too.

    Each text is compared with every labelled vector, in blocks.  Other columns pass through, but
    one named `into` is replaced.
    """
    score = on_arrays(lambda: lambda texts: pa.array(model.score(texts), pa.float64()), "double")
    return docs.withColumn(into, score(F.col(f"`{text}`")))


def learn_quality(docs: DataFrame, labels: DataFrame, size: int = LABELLED_DOCS) -> QualityModel:
    """Model fitted on a bounded sample of the labelled documents in the training part."""
    known = labels.where(in_training_part(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", "quality")
    counts = on_arrays(lambda: _packed_counts, "binary")(F.col("text"))
    sample = labelled_sample(docs.select("doc_id", "text"), "text", "quality", size, labels=known, features=counts)
    return fit_counts(np.frombuffer(b"".join(row for row, _ in sample), np.float32), [label for _, label in sample])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision of every document, with a mark on those kept out of training."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, learn_quality(docs, table(spark, data_dir, "labels")), into="score")
    predicted = F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted")
    return scored.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"), "score", predicted)
