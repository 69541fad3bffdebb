"""A text quality classifier: logistic regression on hashed word n-grams.

Training follows the regularised leader, one labelled text after another, which
keeps weights of rare and useless n-grams at exactly zero. A score is the sparse dot
product of a text's n-gram frequencies with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.memo import Memo

HASH_BITS = 18
TRAINING_ROWS = 20_000  # labelled texts at most; a classifier of this size gains little from more
EPOCHS = 4
STEP, SMOOTHING, SPARSITY, SHRINKAGE = 0.5, 1.0, 0.02, 0.1
PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def _hashes(word: str) -> bytes:
    """A hash for each run of letters, digits or signs in a word."""
    return np.array([crc32(part.encode()) for part in PARTS.findall(word.lower())], np.uint32).tobytes()


_parts = Memo(_hashes, limit=100_000)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed one- and two-word features of a whole text and their weights, of unit length together."""
    words = np.frombuffer(b"".join(map(_parts.__getitem__, (text or "").split())), np.uint32).astype(np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    single = words * np.uint64(0xD6E8FEB86659FD93)
    at, count = np.unique(np.concatenate([single, pairs]) >> np.uint64(64 - HASH_BITS), return_counts=True)
    values = np.log1p(count)
    return at.astype(np.int32), (values / max(1e-9, float(np.sqrt((values ** 2).sum())))).astype(np.float32)


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over ``(features, values, label)``; the last weight is the bias."""
    size = (1 << HASH_BITS) + 1
    total, squares = np.zeros(size), np.zeros(size)

    def weights(at):
        z = total[at]
        pull = np.where(at == size - 1, 0, SPARSITY)
        return np.where(np.abs(z) <= pull, 0, (np.sign(z) * pull - z) / ((SMOOTHING + np.sqrt(squares[at])) / STEP + SHRINKAGE))

    for _ in range(epochs):
        for at, values, label in rows:
            at, values = np.append(at, size - 1), np.append(values, 1)
            w = weights(at)
            slope = (_sigmoid(w @ values) - label) * values
            total[at] += slope - (np.sqrt(squares[at] + slope ** 2) - np.sqrt(squares[at])) / STEP * w
            squares[at] += slope ** 2
    return weights(np.arange(size)).astype(np.float32)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on the texts of at most ``max_rows`` rows of ``labels`` with a label of 0 or 1, picked by a hash of the id.

    Texts turn into features where they lie; only those of the bounded sample
    meet in one task, which returns the weights. Without examples all weights are zero.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "at": pa.array([a.tobytes() for a, _ in rows], pa.binary()),
                "value": pa.array([v.tobytes() for _, v in rows], pa.binary()),
                "label": batch.column("label"), "place": batch.column("place")})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["value"], np.float32), r["label"])
                for batch in batches for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pydict({"weights": pa.array([fit(rows).tobytes()], pa.binary())})

    sample = (labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"),
                      F.xxhash64(id_column).alias("place")).orderBy("place", "label").limit(max_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = (texts.join(F.broadcast(sample), "id").select("text", "label", "place")
            .mapInArrow(extract, "at binary, value binary, label int, place long")
            .repartition(1).sortWithinPartitions("place", "label", "at").mapInArrow(learn, "weights binary").collect())
    return np.frombuffer(rows[0]["weights"], np.float32) if rows else np.zeros((1 << HASH_BITS) + 1, np.float32)


def with_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``score``, the likelihood from 0 to 1 that a text is good. A text without words gets the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        rows = (features(t.as_py()) for t in texts)
        return pa.array([_sigmoid(float(w[at] @ values + w[-1])) for at, values in rows], pa.float64())
    return docs.withColumn("score", score(text_column))
