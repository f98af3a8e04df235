"""Quality classifier: similarity-weighted votes of labelled neighbours in a latent semantic space.

Texts become counts of hashed letter pairs, damped and weighted by rarity. A
singular value decomposition of a bounded labelled sample gives the latent
space. The sample's vectors go to every task, which compares each document with
all of them exactly, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.blocks import text_blocks

FEATURES = 2048
DIMENSIONS = 48
NEIGHBOURS = 25
SAMPLE_PER_LABEL = 1500  # bounds what is collected and broadcast: 3000 rows of 8 KB
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 256


def _counts(texts: list[bytes]) -> np.ndarray:
    """Damped, length-normalised counts of hashed byte pairs, one row per text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    data = np.frombuffer(b"\n".join(texts) + b"\n\n", np.uint8).astype(np.uint32)
    pairs = ((data[:-1] * np.uint32(257) + data[1:]) * np.uint32(2654435761)) >> np.uint32(21)
    rows = np.repeat(np.arange(len(texts)) * FEATURES, lengths)
    counts = np.bincount(rows + pairs[: len(rows)], minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return np.log1p(counts * (1000 / lengths)[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """Projection into the latent space, and the labelled sample there."""

    projection: np.ndarray  # FEATURES x DIMENSIONS
    vectors: np.ndarray  # sample rows x DIMENSIONS, of length 1
    labels: np.ndarray  # 0 or 1
    weights: np.ndarray  # undo the sample's balance of labels

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Likelihood of label 1, from 0 to 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similar = _unit(_counts(texts) @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, similar.shape[1])
        near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
        votes = np.exp(20 * (np.take_along_axis(similar, near, 1) - 1).astype(np.float64)) * self.weights[near]
        return (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label: str = "quality") -> QualityModel:
    """Model from at most SAMPLE_PER_LABEL labelled rows per label, chosen by a hash of their ids.

    ``labels`` has the id column and a 0/1 label; rows without either are
    ignored, and an id labelled both ways counts as 0. Only the sampled texts'
    features reach the driver. Without any labelled text all scores are 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(id_column).agg(F.min(label).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.where(F.col(id_column).isNotNull()).groupBy("label").count().collect()}
    samples = [
        known.where((F.col("label") == value) & F.col(id_column).isNotNull())
        .orderBy(F.xxhash64(id_column), id_column)
        .limit(SAMPLE_PER_LABEL)
        for value in (0, 1)
    ]
    chosen = F.broadcast(samples[0].unionByName(samples[1]))  # at most 2 * SAMPLE_PER_LABEL ids

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            counts = [c.tobytes() for c in _counts(texts).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(counts, pa.binary())], ["label", "counts"])

    rows = docs.select(id_column, "text").join(chosen, id_column).select("label", "text").mapInArrow(features, "label int, counts binary").collect()
    y = np.array([r["label"] for r in rows], np.int64)
    if not len(y):
        empty = np.zeros((0, DIMENSIONS), np.float32)
        return QualityModel(np.zeros((FEATURES, DIMENSIONS), np.float32), empty, y, y.astype(float))
    x = np.stack([np.frombuffer(r["counts"], np.float16) for r in rows]).astype(np.float32)
    rarity = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = x * rarity
    # Leading right singular vectors from a random sketch of the row space.
    sketch = weighted.T @ np.random.RandomState(0).standard_normal((len(x), DIMENSIONS + 16)).astype(np.float32)
    for _ in range(3):
        sketch = weighted.T @ (weighted @ np.linalg.qr(sketch)[0])
    basis = np.linalg.qr(sketch)[0]
    turned = np.linalg.svd(weighted @ basis, full_matrices=False)[2][:DIMENSIONS].T
    projection = (rarity[:, None] * (basis @ turned)).astype(np.float32)
    share = np.array([totals.get(v, 0) / max(1, (y == v).sum()) for v in (0, 1)])
    return QualityModel(projection, _unit(x @ projection), y, share[y])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, the likelihood from 0 to 1 that a text is of good quality, to every row.

    Only the text counts. A null text is scored like an empty one, as its
    nearest labelled texts are. An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, "text", BLOCK_BYTES, BLOCK_ROWS):
            scores = pa.array(shared.value.scores(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([rows.column("row"), scores], ["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    result = rows.mapInArrow(scored, T.StructType([rows.schema["row"]]).add("score", "double"))
    return result.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "score"), "score")
