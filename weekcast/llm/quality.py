"""Quality scores by the votes of the nearest labelled documents in a latent-semantic space.

A document is the vector of its character n-gram counts, damped, weighted by rarity and reduced to
a few dimensions by a singular value decomposition of labelled documents. The labelled vectors are
few and bounded, so every machine holds them all and computes exact cosines, a block of documents
at a time. The most similar ones vote, each with a weight that grows with its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.ngrams import ngram_buckets
from weekcast.llm.text import crc32_remainder, row_slices
from weekcast.llm.training import chosen_documents, once_each

SIZES = (1, 2, 3)
BITS = 12
DIMENSIONS = 48
NEIGHBOURS = 15
REFERENCE_DOCS = 4000
SLICE_BYTES = 1 << 20
BLOCK_DOCS = 512


def damped_counts(texts: pa.Array) -> np.ndarray:
    """Logarithm of one plus the count of each n-gram bucket, one row per text.

    The last column holds the logarithm of the length, the one before the share of n-grams that
    the text repeats, which sets looped text apart.
    """
    parts = [np.zeros((0, (1 << BITS) + 2), np.float32)]
    for start, stop in row_slices(texts, SLICE_BYTES):
        for a in range(start, stop, BLOCK_DOCS):
            n = min(BLOCK_DOCS, stop - a)
            buckets, owner = ngram_buckets(texts.slice(a, n), SIZES, BITS)
            flat = np.bincount((owner.astype(np.int64) << BITS) + buckets, minlength=n << BITS)
            counts = flat.reshape(n, 1 << BITS)
            total = counts.sum(axis=1)
            kinds = (counts > 0).sum(axis=1)
            extra = np.stack([np.log1p(total / np.maximum(kinds, 1)), np.log1p(total)], axis=1)
            parts.append(np.hstack([np.log1p(counts), extra]).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class Neighbours:
    """Labelled documents in the reduced space, and how to bring others there."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.rarity
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
        reduced = weighted @ self.axes
        return reduced / np.maximum(np.linalg.norm(reduced, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Weighted share of label 1 among the nearest labelled documents."""
        likeness = self.project(counts) @ self.vectors.T
        k = min(neighbours, likeness.shape[1])
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        near = np.take_along_axis(likeness, nearest, axis=1)
        weight = np.exp(20 * (near - near.max(axis=1, keepdims=True)))
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Neighbours:
    """Latent-semantic vectors of labelled documents, by a randomised decomposition.

    Without any, a blank one of label 0 stands for them.
    """
    if not len(counts):
        counts, labels = np.zeros((1, (1 << BITS) + 2), np.float32), np.zeros(1)
    seen = (counts > 0).sum(axis=0)
    rarity = (np.log((1 + len(counts)) / (1 + seen)) + 0.1).astype(np.float32)
    rarity[-2:] = 8.0, 1.0
    weighted = counts * rarity
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    probe = np.random.default_rng(3).normal(size=(weighted.shape[1], dimensions + 10)).astype(np.float32)
    for _ in range(3):
        probe = np.linalg.qr(weighted.T @ (weighted @ probe))[0]
    _, _, right = np.linalg.svd(weighted @ probe, full_matrices=False)
    axes = (probe @ right[:dimensions].T).astype(np.float32)
    model = Neighbours(rarity, axes, np.zeros((0, 0)), labels.astype(np.float32))
    model.vectors = model.project(counts)
    return model


def reference_documents(docs: DataFrame, labels: DataFrame, label: str, most: int = REFERENCE_DOCS):
    """Counts and labels of at most ``most`` labelled documents; ``labels`` has ``doc_id`` and ``label``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = damped_counts(batch.column(3)).astype(np.float16)
            packed = pa.array([r.tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], packed], ["label", "rank", "text_hash", "counts"])

    wanted = {None: most}
    kinds = "label int, rank long, text_hash long, counts binary"
    rows = once_each(chosen_documents(docs, labels, label, wanted).mapInArrow(counted, kinds).collect(), wanted)
    table = np.zeros((len(rows), (1 << BITS) + 2), np.float32)
    for i, row in enumerate(rows):
        table[i] = np.frombuffer(row["counts"], np.float16)
    return table, np.array([row["label"] for row in rows], np.int64)


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every document.

    Null and empty texts are compared like any other, as texts without n-grams. Columns of these
    names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            votes = [np.zeros(0)]
            for a, b in row_slices(texts, SLICE_BYTES):
                for start in range(a, b, BLOCK_DOCS):
                    block = texts.slice(start, min(BLOCK_DOCS, b - start))
                    votes.append(shared.value.vote(damped_counts(block)))
            yield pa.array(np.clip(np.concatenate(votes), 0, 1).astype(np.float64))

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents that are not held out.

    Copies of a text count once among them, and so do repeated labels. Without labels every score is 0.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit(*reference_documents(docs, labels.where(crc32_remainder("doc_id", 3) != 1), "quality"))
    scored = score_quality(docs.withColumn("held_out", crc32_remainder("doc_id", 3) == 1), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
