"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its character n-grams, fed to a two-class softmax. The
average also counts PADDING neutral n-grams, so a few odd ones cannot decide on a very short text.
Embeddings and softmax are trained together. Spellings never seen in training still share most
n-grams with known words, so they score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.ngrams import ngram_buckets
from weekcast.llm.text import crc32_remainder, row_slices
from weekcast.llm.training import chosen_documents, once_each

SIZES = (3, 4, 5)
BITS = 17
DIMENSIONS = 8
LEAST_STEPS = 250
LEAST_EPOCHS = 4
LEAST_DOCS = 5
DECAY = 0.1
PADDING = 400
TRAINING_DOCS = 4000
SLICE_BYTES = 1 << 20


def subword_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct subword buckets of each text and the share of its n-grams in each."""
    for start, stop in row_slices(texts, SLICE_BYTES):
        buckets, owner = ngram_buckets(texts.slice(start, stop - start), SIZES, BITS)
        pairs, times = np.unique(owner.astype(np.int64) << BITS | buckets, return_counts=True)
        limits = np.searchsorted(pairs, np.arange(stop - start + 1) << BITS)
        for a, b in zip(limits[:-1], limits[1:]):
            yield (pairs[a:b] & (1 << BITS) - 1).astype(np.int32), (times[a:b] / (times[a:b].sum() + PADDING)).astype(np.float32)


def train(
    bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, prior: float, seed: int = 7
) -> tuple[np.ndarray, float]:
    """Train embeddings and softmax together; returns each subword's logit and the bias.

    Subwords of fewer than LEAST_DOCS texts keep a zero embedding. ``prior`` is the share of label
    1 among all labelled texts; the bias is moved from the share in the sample to it. The model is
    linear behind the average, so an embedding times the difference of the two class weights is
    all that scoring needs. Steps follow Adam, with decay, on batches of 64 texts. With texts of one label only,
    every text will have that label; with none, label 0.
    """
    if not len(bags) or labels.min() == labels.max():
        return np.zeros(1 << BITS, np.float32), 30.0 if len(bags) and labels[0] else -30.0
    rng = np.random.default_rng(seed)
    common = np.bincount(np.concatenate([b for b, _ in bags]), minlength=1 << BITS) >= LEAST_DOCS
    used = np.flatnonzero(common)
    bags = [(np.searchsorted(used, b[common[b]]), s[common[b], None] * 100) for b, s in bags]
    table = rng.normal(0, 0.1, (len(used), DIMENSIONS)).astype(np.float32)
    params = [table, rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    rate, batches, step = 0.02, max(1, len(bags) // 64), 0
    for _ in range(max(LEAST_EPOCHS, LEAST_STEPS // batches)):
        for batch in np.array_split(rng.permutation(len(bags)), batches):
            table, weights, bias = params
            rows, share = (np.concatenate(x) for x in zip(*(bags[i] for i in batch)))
            owner = np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch])
            mean = _sums(owner, table[rows] * share, len(batch))
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            back = _sums(rows, (error @ weights.T)[owner] * share, len(used))
            step += 1
            scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, (first, second), slope in zip(params, moments, (back, mean.T @ error, error.sum(axis=0))):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                value -= scale * first / (np.sqrt(second) + 1e-7) + rate * DECAY * value
    table, weights, bias = params
    logit = np.zeros(1 << BITS, np.float32)
    logit[used] = table @ (weights[:, 1] - weights[:, 0]) * 100
    sampled = labels.mean()
    shift = np.log(prior / (1 - prior)) - np.log(sampled / (1 - sampled))
    return logit, float(bias[1] - bias[0] + shift)


def _sums(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    columns = [np.bincount(owner, values[:, k], n) for k in range(values.shape[1])]
    return np.stack(columns, axis=1).astype(np.float32)


def training_bags(docs: DataFrame, labels: DataFrame, label: str, most: int = TRAINING_DOCS):
    """Bags and labels of at most ``most`` documents, half of each label, and the prior of label 1.

    ``labels`` has ``doc_id`` and ``label``. Texts become bags where they are read; only the bags of the chosen
    documents, which cannot outgrow the number of buckets, reach the driver.
    """

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(subword_bags(batch.column(3)))
            packed = [pa.array([part[k].tobytes() for part in found], pa.binary()) for k in (0, 1)]
            names = ["label", "rank", "text_hash", "buckets", "shares"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *packed], names)

    wanted = {0: most // 2, 1: most // 2}
    kinds = "label int, rank long, text_hash long, buckets binary, shares binary"
    rows = once_each(chosen_documents(docs, labels, label, wanted).mapInArrow(bags, kinds).collect(), wanted)
    read = lambda row: (np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["shares"], np.float32))
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0]
    return [read(r) for r in rows], np.array([r["label"] for r in rows], np.int64), share


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every document.

    Null and empty texts get the score of the bias alone. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        logit, bias = shared.value
        for texts in batches:
            out = []
            for start, stop in row_slices(texts, SLICE_BYTES):
                buckets, owner = ngram_buckets(texts.slice(start, stop - start), SIZES, BITS)
                total = np.bincount(owner, logit[buckets], stop - start)
                out.append(total / (np.bincount(owner, minlength=stop - start) + PADDING))
            mean = np.concatenate(out) if out else np.zeros(0)
            yield pa.array(1 / (1 + np.exp(-np.clip(mean + bias, -30, 30))))

    return docs.withColumn("score", score("text")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out.

    Copies of a text count once in training, and so do repeated labels. Without labels every score is 0.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = train(*training_bags(docs, labels.where(crc32_remainder("doc_id", 5) != 0), "toxic"))
    scored = score_toxicity(docs.withColumn("held_out", crc32_remainder("doc_id", 5) == 0), model)
    return scored.select("doc_id", "held_out", "score", "predicted")
