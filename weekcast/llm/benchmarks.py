"""Removal of documents that contain items of an evaluation benchmark.

The benchmark is the indexed side: its items are small in number and every machine holds the index.
Each document is cut into overlapping passages, and every passage is a query. An item is found when
its BM25 score reaches a set share of the score that its own text would get. Items are kept in
blocks with the largest weight of each word per block; a passage whose summed largest weights stay
below the threshold cannot reach any item of the block, so the block is skipped. What is found must
then hold most of the word sequences of both the question and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import Words, row_slices, sequence_hashes

LEAST_SCORE = 0.75
LEAST_OVERLAP = 0.8
SEQUENCE_WORDS = 3
BLOCK_ITEMS = 16
SHORTEST_STEP = 64
MOST_BENCHMARK_BYTES = 64 << 20
SLICE_BYTES = 1 << 20
LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


@dataclass
class Index:
    """Postings of benchmark items: for each word the items that have it and its weight there."""

    items: np.ndarray
    words: np.ndarray
    limits: np.ndarray
    posted: np.ndarray
    weights: np.ndarray
    block_most: np.ndarray
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    step: int


def build_index(items: list[tuple[int, str, str]], k1: float = 1.2, b: float = 0.75) -> Index:
    """Index (id, question, answer) rows. Weights are shares of an item's score for its own text."""
    texts = pa.array([f"{question} {answer}" for _, question, answer in items], pa.string())
    found, halves = Words(texts, lower=True), []
    for side in (1, 2):
        part = Words(pa.array([item[side] for item in items], pa.string()), lower=True)
        halves.append([_sequences(part.of(i)) for i in range(len(items))])
    sizes = np.diff(found.limits)
    owner = np.repeat(np.arange(len(items)), sizes)
    words, at = np.unique(found.hashes, return_inverse=True)
    pairs, times = np.unique(at.astype(np.int64) * len(items) + owner, return_counts=True)
    word, item = pairs // max(len(items), 1), pairs % max(len(items), 1)
    held = np.bincount(word, minlength=len(words))
    rarity = np.log1p((len(items) - held + 0.5) / (held + 0.5))
    length = sizes[item] / max(sizes.mean(), 1) if len(items) else sizes
    weight = rarity[word] * times * (k1 + 1) / (times + k1 * (1 - b + b * length))
    weight /= np.bincount(item, weight, len(items))[item]
    most = np.zeros((len(words), -(-len(items) // BLOCK_ITEMS)), np.float32)
    np.maximum.at(most, (word, item // BLOCK_ITEMS), weight)
    return Index(
        np.array([i for i, _, _ in items], np.int64), words, np.searchsorted(word, np.arange(len(words) + 1)),
        item, weight, most, *halves, max(SHORTEST_STEP, int(sizes.max(initial=0))),
    )


def _sequences(words: np.ndarray) -> tuple[int, np.ndarray]:
    """Words in a sequence and the distinct sequences; a part shorter than a sequence is one itself."""
    size = max(1, min(SEQUENCE_WORDS, len(words)))
    return size, np.unique(sequence_hashes(words, size))


def _share_held(part: tuple[int, np.ndarray], words: np.ndarray) -> float:
    size, sequences = part
    return float(np.isin(sequences, sequence_hashes(words, size)).mean()) if len(sequences) else 1.0


def find_leaks(index: Index, texts: pa.Array) -> list[dict[int, tuple[float, float, float]]]:
    """For each text the items found in it: best score, and shares of question and answer held.

    Passages are two steps long and begin a step apart, a step being at least the longest item, so
    each item that a text holds lies whole in some passage.
    """
    found = Words(texts, lower=True)
    leaks: list[dict] = [{} for _ in range(len(texts))]
    if not len(index.words) or not len(found.hashes):
        return leaks
    at = np.minimum(np.searchsorted(index.words, found.hashes), len(index.words) - 1)
    known = np.flatnonzero(index.words[at] == found.hashes)
    owner = np.searchsorted(found.limits, known, "right") - 1
    first = np.append(0, np.cumsum(np.diff(found.limits) // index.step + 2))
    passage = first[owner] + (known - found.limits[owner]) // index.step + 1
    both = np.concatenate([passage, passage - 1]) * len(index.words) + np.tile(at[known], 2)
    both = np.sort(np.unique(both))
    if not len(both):
        return leaks
    passage, word = both // len(index.words), both % len(index.words)
    starts = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
    bounds = np.add.reduceat(index.block_most[word], starts, axis=0) >= LEAST_SCORE
    for k in np.flatnonzero(bounds.any(axis=1)):
        p, terms = passage[starts[k]], word[starts[k] : starts[k + 1] if k + 1 < len(starts) else None]
        sizes = index.limits[terms + 1] - index.limits[terms]
        posted = np.repeat(index.limits[terms + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        posted = posted[bounds[k, index.posted[posted] // BLOCK_ITEMS]]
        scores = np.bincount(index.posted[posted], index.weights[posted])
        text = int(np.searchsorted(first, p, "right")) - 1
        start = found.limits[text] + max(0, (p - first[text] - 1) * index.step)
        stop = min(found.limits[text] + (p - first[text] + 1) * index.step, found.limits[text + 1])
        for item in np.flatnonzero(scores >= LEAST_SCORE):
            held = [_share_held(part[item], found.hashes[start:stop]) for part in (index.questions, index.answers)]
            if min(held) >= LEAST_OVERLAP:
                best = leaks[text].get(item, (0.0, 0.0, 0.0))
                leaks[text][int(item)] = max(best, (float(scores[item]), *held))
    return leaks


def benchmark_index(benchmark: DataFrame) -> Index:
    """Index of a benchmark table with ``item_id`` and either ``question`` and ``answer`` or ``text``.

    A plain ``text`` is halved at its middle word, so that both ends must be found. Items without
    words are left out. The table must stay below MOST_BENCHMARK_BYTES, because every machine
    holds its index; a larger one raises an error and should be checked in parts.
    """
    if "question" not in benchmark.columns:
        words = F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")
        half = F.ceil(F.size(words) / 2).cast("int")
        benchmark = benchmark.withColumns(
            {
                "question": F.array_join(F.slice(words, F.lit(1), half), " "),
                "answer": F.array_join(F.slice(words, half + 1, F.size(words)), " "),
            }
        )
    items = benchmark.select("item_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")))
    items = items.where("item_id is not null and concat(question, answer) rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; check it in parts")
    return build_index([tuple(r) for r in items.distinct().orderBy("item_id", "question", "answer").collect()])


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add the array column ``leaks``: the benchmark items that a document's text contains.

    Null and empty texts contain none. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(benchmark_index(benchmark))

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        kind = pa.list_(
            pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))])
        )
        names = [field.name for field in kind.value_type]
        for texts in batches:
            rows = []
            for start, stop in row_slices(texts, SLICE_BYTES):
                for found in find_leaks(index, texts.slice(start, stop - start)):
                    rows.append([dict(zip(names, (int(index.items[i]), *v))) for i, v in sorted(found.items())])
            yield pa.array(rows, kind)

    return docs.withColumn("leaks", leaks("text"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    marked = with_leaks(docs.withColumn("_all", F.struct(*docs.columns)).select("_all", "text"), benchmark)
    return marked.where(F.size("leaks") == 0).select("_all.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
