"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are sets of five-word shingles. Two are linked when they share at least three quarters of
all shingles that either has.

1. Each document gets MinHash samples. Bands of samples are keys under which likely partners meet;
   the samples are also folded into an odd sketch, a bitmap in which each sample flips one bit.
   The number of bits in which two sketches differ tells high similarities apart precisely.
2. Documents with equal sets are one node from here on.
3. In every band the document that shares most bands with others is the hub. The others are
   compared with it, which joins most of a group of copies with as many pairs as it has members.
4. Where many documents under one key are still in different components, another of them becomes the hub
   and those outside its component are compared with it, as long as that finds links. A document meets a few
   hubs at a time.
5. What is apart after that is compared pair by pair through set sizes and sketches. Under keys where many
   documents are apart, the pairs that are close there must also hold enough common shingles, so a large group
   of documents just below the threshold leaves no rows.
6. Every link is confirmed on the full sets.

At a similarity of exactly 0.75 a pair meets in no band once in 200,000 cases; above it, more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.components import connected_components
from weekcast.llm.storage import stored
from weekcast.llm.text import Words, mix, row_slices, sequence_hashes

SHINGLE_WORDS = 5
BANDS = 32
BAND_SAMPLES = 4
SKETCH_SAMPLES = 512
SKETCH_BITS = 1536
#: Two sketches of documents at similarity 0.75 differ in about 218 bits, and in more than this many
#: once in 50,000 cases. At a similarity of 0.6 it is about 310.
MOST_DIFFERENT_BITS = 291
PAIRS_PER_DOCUMENT = 8
HUBS_PER_TURN = 4
#: Larger sets do not travel with their documents; pairs of them are compared in the last step alone.
MOST_CARRIED_SHINGLES = 1024
SLICE_BYTES = 2 << 20

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, SKETCH_SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FLIPS = np.random.default_rng(12).integers(1, 1 << 63, SKETCH_SAMPLES, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A to Z count as lower case.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    for start, stop in row_slices(texts, SLICE_BYTES):
        words = Words(texts.slice(start, stop - start), lower=True)
        for i in range(stop - start):
            own = words.of(i)
            size = min(SHINGLE_WORDS, len(own))
            yield np.unique(mix(sequence_hashes(own, size) + np.uint64(size))) if size else own


def minhash(shingles: np.ndarray) -> np.ndarray:
    """One sample per hash function: the smallest value that it gives to any shingle."""
    least = np.full(SKETCH_SAMPLES, ~np.uint64(0))
    for start in range(0, len(shingles), 128):
        part = (shingles[start : start + 128, None] ^ _FLIPS) * _FACTORS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key for every band of each row of samples; equal keys mean equal samples."""
    bands = samples[:, : BANDS * BAND_SAMPLES].reshape(-1, BANDS, BAND_SAMPLES)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(bands), axis=0)
    for k in range(BAND_SAMPLES):
        keys = mix(keys + bands[:, :, k])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of each row of samples, as 64-bit words."""
    place = mix(samples + np.arange(1, SKETCH_SAMPLES + 1, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    place = place.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    odd = np.bincount(place.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64).reshape(len(samples), -1)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, a 128-bit hash of the set, band keys, odd sketch."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, samples = [], [], []
            for own in shingle_sets(batch.column(1)):
                sizes.append(len(own))
                sums.append((own.sum(dtype=np.uint64), mix(own + np.uint64(5)).sum(dtype=np.uint64)))
                samples.append(minhash(own))
            samples = np.array(samples, np.uint64).reshape(-1, SKETCH_SAMPLES)
            first, second = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                for x in (band_keys(samples), odd_sketches(samples))
            ]
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first), pa.array(second), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])

    kinds = "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signed, kinds)


def _differing_bits(a: str, b: str):
    # F.get has no bounds error to raise: with it the join's loop stays below the 8000 bytes that the JVM compiles.
    words = range(SKETCH_BITS // 64)
    return reduce(lambda x, y: x + y, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in words])


def _may_link():
    """Whether documents a and b can have a similarity of 0.75, by their set sizes and sketches."""
    sizes = 4 * F.least("n_a", "n_b") >= 3 * F.greatest("n_a", "n_b")
    return sizes & (_differing_bits("sketch_a", "sketch_b") <= MOST_DIFFERENT_BITS)


def _still_apart(met: DataFrame, part: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``part`` of documents under keys where several components meet.

    ``crowded`` marks keys with more than PAIRS_PER_DOCUMENT pairs of documents from different components
    for each of their documents.
    """
    grouped = met.join(part, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
    parts = grouped.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size"))
    keys = parts.groupBy("key").agg(F.sum("size").alias("all"), F.sum(F.col("size") * F.col("size")).alias("same"), F.count(F.lit(1)).alias("parts"))
    pairs = (F.col("all") * F.col("all") - F.col("same")) / 2
    keys = keys.where("parts > 1").select("key", (pairs > PAIRS_PER_DOCUMENT * F.col("all")).alias("crowded"))
    return grouped.join(keys, "key")


def _carried_sets(texts: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of documents with at most MOST_CARRIED_SHINGLES shingles."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [own.view(np.int64) if len(own) <= MOST_CARRIED_SHINGLES else None for own in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(sets, "node long, shingles array<long>").where("shingles is not null")


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have a similarity of 0.75 or more."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for start, stop in row_slices(batch.column(2), SLICE_BYTES):
                part = batch.slice(start, stop - start)
                coded = part.column(3).dictionary_encode()  # a hub comes with many partners
                hubs = list(shingle_sets(coded.dictionary))
                for own, hub in zip(shingle_sets(part.column(2)), coded.indices.to_pylist()):
                    common = len(np.intersect1d(own, hubs[hub], assume_unique=True))
                    kept.append(100 * common >= 75 * (len(own) + len(hubs[hub]) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    full = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return full.mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest ``doc_id`` that a document reaches through links, and ``kept``
    marks the document of that id. A text that is null or has no word has no shingles and no links.
    Rows with the same ``doc_id`` count as one document that has the links of all their texts. A
    null ``doc_id`` is never linked and always kept.
    """
    signed = stored(signatures(docs), "signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_a", "set_b", "n_shingles"]
    nodes = linkable.groupBy(*same_set).agg(F.min("doc_id").alias("node"))
    member = linkable.select("doc_id", *same_set).join(nodes, same_set).select("doc_id", "node")
    distinct = linkable.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    keyed = distinct.select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keyed.join(shared, "key"), "bands")
    sketches = distinct.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch", "keys").join(
        met.select("node").distinct(), "node", "left_semi"
    )
    sketches = stored(sketches, "sketches")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        met.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"
    )
    texts = stored(texts, "texts")

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs whose set sizes and sketches allow a link."""
        for side in "ab":
            pairs = pairs.join(sketches.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n", "sketch"))), side)
        return pairs.where(_may_link()).select("a", "b")

    reach = met.groupBy("node").agg(F.sum("n").alias("reach"))
    hubs = met.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", -F.col("node"))).alias("hub"))
    to_hub = met.join(hubs.select("key", (-F.col("hub.col2")).alias("b")), "key").select(F.col("node").alias("a"), "b")
    part = connected_components(confirmed(close(to_hub.where("a != b").distinct()), texts))

    apart, turn = stored(_still_apart(met, part), "apart"), 0
    while not (crowded := apart.where("crowded")).isEmpty():
        turn += 1
        hubs = crowded.groupBy("key").agg(F.max(F.struct(F.xxhash64("node", F.lit(turn)), "node", "part")).alias("hub"))
        met_hubs = crowded.join(hubs, "key").where("part != hub.part").groupBy(F.col("node").alias("a"))
        some = F.slice(F.sort_array(F.collect_set(F.struct("hub")), False), 1, HUBS_PER_TURN)
        to_hub = met_hubs.agg(some.alias("hubs")).select("a", F.explode("hubs.hub.node").alias("b"))
        new = stored(confirmed(close(to_hub), texts), "new")
        if new.isEmpty():
            break
        part = connected_components(part.toDF("a", "b").union(new))
        apart = stored(_still_apart(met, part), "apart")

    many = crowded.select(F.col("node").alias("doc_id")).distinct()
    sets = _carried_sets(texts.join(many, "doc_id", "left_semi")).groupBy("node").agg(F.first("shingles").alias("shingles"))
    rest = apart.join(sketches, "node").join(sets, "node", "left")
    rest = stored(rest.select("node", "key", "part", "n", "sketch", "keys", "shingles"), "rest")
    pairs = rest.toDF(*(f"{c}_a" if c != "key" else c for c in rest.columns)).join(
        rest.toDF(*(f"{c}_b" if c != "key" else c for c in rest.columns)), "key"
    )
    pairs = pairs.where("part_a < part_b").where(_may_link())
    once = F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    enough = F.coalesce(7 * common >= 3 * (F.col("n_a") + F.col("n_b")), F.lit(True))  # 0.75 of the union
    last = confirmed(pairs.where(once).where(enough).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")), texts)
    every = part.toDF("a", "b").union(last).union(member.where("doc_id != node").toDF("a", "b"))
    component = connected_components(every).toDF("doc_id", "component_id")
    return (
        signed.select("doc_id", "n_shingles").join(component, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
