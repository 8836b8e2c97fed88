"""Periodic runs: stretches in which a text says the same words again and again.

A run has a smallest period q: words q apart are the same. It counts when it is at least three periods and
``LEAST_WORDS`` long. Periods are searched at dyadic scales. At the scale of L words the text is cut into blocks
of L, and each block is compared with every place up to 2L words on. The number of mismatches, as the sum of
squared differences of word codes, is a convolution; it is computed exactly, in whole numbers, by a
number-theoretic transform. A distance without mismatch is a seed, which is extended both ways to its maximal run.

Every run that counts and has a period from L to 2L holds a whole block together with the next occurrence of
it, so no run is missed. A seed inside a known run of a smaller period only finds a multiple of that period and
is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.text import Words, join_words, mix, row_slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
SMALLEST_BLOCK = 8
SLICE_BYTES = 2 << 20
#: The transform works modulo this prime. It has roots of unity for all powers of two up to 65536, and its
#: products summed over a transform stay exact in doubles.
PRIME = 65537
GENERATOR = 3
LARGEST_BLOCK = 1 << 15
#: Up to this length a transform is one matrix product, above it two with a twist between them.
DIRECT = 256
VALUES_AT_ONCE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"


def _reduced(values: np.ndarray) -> np.ndarray:
    """Remainders modulo PRIME around zero, in place."""
    values -= np.rint(values / PRIME) * PRIME
    return values


@lru_cache(maxsize=64)
def _roots(size: int, rows: int, columns: int, back: bool) -> np.ndarray:
    """Powers i * k of a root of unity of order ``size``, of its inverse with ``back``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if back else 1), PRIME)
    power = np.ones(size, np.int64)
    for k in range(1, size):
        power[k] = power[k - 1] * root % PRIME
    return _reduced(power[np.outer(np.arange(rows), np.arange(columns)) % size].astype(np.float64))


def transform(values: np.ndarray, back: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, not scaled. Frequencies come in an order of their own."""
    size = values.shape[1]
    if size <= DIRECT:
        return _reduced(values @ _roots(size, size, size, back))
    low = 1 << size.bit_length() // 2
    high = size // low
    grid = values.reshape(-1, high, low)
    grid = _reduced(np.matmul(_roots(high, high, high, back), grid)) * _roots(size, high, low, back)
    return _reduced(_reduced(grid) @ _roots(low, low, low, back)).reshape(-1, size)


def untransform(values: np.ndarray) -> np.ndarray:
    """Undo :func:`transform` but for the factor of the row length."""
    size = values.shape[1]
    if size <= DIRECT:
        return _reduced(values @ _roots(size, size, size, True))
    low = 1 << size.bit_length() // 2
    high = size // low
    grid = _reduced(values.reshape(-1, high, low) @ _roots(low, low, low, True)) * _roots(size, high, low, True)
    return _reduced(np.matmul(_roots(high, high, high, True), _reduced(grid))).reshape(-1, size)


def exact_matches(codes: np.ndarray, starts: np.ndarray, block: int, shift: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and distances from ``shift`` on at which the same codes occur again within ``size`` codes.

    A block of other codes passes by chance about once in 65,000 comparisons.
    """
    found = [np.zeros((2, 0), np.int64)]
    squares = np.append(0.0, np.cumsum(codes * codes))
    for a in range(0, len(starts), max(1, VALUES_AT_ONCE // size)):
        some = starts[a : a + max(1, VALUES_AT_ONCE // size)]
        parts = np.zeros((len(some), size))
        parts[:, :block] = codes[some[:, None] + np.arange(block)]
        windows = codes[some[:, None] + np.arange(shift, shift + size)]
        # The block runs against the window, so it is transformed with the inverse root.
        product = _reduced(transform(parts, back=True) * transform(windows))
        common = untransform(product)[:, : size - block + 1] * pow(size, -1, PRIME)
        at = some[:, None] + np.arange(shift, shift + size - block + 1)
        apart = squares[at + block] - squares[at] + (squares[some + block] - squares[some])[:, None] - 2 * _reduced(common)
        row, distance = np.nonzero(np.rint(apart / PRIME) * PRIME == apart)
        found.append(np.stack([some[row], distance + shift]))
    return tuple(np.concatenate(found, axis=1))


class Repeats:
    """Compares stretches of a sequence of words through hashes of its prefixes."""

    def __init__(self, hashes: np.ndarray):
        self.power = np.full(len(hashes) + 1, _ODD)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * self.power[:-1]))

    def agree(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``at`` on (``step`` 1) or before it (-1) equal those ``distance`` later, up to ``most``."""
        same = np.zeros(len(at), np.int64)
        for bit in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            more = same + (1 << bit)
            fits = more <= most
            low = np.where(fits, at + same if step > 0 else at - more, 0)
            high = np.where(fits, low + (1 << bit), 0)
            first = (self.sums[high] - self.sums[low]) * self.power[np.where(fits, distance, 0)]
            apart = np.where(fits, distance, 0)
            equal = first == self.sums[high + apart] - self.sums[low + apart]
            same = np.where(fits & equal, more, same)
        return same


def find_runs(hashes: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows (text, start, length, period), sorted.

    ``hashes`` has a value per word of all texts in order; text ``i`` has those from ``limits[i]`` on.
    """
    sizes = np.diff(limits)
    codes = ((mix(hashes) & np.uint64(0xFFFF)).astype(np.int64) - (1 << 15)).astype(np.float64)
    repeats, runs = Repeats(hashes), np.zeros((0, 3), np.int64)
    block = SMALLEST_BLOCK
    while (texts := np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * block))).size:
        width = min(block, LARGEST_BLOCK)
        count = (sizes[texts] - width) // block
        owner = np.repeat(texts, count)
        starts = limits[owner] + block * (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count))
        smallest = block == SMALLEST_BLOCK
        size = 4 * width if smallest else 2 * width
        first, last = (1 if smallest else block), 2 * block
        padded = np.append(codes, np.zeros(last + size))
        seeds = [exact_matches(padded, starts, width, shift, size) for shift in range(first, last, size - width + 1)]
        at, distance = (np.concatenate(x) for x in zip(*seeds))
        text = np.searchsorted(limits, at, "right") - 1
        inside = (distance < last) & (at + distance + width <= limits[text + 1])
        at, distance, text = at[inside], distance[inside], text[inside]
        # The smallest scale has distances below its block, each of which may be a multiple of another.
        steps = [*range(1, block), None] if smallest else [None]
        for step in steps:
            now = distance == step if step else distance >= block
            runs = np.concatenate([runs, _extended(repeats, runs, at[now], distance[now], limits[text[now]], limits[text[now] + 1], width)])
        block *= 2
    text = np.searchsorted(limits, runs[:, 0], "right") - 1
    runs = np.column_stack([text, runs[:, 0] - limits[text], runs[:, 1], runs[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _extended(repeats, known, at, distance, first, end, width) -> np.ndarray:
    """New maximal runs (start, length, period) through seeds that no known run covers."""
    if len(known) and len(at):
        reach = np.zeros(int(end.max()) + 1, np.int64)
        near = known[known[:, 0] < len(reach)]
        np.maximum.at(reach, near[:, 0], near[:, 0] + near[:, 1])
        fresh = np.maximum.accumulate(reach)[at] < at + distance + width
        at, distance, first, end = at[fresh], distance[fresh], first[fresh], end[fresh]
    before = repeats.agree(at, distance, at - first, -1)
    after = repeats.agree(at, distance, end - at - distance, 1)
    length = before + after + distance
    counts = (after >= width) & (length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance))
    return np.unique(np.stack([at - before, length, distance], axis=1)[counts], axis=0)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` without the repetitions in them.

    ``runs`` lists every run by start, then period: its first word (from 0), its length in words and its smallest
    period. A word goes when a run contains it after that run's first period; the words that stay are joined by
    single spaces. A null text counts as one without words. Repeated rows stay repeated, other columns are left
    out, and an empty table gives an empty one.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                words = Words(part.column(1))
                runs = find_runs(words.hashes, words.limits)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                start = words.limits[runs[:, 0]] + runs[:, 1]
                np.add.at(change, start + runs[:, 3], 1)
                np.add.at(change, start + runs[:, 2], -1)
                limits = pa.array(np.searchsorted(runs[:, 0], np.arange(len(part) + 1)), pa.int32())
                fields = [pa.array(np.ascontiguousarray(runs[:, k])) for k in (1, 2, 3)]
                lists = pa.ListArray.from_arrays(limits, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                columns = [part.column(0), lists, join_words(words, np.cumsum(change[:-1]) == 0)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapsed, f"doc_id long, runs {RUNS}, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with the most periods, and hashes of all runs and of what stays.

    Of runs with equally many periods the one that starts first counts, then the one with the smaller period.
    """
    found = collapse_runs(docs)
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    top = F.when(F.size("runs") > 0, F.reduce("runs", F.try_element_at("runs", F.lit(1)), more))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("_top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.floor(1000 * F.col("_top.length") / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
