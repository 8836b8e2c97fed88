"""Packing of documents into training sequences without changing their order.

The tokens of a task's documents form one stream, and the plan is where to cut it. A sequence costs what it is
padded by, and a cut costs nothing between two documents, a little after a sentence and more inside one. The
cheapest cuts are found by dynamic programming over the places where a cut is allowed. The best start of a
sequence that ends at a place is the cheapest one still within reach; a monotone queue keeps those starts in
order, so each place enters and leaves it once. Sequences whose length is a power of two need no padding and
are looked up by their length.

No document is shuffled, and a task holds no more than one stretch of the stream.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.tokens import loaded

CAPACITY = 4096
END_OF_TEXT = 2
#: Tokens planned at a time. The last sequence of a stretch is planned anew with the next one.
STRETCH = 1 << 20
#: Costs in tokens of padding: a sequence as such, a cut after a sentence, a cut inside one.
SEQUENCE, SENTENCE, INSIDE = 32.0, 24.0, 200.0
#: Sentences longer than this may be cut inside, once per so many tokens.
LONG_SENTENCE = 256
SENTENCE_ENDS = ".!?…。！？"

PLACED = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
)
KINDS = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
ROWS_AT_ONCE = 2000


def sentence_end_ids(tokenizer) -> np.ndarray:
    """Which token ids end a sentence: marks whose last character is in SENTENCE_ENDS."""
    out = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, i in tokenizer.get_vocab().items():
        text = token.removesuffix("</w>")
        out[i] = text[-1:] in SENTENCE_ENDS and not any(c.isalnum() for c in text) if text else False
    return out


def allowed_cuts(total: int, documents: np.ndarray, sentences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places from 0 to ``total`` where the stream may be cut, and what each cut costs."""
    cost = np.full(total + 1, np.inf)
    cost[sentences] = SENTENCE
    cost[documents] = 0
    cost[[0, total]] = 0
    places = np.flatnonzero(np.isfinite(cost))
    gaps = np.diff(places)
    long = np.flatnonzero(gaps > LONG_SENTENCE)
    inner = [np.arange(places[i] + LONG_SENTENCE, places[i + 1], LONG_SENTENCE) for i in long]
    if inner:
        inner = np.concatenate(inner)
        cost[inner] = INSIDE
        places = np.flatnonzero(np.isfinite(cost))
    return places, cost[places]


def cheapest_cuts(places: np.ndarray, cost: np.ndarray, capacity: int = CAPACITY) -> list[int]:
    """Ends of the sequences that cover all places from the first to the last at the least cost.

    Neighbouring places must not be farther apart than ``capacity``.
    """
    index = np.full(int(places[-1]) + 1, -1)
    index[places] = np.arange(len(places))
    exact = []  # (end, start) of sequences as long as a power of two
    power = 1
    while power < capacity:
        ends = np.flatnonzero(places >= power)
        starts = index[places[ends] - power]
        exact.append(np.stack([ends[starts >= 0], starts[starts >= 0]]))
        power *= 2
    exact = np.concatenate(exact, axis=1) if exact else np.zeros((2, 0), np.int64)
    exact = exact[:, np.argsort(exact[0], kind="stable")]
    exact_ends, exact_starts = [*exact[0].tolist(), -1], exact[1].tolist()

    at, extra = places.tolist(), (cost + SEQUENCE).tolist()
    total, back, k = [0.0], [0], 0
    queue = deque([(float(at[0]), 0)])  # starts by rising total cost plus place; later ones reach farther
    for end in range(1, len(at)):
        place = at[end]
        while at[queue[0][1]] < place - capacity:
            queue.popleft()
        least, start = queue[0]
        least += capacity - place
        while exact_ends[k] == end:
            if total[exact_starts[k]] < least:
                least, start = total[exact_starts[k]], exact_starts[k]
            k += 1
        least += extra[end]
        total.append(least)
        back.append(start)
        key = least + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end))
    cuts, end = [], len(at) - 1
    while end:
        cuts.append(at[end])
        end = back[end]
    return cuts[::-1]


def placed_pieces(
    documents: Iterator[tuple[int | None, np.ndarray]], sentence_ends: np.ndarray, sequence: int, capacity: int = CAPACITY
) -> Iterator[tuple]:
    """Pieces of (id, token ids) documents in order, as rows of PLACED; ``sequence`` numbers the first one.

    Tokens are planned once STRETCH of them have come. All sequences but the last are final then.
    """
    names: list[int | None] = []
    sizes, placed = [], 0  # tokens of each document waiting, and how many of the first are in a sequence
    held, waiting, more = [], 0, True
    while more:
        document = next(documents, None)
        more = document is not None
        if more:
            names.append(document[0])
            sizes.append(len(document[1]))
            held.append(document[1])
            waiting += len(document[1])
        if not waiting or (more and waiting < STRETCH):
            continue
        ids = np.concatenate(held)
        stops = np.cumsum(sizes) - placed
        firsts = np.append(0, stops[:-1])
        ends = np.array(cheapest_cuts(*allowed_cuts(len(ids), firsts, np.flatnonzero(sentence_ends[ids]) + 1), capacity))
        ends = ends[:-1] if more else ends
        if not len(ends):
            continue
        bounds = np.unique(np.concatenate([firsts[firsts < ends[-1]], ends]))
        owner = np.searchsorted(firsts, bounds[:-1], "right") - 1
        window = np.searchsorted(ends, bounds[:-1], "right")
        start = bounds[:-1] - np.append(-placed, firsts[1:])[owner]
        offset = bounds[:-1] - np.append(0, ends)[window]
        for a, b, doc, s, w, o in zip(*(x.tolist() for x in (bounds, bounds[1:], owner, start, window, offset))):
            yield names[doc], s, b - a, ids[a:b].astype("<u4").tobytes(), sizes[doc], sequence + w, o
        sequence += len(ends)
        done = int(np.searchsorted(stops, ends[-1], "right"))
        placed = int(ends[-1] - firsts[done]) + (placed if done == 0 else 0) if done < len(names) else 0
        names, sizes = names[done:], sizes[done:]
        held, waiting = [ids[ends[-1] :]], len(ids) - int(ends[-1])


def pack_in_order(docs: DataFrame, tokenizer: str, end_id: int = END_OF_TEXT, capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids, followed by ``end_id``, in sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``doc_tokens`` (of the whole document), ``sequence_id`` and ``offset`` there.
    Sequences follow the order of the rows; only the last of each task may be short of text to fill it. A null or
    empty text is ``end_id`` alone, repeated rows are packed each, other columns are left out, and an empty
    table gives an empty one.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = loaded(tokenizer)

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                names, row, parts = batch.column(0).to_pylist(), 0, []
                for at, ids in known.ids(batch.column(1)):
                    if at != row:
                        yield names[row], np.append(np.concatenate(parts), np.uint32(end_id))
                        row, parts = at, []
                    parts.append(ids)
                if parts:
                    yield names[row], np.append(np.concatenate(parts), np.uint32(end_id))

        rows = placed_pieces(documents(), sentence_end_ids(known.tokenizer), TaskContext.get().partitionId() << 32, capacity)
        while some := list(islice(rows, ROWS_AT_ONCE)):
            columns = [pa.array(column, kind) for column, kind in zip(zip(*some), KINDS)]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in PLACED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PLACED)


def corpus_in_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` in sequences that keep their order, with the vocabulary in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_in_order(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
