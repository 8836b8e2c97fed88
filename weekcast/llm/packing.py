"""Packing of documents into training sequences of a fixed number of tokens.

The plan is made from the number of pieces of each length, at most one entry per possible length,
however large the corpus. For each longest piece left over, lengths are looked up that fill the
rest of the sequence exactly: one piece, a pair or a triple whose sum is the gap. Where no such
combination exists, the longest piece that fits goes in and the smaller gap is looked up again.
Each arrangement is repeated as often as the counts allow. The pieces then take their places by
rank within their length, which needs no look at other pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weekcast.llm.storage import stored
from weekcast.llm.tokens import loaded

CAPACITY = 4096
END_OF_TEXT = 1
ROWS_PER_RANK_GROUP = 50_000

PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT
) -> DataFrame:
    """Token ids of every document, followed by ``end_id``, in pieces of at most ``capacity``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before the piece),
    ``length`` and ``token_ids`` (little-endian unsigned 32-bit). A null or empty text gives one
    piece that holds ``end_id`` alone; only documents longer than ``capacity`` are cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = batch.column(0), []
            row, held, start, piece = -1, np.zeros(0, np.uint32), 0, 0

            def put(ids: np.ndarray) -> None:
                rows.append((names[row].as_py(), piece, start, len(ids), ids.astype("<u4").tobytes()))

            for at, ids in [*loaded(tokenizer).ids(batch.column(1)), (len(batch), None)]:
                if at != row:
                    if row >= 0:
                        held = np.append(held, np.uint32(end_id))
                        while len(held):
                            put(held[:capacity])
                            held, start, piece = held[capacity:], start + capacity, piece + 1
                    row, held, start, piece = at, np.zeros(0, np.uint32), 0, 0
                if ids is not None:
                    held = np.append(held, ids) if len(held) else ids
                    while len(held) > capacity:
                        put(held[:capacity])
                        held, start, piece = held[capacity:], start + capacity, piece + 1
                if len(rows) >= 2000:
                    yield _piece_batch(rows)
                    rows.clear()
            if rows:
                yield _piece_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "token_ids"])


def _exact_fill(left: np.ndarray, gap: int) -> list[int] | None:
    """Lengths of one, two or three pieces left that add up to ``gap``, largest first."""
    if left[gap]:
        return [gap]
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    rest = gap - lengths
    pair = lengths[(left[rest] > (rest == lengths)) & (rest <= lengths) & (rest > 0)]
    if len(pair):
        return [int(pair[0]), gap - int(pair[0])]
    for a in lengths[lengths * 3 >= gap]:
        other = lengths[lengths <= min(a, gap - a - 1)]
        last = gap - a - other
        ok = (last > 0) & (last <= other)
        other, last = other[ok], last[ok]
        needed = 1 + (last == other) + (last == a)
        found = np.flatnonzero((left[last] >= needed) & (left[other] >= 1 + (other == a)))
        if len(found):
            return [int(a), int(other[found[0]]), int(last[found[0]])]
    return None


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Arrangements as (how many sequences, lengths of their pieces in order).

    ``counts`` has the number of pieces by length. Every piece is placed exactly once.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    while left.any():
        lengths, gap = [], capacity
        while gap:
            fill = _exact_fill(left, gap) if lengths else None
            if fill is None:
                fitting = np.flatnonzero(left[: gap + 1])
                if not len(fitting):
                    break
                fill = [int(fitting[-1])]
            for length in fill:
                left[length] -= 1
                gap -= length
            lengths += fill
        used, times = np.unique(lengths, return_counts=True)
        more = int((left[used] // times).min())
        left[used] -= more * times
        out.append((1 + more, lengths))
    return out


def _places(arrangements: list[tuple[int, list[int]]]) -> dict[str, np.ndarray]:
    """For each length and range of ranks: the first sequence and the offset in it."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in arrangements:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    rows.sort()
    names = ("length", "rank", "sequence", "offset")
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, 4).T.copy()))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length`` column.

    Sequences hold at most ``capacity`` tokens, without gaps from offset 0. ``pieces`` is read
    twice; pass a stored table. Lengths must be between 1 and ``capacity``. Columns named
    ``sequence_id`` or ``offset`` are replaced. An empty table stays empty.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))

    # Rank within a length: pieces of one length are dealt over groups, so that even a length that
    # most pieces have is numbered by many tasks; the sizes of earlier groups are added after.
    groups = max(1, sum(counts.values()) // ROWS_PER_RANK_GROUP)
    dealt = pieces.select(*names).withColumn(
        "_group", F.pmod(F.xxhash64(*[n for n in names if n != "length"]), F.lit(groups))
    )
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("length", "_group")
        .count()
        .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("length", "_group").orderBy(*[n for n in names if n != "length"])
    ranked = (
        dealt.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("_rank", F.col("_row") + F.col("_before"))
    )

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        table, length, rank = places.value, length.to_numpy(), rank.to_numpy()
        key = table["length"] * (1 << 48) + table["rank"]
        at = np.searchsorted(key, length * (1 << 48) + rank, "right") - 1
        sequence = table["sequence"][at] + rank - table["rank"][at]
        return pa.StructArray.from_arrays(
            [pa.array(sequence), pa.array(table["offset"][at])], ["sequence_id", "offset"]
        )

    return ranked.withColumn("_at", placed("length", "_rank")).select(*names, "_at.*")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The place of every piece of every document in sequences of CAPACITY tokens.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (checksum of the piece's
    ids), ``sequence_id`` and ``offset``. The ids themselves are in ``token_pieces``.
    """
    pieces = token_pieces(docs, tokenizer)
    checked = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack(stored(checked, "pieces"))


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` in training sequences, with the vocabulary in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
