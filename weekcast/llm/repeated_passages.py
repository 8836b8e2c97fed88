"""Removal of passages that occur earlier in the corpus.

A window is a number of consecutive words of one document. A word goes when some window over it has
the same words as a window that starts earlier, in a document with a smaller id or before it in the
same document.

Comparing all windows would mean a row per word. So each window first names its anchor, the
five-word sequence in it with the smallest hash. Equal windows have equal anchors, and neighbouring
windows mostly share one. Only windows whose anchor occurs more than once are compared themselves.
Within a batch of documents all but the first of equal windows are settled at once, so a passage
that a third of all documents hold reaches the shuffle as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weekcast.llm.storage import discard, stored
from weekcast.llm.text import Words, row_slices, sequence_hashes

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
SLICE_BYTES = 2 << 20
NO_ID = -(1 << 63)
PLACE = np.uint64((1 << 20) - 1)


def _least_of(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values."""
    reach = 1
    while reach < n:
        step = min(reach, n - reach)
        values = np.minimum(values[: len(values) - step], values[step:])
        reach += step
    return values


def anchor_runs(words: Words, window: int = WINDOW_WORDS) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor at one place: text, first word, number of windows, anchor.

    Of equal five-word sequences in a window the leftmost is the anchor. Its place is kept in the
    lowest bits of the values compared.
    """
    count = len(words.hashes) - window + 1
    if count < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sequences = sequence_hashes(words.hashes, ANCHOR_WORDS)
    marked = sequences & ~PLACE | np.arange(len(sequences), dtype=np.uint64) & PLACE
    least = (_least_of(marked, window - ANCHOR_WORDS + 1) & PLACE).astype(np.int64)
    place = np.arange(count)
    place += (least - place) & int(PLACE)
    owner = np.repeat(np.arange(len(words.limits) - 1), np.diff(words.limits))
    whole = np.flatnonzero(owner[:count] == owner[window - 1 :])
    place, owner = place[whole], owner[whole]
    new = np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1]))[: len(whole)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(whole)))
    start = whole[first] - words.limits[owner[first]]
    return owner[first], start, sizes, sequences[place[first]].view(np.int64)


def _anchors(docs: DataFrame) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in row_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(a, b - a)
                owner, start, sizes, anchor = anchor_runs(Words(part.column(1)))
                columns = [pa.array(anchor), part.column(0).take(pa.array(owner)), pa.array(start), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "start", "windows"])

    return docs.select("doc_id", "text").mapInArrow(runs, "anchor long, doc_id long, start long, windows long")


def _windows(docs: DataFrame) -> DataFrame:
    """Hash of every window in ``runs``; ``later`` where the batch has an equal one before it.

    A later window is settled, so its hash is left out.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, found = batch.column(0).to_numpy(), []
            for a, b in row_slices(batch.column(1), SLICE_BYTES):
                words, lists = Words(batch.column(1).slice(a, b - a)), batch.column(2).slice(a, b - a)
                runs = lists.flatten()
                owner = np.repeat(np.arange(b - a), lists.value_lengths().to_numpy())
                sizes, start = runs.field("windows").to_numpy(), runs.field("start").to_numpy()
                inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start, owner = np.repeat(start, sizes) + inside, np.repeat(owner, sizes)
                fits = start + WINDOW_WORDS <= np.diff(words.limits)[owner]  # not so for texts that share an id
                start, owner = start[fits], owner[fits]
                every = sequence_hashes(words.hashes, WINDOW_WORDS)
                found.append((every[words.limits[owner] + start].view(np.int64), names[a + owner], start))
            window, doc, start = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((start, doc, window))
            window, doc, start = window[order], doc[order], start[order]
            first = np.searchsorted(window, window)
            later = (doc != doc[first]) | (start != start[first])
            back = np.lexsort((start, doc))
            columns = [pa.array(window[back], mask=later[back]), *(pa.array(x[back]) for x in (doc, start, later))]
            for a in range(0, len(back), 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [c.slice(a, 1 << 20) for c in columns], ["window", "doc_id", "start", "later"]
                )

    return docs.select("doc_id", "text", "runs").mapInArrow(
        hashed, "window long, doc_id long, start long, later boolean"
    )


def _kept(text: str, gone) -> tuple[str, int, int]:
    words = Words(pa.array([text], pa.string()))
    count = len(words.hashes)
    if gone is None or not len(gone):
        drop = np.zeros(count, bool)
    else:
        change = np.zeros(count + 1, np.int64)
        gone = gone[gone + WINDOW_WORDS <= count]
        np.add.at(change, gone, 1)
        np.add.at(change, gone + WINDOW_WORDS, -1)
        drop = np.cumsum(change[:count]) > 0
    raw = words.raw.tobytes()
    kept = np.flatnonzero(~drop)
    return b" ".join([raw[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]).decode(), count, int(drop.sum())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` with the words that stay joined by single spaces, ``n_words``, ``n_removed``.

    A null text counts as one without words. Documents without a ``doc_id`` come before all others.
    Rows with the same id count as copies of one document: none is earlier than the other, and a
    place removed from one is removed from all.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    anchors = stored(_anchors(docs), "anchors")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    runs = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    texts = stored(docs.join(runs, "doc_id", "left"), "texts")
    discard(anchors)
    windows = stored(_windows(texts.where("runs is not null")), "windows")

    order = Window.partitionBy("window").orderBy("doc_id", "start")
    across = windows.where("not later").withColumn("place", F.rank().over(order)).where("place > 1")
    gone = across.select("doc_id", "start").union(windows.where("later").select("doc_id", "start"))
    gone = stored(gone.groupBy("doc_id").agg(F.collect_list("start").alias("gone")), "gone")
    discard(windows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            rows = [
                _kept(text or "", lists[i].values.to_numpy() if lists[i].is_valid else None)
                for i, text in enumerate(batch.column(1).to_pylist())
            ]
            kept, count, removed = zip(*rows)
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(count, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    touched = texts.where("runs is not null").join(gone, "doc_id", "left").select("doc_id", "text", "gone")
    rest = texts.where("runs is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("gone"))
    kept = touched.union(rest).mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")))


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier passage, a hash of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
