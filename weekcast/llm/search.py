"""Exact search for the vectors with the largest inner products.

Vectors are turned into small whole numbers and packed in blocks. Each block of queries meets each
block of candidates: dimension by dimension, the non-zero query values are multiplied with that
dimension's column of candidate values and added to a dense array of scores. The best of each block
pair are selected by partition and merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weekcast.llm.storage import stored

SCALE = 256
QUERY_ROWS = 256
CANDIDATE_ROWS = 4096
OWN = -(1 << 62)


def packed_vectors(vectors: DataFrame, rows: int, scale: int = SCALE) -> DataFrame:
    """Blocks of up to ``rows`` vectors: ``ids`` and ``codes`` (64-bit, one dimension after another).

    Each component is multiplied by ``scale`` and rounded down. Rows whose vector is null or has a
    null or non-finite component are left out, as are null ids; shorter vectors count as ending in
    zeros.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                lists = part.column(1)
                sizes = lists.value_lengths().to_numpy()
                codes = np.zeros((len(part), int(sizes.max())), np.int64)
                codes[np.arange(codes.shape[1]) < sizes[:, None]] = np.floor(
                    lists.flatten().to_numpy(False).astype(np.float64) * scale
                )
                yield pa.RecordBatch.from_pydict(
                    {"ids": [part.column(0).to_numpy().tobytes()], "codes": [codes.T.tobytes()]},
                    pa.schema([("ids", pa.binary()), ("codes", pa.binary())]),
                )

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return good.select("vec_id", "embedding").mapInArrow(packed, "ids binary, codes binary")


def block_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all queries (columns of the first) with all candidates (of the second)."""
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(len(queries), 1)
    kind = np.int32 if most < 1 << 31 else np.int64
    queries, candidates = queries.astype(kind), candidates.astype(kind)
    scores = np.zeros((queries.shape[1], candidates.shape[1]), kind)
    for values, postings in zip(queries, candidates):
        rows = np.flatnonzero(values)
        if len(rows) == len(values):
            scores += values[:, None] * postings
        else:
            scores[rows] += values[rows, None] * postings
    return scores.astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best rows of ``vectors`` for each row of ``queries``, never the query's own id.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and the whole-number ``score``. Equal scores
    go to the smaller id. A query gets fewer rows where fewer candidates exist.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_codes, ids, codes in zip(*(c.to_pylist() for c in batch.columns)):
                q_ids, ids = np.frombuffer(q_ids, np.int64), np.frombuffer(ids, np.int64)
                q_codes = np.frombuffer(q_codes, np.int64).reshape(-1, len(q_ids))
                scores = block_scores(q_codes, np.frombuffer(codes, np.int64).reshape(-1, len(ids)))
                scores[q_ids[:, None] == ids] = OWN
                keep = min(top, len(ids))
                floor = -np.partition(-scores, keep - 1, axis=1)[:, keep - 1 : keep]
                q, c = np.nonzero((scores >= floor) & (scores > OWN))
                order = np.lexsort((ids[c], -scores[q, c], q))
                q, c = q[order], c[order]
                first = np.arange(len(q)) - np.searchsorted(q, q) < top
                q, c = q[first], c[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[q]), pa.array(ids[c]), pa.array(scores[q, c])], ["query_id", "vec_id", "score"]
                )

    asked = packed_vectors(queries, QUERY_ROWS).toDF("query_ids", "query_codes")
    blocks = stored(packed_vectors(vectors, CANDIDATE_ROWS), "vectors")
    pairs = asked.crossJoin(blocks)  # blocks of a stated query set, not rows
    found = pairs.mapInArrow(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by id, among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
