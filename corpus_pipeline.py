"""Preparation of a document corpus for training, as stages that each write their result.

Every stage takes the session, the documents that the stage before kept, and the folder of the
tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm import benchmarks, language, near_duplicates, packing, repeated_passages
from weekcast.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told."""
    samples = language.language_samples(docs)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    return language.identify_language(whole, samples).where("not rejected").select("doc.*")


def keyed(docs: DataFrame, once: bool = False) -> DataFrame:
    """Every document as a struct ``doc``, its ``text``, and ``row``, a whole number that rises with ``doc_id``.

    The number is the ``doc_id`` itself where every document has one of its own. Otherwise the documents are
    sorted, those without an id first, numbered, and stored so that each keeps its number. With ``once``, equal
    documents are one.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return rows.withColumn("row", F.col("doc.doc_id").cast("long"))
    rows = rows.distinct() if once else rows
    placed = rows.withColumns({"content": F.xxhash64("doc"), "place": F.monotonically_increasing_id()})
    in_order = placed.orderBy("doc.doc_id", "content", "place").select("doc", "text")
    return stored(in_order.withColumn("row", F.monotonically_increasing_id()), "rows")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates, the one with the smallest id.

    A document without an id comes before all that have one. Texts that share an id are documents
    of their own.
    """
    rows = keyed(docs, once=True)
    found = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"))
    kept = found.where("kept").select(F.col("doc_id").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").select("doc.*")


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing stays are dropped.

    Documents without such a passage keep their text as it is. A document without an id comes
    before all that have one. Rows that share an id are documents of their own, one before the other.
    """
    rows = keyed(docs)
    cut = repeated_passages.remove_repeated_passages(rows.select(F.col("row").alias("doc_id"), "text"))
    cut = cut.where("n_removed > 0").select(F.col("doc_id").alias("row"), F.col("text").alias("cut"))
    edited = rows.join(cut, "row", "left").where("cut is null or cut != ''")
    text = F.coalesce("cut", "text")
    changed = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return edited.select(changed.alias("doc")).select("doc.*").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return benchmarks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, tokenizer)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", first_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
