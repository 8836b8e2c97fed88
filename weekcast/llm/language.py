"""Language identification by compression.

A text compresses best with a dictionary of its own language. One zstandard dictionary of raw
sample text is kept per language; a text is compressed with each, and the language whose
dictionary gives the fewest bytes wins. Where two come out almost equal, the text is rejected; that
happens with texts of a few words, which hardly compress at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import crc32_remainder

DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCS = 400
MOST_OF_A_DOC = 2000
CHUNK_BYTES = 8000
LEVEL = 6
LEAST_MARGIN = 0.004
UNKNOWN = "und"


def language_samples(
    docs: DataFrame, bytes_each: int = DICTIONARY_BYTES, most_of_a_doc: int = MOST_OF_A_DOC
) -> dict[str, bytes]:
    """Raw dictionary text per non-null value of ``lang``: at most ``bytes_each`` bytes.

    Languages with more documents come first, which decides between equal sizes.

    The text comes from at most SAMPLE_DOCS documents of a language, those with the smallest hash
    of their text, and no more than ``most_of_a_doc`` characters from the middle of each, so that one
    long document cannot fill a dictionary. Only this bounded sample reaches the driver.
    """
    middle = F.greatest(F.lit(1), (F.length("text") / 2 - most_of_a_doc // 2).cast("int"))
    ranked = (
        docs.where("lang is not null and text rlike '\\\\p{L}'")
        .select("lang", F.xxhash64("text").alias("h"), F.substring("text", middle, F.lit(most_of_a_doc)).alias("part"))
        .groupBy("lang", F.pmod("h", F.lit(SAMPLE_DOCS)).alias("slot"))
        .agg(F.min(F.struct("h", "part")).alias("first"), F.count("*").alias("n"))
        .orderBy("slot")
        .collect()
    )
    size, parts = Counter(), defaultdict(list)
    for row in ranked:
        size[row["lang"]] += row["n"]
        parts[row["lang"]].append(row["first"]["part"].lower())
    order = sorted(size, key=lambda name: (-size[name], name))
    return {name: "\n".join(parts[name]).encode()[:bytes_each] for name in order}


def compressors(samples: dict[str, bytes]) -> list:
    """One zstandard compressor per language, in the order of ``samples``."""
    import zstandard

    out = []
    for sample in samples.values():
        words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        out.append(
            zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False, write_checksum=False
            )
        )
    return out


def compressed_sizes(texts: list[str], by_language: list) -> np.ndarray:
    """Bytes of each text (rows) under each compressor (columns), chunk by chunk."""
    out = np.zeros((len(texts), len(by_language)), np.int64)
    for i, text in enumerate(texts):
        data = text.lower().encode()
        for start in range(0, len(data), CHUNK_BYTES):
            chunk = data[start : start + CHUNK_BYTES]
            out[i] += [len(c.compress(chunk)) for c in by_language]
    return out


def _margins(sizes: np.ndarray) -> np.ndarray:
    """How much larger the second-best size is than the best, in parts of the best."""
    if sizes.shape[1] == 1:
        return np.ones(len(sizes))
    best, second = np.partition(sizes, 1, axis=1)[:, :2].T
    return second / np.maximum(best, 1) - 1


def identify_language(
    docs: DataFrame, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every document.

    ``score`` is between 0 and 1 and grows with the relative distance of the second-best
    language. ``rejected`` is true where that distance is below ``least_margin``, and for a null
    text or one without any letter, which have ``und`` as language and score 0. With one known
    language, every text with letters has it and score 1; without any, texts with letters are ``und`` with
    score 0 too, but not rejected. Columns of these names are replaced.
    """
    if not samples:
        letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "rejected": ~letters})
    names = np.array(list(samples))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_language = compressors(samples)
        for texts in batches:
            texts = texts.fill_null("")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
            sizes = compressed_sizes(texts.to_pylist(), by_language)
            margin = _margins(sizes)
            found = np.where(letters, names[sizes.argmin(axis=1)], UNKNOWN)
            score = np.where(letters, 1 - 0.5 * np.exp(-40 * margin), 0.0)
            rejected = ~letters | (margin < least_margin)
            yield pa.StructArray.from_arrays(
                [pa.array(found.tolist(), pa.string()), pa.array(score), pa.array(rejected)],
                ["lang_pred", "score", "rejected"],
            )

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(*rest, identify("text").alias("_found")).select(*rest, "_found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from the three quarters not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("held_out", crc32_remainder("doc_id", 4) == 2)
    samples = language_samples(docs.where("not held_out"))
    found = identify_language(docs.select("doc_id", "held_out", "text"), samples)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
