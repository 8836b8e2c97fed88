"""Labelled documents to learn from, chosen without moving texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: More documents are looked at than wanted, because copies of one text count once.
SPARE = 1.25


def chosen_documents(docs: DataFrame, labels: DataFrame, label: str, most: dict[int | None, int]) -> DataFrame:
    """``label``, ``rank``, ``text_hash`` and ``text`` of a bounded number of labelled documents.

    ``most`` says how many documents of each label are wanted, or of all labels together under None. The ids come
    from ``labels`` alone, those with the smallest hash first (``rank``). They are few, so every machine holds them
    and picks their texts while it reads ``docs``. Rows without a text or a label are left out. Drop repeated texts
    with :func:`once_each`.
    """
    known = labels.where(F.col(label).isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("rank"))
    some = None
    for value, count in most.items():
        part = known if value is None else known.where(F.col("label") == value)
        part = part.orderBy("rank").limit(int(count * SPARE))
        some = part if some is None else some.union(part)
    texts = docs.where(F.length("text") > 0).select("doc_id", "text")
    found = texts.join(F.broadcast(some), "doc_id")
    return found.select("label", "rank", F.xxhash64("text").alias("text_hash"), "text")


def once_each(rows: list, most: dict[int | None, int]) -> list:
    """The first rows of :func:`chosen_documents` by rank, one per text and as many as wanted."""
    left, seen, out = dict(most), set(), []
    for row in sorted(rows, key=lambda r: (r["rank"], r["text_hash"], r["label"])):
        value = row["label"] if row["label"] in left else None
        if row["text_hash"] not in seen and left.get(value, 0) > 0:
            seen.add(row["text_hash"])
            left[value] -= 1
            out.append(row)
    return out
