"""Rendering of conversations once from every participant's side.

For each speaker there is a view of the whole dialogue in which that speaker is the assistant and
all others are users under their own names. Only what the assistant says is learnt from; the mask
marks it. A view comes as one row per message, so no conversation, however long, has to fit into
one task; the rendered dialogue is the messages in the order of ``turn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unnamed"
END = "<|end|>\n"


def perspectives(conversations: DataFrame, speaker: str = "role") -> DataFrame:
    """One row per view and message.

    Columns: ``conv_id``, ``assistant`` (whose view it is), ``turn``, ``speaker``, ``header``,
    ``body`` and ``learn``. A message reads header followed by body; the loss counts on the body,
    with its end mark, where ``learn`` is true. System messages stay system messages in every view
    and have no view of their own, so a conversation of system messages alone has no rows. A null
    speaker is called ``unnamed``, a null text is empty, a null ``conv_id`` counts as one
    conversation, and repeated rows stay repeated. Marks such as ``<|end|>`` inside a text are
    opened with a space, so that no message can pose as another.
    """
    plain = lambda column: F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|", "< |")
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
        F.concat(plain(F.col("text")), F.lit(END)).alias("body"),
    )
    views = (
        turns.where(F.col("speaker") != SYSTEM)
        .select(F.col("conv_id").alias("view_id"), F.col("speaker").alias("assistant"))
        .distinct()
    )
    own = F.col("speaker") == F.col("assistant")
    header = (
        F.when(F.col("speaker") == SYSTEM, F.lit("<|system|>\n"))
        .when(own, F.lit("<|assistant|>\n"))
        .otherwise(F.concat(F.lit("<|user|> "), plain(F.col("speaker")), F.lit("\n")))
    )
    return turns.join(views, F.col("conv_id").eqNullSafe(F.col("view_id"))).select(
        "conv_id", "assistant", "turn", "speaker", header.alias("header"), "body", own.alias("learn")
    )


def conversation_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the side of each of its speakers."""
    return perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
