"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two whole-number columns. In each round every node points its larger neighbours,
    then itself and its smaller neighbours, at the smallest node among them. The number of rounds
    grows with the logarithm of the longest chain. Minima are taken before rows are shuffled, so a
    node with very many links is no burden to one task. Nodes without a link to another have no row.
    """
    a, b = links.columns
    larger, smaller = F.greatest(a, b).alias("node"), F.least(a, b).alias("to")
    edges = stored(links.where(F.col(a) != F.col(b)).select(larger, smaller).distinct(), "links")
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        edges = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = edges.where("node != to").distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        down = edges.join(least, "node")
        edges = (
            down.where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(least.select("node", "least"))
            .distinct()
        )
        edges = stored(edges, "links")
    return edges.select("node", F.col("to").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    mark = F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), mark).first())
