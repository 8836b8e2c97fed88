"""Enrichment of sales rows with product and region master data.

Masters are small next to sales, but nothing bounds them (the region master grows
with the business). Spark ships a master to every task where its bytes are below the session's
threshold; else the join is a shuffle join, where adaptive execution splits the partitions of very
popular keys. Master keys are not de-duplicated: a key listed twice matches twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_master(sales: DataFrame, master: DataFrame, sales_key: str, master_key: str,
                columns: Sequence[str], how: str = "left") -> DataFrame:
    """Adds ``columns`` of the master rows whose ``master_key`` equals ``sales_key`` exactly.

    ``how`` is ``inner`` (unmatched sales are dropped) or ``left`` (they keep nulls). Null keys
    never match.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    slim = master.select(F.col(master_key).alias("_mkey"), *[F.col(c) for c in columns])
    slim = slim.where(F.col("_mkey").isNotNull())
    return sales.join(slim, sales[sales_key] == slim["_mkey"], how).drop("_mkey")


def join_product(sales: DataFrame, products: DataFrame, how: str = "left",
                 sales_key: str = "product", master_key: str = "product_id",
                 name: str = "product_name") -> DataFrame:
    """Adds the product name (as stored) to every sales row."""
    return join_master(sales, products, sales_key, master_key, [name], how)


def join_region(sales: DataFrame, regions: DataFrame, how: str = "left",
                key: str = "regionid", name: str = "regionname") -> DataFrame:
    """Adds the region name to every sales row."""
    return join_master(sales, regions, key, key, [name], how)
