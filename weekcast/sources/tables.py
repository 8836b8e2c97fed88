"""Declared schemas of the sell-out tables and their Parquet reader.

Reading with a declared schema (instead of whatever the files carry) fixes column types up front,
so a stray type change in a load fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


WEEKLY_SELLOUT = _schema(
    ("regionid", S), ("productgroup", S), ("product", S), ("item", S), ("yearweek", S),
    ("year", S), ("week", S), ("qty", S), ("target", D), ("idx", L),
    ("loaded_at", T.TimestampType()),
)

PROMO_WEEKLY = _schema(
    ("regionid", S), ("productgroup", S), ("product", S), ("item", S), ("yearweek", S),
    ("year", S), ("week", S), ("qty", D), ("holiday", S), ("hclus", I), ("promotion", S),
    ("pro_percent", D),
)

PRODUCT_MASTER = _schema(
    ("product_id", S), ("product_name", S), ("productgroup", S), ("tags", S), ("list_price", D),
)

REGION_MASTER = _schema(("regionid", S), ("regionname", S), ("ap1id", S), ("ap1name", S))

PRICE_QUOTES = _schema(
    ("quote_id", L), ("product_id", S), ("regionid", S), ("yearweek", S), ("channel", S),
    ("price", D), ("discount_rate", D),
)

UPLOAD_LINES = _schema(("file_name", S), ("line_no", I), ("line", S))

SCHEMAS: dict[str, T.StructType] = {
    "weekly_sellout": WEEKLY_SELLOUT,
    "promo_weekly": PROMO_WEEKLY,
    "product_master": PRODUCT_MASTER,
    "region_master": REGION_MASTER,
    "price_quotes": PRICE_QUOTES,
    "upload_lines": UPLOAD_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
