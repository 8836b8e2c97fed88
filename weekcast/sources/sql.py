"""SQL over DataFrames bound to one statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Runs ``sql`` in which ``{name}`` stands for the DataFrame passed as keyword ``name``.

    The tables are bound to this one statement rather than registered as session-wide temporary
    views, so concurrent jobs on one session cannot see each other's names.
    """
    return spark.sql(sql, **tables)
