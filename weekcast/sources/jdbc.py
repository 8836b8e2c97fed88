"""Database tables over JDBC.

Connection details (URL, user, password, driver) always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, num_partitions: int = 8,
              bounds: tuple[int, int] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Loads a whole table; with ``partition_column`` it reads in parallel slices of that column.

    Without ``bounds`` the minimum and maximum are asked of the database first (one small query
    that the database answers). Spark's slices are open-ended at both ends and the first one
    also takes nulls, so every row is read exactly once whatever the bounds.
    """
    props = dict(properties)
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        probe = (f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) bounds")
        row = spark.read.jdbc(url, probe, properties=props).first()
        lo, hi = (row[0], row[1]) if row is not None else (None, None)
        if lo is None:
            return spark.read.jdbc(url, table, properties=props)
        bounds = (int(lo), int(hi) + 1)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=bounds[0],
                           upperBound=bounds[1], numPartitions=num_partitions,
                           properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               mode: str = "overwrite", column_types: str | None = None,
               batch_size: int = 10000) -> None:
    """Writes ``df`` to a database table, replacing it by default.

    ``column_types`` (for example ``"regionid VARCHAR(32)"``) sets the column types of a table
    that Spark creates.
    """
    writer = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode=mode, properties=dict(properties))


def copy_jdbc_table(spark: SparkSession, url: str, source: str, target_url: str, target: str,
                    properties: Mapping[str, str],
                    target_properties: Mapping[str, str] | None = None,
                    partition_column: str | None = None,
                    csv_path: str | None = None) -> DataFrame:
    """Copies a database table to another table (and optionally to a CSV folder).

    Overwriting the table being read would leave it empty, so a copy onto itself is refused
    before anything is read. The source is read once: the target table is written from the
    source and the CSV folder from the written target.
    """
    if url == target_url and source.strip().lower() == target.strip().lower():
        raise ValueError(f"refusing to copy {source} onto itself")
    rows = read_jdbc(spark, url, source, properties, partition_column)
    write_jdbc(rows, target_url, target, target_properties or properties)
    copied = read_jdbc(spark, target_url, target, target_properties or properties)
    if csv_path:
        from weekcast.sources.files import write_csv

        write_csv(copied, csv_path)
    return copied
