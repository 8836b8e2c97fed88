"""Tables of the Spark session catalog: overwrite, copy and read back.

A catalog table is named (``db.table``) and its files sit at a location the caller chooses, so a
job can publish a result under a stable name. With Spark's default in-memory catalog the names
are visible only to the application that created them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.sources.files import write_csv


def _canonical(spark: SparkSession, name: str) -> str:
    parts = [p.strip().strip("`").lower() for p in name.split(".")]
    if len(parts) == 1:
        parts.insert(0, spark.catalog.currentDatabase().lower())
    return ".".join(parts)


def overwrite_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replaces catalog table ``name`` (stored as Parquet at ``path``) with ``df``; returns it."""
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.read.table(name)


def publish_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Points catalog table ``name`` at the Parquet files already stored at ``path``.

    Replaces an external table of that name (dropping it leaves its files alone); no data is
    copied, so publishing a large stored result costs only a catalog update. A managed table of
    that name is refused, because dropping it would delete files this job did not write.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.read.table(name)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_place(spark: SparkSession, a: str, b: str) -> bool:
    """Whether one folder is the other or lies inside it, once both are fully spelt out."""
    full = []
    for folder in (a, b):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        full.append(files.makeQualified(path).toString().rstrip("/") + "/")
    return full[0].startswith(full[1]) or full[1].startswith(full[0])


def copy_table(spark: SparkSession, source: str, target: str, target_path: str,
               csv_path: str | None = None) -> DataFrame:
    """Copies catalog table ``source`` to ``target`` and optionally to a CSV folder with header.

    Overwriting the table being read would destroy it, so a copy onto itself (names compared
    without regard to case, quoting or an omitted current database) or onto the folder of its files
    is refused before anything is read or written. The source is read once; the CSV folder is written from the stored
    target. Returns the target table.
    """
    if _canonical(spark, source) == _canonical(spark, target):
        raise ValueError(f"refusing to copy {source} onto itself")
    held = _location(spark, source)
    if held and any(_same_place(spark, held, p) for p in (target_path, csv_path) if p):
        raise ValueError(f"refusing to copy {source} onto its own files at {held}")
    copied = overwrite_table(spark.read.table(source), target, target_path)
    if csv_path:
        write_csv(copied, csv_path, header=True)
    return copied
