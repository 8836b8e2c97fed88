"""Intermediate tables in the folder that all machines share."""

from __future__ import annotations

import atexit
import gc
import uuid

from pyspark.sql import DataFrame

from weekcast import settings

_made: dict[int, tuple] = {}


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps read the files, so the loss of an executor does not
    repeat the work before them. The files go when the Python process ends, or with ``discard``.
    """
    spark = table.sparkSession
    folder = settings.job_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(folder)
    gc.collect()
    spark.sparkContext._jvm.System.gc()  # lets Spark delete shuffle files that no plan needs now
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    read = spark.read.schema(table.schema).parquet(folder)
    _made[id(read)] = (read, files, path)
    return read


def discard(*tables: DataFrame) -> None:
    """Delete the files of stored tables that nothing will read again."""
    for table in tables:
        _, files, path = _made.pop(id(table))
        files.delete(path, True)


@atexit.register
def _discard_all() -> None:
    for _, files, path in _made.values():
        try:
            files.delete(path, True)
        except Exception:  # the Java side has ended before; the cluster's clean-up takes the rest
            return
