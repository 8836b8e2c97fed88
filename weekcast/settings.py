"""Where jobs keep their output tables and checkpoints.

Jobs that write tables (quarantines, index tables, stream state) need a folder that every
executor can reach. A cluster names one in ``spark.checkpoint.dir``; the jobs put their tables
under it, one sub-folder per job. A session without that setting uses its warehouse folder, which
executors share as well.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints, read from the session."""
    folder = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """Folder of one job's output tables, below the shared folder."""
    return "/".join([shared_folder(spark), "weekcast", job, *parts])


def run_folder(spark: SparkSession, job: str, *parts: str) -> str:
    """A new folder for the tables of one run of a job, below the job's own folder.

    A later run, on the same input or another, leaves the results of earlier ones readable. Names
    sort by time, so the newest run comes last.
    """
    return job_folder(spark, job, f"{time.time_ns()}-{uuid.uuid4().hex[:8]}", *parts)


def source_tag(*paths: str) -> str:
    """Short stable tag of the input paths.

    Stream jobs keep their state per input, so that a restart on the same input resumes
    and a run on other input starts afresh instead of mixing the two.
    """
    digest = hashlib.sha1("\n".join(paths).encode("utf-8")).hexdigest()
    return digest[:12]
