"""Where the jobs of a test session left their tables."""

from __future__ import annotations

import os

from weekcast.settings import job_folder


def newest_run(spark, job):
    """Folder of the latest run of a job."""
    folder = job_folder(spark, job)
    return os.path.join(folder, max(os.listdir(folder)))
