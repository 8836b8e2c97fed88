"""Where jobs keep their tables."""

from __future__ import annotations

from weekcast.settings import job_folder, shared_folder, source_tag


def test_job_folders_sit_below_the_shared_folder(spark):
    base = shared_folder(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert job_folder(spark, "index", "table") == f"{base}/weekcast/index/table"
    assert spark.sparkContext.getCheckpointDir() is not None


def test_source_tags_are_stable_and_distinct():
    assert source_tag("/data/a") == source_tag("/data/a")
    assert source_tag("/data/a") != source_tag("/data/b")
    assert len(source_tag("/data/a")) == 12
