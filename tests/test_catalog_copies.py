"""Copies of catalog tables never write over their source."""

import pytest

from weekcast.sources.catalog import copy_table, overwrite_table


def test_copy_to_another_name_on_the_same_files_is_refused(spark, scratch):
    overwrite_table(spark.range(5), "copy_source", f"{scratch}/source")
    for place in (f"{scratch}/source", f"file:{scratch}/source/", f"{scratch}/source/inner"):
        with pytest.raises(ValueError, match="own files"):
            copy_table(spark, "copy_source", "copy_target", place)
    assert spark.read.table("copy_source").count() == 5
    assert copy_table(spark, "copy_source", "copy_target", f"{scratch}/target").count() == 5
