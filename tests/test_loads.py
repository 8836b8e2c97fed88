"""Latest-load jobs against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from weekcast.plans import loads

CASES = [
    (loads.latest_loads, loads.LATEST_LOADS_SQL),
    (loads.seasonality_index_latest, loads.SEASONALITY_INDEX_LATEST_SQL),
    (loads.short_series_report, loads.SHORT_SERIES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_restated_keys_keep_one_row(spark, odd):
    latest = loads.latest_loads(spark, odd)
    assert latest.where("n_rows > 1").count() > 0
    known = latest.where("regionid is not null")
    assert known.count() == known.select(*loads.KEY).distinct().count()


def test_load_order_sorts_like_time_then_id(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    stamps = [dt.datetime(1960, 1, 1), dt.datetime(2017, 5, 1, 8), dt.datetime(2017, 5, 1, 8),
              dt.datetime(2099, 12, 31)]
    ids = [5, -3, 9223372036854775807, 0]
    df = spark.createDataFrame(list(zip(stamps, ids)), "t timestamp, i long")
    got = [(r.t, r.i) for r in df.orderBy(loads.load_order(F.col("t"), F.col("i"))).collect()]
    assert got == sorted(zip(stamps, ids))
