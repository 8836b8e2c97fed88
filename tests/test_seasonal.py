"""Seasonal index family against reference SQL, plus the window edge cases."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from weekcast.plans import seasonal

CASES = [
    (seasonal.seasonality_index, seasonal.SEASONALITY_INDEX_SQL),
    (seasonal.seasonality_for_products, seasonal.SEASONALITY_FOR_PRODUCTS_SQL),
    (seasonal.seasonal_ratios, seasonal.SEASONAL_RATIOS_SQL),
    (seasonal.seasonality_index_annual, seasonal.SEASONALITY_INDEX_ANNUAL_SQL),
    (seasonal.moving_average, seasonal.MOVING_AVERAGE_SQL),
    (seasonal.moving_average_complete, seasonal.MOVING_AVERAGE_COMPLETE_SQL),
    (seasonal.moving_average_even_complete, seasonal.MOVING_AVERAGE_EVEN_COMPLETE_SQL),
    (seasonal.weekly_profile, seasonal.WEEKLY_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        n = assert_same_rows(job(spark, folder), folder, sql)
        assert n > 0


def _series(spark, values, region="R", product="P"):
    rows = [(region, product, f"2016{i + 1:02d}", float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")


def test_index_plan_combines_copies_then_shuffles_series_once(spark, small):
    df = seasonal.seasonality_index_annual(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One exchange after the map-side count of repeated rows, one on the series key that the
    # windows and the per-week aggregate share.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_index_job_reports_short_series(spark, small):
    from tests.oracle import duckdb_rows
    from tests.runs import newest_run

    seasonal.seasonality_index(spark, small)
    report = spark.read.parquet(newest_run(spark, "seasonality_index") + "/short_series")
    _, want = duckdb_rows(small, f"""
        SELECT regionid, product, count(*) FROM ({seasonal._SEASONAL_ROWS_SQL}) r
        GROUP BY 1, 2 HAVING count(*) < {seasonal.ORDER}""")
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(want, key=repr)
    quarantine = spark.read.parquet(newest_run(spark, "seasonality_index") + "/quarantine")
    assert quarantine.where("reason IS NULL").count() == 0 and quarantine.count() > 0
