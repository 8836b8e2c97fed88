"""Management reports against reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from weekcast.plans import reports

CASES = [
    (reports.area_plan_report, reports.AREA_PLAN_REPORT_SQL),
    (reports.sellout_value, reports.SELLOUT_VALUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql) > 0


def test_report_takes_tables_and_statement_from_the_caller(spark, small):
    got = reports.area_plan_report(spark, small, ["product_master"],
                                   "SELECT count(*) AS n FROM {product_master}")
    assert got.first().n > 0


def test_valued_loads_are_read_once(spark, small):
    plan = reports.sellout_value(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [regionid") == 1
