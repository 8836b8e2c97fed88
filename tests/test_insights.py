"""Jobs over the latest loads against reference SQL, and their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekcast.operators import comparisons, weeks
from weekcast.plans import insights

JOBS = ["correct_abnormal_weeks", "complete_weeks", "like_for_like_growth", "price_elasticity", "late_sales_curve", "unlisted_ids"]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, request, job, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(insights, job)(spark, path), path, getattr(insights, f"{job.upper()}_SQL"), rel_tol=1e-7)


def test_scaling_a_series_keeps_its_abnormal_weeks(spark):
    rows = [("r", "p", f"2016{w:02d}", 5000.0 if w == 20 else 10.0 + w % 5) for w in range(1, 41)]
    made = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    for factor in (1, 8):
        found = weeks.correct_abnormal(made.withColumn("qty", F.col("qty") * factor)).where("abnormal").collect()
        assert [(r["yearweek"], r["clean_qty"]) for r in found] == [("201620", 12.0 * factor)]


def test_missing_weeks_lie_on_a_line_across_the_year(spark):
    rows = [("r", "p", "201651", 10.0), ("r", "p", "201703", 50.0), ("r", "q", "201703", 1.0)]
    made = spark.createDataFrame(rows, "regionid string, product string, yearweek string, qty double")
    found = sorted(tuple(r) for r in weeks.complete_weeks(made).collect())
    assert [r[2] for r in found] == ["201651", "201652", "201701", "201702", "201703", "201703"]
    assert [r[3] for r in found] == [10.0, 20.0, 30.0, 40.0, 50.0, 1.0]
    assert [r[4] for r in found] == [False, True, True, True, False, False]


def test_doubling_prices_changes_no_elasticity(spark):
    keys = [(r, "p", f"2016{w:02d}") for r in "ab" for w in range(1, 9)]
    price = lambda r, w: (3.0 if r == "a" else 9.0) * (1 + int(w[4:]) % 4 / 10)
    sold = [(*k, 100 * price(k[0], k[2]) ** -2) for k in keys]
    prices = spark.createDataFrame([(*k, price(k[0], k[2])) for k in keys], "regionid string, product string, yearweek string, net double")
    made = spark.createDataFrame(sold, "regionid string, product string, yearweek string, qty double")
    for factor in (1, 2):
        row = comparisons.price_elasticity(made, prices.withColumn("net", F.col("net") * factor)).first()
        assert (row["n_series"], row["n_weeks"]) == (2, 16) and math.isclose(row["elasticity"], -2.0, rel_tol=1e-9)
