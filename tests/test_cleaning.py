"""Cleaning steps on rows made up for the test."""

from __future__ import annotations

from weekcast.operators import cleaning


def test_usable_sales_match_each_quantity_once_in_the_filter(spark):
    texts = ["5", " 2.5\t", "1e999", "-1e999", "NaN", "", None, "1,000"]
    rows = spark.createDataFrame([("201801", t) for t in texts], "yearweek string, qty string").repartition(2)
    usable = cleaning.usable_sales(rows)
    assert sorted(r.qty for r in usable.collect()) == [2.5, 5.0]
    plan = usable._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert [line.count("regexp_extract") for line in plan if "Filter" in line] == [1]
