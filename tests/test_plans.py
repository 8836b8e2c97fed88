"""Physical plan shapes: pushdown, pruning, partial aggregation, broadcast, shuffle counts."""

from __future__ import annotations

import pytest

from weekcast.plans import enrichment, extracts, seasonal, series

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_product_filter_is_pushed_into_the_scan(spark, small):
    text = formatted(extracts.filter_products(spark, small))
    assert "PushedFilters: [In(product" in text, text


def test_period_range_is_pushed_into_the_scan(spark, small):
    text = formatted(extracts.period_range_slice(spark, small))
    assert "GreaterThanOrEqual(yearweek,201501)" in text and "LessThanOrEqual(yearweek,201652)" in text


def test_series_stats_reads_only_needed_columns_and_aggregates_partially(spark, small):
    text = formatted(series.series_stats(spark, small))
    assert "ReadSchema: struct<regionid:string,product:string,yearweek:string,qty:string>" in text
    assert "partial_count" in text and "partial_stddev_samp" in text


def test_master_join_is_a_broadcast(spark, small):
    assert "BroadcastHashJoin" in plan_of(enrichment.join_product_left(spark, small))
    assert "BroadcastHashJoin" in plan_of(enrichment.join_region_inner(spark, small))


def test_large_master_is_not_broadcast(spark, small):
    from weekcast.operators import enrich
    from weekcast.sources.tables import read_table

    sales = read_table(spark, small, "weekly_sellout")
    products = read_table(spark, small, "product_master")
    joined = enrich.join_master(sales, products, "product", "product_id", ["product_name"], "left")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in joined._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_window_jobs_shuffle_series_once_after_combining_copies(spark, small):
    for job in (seasonal.seasonal_ratios, seasonal.moving_average):
        plan = plan_of(job(spark, small))
        assert plan.count("Exchange hashpartitioning") == 2, (job.__name__, plan)
        assert "partial_count" in plan, job.__name__


def test_series_position_counts_copies_once_for_both_its_branches(spark, small):
    positions = series.series_position(spark, small)
    positions.collect()
    final = plan_of(positions).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == final.count("partial_count") == 1, final
    assert final.count("ReusedExchange") == 1, final
