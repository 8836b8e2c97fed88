"""Cleaning, filter and reshape jobs against reference SQL, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekcast.functions import parse_label, parse_number
from weekcast.operators import cleaning, filters, reshape
from weekcast.plans import extracts as x

CASES = [
    (x.project_working_layout, x.PROJECT_WORKING_LAYOUT_SQL),
    (x.cast_measures, x.CAST_MEASURES_SQL),
    (x.uplift_qty, x.UPLIFT_QTY_SQL),
    (x.encode_promo_flags, x.ENCODE_PROMO_FLAGS_SQL),
    (x.cap_qty, x.CAP_QTY_SQL),
    (x.cap_qty_audit, x.CAP_QTY_AUDIT_SQL),
    (x.conform_sales_schema, x.CONFORM_SALES_SCHEMA_SQL),
    (x.export_column_names, x.EXPORT_COLUMN_NAMES_SQL),
    (x.valid_period_rows, x.VALID_PERIOD_ROWS_SQL),
    (x.drop_abnormal_weeks, x.DROP_ABNORMAL_WEEKS_SQL),
    (x.exclude_weeks, x.EXCLUDE_WEEKS_SQL),
    (x.sales_from_year, x.SALES_FROM_YEAR_SQL),
    (x.filter_products, x.FILTER_PRODUCTS_SQL),
    (x.segment_slice, x.SEGMENT_SLICE_SQL),
    (x.period_range_slice, x.PERIOD_RANGE_SLICE_SQL),
    (x.lookback_years, x.LOOKBACK_YEARS_SQL),
    (x.product_extract_named, x.PRODUCT_EXTRACT_NAMED_SQL),
    (x.uplift_extract, x.UPLIFT_EXTRACT_SQL),
    (x.stack_measures, x.STACK_MEASURES_SQL),
    (x.build_series_key, x.BUILD_SERIES_KEY_SQL),
    (x.split_series_key, x.SPLIT_SERIES_KEY_SQL),
    (x.split_yearweek, x.SPLIT_YEARWEEK_SQL),
    (x.normalize_periods, x.NORMALIZE_PERIODS_SQL),
]

ORDERED = [
    (x.sort_by_period, x.SORT_BY_PERIOD_SQL),
    (x.first_rows, x.FIRST_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_results(spark, small, odd, job, sql):
    for folder in (small, odd):
        assert assert_same_rows(job(spark, folder), folder, sql, ordered=True) > 0


def test_filters_keep_and_drop(spark, odd):
    total = x._sales(spark, odd).count()
    for job in (x.valid_period_rows, x.drop_abnormal_weeks, x.exclude_weeks, x.sales_from_year,
                x.filter_products, x.period_range_slice):
        kept = job(spark, odd).count()
        assert 0 < kept < total, job.__name__


def test_number_parsing(spark):
    texts = [" 90 ", "1,200", "N/A", "#VALUE!", "-3.5", "", None, "12O", "1e3", "NaN", "-", "\t7\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_number(F.col("t")).alias("v")).collect()]
    assert got == [90.0, None, None, None, -3.5, None, None, None, 1000.0, None, None, 7.0]


def test_period_checks(spark):
    df = spark.createDataFrame([(w, "1") for w in ["201601", "20161", "2016011", "ABCDEF"]],
                               "yearweek string, qty string")
    assert [r.yearweek for r in filters.valid_period_rows(df).collect()] == ["201601", "ABCDEF"]
    weeks = spark.createDataFrame([(w, "1") for w in ["201500", "201552", "201553"]],
                                  "yearweek string, qty string")
    assert [r.yearweek for r in filters.drop_weeks_above(weeks).collect()] == ["201500", "201552"]
    reasons = cleaning.check_sales(spark.createDataFrame(
        [("2016-W05", "1"), ("201605", "x"), ("201653", "1"), ("201600", " 2 ")],
        "yearweek string, qty string")).collect()
    assert [r.reason for r in reasons] == ["bad_period", "bad_qty", "week_53", None]


def test_label_forms(spark):
    labels = ["2017;34", "201801W", "2016-W05", "20165", "201612", "201600", "2016;5",
              " 201702 ", "2016-W5", "201654", None]
    df = spark.createDataFrame([(t,) for t in labels], "label string")
    p = parse_label(F.col("label"))
    got = [(r.c, r.v) for r in df.select(p["canonical"].alias("c"), p["valid"].alias("v")).collect()]
    assert got == [("201734", True), ("201801", True), ("201605", True), ("201605", True),
                   ("201612", True), (None, False), ("201605", True), ("201702", True),
                   (None, False), (None, False), (None, False)]


def test_flags_caps_and_schema(spark):
    df = spark.createDataFrame([("Y", -5.0), ("y", 700000.0), ("N", 700001.0), (None, None)],
                               "f string, v double")
    coded = cleaning.encode_flags(df, {"f": "code"})
    assert [r.code for r in coded.collect()] == [1, 0, 0, 0]
    capped = cleaning.cap_values(df, "v", 700000)
    assert [r.v for r in capped.collect()] == [-5.0, 700000.0, 700000.0, None]
    with pytest.raises(ValueError):
        cleaning.conform_schema(df, x.PROMO_LAYOUT)


def test_split_key_corrupts_ids_with_separator(spark):
    df = spark.createDataFrame([("A00_0046", "P1"), ("A1", "P2"), (None, "P3")],
                               "regionid string, product string")
    keyed = reshape.build_series_key(df, ["regionid", "product"])
    parts = reshape.split_series_key(keyed, ["r", "p"]).collect()
    assert [(r.keycol, r.r, r.p) for r in parts] == [
        ("A00_0046_P1", "A00", "0046"), ("A1_P2", "A1", "P2"), (None, None, None)]


def test_query_tables_binds_dataframes(spark, small):
    from weekcast.sources.sql import query_tables
    from weekcast.sources.tables import read_table

    sales = read_table(spark, small, "weekly_sellout")
    regions = read_table(spark, small, "region_master")
    got = query_tables(spark, "SELECT count(*) AS n FROM {s} JOIN {r} USING (regionid)",
                       s=sales, r=regions).first().n
    assert got == sales.join(regions, "regionid").count()


def test_tags_keep_a_line_break_after_the_last_separator(spark):
    from weekcast.operators.pricing import split_tags

    made = spark.createDataFrame([("a", "IT;\n"), ("b", "IT;SERVICE;;")], "id string, tags string")
    found = sorted((r["id"], r["pos"], r["tag"]) for r in split_tags(made, "tags", ["id"]).collect())
    assert found == [("a", 0, "IT"), ("a", 1, "\n"), ("b", 0, "IT"), ("b", 1, "SERVICE")]
