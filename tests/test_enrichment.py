"""Joins, validation, exports and pricing jobs against reference SQL and brute force."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from tests.runs import newest_run
from weekcast.operators import enrich, pricing
from weekcast.plans import enrichment as e
from weekcast.sources.tables import read_table


def test_inner_and_left_joins_differ(spark, odd):
    assert e.join_product_inner(spark, odd).count() < e.join_product_left(spark, odd).count()
    assert e.join_region_inner(spark, odd).count() < e.join_region_left(spark, odd).count()


def test_repeated_master_key_doubles_rows(spark):
    sales = spark.createDataFrame([("A",), ("B",), (None,)], "product string")
    master = spark.createDataFrame([("A", "a1"), ("A", "a2"), (None, "n")],
                                   "product_id string, product_name string")
    got = sorted(((r.product, r.product_name) for r in
                  enrich.join_product(sales, master, "left").collect()), key=repr)
    assert got == sorted([("A", "a1"), ("A", "a2"), ("B", None), (None, None)], key=repr)


def test_single_csv_is_one_file_with_header(spark, odd):
    rows = e.export_single_csv(spark, odd)
    assert rows.count() > 0
    parts = glob.glob(os.path.join(newest_run(spark, "export_single_csv"), "csv", "part-*"))
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == "regionid,regionname,ap1id,ap1name"


def test_csv_parts_round_trip(spark, odd):
    got = e.export_csv_parts(spark, odd).drop("loaded_at")
    cols = [c for c in e.SELLOUT_COLUMNS if c != "loaded_at"]
    con = duckdb.connect()
    want = con.execute(
        "SELECT " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) +
        f" FROM read_parquet('{os.path.join(odd, 'weekly_sellout.parquet')}')").fetchall()
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_enriched_export_writes_three_outputs(spark, odd):
    stored = e.export_enriched_sales(spark, odd)
    out = newest_run(spark, "export_enriched_sales")
    assert len(glob.glob(f"{out}/csv/part-*")) == 1
    lines = spark.read.text(f"{out}/text").count()
    assert lines == stored.count() == spark.read.option("header", True).csv(f"{out}/csv").count()
    assert stored.columns == ["REGIONID", "PRODUCT", "YEARWEEK", "QTY", "REGIONNAME"]
    assert spark.read.table(e.ENRICHED_TABLE).count() == lines


def test_reconcile_example(spark):
    df = spark.createDataFrame([("G", "a", 15.125222), ("G", "b", 15.147218), ("G", "c", 69.72756)],
                               "g string, m string, v double")
    out = {r.m: (r.rounded, r.final) for r in pricing.reconcile_shares(df, ["g"], "m", "v").collect()}
    assert out == {"a": (15.13, 15.12), "b": (15.15, 15.15), "c": (69.73, 69.73)}


def test_rounding_halves_go_up(spark):
    from weekcast.functions import round_half_up_units
    df = spark.createDataFrame([(-2.5,), (1.005,)], "v double")
    got = [r.u for r in df.select(round_half_up_units(F.col("v"), 0).alias("u")).collect()]
    assert got[0] == -2
    assert [r.u for r in df.select(round_half_up_units(F.col("v"), 2).alias("u")).collect()][1] == 100


def test_price_list_example(spark):
    prices = [8000, 9000, 11000, 10000, 8500, 1200, 8000, 9000, 9500, 11000]
    df = spark.createDataFrame([("P", i, float(p)) for i, p in enumerate(prices)],
                               "product_id string, quote_id long, price double")
    got = pricing.revise_price_lists(df, "product_id", "quote_id", "price", [9000.0], 0,
                                     100000.0).first().prices
    assert got == [100000, 11000, 11000, 10000, 9500, 9000, 9000, 9000, 8500, 8000]
    prof = pricing.price_profile(df, ["product_id"], "price").first()
    assert (prof.n_prices, prof.min_price, prof.max_price) == (10, 1200, 11000)


def test_tags_example(spark):
    df = spark.createDataFrame([("P", "IT;SERVICE;FINANCE;"), ("Q", ""), ("R", None), ("S", ";")],
                               "product_id string, tags string")
    got = [(r.product_id, r.pos, r.tag, r.n_chars, r.joined)
           for r in pricing.split_tags(df, "tags", ["product_id"]).collect()]
    assert got == [("P", 0, "IT", 19, "ITSERVICEFINANCE"), ("P", 1, "SERVICE", 19, "ITSERVICEFINANCE"),
                   ("P", 2, "FINANCE", 19, "ITSERVICEFINANCE")]


def test_discount_example(spark):
    df = spark.createDataFrame([(float(p),) for p in [1000, 1200, 1300, 1500, 10000]], "price double")
    got = [r.net_price for r in pricing.apply_discount(df, "price", 0.2).collect()]
    assert got == [800, 960, 1040, 1200, 8000]


def test_doubles_print_plainly(spark):
    from weekcast.functions import double_text

    values = [2620.0, 0.05, 1e7, 7784980.0, -12345678.5, 0.1 + 0.2, 1e-5, 123.0, 1e25, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(double_text(F.col("v")).alias("t")).collect()]
    assert got == ["2620.0", "0.05", "10000000.0", "7784980.0", "-12345678.5",
                   "0.30000000000000004", "0.00001", "123.0", "1.0E25", None]


def test_jdbc_copy_onto_itself_is_refused_before_connecting(spark):
    from weekcast.sources.jdbc import copy_jdbc_table

    # The URL is made up for the test; the refusal must come before any connection attempt.
    url = "jdbc:made-up://nowhere/db"
    with pytest.raises(ValueError):
        copy_jdbc_table(spark, url, "sales.SELLOUT", url, " sales.sellout ", {"user": "x"})


def test_publish_refuses_managed_tables(spark):
    from weekcast.sources.catalog import publish_table

    spark.sql("DROP TABLE IF EXISTS managed_probe")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable("managed_probe")
    with pytest.raises(ValueError):
        publish_table(spark, "managed_probe", "/unused")
    assert spark.read.table("managed_probe").count() == 1
    spark.sql("DROP TABLE managed_probe")


def test_validated_rows_are_written_without_a_sort(spark, small, scratch, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def recorded(self, path, *args, **options):
        seen.append(spark.conf.get(setting))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = spark.conf.get(setting)
    sales = read_table(spark, small, "weekly_sellout")
    assert e.build_validated_sales(spark, sales, scratch).count() == sales.count()
    assert seen == ["2"]  # a file open for either status
    assert spark.conf.get(setting) == before
