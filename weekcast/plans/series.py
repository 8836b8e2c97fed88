"""Per-series statistics jobs over the usable rows of the weekly sell-out table.

A usable row has a six-digit period and a quantity that parses as a finite number; the others
are left out. A series is all usable rows of one region and product; ids compare exactly and a
null region is an ordinary key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import cleaning, enrich, filters, stats
from weekcast.plans.common import QTY_NUM_SQL, USABLE_SQL, WEEK_INT_SQL
from weekcast.sources.tables import read_table

CAP = 700000.0


def usable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Usable sell-out rows: ``regionid, product, yearweek, idx, qty`` with ``qty`` a double."""
    sales = read_table(spark, folder, "weekly_sellout")
    return cleaning.usable_sales(sales).select("regionid", "product", "yearweek", "idx", "qty")


def series_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and sample standard deviation of quantity per series."""
    return stats.series_stats(usable_rows(spark, folder)).select(
        "regionid", "product", "size", "average", "stddev")


def series_stats_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, the (size, average, stddev) entry repeated once per row."""
    return stats.series_stats_nested(usable_rows(spark, folder))


def attach_series_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row with its series' size, mean and sample standard deviation."""
    return stats.attach_series_stats(usable_rows(spark, folder)).select(
        "regionid", "product", "yearweek", "idx", "qty", "size", "average", "stddev")


def ratio_to_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row's quantity divided by its series mean."""
    return stats.ratio_to_mean(usable_rows(spark, folder)).select(
        "regionid", "product", "yearweek", "idx", "qty", "average", "ratio")


def series_position(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position in the series, ordered by period as an integer, quantity and id.

    Copies of a load (same id) are counted once before the shuffle and expanded afterwards.
    """
    rows = usable_rows(spark, folder).withColumn("_period", F.col("yearweek").cast("int"))
    ranked = stats.series_position_of_runs(rows, ["_period", "qty", "idx", "yearweek"])
    return ranked.select("regionid", "product", "yearweek", "idx", "qty", "position")


def collect_series(spark: SparkSession, folder: str) -> DataFrame:
    """One row per series with all its (yearweek, qty) records, sorted."""
    return stats.collect_series(usable_rows(spark, folder), ["yearweek", "qty"])


def capped_mean_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable row: original and capped quantity, and the series mean of the capped one."""
    rows = cleaning.cap_with_audit(usable_rows(spark, folder), "qty", CAP)
    return stats.attach_mean(rows, "new_qty", name="avg_new_qty").select(
        "regionid", "product", "yearweek", "org_qty", "new_qty", "avg_new_qty")


def named_series_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Product names attached, week 53 and above dropped, each series gathered into a list."""
    sales = read_table(spark, folder, "weekly_sellout")
    products = read_table(spark, folder, "product_master")
    rows = cleaning.usable_sales(sales).select("regionid", "product", "yearweek", "qty")
    rows = filters.drop_weeks_above(rows, 52)
    named = enrich.join_product(rows, products, "left")
    return stats.collect_series(named, ["yearweek", "qty", "product_name"])


# Reference SQL (DuckDB) ------------------------------------------------------------------------

USABLE_ROWS_SQL = f"""
SELECT regionid, product, yearweek, idx, {QTY_NUM_SQL} AS qty FROM weekly_sellout
WHERE {USABLE_SQL}
"""

SERIES_STATS_SQL = f"""
SELECT regionid, product, count(*) AS size, avg(qty) AS average, stddev_samp(qty) AS stddev
FROM ({USABLE_ROWS_SQL}) u GROUP BY regionid, product
"""

SERIES_STATS_NESTED_SQL = f"""
SELECT regionid, product,
       list_transform(range(size), lambda i: {{'size': size, 'average': average, 'stddev': stddev}})
         AS stats
FROM ({SERIES_STATS_SQL}) s
"""

ATTACH_SERIES_STATS_SQL = f"""
SELECT regionid, product, yearweek, idx, qty,
       count(*) OVER s AS size, avg(qty) OVER s AS average, stddev_samp(qty) OVER s AS stddev
FROM ({USABLE_ROWS_SQL}) u WINDOW s AS (PARTITION BY regionid, product)
"""

RATIO_TO_MEAN_SQL = f"""
SELECT regionid, product, yearweek, idx, qty, average,
       CASE WHEN average <> 0 THEN qty / average END AS ratio
FROM (SELECT *, avg(qty) OVER (PARTITION BY regionid, product) AS average
      FROM ({USABLE_ROWS_SQL}) u) t
"""

SERIES_POSITION_SQL = f"""
SELECT regionid, product, yearweek, idx, qty,
       CAST(row_number() OVER (PARTITION BY regionid, product
                               ORDER BY CAST(yearweek AS INTEGER), qty, idx) - 1 AS INTEGER)
         AS position
FROM ({USABLE_ROWS_SQL}) u
"""

COLLECT_SERIES_SQL = f"""
SELECT regionid, product,
       list({{'yearweek': yearweek, 'qty': qty}} ORDER BY yearweek, qty) AS records
FROM ({USABLE_ROWS_SQL}) u GROUP BY regionid, product
"""

CAPPED_MEAN_REPORT_SQL = f"""
SELECT regionid, product, yearweek, org_qty, new_qty,
       avg(new_qty) OVER (PARTITION BY regionid, product) AS avg_new_qty
FROM (SELECT *, qty AS org_qty, CASE WHEN qty > {CAP} THEN {CAP} ELSE qty END AS new_qty
      FROM ({USABLE_ROWS_SQL}) u) t
"""

NAMED_SERIES_LISTS_SQL = f"""
SELECT u.regionid, u.product,
       list({{'yearweek': u.yearweek, 'qty': u.qty, 'product_name': p.product_name}}
            ORDER BY u.yearweek, u.qty, p.product_name NULLS FIRST) AS records
FROM ({USABLE_ROWS_SQL}) u LEFT JOIN product_master p ON u.product = p.product_id
WHERE {WEEK_INT_SQL.replace('yearweek', 'u.yearweek')} <= 52
GROUP BY u.regionid, u.product
"""
