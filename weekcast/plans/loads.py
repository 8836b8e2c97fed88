"""Restated loads: keep the latest quantity per region, product and week.

About one key in a hundred is loaded twice: a later row with a new load id and a corrected
quantity. The raw seasonal index counts both rows; these jobs keep only the latest load of each
key (latest ``loaded_at``, then highest ``idx``), so corrections replace the numbers they
correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions import cap_above, week_text
from weekcast.operators import cleaning, filters, runs
from weekcast.operators import seasonality as sz
from weekcast.plans.common import QTY_NUM_SQL, USABLE_SQL, WEEK_INT_SQL
from weekcast.plans.seasonal import CAP, INDEX_COLUMNS, MAX_WEEK, ORDER
from weekcast.sources.tables import read_table

KEY = ["regionid", "product", "yearweek"]


def load_order(loaded_at: Column, idx: Column) -> Column:
    """(loaded_at, idx) packed into one exact decimal that sorts the same way.

    Microseconds since the epoch times 10^20 plus the id shifted to be non-negative (below
    2^64 < 10^20) fit in 38 digits for any timestamp Spark can hold. One fixed-width ordering
    value lets ``max_by`` keep fixed-width buffers, so Spark aggregates with its hash aggregate
    (and combines on every task) instead of sorting all rows.
    """
    wide = "decimal(38,0)"
    micros = F.unix_micros(loaded_at).cast(wide)
    shifted = idx.cast(wide) + F.lit(str(2**63)).cast(wide)
    return micros * F.lit(str(10**20)).cast(wide) + shifted


def latest_load_rows(sales: DataFrame) -> DataFrame:
    """One row per usable (region, product, week): the quantity of its latest load.

    Loads without a region come from unknown, possibly different stores, so each of them stays.

    ``max_by`` is an ordinary aggregate, so each task keeps one candidate per key before the
    shuffle and a key loaded many times costs one row per task. ``n_rows`` counts the usable
    rows of the key, copies included.
    """
    rows = cleaning.usable_sales(sales).withColumn(
        "_order", load_order(F.col("loaded_at"), F.col("idx")))
    out = rows.groupBy(*KEY, F.when(F.col("regionid").isNull(), F.col("idx")).alias("_load")).agg(
        F.max_by("idx", "_order").alias("idx"),
        F.max_by("loaded_at", "_order").alias("loaded_at"),
        F.max_by("qty", "_order").alias("qty"),
        F.count(F.lit(1)).alias("n_rows"))
    return out.select(*KEY, "idx", "loaded_at", "qty", "n_rows")


def latest_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The latest usable load of every region, product and week, with its number of rows."""
    return latest_load_rows(read_table(spark, folder, "weekly_sellout"))


def seasonality_index_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index (order 17, cap 700000) over the latest load of each week only."""
    latest = latest_load_rows(read_table(spark, folder, "weekly_sellout"))
    rows = filters.drop_weeks_above(latest, MAX_WEEK).withColumns({
        "week": week_text(F.col("yearweek")), "volume": cap_above(F.col("qty"), CAP)})
    ratios = sz.compressed_ratios(rows, ORDER)
    return sz.seasonal_index(ratios, weight=runs.WEIGHT).select(*INDEX_COLUMNS)


def short_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Series with fewer usable rows (weeks up to 52) than one 17-row window, with their size."""
    rows = sz.seasonal_input(read_table(spark, folder, "weekly_sellout"), CAP, MAX_WEEK)
    return sz.short_series(rows, ORDER).select("regionid", "product", "n_rows")


# Reference SQL (DuckDB) ------------------------------------------------------------------------

_LOAD_SQL = "CASE WHEN regionid IS NULL THEN idx END"

LATEST_LOADS_SQL = f"""
SELECT regionid, product, yearweek, idx, loaded_at, qty, n_rows FROM (
  SELECT regionid, product, yearweek, idx, loaded_at, {QTY_NUM_SQL} AS qty,
         count(*) OVER k AS n_rows,
         row_number() OVER (PARTITION BY regionid, product, yearweek, {_LOAD_SQL}
                            ORDER BY loaded_at DESC, idx DESC) AS rn
  FROM weekly_sellout WHERE {USABLE_SQL}
  WINDOW k AS (PARTITION BY regionid, product, yearweek, {_LOAD_SQL})
) t WHERE rn = 1
"""

SEASONALITY_INDEX_LATEST_SQL = f"""
WITH latest AS ({LATEST_LOADS_SQL}),
r AS (
  SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week,
         CASE WHEN qty > {CAP} THEN {CAP} ELSE qty END AS volume
  FROM latest WHERE {WEEK_INT_SQL} <= {MAX_WEEK}
),
m AS (
  SELECT *, avg(volume) OVER (PARTITION BY regionid, product ORDER BY yearweek, volume
                              ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS ma,
         count(*) OVER (PARTITION BY regionid, product) AS n
  FROM r
)
SELECT regionid, product, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma,
       avg(CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END) AS avg_ratio
FROM m WHERE n >= {ORDER}
GROUP BY regionid, product, week
"""

SHORT_SERIES_REPORT_SQL = f"""
SELECT regionid, product, count(*) AS n_rows
FROM weekly_sellout WHERE {USABLE_SQL} AND {WEEK_INT_SQL} <= {MAX_WEEK}
GROUP BY regionid, product HAVING count(*) < {ORDER}
"""
