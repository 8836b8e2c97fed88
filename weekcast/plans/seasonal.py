"""Seasonal index jobs over the weekly sell-out table.

Each public function with the signature ``(spark, folder)`` reads the tables of ``folder`` and
returns its result; where the job also writes tables (index, quarantine, report of short series)
they go to a new folder per run under the session's shared folder (see :mod:`weekcast.settings`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import cleaning, filters, runs
from weekcast.operators import seasonality as sz
from weekcast.plans.common import (
    QTY_NUM_SQL,
    USABLE_SQL,
    WEEK_INT_SQL,
    overwrite_table,
    written,
)
from weekcast.settings import run_folder
from weekcast.sources.results import publish_run
from weekcast.sources.tables import read_table

ORDER = 17
ANNUAL_ORDER = 52
CAP = 700000.0
MAX_WEEK = 52
# Products of the product-restricted index: the best-selling product, a runner-up and a
# product of the smallest scale.
CHOSEN_PRODUCTS = ("P34015", "P51139", "P14624")

INDEX_TABLE = "seasonality_index"
INDEX_COLUMNS = ["regionid", "product", "week", "avg_volume", "avg_ma", "avg_ratio"]
QUARANTINE_COLUMNS = ["regionid", "product", "yearweek", "qty", "idx", "loaded_at", "reason"]


def build_seasonality_index(spark: SparkSession, sales: DataFrame, out: str,
                            order: int = ORDER, cap: float = CAP,
                            max_week: int = MAX_WEEK) -> DataFrame:
    """Seasonal index job: writes quarantine, short-series report and index; returns the index.

    * ``out/quarantine``: every rejected input row (ids, period, quantity text, load id and
      time) with its reason;
    * ``out/short_series``: series with fewer than ``order`` usable rows, which get no index;
    * ``out/index``: one row per region, product and week.

    The run is then published: the view ``seasonality_index`` shows the newest index.
    """
    # The quarantine keeps the columns that identify and explain a row, so finding the few
    # rejected rows reads six columns of the table rather than all of them.
    checked = cleaning.check_sales(sales, max_week=max_week).select(*QUARANTINE_COLUMNS)
    overwrite_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine",
                    few_rows=True)
    rows = sz.seasonal_input(sales, cap, max_week)
    # Short series go through the windows too, so one pass over the rows yields both the index
    # and the report of series too short for it; the per-week result is small and kept while
    # the two tables are written from it.
    ratios = sz.compressed_ratios(rows, order, on_short="keep", size="n_rows")
    weekly = sz.seasonal_index(ratios, weight=runs.WEIGHT, size="n_rows")
    weekly = weekly.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index = written(spark, weekly.where(F.col("n_rows") >= order).select(*INDEX_COLUMNS),
                        f"{out}/index")
        short = (weekly.where(F.col("n_rows") < order)
                 .groupBy(*sz.SERIES_KEYS).agg(F.max("n_rows").alias("n_rows")))
        overwrite_table(short, f"{out}/short_series", few_rows=True)
    finally:
        weekly.unpersist()
    publish_run(spark, out, INDEX_TABLE, "index")
    return index


def seasonality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index per region, product and week of year (order 17, cap 700000)."""
    sales = read_table(spark, folder, "weekly_sellout")
    return build_seasonality_index(spark, sales, run_folder(spark, "seasonality_index"))


def seasonality_for_products(spark: SparkSession, folder: str,
                             products: Sequence[str] = CHOSEN_PRODUCTS) -> DataFrame:
    """The seasonal index of chosen products; input column names match in any case."""
    sales = cleaning.normalize_columns(read_table(spark, folder, "weekly_sellout"), "lower")
    chosen = filters.only_members(sales, "product", products)
    rows = sz.seasonal_input(chosen, CAP, MAX_WEEK)
    ratios = sz.compressed_ratios(rows, ORDER)
    index = sz.seasonal_index(ratios, weight=runs.WEIGHT).select(*INDEX_COLUMNS)
    return written(spark, index, run_folder(spark, "seasonality_for_products", "index"))


def seasonal_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Per usable row: capped volume, its centred 17-row moving average and their ratio."""
    rows = sz.seasonal_input(read_table(spark, folder, "weekly_sellout"), CAP, MAX_WEEK)
    return runs.expand(sz.compressed_ratios(rows, ORDER)).select(
        "regionid", "product", "yearweek", "week", "volume", "ma", "ratio")


def seasonality_index_annual(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal index over the 2 x 52 centred moving average."""
    rows = sz.seasonal_input(read_table(spark, folder, "weekly_sellout"), CAP, MAX_WEEK)
    ratios = sz.compressed_ratios(rows, ANNUAL_ORDER)
    return sz.seasonal_index(ratios, weight=runs.WEIGHT).select(*INDEX_COLUMNS)


def _usable(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_table(spark, folder, "weekly_sellout")
    return cleaning.usable_sales(sales).select("regionid", "product", "yearweek", "qty", "idx")


def _smoothed(spark: SparkSession, folder: str, order: int, complete_only: bool) -> DataFrame:
    """Moving average of usable quantities, repeats compressed before the shuffle and expanded
    again afterwards, so every usable row gets its own output row."""
    keys = list(sz.SERIES_KEYS)
    rows = _usable(spark, folder).select(*keys, "yearweek", "qty")
    compact = runs.compress_copies(rows, "qty", order, keys, ["yearweek"])
    out = sz.moving_average(compact, "qty", order, complete_only=complete_only,
                            weight=runs.WEIGHT)
    return runs.expand(out)


def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Full-length centred 17-row moving average of quantity, shortened at both ends."""
    return _smoothed(spark, folder, ORDER, False).select(
        "regionid", "product", "yearweek", "qty", "ma")


def moving_average_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 17-row moving average only where the full window exists."""
    return _smoothed(spark, folder, ORDER, True).select("regionid", "product", "yearweek", "ma")


def moving_average_even_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Centred 2 x 52 moving average only where the full weighted window exists."""
    return _smoothed(spark, folder, ANNUAL_ORDER, True).select(
        "regionid", "product", "yearweek", "ma")


def weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean quantity per region, product and week of year, weeks up to 52."""
    rows = filters.drop_weeks_above(_usable(spark, folder), MAX_WEEK)
    rows = cleaning.with_week(rows)
    return sz.weekly_profile(rows, "qty").select(
        "regionid", "product", "week", "n_rows", "avg_qty")


# Reference SQL (DuckDB, tables as views under their names) ----------------------------------

_SEASONAL_ROWS_SQL = f"""
SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week,
       CASE WHEN q > {CAP} THEN {CAP} ELSE q END AS volume
FROM (SELECT *, {QTY_NUM_SQL} AS q FROM weekly_sellout WHERE {USABLE_SQL}) s
WHERE {WEEK_INT_SQL} <= {MAX_WEEK}
"""


def _ratios_sql(order: int, where: str = "") -> str:
    h = order // 2
    frame = f"(PARTITION BY regionid, product ORDER BY yearweek, volume ROWS BETWEEN {h} PRECEDING AND {h} FOLLOWING)"
    part = "(PARTITION BY regionid, product ORDER BY yearweek, volume)"
    if order % 2:
        ma = f"avg(volume) OVER {frame}"
    else:
        ma = (f"CASE WHEN count(*) OVER {frame} = {order + 1} "
              f"THEN (sum(volume) OVER {frame} - 0.5 * (lag(volume, {h}) OVER {part} "
              f"+ lead(volume, {h}) OVER {part})) / {float(order)} "
              f"ELSE avg(volume) OVER {frame} END")
    return f"""
SELECT *, CASE WHEN ma = 0 THEN 1.0 ELSE volume / ma END AS ratio FROM (
  SELECT *, {ma} AS ma, count(*) OVER (PARTITION BY regionid, product) AS n
  FROM ({_SEASONAL_ROWS_SQL}) r {where}
) m WHERE n >= {order}
"""


def _index_sql(order: int, where: str = "") -> str:
    return f"""
SELECT regionid, product, week, avg(volume) AS avg_volume, avg(ma) AS avg_ma,
       avg(ratio) AS avg_ratio
FROM ({_ratios_sql(order, where)}) t
GROUP BY regionid, product, week
"""


SEASONALITY_INDEX_SQL = _index_sql(ORDER)
SEASONALITY_FOR_PRODUCTS_SQL = _index_sql(
    ORDER, "WHERE product IN (" + ", ".join(f"'{p}'" for p in CHOSEN_PRODUCTS) + ")")
SEASONALITY_INDEX_ANNUAL_SQL = _index_sql(ANNUAL_ORDER)
SEASONAL_RATIOS_SQL = f"""
SELECT regionid, product, yearweek, week, volume, ma, ratio FROM ({_ratios_sql(ORDER)}) t
"""

_USABLE_ROWS_SQL = f"""
SELECT regionid, product, yearweek, {QTY_NUM_SQL} AS qty FROM weekly_sellout WHERE {USABLE_SQL}
"""
_MA_FRAME = "(PARTITION BY regionid, product ORDER BY yearweek, qty ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING)"

MOVING_AVERAGE_SQL = f"""
SELECT regionid, product, yearweek, qty, ma FROM (
  SELECT *, avg(qty) OVER {_MA_FRAME} AS ma, count(*) OVER (PARTITION BY regionid, product) AS n
  FROM ({_USABLE_ROWS_SQL}) u
) t WHERE n >= {ORDER}
"""

MOVING_AVERAGE_COMPLETE_SQL = f"""
SELECT regionid, product, yearweek, ma FROM (
  SELECT *, avg(qty) OVER {_MA_FRAME} AS ma, count(*) OVER {_MA_FRAME} AS c
  FROM ({_USABLE_ROWS_SQL}) u
) t WHERE c = {ORDER}
"""

_EVEN_FRAME = "(PARTITION BY regionid, product ORDER BY yearweek, qty ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)"
_EVEN_PART = "(PARTITION BY regionid, product ORDER BY yearweek, qty)"
MOVING_AVERAGE_EVEN_COMPLETE_SQL = f"""
SELECT regionid, product, yearweek,
       (s - 0.5 * (first_x + last_x)) / {float(ANNUAL_ORDER)} AS ma FROM (
  SELECT *, sum(qty) OVER {_EVEN_FRAME} AS s, count(*) OVER {_EVEN_FRAME} AS c,
         lag(qty, 26) OVER {_EVEN_PART} AS first_x, lead(qty, 26) OVER {_EVEN_PART} AS last_x
  FROM ({_USABLE_ROWS_SQL}) u
) t WHERE c = {ANNUAL_ORDER + 1}
"""

WEEKLY_PROFILE_SQL = f"""
SELECT regionid, product, substr(yearweek, 5, 2) AS week, count(*) AS n_rows, avg(qty) AS avg_qty
FROM ({_USABLE_ROWS_SQL}) u
WHERE {WEEK_INT_SQL} <= {MAX_WEEK}
GROUP BY regionid, product, substr(yearweek, 5, 2)
"""
