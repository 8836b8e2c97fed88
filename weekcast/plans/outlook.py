"""Jobs that put the seasonal index and the promotion table to use: forecast, lift and region clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators import cleaning, clusters, outlook, promotions
from weekcast.operators.seasonality import seasonal_input
from weekcast.plans.common import QTY_NUM_SQL, USABLE_SQL, WEEK_INT_SQL, overwrite_table, written
from weekcast.settings import run_folder
from weekcast.sources.results import publish_run
from weekcast.sources.tables import read_table

FORECAST_YEAR = 2018
FORECAST_TABLE = "seasonal_forecast"
CAP = 700000.0
MAX_WEEK = 52
REGION_CLUSTERS = 5


def build_seasonal_forecast(spark: SparkSession, sales: DataFrame, out: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Writes the forecast of ``year`` and its errors under ``out`` and publishes both; returns the forecast.

    * ``out/forecast``: season, forecast and actual volume per region, product and week; the view
      ``seasonal_forecast`` shows the newest one;
    * ``out/errors``: number of weeks with an actual, RMSE and MAE over them.
    """
    rows = seasonal_input(sales, CAP, MAX_WEEK)
    forecast = written(spark, outlook.seasonal_forecast(rows, year), f"{out}/forecast")
    overwrite_table(outlook.forecast_errors(forecast), f"{out}/errors")
    publish_run(spark, out, FORECAST_TABLE, "forecast")
    return forecast


def seasonal_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly volume of 2018 per region and product, forecast from the years before, beside what was sold."""
    sales = read_table(spark, folder, "weekly_sellout")
    return build_seasonal_forecast(spark, sales, run_folder(spark, "seasonal_forecast"))


def promotion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """How much more sells in promotion weeks than in the plain weeks around them."""
    return promotions.promotion_lift(read_table(spark, folder, "promo_weekly")).select(
        "productgroup", "pro_percent", "n_rows", "avg_qty", "avg_baseline", "lift")


def region_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Store regions in five clusters of like seasonal profiles."""
    sales = cleaning.usable_sales(read_table(spark, folder, "weekly_sellout"))
    run = run_folder(spark, "region_clusters")
    # Profiles read the rows twice; stored, they are parsed once.
    rows = written(spark, sales.select("regionid", "product", "yearweek", "qty"), f"{run}/rows")
    profiles = written(spark, clusters.region_profiles(rows), f"{run}/profiles")
    return clusters.cluster_profiles(profiles, REGION_CLUSTERS).select("regionid", "cluster", "profile")


# Reference SQL (DuckDB) ------------------------------------------------------------------------

SEASONAL_FORECAST_SQL = f"""
WITH r AS (SELECT regionid, product, yearweek, substr(yearweek, 5, 2) AS week, least({QTY_NUM_SQL}, {CAP}) AS v
           FROM weekly_sellout WHERE {USABLE_SQL} AND {WEEK_INT_SQL} <= {MAX_WEEK}),
w AS (SELECT *, row_number() OVER s AS i, count(*) OVER (PARTITION BY regionid, product) AS n,
             sum(v) OVER (s ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING) AS inner_sum,
             lag(v, 26) OVER s AS first_v, lead(v, 26) OVER s AS last_v
      FROM r WHERE substr(yearweek, 1, 4) < '{FORECAST_YEAR}' WINDOW s AS (PARTITION BY regionid, product ORDER BY yearweek, v)),
level AS (SELECT regionid, product, avg(v) AS level FROM w WHERE i > n - 52 GROUP BY ALL),
q AS (SELECT *, (first_v / 2 + inner_sum + last_v / 2) / 52 AS ma FROM w WHERE i > 26 AND i <= n - 26),
s AS (SELECT regionid, product, week, avg(CASE WHEN ma = 0 THEN 1.0 ELSE v / ma END) AS season FROM q GROUP BY ALL),
a AS (SELECT regionid, product, week, avg(v) AS actual FROM r WHERE substr(yearweek, 1, 4) = '{FORECAST_YEAR}' GROUP BY ALL)
SELECT s.regionid, s.product, s.week, season, season * level AS forecast, actual
FROM s JOIN level l ON s.regionid IS NOT DISTINCT FROM l.regionid AND s.product = l.product
LEFT JOIN a ON s.regionid IS NOT DISTINCT FROM a.regionid AND s.product = a.product AND s.week = a.week
"""

PROMOTION_LIFT_SQL = """
WITH d AS (SELECT DISTINCT regionid, product, yearweek, productgroup, pro_percent, qty FROM promo_weekly
           WHERE isfinite(qty) AND isfinite(pro_percent)),
b AS (SELECT *, avg(qty) FILTER (pro_percent = 0) OVER (PARTITION BY regionid, product ORDER BY yearweek
                                                        ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING) AS baseline FROM d)
SELECT productgroup, pro_percent, count(*) AS n_rows, avg(qty) AS avg_qty, avg(baseline) AS avg_baseline,
       CASE WHEN avg(baseline) <> 0 THEN avg(qty) / avg(baseline) END AS lift
FROM b WHERE pro_percent > 0 AND baseline IS NOT NULL GROUP BY productgroup, pro_percent
"""
