"""Forecast of a year from the seasonal index of the years before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import week_text, year_text
from weekcast.operators.runs import WEIGHT, compress_copies
from weekcast.operators.seasonality import SERIES_KEYS, moving_average, ratio_to_trend
from weekcast.operators.stats import join_on_keys


def with_recent_level(rows: DataFrame, value: str, last: int, keys: Sequence[str],
                      order_by: Sequence[str], weight: str = WEIGHT, name: str = "level") -> DataFrame:
    """Adds the mean of the ``last`` real rows of each series to its compressed rows.

    A row that stands for several copies gives only as many of them as still belong to the last ones.
    """
    series = Window.partitionBy(*keys)
    in_order = series.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = F.sum(weight).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.sum(weight).over(whole) - so_far
    counted = rows.withColumn("_taken", F.greatest(F.lit(0), F.least(F.col(weight), last - later)))
    taken = F.col("_taken").cast("double")
    level = F.sum(taken * F.col(value)).over(whole) / F.sum(taken).over(whole)
    return counted.withColumn(name, level).drop("_taken")


def seasonal_forecast(rows: DataFrame, year: int, order: int = 52,
                      keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per series and week of the year: ``season``, ``forecast`` and ``actual``.

    ``rows`` are those of :func:`weekcast.operators.seasonality.seasonal_input`. ``season`` is the mean
    ratio of a week to its complete ``2 x order`` moving average over the years before ``year``;
    ``forecast`` is that times the mean of the last ``order`` rows before ``year``. ``actual`` is the
    mean volume of the week in ``year``, null where nothing was sold. Rows from ``year`` on only ever
    reach ``actual``.
    """
    in_year: Column = year_text(F.col("yearweek")) == f"{year:04d}"
    known = rows.where(F.col("yearweek") < f"{year:04d}")
    steps = compress_copies(known, "volume", order, keys, ["yearweek"])
    levelled = with_recent_level(steps, "volume", order, keys, ["yearweek", "volume"])
    smooth = moving_average(levelled, "volume", order, keys, complete_only=True, weight=WEIGHT)
    weight = F.col(WEIGHT).cast("double")
    ratio = weight * ratio_to_trend(F.col("volume"), F.col("ma"))
    seasons = (smooth.groupBy(*keys, week_text(F.col("yearweek")).alias("week"))
               .agg((F.sum(ratio) / F.sum(weight)).alias("season"), F.max("level").alias("_level")))
    actual = rows.where(in_year).groupBy(*keys, "week").agg(F.avg("volume").alias("actual"))
    both = join_on_keys(seasons, actual, [*keys, "week"], "left")
    return both.select(*keys, "week", "season", (F.col("season") * F.col("_level")).alias("forecast"), "actual")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Number of rows with an actual, and the RMSE and MAE of the forecast over them."""
    error = F.col("forecast") - F.col("actual")
    return forecast.where("actual is not null").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"))
