"""Repair of single weeks in a series: abnormal quantities and missing weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import week_number, year_number
from weekcast.operators.stats import SERIES_KEYS

WEEKS_A_YEAR = 52


def middle_of(values: Column) -> Column:
    """Median of a sorted array; of an even number of values the mean of the middle two."""
    n = F.size(values)
    return (values[F.floor((n - 1) / 2).cast("int")] + values[F.floor(n / 2).cast("int")]) / 2


def correct_abnormal(rows: DataFrame, order: int = 17, limit: float = 15, keys: Sequence[str] = SERIES_KEYS,
                     period: str = "yearweek") -> DataFrame:
    """Adds what is normal around each ``qty``, whether it is abnormal, and ``clean_qty``.

    ``normal`` is the median of the ``order`` rows centred on a row, fewer at the ends of a series, and
    ``spread`` the median distance of those rows from it. A quantity farther than ``limit`` spreads from normal
    is abnormal and replaced by it. In a window whose spread is 0 nothing is. Rows need one quantity per period.
    """
    near = Window.partitionBy(*keys).orderBy(period).rowsBetween(-(order // 2), order // 2)
    seen = rows.withColumn("_near", F.sort_array(F.collect_list("qty").over(near)))
    seen = seen.withColumn("normal", middle_of(F.col("_near")))
    away = F.sort_array(F.transform("_near", lambda q: F.abs(q - F.col("normal"))))
    seen = seen.withColumn("_away", away).withColumn("spread", middle_of(F.col("_away")))
    abnormal = (F.col("spread") > 0) & (F.abs(F.col("qty") - F.col("normal")) > limit * F.col("spread"))
    seen = seen.withColumn("abnormal", abnormal).drop("_near", "_away")
    return seen.withColumn("clean_qty", F.when(F.col("abnormal"), F.col("normal")).otherwise(F.col("qty")))


def complete_weeks(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, period: str = "yearweek") -> DataFrame:
    """One row per series and week from its first to its last, with ``filled`` for the weeks that were missing.

    Every year has 52 weeks. A missing quantity lies on the straight line between the weeks before and after it.
    Rows need one ``qty`` per period, with weeks from 1 to 52.
    """
    week = year_number(F.col(period)) * WEEKS_A_YEAR + week_number(F.col(period)) - 1
    in_order = Window.partitionBy(*keys).orderBy("_week")
    known = rows.select(*keys, "qty", week.alias("_week")).withColumns(
        {"_next": F.lead("_week").over(in_order), "_next_qty": F.lead("qty").over(in_order)})
    steps = F.sequence(F.lit(0), F.coalesce(F.col("_next") - F.col("_week") - 1, F.lit(0)))
    every = known.select("*", F.explode(steps).alias("_step"))
    share = F.col("_step") / (F.col("_next") - F.col("_week"))
    at = F.col("_week") + F.col("_step")
    label = F.format_string("%04d%02d", F.floor(at / WEEKS_A_YEAR).cast("int"), at % WEEKS_A_YEAR + 1)
    filled = F.col("_step") > 0
    qty = F.when(filled, F.col("qty") + (F.col("_next_qty") - F.col("qty")) * share).otherwise(F.col("qty"))
    return every.select(*keys, label.alias(period), qty.alias("qty"), filled.alias("filled"))
