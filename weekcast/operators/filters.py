"""Row filters on sales tables.

Each filter is a plain predicate on stored columns where it can be, so Catalyst pushes it into
the Parquet scan (row-group skipping on ``yearweek`` ranges and product equality).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions import is_six_digits, week_number, week_text, year_number


def valid_period_rows(df: DataFrame, period: str = "yearweek", length: int = 6) -> DataFrame:
    """Rows whose label has exactly ``length`` characters; digits are not checked."""
    return df.where(F.length(F.col(period)) == length)


def drop_weeks_above(df: DataFrame, max_week: int = 52, period: str = "yearweek") -> DataFrame:
    """Rows with a six-digit label whose week is at most ``max_week`` (week 00 stays)."""
    return df.where(is_six_digits(F.col(period)) & (week_number(F.col(period)) <= max_week))


def exclude_weeks(df: DataFrame, weeks: Sequence[str], period: str = "yearweek") -> DataFrame:
    """Drops rows whose characters 5-6 are one of ``weeks``; other labels, malformed too, stay."""
    wk = week_text(F.col(period))
    return df.where(wk.isNull() | ~wk.isin(list(weeks)))


def from_year(df: DataFrame, year: int, period: str = "yearweek") -> DataFrame:
    """Rows whose first four characters form a year of at least ``year``."""
    return df.where(year_number(F.col(period)) >= year)


def only_members(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (null never matches)."""
    return df.where(F.col(column).isin(list(values)))


def segment(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """ANDs the conditions: a scalar means equality, a list or tuple means membership."""
    predicate = F.lit(True)
    for column, wanted in conditions.items():
        if isinstance(wanted, (list, tuple, set, frozenset)):
            predicate = predicate & F.col(column).isin(list(wanted))
        else:
            predicate = predicate & (F.col(column) == F.lit(wanted))
    return df.where(predicate)


def period_range(df: DataFrame, start: str, end: str, period: str = "yearweek") -> DataFrame:
    """Rows with ``start <= label <= end`` compared as text."""
    return df.where(F.col(period).between(F.lit(start), F.lit(end)))


def lookback(df: DataFrame, delta_years: int = 0, period: str = "yearweek") -> DataFrame:
    """Six-digit rows from the first year to keep onwards.

    The first year is the latest year present minus ``delta_years``, or the earliest year present
    when ``delta_years`` is 0. It is a scalar subquery: Spark runs the one-row aggregate first
    (partial aggregation on every task) and compares each row with the resulting constant.
    """
    six = df.where(is_six_digits(F.col(period)))
    year = year_number(F.col(period))
    first = F.min(year) if delta_years == 0 else F.max(year) - F.lit(delta_years)
    return six.where(year >= six.select(first).scalar())
