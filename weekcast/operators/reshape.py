"""Reshaping: series keys, long measure layout, ordering and previews, label parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions import parse_label


def build_series_key(df: DataFrame, columns: Sequence[str], sep: str = "_",
                     name: str = "keycol") -> DataFrame:
    """Adds the key columns joined by ``sep``; null when any part is null."""
    parts = []
    for i, c in enumerate(columns):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c))
    return df.withColumn(name, F.concat(*parts))


def split_series_key(df: DataFrame, names: Sequence[str], sep: str = "_",
                     key: str = "keycol") -> DataFrame:
    """Splits the key on ``sep``: part ``i`` is the text between separators ``i-1`` and ``i``.

    The last name takes only its own piece, so an id that itself holds ``sep`` is split wrongly,
    which is how keys built this way behave. Null keys give null parts.
    """
    return df.withColumns({
        name: F.when(F.col(key).isNotNull(),
                     F.split_part(F.col(key), F.lit(sep), F.lit(i + 1)))
        for i, name in enumerate(names)
    })


def stack_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                   measure: str = "MEASURE", value: str = "SALES") -> DataFrame:
    """One row per input row and measure column: ``ids, measure, value``.

    An unpivot reads the input once, where a UNION ALL of one projection per measure would read
    it once per measure.
    """
    long = df.unpivot(list(ids), list(measures), measure, value)
    return long.select(measure, *ids, value)


def sort_by_period(df: DataFrame, tie_breakers: Sequence[str] = (),
                   period: str = "yearweek") -> DataFrame:
    """Globally ordered by period, then the tie breakers, all ascending with nulls first.

    A global sort range-partitions the rows, and the range partitioner keeps all rows with one
    sort key in one partition. A last, arbitrary key (a seeded random number) lets it split even
    a very large group of equal rows over many tasks. It only orders rows that are equal on
    every requested key, whose order the request leaves open.
    """
    keys = [F.col(c).asc_nulls_first() for c in [period, *tie_breakers]]
    spread = F.rand(seed=17)
    return df.withColumn("_spread", spread).orderBy(*keys, "_spread").drop("_spread")


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a total order; Spark keeps a top-``n`` per task, not a full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def with_parsed_labels(df: DataFrame, label: str) -> DataFrame:
    """Adds ``year``, ``week``, ``canonical`` and ``valid`` for mixed-form period labels."""
    parsed = parse_label(F.col(label))
    return df.select(label, parsed["year"].alias("year"), parsed["week"].alias("week"),
                     parsed["canonical"].alias("canonical"), parsed["valid"].alias("valid"))
