"""What promotions add to sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.stats import SERIES_KEYS


def is_finite(value: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def with_plain_baseline(promo: DataFrame, reach: int = 8, keys: Sequence[str] = SERIES_KEYS,
                        period: str = "yearweek") -> DataFrame:
    """Promotion rows with ``baseline``, the mean quantity of the plain weeks around them.

    A row is a promotion where ``pro_percent`` is above 0 and plain where it is 0. The baseline looks at
    the plain ones among the ``reach`` rows on either side in the same series; a promotion without any
    is left out. Rows need a finite ``qty`` and ``pro_percent``; copies of a row count once.
    """
    columns = list(dict.fromkeys([*keys, period, "productgroup", "pro_percent", "qty"]))
    rows = promo.where(is_finite(F.col("qty")) & is_finite(F.col("pro_percent"))).select(*columns).distinct()
    near = Window.partitionBy(*keys).orderBy(period).rowsBetween(-reach, reach)
    plain = F.when(F.col("pro_percent") == 0, F.col("qty"))
    found = rows.withColumn("baseline", F.avg(plain).over(near))
    return found.where("pro_percent > 0 and baseline is not null")


def promotion_lift(promo: DataFrame, reach: int = 8, by: Sequence[str] = ("productgroup", "pro_percent")) -> DataFrame:
    """Mean quantity and mean baseline of promotion rows per group, and ``lift``, their quotient.

    ``lift`` is null where the baseline is 0. It does not depend on the unit of the quantities.
    """
    groups = with_plain_baseline(promo, reach).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("qty").alias("avg_qty"), F.avg("baseline").alias("avg_baseline"))
    return groups.withColumn("lift", F.try_divide("avg_qty", "avg_baseline"))
