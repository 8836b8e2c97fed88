"""Row-level cleaning of raw sales tables: validation, casts, caps, flags and schema conformance.

Every function here is a narrow transformation (no shuffle): it adds or replaces columns with
built-in expressions, so it fuses into the scan's whole-stage code and keeps filter pushdown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions import cap_above, is_six_digits, number_or_infinity, parse_number, week_number, week_text

BAD_PERIOD = "bad_period"
BAD_QTY = "bad_qty"
WEEK_53 = "week_53"


def check_sales(df: DataFrame, period: str = "yearweek", qty: str = "qty",
                max_week: int = 52) -> DataFrame:
    """Adds ``qty_num`` (the parsed quantity) and ``reason`` (why a row is rejected, or null).

    Reasons, first match wins: ``bad_period`` when the label is not six digits, ``bad_qty`` when
    the quantity is null or not a finite number, ``week_53`` when the week exceeds ``max_week``.
    Week 00 is accepted.
    """
    qty_num = parse_number(F.col(qty))
    reason = (
        F.when(~is_six_digits(F.col(period)), F.lit(BAD_PERIOD))
        .when(qty_num.isNull(), F.lit(BAD_QTY))
        .when(week_number(F.col(period)) > max_week, F.lit(WEEK_53))
    )
    return df.withColumns({"qty_num": qty_num, "reason": reason})


def usable_sales(df: DataFrame, period: str = "yearweek", qty: str = "qty",
                 as_column: str = "qty") -> DataFrame:
    """Rows with a six-digit period and a finite quantity, the quantity parsed into ``as_column``.

    No week filter and no cap: those are separate steps.
    """
    value = number_or_infinity(F.col(qty))  # named once in the filter, so the text is matched once there
    return (df.where(is_six_digits(F.col(period)) & (F.abs(value) < float("inf")))
              .withColumn(as_column, value))


def with_week(df: DataFrame, period: str = "yearweek", name: str = "week") -> DataFrame:
    """Adds the two-character week of the label (characters 5-6)."""
    return df.withColumn(name, week_text(F.col(period)))


def project_sales(df: DataFrame, region: str = "regionid", product: str = "product",
                  sep: str = "_", product_name: str = "test") -> DataFrame:
    """The working layout ``keycol, accountid, product, yearweek, qty, productname``.

    ``keycol`` joins region and product (null when either is null), ``accountid`` is the region
    and ``productname`` a constant placeholder. ``qty`` is kept as it arrives.
    """
    return df.select(
        F.concat(F.col(region), F.lit(sep), F.col(product)).alias("keycol"),
        F.col(region).alias("accountid"),
        F.col(product).alias("product"),
        F.col("yearweek"),
        F.col("qty"),
        F.lit(product_name).alias("productname"),
    )


def cast_measures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts the named columns; text that does not convert becomes null instead of failing."""
    return df.withColumns({name: F.col(name).try_cast(kind) for name, kind in types.items()})


def uplift(df: DataFrame, value: str, factor: float = 1.2, name: str = "qty_new") -> DataFrame:
    """Adds ``value * factor`` in double arithmetic (3 gives 3.5999999999999996)."""
    return df.withColumn(name, F.col(value).cast("double") * F.lit(float(factor)))


def flag_code(flag: Column, yes: str = "Y") -> Column:
    """1 when the flag is exactly ``yes``, else 0 (null, other case and spellings included)."""
    return F.when(flag == F.lit(yes), F.lit(1)).otherwise(F.lit(0))


def encode_flags(df: DataFrame, columns: Mapping[str, str], yes: str = "Y") -> DataFrame:
    """Adds integer 1/0 codes for Y/N flag columns, mapping flag column to code column."""
    return df.withColumns({code: flag_code(F.col(flag), yes) for flag, code in columns.items()})


def cap_values(df: DataFrame, value: str, cap: float = 700000, name: str | None = None) -> DataFrame:
    """Replaces values above ``cap`` by ``cap``. No lower bound; null stays null."""
    return df.withColumn(name or value, cap_above(F.col(value), cap))


def cap_with_audit(df: DataFrame, value: str, cap: float = 700000,
                   original: str = "org_qty", capped: str = "new_qty") -> DataFrame:
    """Keeps the value as ``original`` and its capped form as ``capped``."""
    return df.withColumns({original: F.col(value), capped: cap_above(F.col(value), cap)})


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Renames columns by position and converts them to the declared types.

    A table with a different number of columns is an error. Values that do not convert become
    null rather than failing the job.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, found {len(df.columns)}: {df.columns}"
        )
    return df.select([
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def normalize_columns(df: DataFrame, case: str = "lower") -> DataFrame:
    """Column names in lower case (for lookups) or upper case (for export); values unchanged."""
    if case not in ("lower", "upper"):
        raise ValueError("case must be 'lower' or 'upper'")
    names = [c.lower() if case == "lower" else c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names clash after changing case: {df.columns}")
    return df.toDF(*names)

