"""Price and share work on tables: discounts, reconciled percentage shares, price profiles and
per-product price lists, and multi-valued tag columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import round_half_up_units


def net_price(price: Column, rate: Column | float) -> Column:
    """``price - price * rate`` in that order, in double arithmetic; null if either is null."""
    rate_col = rate if isinstance(rate, Column) else F.lit(float(rate))
    return price - price * rate_col


def apply_discount(df: DataFrame, price: str, rate: Column | float = 0.2,
                   name: str = "net_price") -> DataFrame:
    """Adds the price net of a flat rate or of a per-row rate column."""
    return df.withColumn(name, net_price(F.col(price), rate))


# Quantities up to 16 digits before and 12 after the point are summed exactly in this type.
EXACT = "decimal(28,12)"


def reconcile_shares(df: DataFrame, group: Sequence[str], member: str, value: str,
                     total: float = 100.0, digits: int = 2) -> DataFrame:
    """Each member's share of its group's total, rounded and reconciled to sum to ``total``.

    Per group and member: ``share = total * member sum / group sum``, rounded half up to
    ``digits`` decimals. The rounding error of the group goes whole to its first member (by
    ``member`` ascending), so the rounded shares sum to ``total`` exactly. Groups whose sum is 0
    give no rows. Rounding is done in whole units of ``10**-digits`` so the sum is exact.
    Sums are exact decimals, so 0.1, 0.2 and -0.3 add up to 0 in any order; a group with a value
    that does not fit ``EXACT`` is summed in doubles.

    Member sums are a partial aggregate; the group window then sees one row per member, so a
    group holds as many rows as it has members whatever the size of the input.
    """
    exact = F.col(value).try_cast(EXACT)
    fits = F.coalesce(exact.cast("double") == F.col(value), F.col(value).isNull())
    sums = df.groupBy(*group, member).agg(
        F.sum(value).alias("_double"), F.try_sum(exact).alias("_exact"), F.min(fits).alias("_fits"))
    g = Window.partitionBy(*group)
    ordered = g.orderBy(F.col(member).asc_nulls_first())
    scale = 10.0**digits
    share = F.lit(float(total)) * F.col("_sum") / F.col("_group")
    units = round_half_up_units(F.col("share"), digits)
    all_fit = F.min("_fits").over(g)
    group_sum = F.when(all_fit, F.try_sum("_exact").over(g).cast("double"))
    member_sum = F.when(F.col("_fits"), F.col("_exact").cast("double"))
    out = (sums.withColumn("_group", F.coalesce(group_sum, F.sum("_double").over(g)))
               .withColumn("_sum", F.coalesce(member_sum, "_double"))
               .where(F.col("_group") != 0)
               .withColumn("share", share)
               .withColumn("_units", units)
               .withColumn("_error", F.lit(float(round(total * scale))) - F.sum("_units").over(g))
               .withColumn("_first", F.row_number().over(ordered) == 1))
    final_units = F.when(F.col("_first"), F.col("_units") + F.col("_error")).otherwise(F.col("_units"))
    return out.select(
        *group, member, "share",
        (F.col("_units") / F.lit(scale)).alias("rounded"),
        (final_units / F.lit(scale)).alias("final"),
    )


def price_profile(df: DataFrame, keys: Sequence[str], price: str) -> DataFrame:
    """Per key: number of non-null prices, lowest and highest price."""
    return df.groupBy(*keys).agg(
        F.count(price).alias("n_prices"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def revise_price_lists(df: DataFrame, key: str, order: str, price: str,
                       append: Sequence[float] = (), set_at: int | None = None,
                       set_value: float | None = None, descending: bool = True,
                       name: str = "prices") -> DataFrame:
    """One revised price list per key.

    The list holds the key's non-null prices in ``order``. The revision appends ``append``,
    removes every element equal to the minimum the list had before appending, overwrites the
    element at ``set_at`` (when the list is long enough) with ``set_value``, and sorts.

    The list is the result, so each key's prices end up in one row; collection is combined on
    every task before the shuffle.
    """
    entries = F.sort_array(F.collect_list(
        F.when(F.col(price).isNotNull(), F.struct(F.col(order).alias("o"), F.col(price).alias("p")))))
    lists = df.groupBy(key).agg(entries.alias("_entries"))
    prices = F.transform(F.col("_entries"), lambda e: e["p"])
    extended = F.concat(prices, F.array(*[F.lit(float(v)) for v in append])) if append else prices
    low = F.array_min(prices)
    revised = F.when(low.isNull(), extended).otherwise(F.array_remove(extended, low))
    if set_at is not None:
        revised = F.transform(revised, lambda v, i: F.when(i == set_at, F.lit(float(set_value)))
                              .otherwise(v))
    return lists.select(key, F.sort_array(revised, asc=not descending).alias(name))


def split_tags(df: DataFrame, column: str, keys: Sequence[str], sep: str = ";") -> DataFrame:
    """One row per tag of a ``sep``-separated column: ``keys, pos, tag, n_chars, joined``.

    Trailing separators are removed before splitting; empty and null texts give no rows.
    ``n_chars`` is the length of the original text and ``joined`` the text without separators.
    """
    quoted = "".join(f"\\{ch}" for ch in sep)
    stripped = F.regexp_replace(F.col(column), f"({quoted})+\\z", "")
    rows = df.where(F.col(column).isNotNull() & (stripped != ""))
    return rows.select(
        *keys,
        F.posexplode(F.split(stripped, quoted)).alias("pos", "tag"),
        F.length(F.col(column)).alias("n_chars"),
        F.replace(F.col(column), F.lit(sep), F.lit("")).alias("joined"),
    ).select(*keys, F.col("pos").cast("int").alias("pos"), "tag", "n_chars", "joined")


def weekly_price_index(quotes: DataFrame, keys: Sequence[str] = ("product_id",),
                       period: str = "yearweek", channel: str = "channel",
                       price: str = "price", rate: str = "discount_rate") -> DataFrame:
    """Mean list and net price per key, normalised channel and week, over quotes priced above 0.

    Channel labels are trimmed and upper-cased (``Online `` and ``ONLINE`` are one channel); the
    net price uses each quote's own discount rate, none meaning no discount. A plain aggregate,
    so a popular product is combined on every task before the shuffle.
    """
    priced = quotes.where(F.col(price) > 0).withColumns({
        "_channel": F.upper(F.trim(F.col(channel))),
        "_net": net_price(F.col(price), F.coalesce(F.col(rate), F.lit(0.0))),
    })
    return priced.groupBy(*keys, "_channel", period).agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg(price).alias("avg_price"),
        F.avg("_net").alias("avg_net_price"),
    ).withColumnRenamed("_channel", channel)
