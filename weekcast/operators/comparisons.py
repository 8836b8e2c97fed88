"""Comparisons of sales: with the year before, with prices, with what was known earlier, and with the masters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.functions import strip_space, year_text
from weekcast.operators.promotions import is_finite

#: Prices of a series that differ by less than this share say nothing about the reaction to them.
LEAST_PRICE_CHANGE = 1e-6
MICROS_A_WEEK = 7 * 24 * 3600 * 1_000_000


def like_for_like(rows: DataFrame, year: int) -> DataFrame:
    """Sales of ``year`` and the year before per region and product group, and what lies between them.

    Weeks that a product sold in both years give ``change`` and ``growth``; those of one year only are ``lost`` or
    ``gained``. So before - lost + change + gained = after. ``rows`` hold one ``qty`` per region, product group,
    product and period.
    """
    of_year = lambda y: F.max(F.when(year_text(F.col("yearweek")) == f"{y:04d}", F.col("qty")))
    two_years = rows.where(year_text(F.col("yearweek")).isin(f"{year - 1:04d}", f"{year:04d}"))
    weeks = two_years.groupBy("regionid", "productgroup", "product", F.substring("yearweek", 5, 2).alias("_week")).agg(
        of_year(year - 1).alias("_old"), of_year(year).alias("_new"))
    old, new = F.col("_old"), F.col("_new")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
    sums = weeks.groupBy("regionid", "productgroup").agg(
        total(old, "before"), total(F.when(new.isNull(), old), "lost"), total(new - old, "change"),
        total(F.when(old.isNull(), new), "gained"), total(new, "after"), total(F.when(new.isNotNull(), old), "_matched"))
    return sums.withColumn("growth", F.try_divide("change", "_matched")).drop("_matched")


def store_prices(quotes: DataFrame) -> DataFrame:
    """Net store price per region, product and week, from the newest quote with a usable price."""
    rate = F.when(is_finite(F.col("discount_rate")), F.col("discount_rate")).otherwise(F.lit(0.0))
    net = F.col("price") - F.col("price") * rate
    priced = quotes.where(F.upper(strip_space(F.col("channel"))) == "STORE").withColumn("_net", net)
    priced = priced.where(is_finite(F.col("_net")) & (F.col("_net") > 0))
    return priced.groupBy("regionid", F.col("product_id").alias("product"), "yearweek").agg(
        F.max_by("_net", "quote_id").alias("net"))


def price_elasticity(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """How the logarithm of a product's quantity moves with that of its price, within each store.

    Every series is measured from its own means, so dearer stores don't count as higher prices. The series give
    sums of products, which add up to those of the product.
    """
    seen = rows.where("qty > 0").join(prices, ["regionid", "product", "yearweek"])
    x, y = F.ln("net"), F.ln("qty")
    series = seen.groupBy("regionid", "product").agg(
        F.count(F.lit(1)).alias("_n"), F.covar_pop(x, y).alias("_xy"), F.var_pop(x).alias("_xx"),
        F.min("net").alias("_low"), F.max("net").alias("_high"))
    moved = series.where(F.col("_high") - F.col("_low") >= LEAST_PRICE_CHANGE * F.col("_high"))
    n = F.col("_n")
    return moved.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum("_n").alias("n_weeks"),
        (F.sum(n * F.col("_xy")) / F.sum(n * F.col("_xx"))).alias("elasticity"))


def late_sales_curve(loads: DataFrame, order: Column) -> DataFrame:
    """How much of a week's final quantity was known so many weeks after its first load.

    ``loads`` holds each load once: ``idx, regionid, product, yearweek, loaded_at, qty``; ``order`` sorts them. A load
    adds its quantity less that of the load which it replaces, and what is known at an age is the sum of all
    that came until then. So no load is looked at once per age.
    """
    key = ["yearweek", "regionid", "product", F.when(F.col("regionid").isNull(), F.col("idx"))]
    replaced = F.lag("qty", 1, 0.0).over(Window.partitionBy(*key).orderBy(order))
    firsts = loads.groupBy("yearweek").agg(F.min(F.unix_micros("loaded_at")).alias("_first"))
    aged = loads.withColumn("_added", F.col("qty") - replaced).join(firsts, "yearweek")
    age = F.floor((F.unix_micros("loaded_at") - F.col("_first")) / MICROS_A_WEEK).cast("int")
    steps = aged.groupBy("yearweek", age.alias("age")).agg(F.count(F.lit(1)).alias("n_loads"), F.sum("_added").alias("_added"))
    ages = Window.partitionBy("yearweek").orderBy("age")
    known = steps.withColumn("known_qty", F.sum("_added").over(ages.rowsBetween(Window.unboundedPreceding, 0)))
    whole = ages.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = known.withColumn("final_qty", F.last("known_qty").over(whole))
    return known.withColumn("share", F.try_divide("known_qty", "final_qty")).drop("_added")


def unlisted(loads: DataFrame, column: str, master: DataFrame, listed: str, kind: str) -> DataFrame:
    """Ids in ``column`` that ``master`` lacks, with their loads, their quantity and the id probably meant.

    The suggestion equals the id but for case and outer white space; of several it is the smallest.
    """
    plain = lambda c: F.upper(strip_space(F.col(c)))
    sold = loads.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
        F.count(F.lit(1)).alias("n_loads"), F.sum("qty").alias("qty"))
    known = master.select(F.col(listed).alias("id")).distinct()
    meant = known.groupBy(plain("id").alias("_plain")).agg(F.min("id").alias("suggestion"))
    missing = sold.join(known, "id", "left_anti").withColumn("_plain", plain("id"))
    return missing.join(meant, "_plain", "left").select(F.lit(kind).alias("kind"), "id", "n_loads", "qty", "suggestion")
