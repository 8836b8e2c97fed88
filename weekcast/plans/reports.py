"""Management reports that bring sell-out together with the masters and the price quotes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions import is_six_digits, strip_space
from weekcast.functions.numbers import NUMBER_TEXT
from weekcast.operators import cleaning
from weekcast.operators.pricing import net_price
from weekcast.plans.common import QTY_NUM_SQL, USABLE_SQL
from weekcast.sources.sql import query_tables
from weekcast.sources.tables import read_table

AREA_PLAN_TABLES = ("weekly_sellout", "region_master")

# Sold against planned quantity per area, product group and year, in Spark SQL. Sums are made per
# region before the join with the areas, so the join sees few rows.
AREA_PLAN = rf"""
WITH numbered AS (
  SELECT *, try_cast(regexp_extract(qty, r'{NUMBER_TEXT}', 1) AS double) AS sold
  FROM {{weekly_sellout}} WHERE yearweek RLIKE r'^[0-9]+\z' AND length(yearweek) = 6
), latest AS (
  SELECT regionid, max_by(struct(productgroup, left(yearweek, 4) AS year, sold, target),
                          struct(loaded_at, idx)) AS load
  FROM numbered WHERE abs(sold) < double('infinity')
  GROUP BY regionid, product, yearweek, if(regionid IS NULL, idx, NULL)
), regions AS (
  SELECT regionid, load.productgroup, load.year, sum(load.sold) AS qty,
         sum(load.target) FILTER (WHERE abs(load.target) < double('infinity')) AS target,
         sum(load.sold) FILTER (WHERE abs(load.target) < double('infinity')) AS planned_qty
  FROM latest GROUP BY regionid, load.productgroup, load.year
), areas AS (
  SELECT regionid, min(ap1id) AS ap1id FROM {{region_master}} GROUP BY regionid
), names AS (
  SELECT ap1id, min(ap1name) AS ap1name FROM {{region_master}} GROUP BY ap1id
), sums AS (
  SELECT ap1id, productgroup, year, sum(qty) AS qty, sum(target) AS target,
         sum(planned_qty) AS planned_qty
  FROM regions LEFT JOIN areas USING (regionid) GROUP BY ap1id, productgroup, year
)
SELECT ap1id, ap1name, productgroup, year, qty, target,
       planned_qty / nullif(target, 0) AS attainment
FROM sums LEFT JOIN names USING (ap1id)
"""


def area_plan_report(spark: SparkSession, folder: str, tables: Sequence[str] = AREA_PLAN_TABLES,
                     sql: str = AREA_PLAN) -> DataFrame:
    """Answers ``sql`` over the named tables of ``folder``; ``{name}`` stands for a table.

    The default statement compares sold with planned quantity per sales area, product group and
    year, counting the latest load of each region, product and week.
    """
    return query_tables(spark, sql, **{name: read_table(spark, folder, name) for name in tables})


def with_quote(loads: DataFrame, quotes: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Adds to every row of ``loads`` the latest ``quote`` of its ``keys`` up to its ``yearweek``, as ``name``.

    ``quotes`` hold one ``quote`` per key and week. Each applies until the next one of its key, so at most
    one of them meets a load, and a key with very many loads can be split over tasks.
    """
    following = F.lead("yearweek").over(Window.partitionBy(*keys).orderBy("yearweek"))
    spans = quotes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("yearweek").alias("_from"),
                          following.alias("_until"), F.col("quote").alias(name))
    met = (F.col("yearweek") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("yearweek") < F.col("_until")))
    for key in keys:
        met = (F.col(key) == F.col(f"_{key}")) & met
    return loads.join(spans, met, "left").drop("_from", "_until", *[f"_{k}" for k in keys])


def value_loads(sales: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every usable load with the store price of its week and its value at that price.

    The region's own latest quote goes first, a quote without a region stands in where there is none.
    The loads are read once.
    """
    loads = cleaning.usable_sales(sales).select("idx", "regionid", "product", "yearweek", "qty")
    loads = loads.dropDuplicates(["idx"])
    rate = F.when(F.abs("discount_rate") < float("inf"), F.col("discount_rate"))
    price = F.col("price")
    store = quotes.where(
        is_six_digits(F.col("yearweek")) & (price > 0) & (price < float("inf"))
        & (F.upper(strip_space(F.col("channel"))) == "STORE"))
    quote = F.struct("quote_id", F.coalesce(net_price(price, rate), price).alias("unit_price"))
    store = store.groupBy(F.col("product_id").alias("product"), "regionid", "yearweek").agg(
        F.max(quote).alias("quote"))

    priced = with_quote(loads, store.where("regionid is not null"), ["product", "regionid"], "_own")
    priced = with_quote(priced, store.where("regionid is null"), ["product"], "_national")
    priced = priced.withColumn("_quote", F.coalesce("_own", "_national"))
    return priced.select("idx", "regionid", "product", "yearweek", "qty", "_quote.quote_id",
                         "_quote.unit_price", (F.col("qty") * F.col("_quote.unit_price")).alias("amount"))


def sellout_value(spark: SparkSession, folder: str) -> DataFrame:
    """Every sell-out load valued at the store price that applied in its week."""
    return value_loads(read_table(spark, folder, "weekly_sellout"), read_table(spark, folder, "price_quotes"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------

AREA_PLAN_REPORT_SQL = f"""
WITH loads AS (
  SELECT *, {QTY_NUM_SQL} AS q, row_number() OVER (
           PARTITION BY regionid, product, yearweek, CASE WHEN regionid IS NULL THEN idx END
           ORDER BY loaded_at DESC, idx DESC) AS rn
  FROM weekly_sellout WHERE {USABLE_SQL}
), placed AS (
  SELECT (SELECT min(ap1id) FROM region_master r WHERE r.regionid = l.regionid) AS ap1id,
         productgroup, substr(yearweek, 1, 4) AS year, q,
         CASE WHEN isfinite(target) THEN target END AS t
  FROM loads l WHERE rn = 1
)
SELECT ap1id, (SELECT min(ap1name) FROM region_master r WHERE r.ap1id = p.ap1id) AS ap1name,
       productgroup, year, sum(q) AS qty, sum(t) AS target,
       sum(q) FILTER (WHERE t IS NOT NULL) / nullif(sum(t), 0) AS attainment
FROM placed p GROUP BY ap1id, productgroup, year
"""

SELLOUT_VALUE_SQL = f"""
WITH loads AS (
  SELECT DISTINCT ON (idx) idx, regionid, product, yearweek, {QTY_NUM_SQL} AS qty
  FROM weekly_sellout WHERE {USABLE_SQL}
), quotes AS (
  SELECT quote_id, product_id, regionid, yearweek, CASE WHEN isfinite(discount_rate)
         THEN price - price * discount_rate ELSE price END AS unit_price
  FROM price_quotes WHERE regexp_full_match(yearweek, '[0-9]{{6}}') AND price > 0
    AND isfinite(price) AND regexp_full_match(upper(channel), '\\s*STORE\\s*')
), priced AS (
  SELECT l.*, q.quote_id, q.unit_price, row_number() OVER (
           PARTITION BY l.idx ORDER BY q.regionid IS NULL, q.yearweek DESC, q.quote_id DESC) AS rn
  FROM loads l LEFT JOIN quotes q ON q.product_id = l.product AND q.yearweek <= l.yearweek
   AND (q.regionid = l.regionid OR q.regionid IS NULL)
)
SELECT idx, regionid, product, yearweek, qty, quote_id, unit_price, qty * unit_price AS amount
FROM priced WHERE rn = 1
"""
