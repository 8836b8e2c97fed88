"""Jobs over the latest loads: repaired weeks, growth, price reaction, late sales and unlisted ids.

A restated week counts once, with its latest load. Loads without a region are left out where a job follows
single stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions import parse_number, strip_space, week_number
from weekcast.operators import cleaning, comparisons, weeks
from weekcast.plans.common import NUMBER_OK_SQL, QTY_NUM_SQL, USABLE_SQL, WEEK_INT_SQL
from weekcast.plans.loads import load_order
from weekcast.sources.tables import read_table

GROWTH_YEAR = 2018


def latest_sales(spark: SparkSession, folder: str, first_week: int = 0, last_week: int = 99, tidy_ids: bool = False,
                 by_group: bool = False) -> DataFrame:
    """The latest usable load per region, product and week, as ``regionid, product, yearweek, qty``.

    ``tidy_ids`` trims and upper-cases region and product first; ``by_group`` keeps product groups apart.
    """
    rows = cleaning.usable_sales(read_table(spark, folder, "weekly_sellout"))
    rows = rows.where(F.col("regionid").isNotNull() & week_number(F.col("yearweek")).between(first_week, last_week))
    if tidy_ids:
        rows = rows.withColumns({c: F.upper(strip_space(F.col(c))) for c in ("regionid", "product")})
    keys = ["regionid", *(["productgroup"] if by_group else []), "product", "yearweek"]
    return rows.groupBy(*keys).agg(F.max_by("qty", load_order(F.col("loaded_at"), F.col("idx"))).alias("qty"))


def correct_abnormal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every series with its abnormal weeks replaced by what is normal around them."""
    return weeks.correct_abnormal(latest_sales(spark, folder, last_week=52))


def complete_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Every series without gaps, missing weeks interpolated."""
    return weeks.complete_weeks(latest_sales(spark, folder, 1, 52, tidy_ids=True))


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Change of yearly sales per region and product group, split into growth and unmatched weeks."""
    rows = latest_sales(spark, folder, last_week=52, tidy_ids=True, by_group=True)
    return comparisons.like_for_like(rows, GROWTH_YEAR)


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the quantity of each product reacts to its price in the same store."""
    prices = comparisons.store_prices(read_table(spark, folder, "price_quotes"))
    return comparisons.price_elasticity(latest_sales(spark, folder), prices)


def late_sales_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each week's final quantity known by the number of weeks since its first load."""
    loads = cleaning.usable_sales(read_table(spark, folder, "weekly_sellout"))
    loads = loads.select("idx", "regionid", "product", "yearweek", "loaded_at", "qty").distinct()
    return comparisons.late_sales_curve(loads, load_order(F.col("loaded_at"), F.col("idx")))


def unlisted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sold product and region ids that the masters lack, with the listed id probably meant."""
    sales = read_table(spark, folder, "weekly_sellout")
    loads = sales.select("idx", "product", "regionid", parse_number(F.col("qty")).alias("qty")).distinct()
    products, regions = (read_table(spark, folder, name) for name in ("product_master", "region_master"))
    found = comparisons.unlisted(loads, "product", products, "product_id", "product")
    return found.union(comparisons.unlisted(loads, "regionid", regions, "regionid", "region"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------

_TRIM = lambda c: rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _latest_sql(weeks_sql: str = "true", tidy: bool = False, group: str = "") -> str:
    ids = ", ".join(f"upper({_TRIM(c)}) AS {c}" if tidy else c for c in ("regionid", "product"))
    return f"""
SELECT regionid, {group} product, yearweek, q AS qty FROM (
  SELECT {ids}, productgroup, yearweek, loaded_at, idx, {QTY_NUM_SQL} AS q FROM weekly_sellout
  WHERE {USABLE_SQL} AND regionid IS NOT NULL AND {weeks_sql}) v
QUALIFY row_number() OVER (PARTITION BY regionid, {group} product, yearweek ORDER BY loaded_at DESC, idx DESC) = 1
"""


CORRECT_ABNORMAL_WEEKS_SQL = f"""
WITH l AS ({_latest_sql(f"{WEEK_INT_SQL} <= 52")}),
w AS (SELECT *, median(qty) OVER s AS normal, list(qty) OVER s AS near FROM l
      WINDOW s AS (PARTITION BY regionid, product ORDER BY yearweek ROWS BETWEEN 8 PRECEDING AND 8 FOLLOWING)),
d AS (SELECT * EXCLUDE near, list_aggregate(list_transform(near, lambda x: abs(x - normal)), 'median') AS spread FROM w)
SELECT *, spread > 0 AND abs(qty - normal) > 15 * spread AS abnormal,
       CASE WHEN spread > 0 AND abs(qty - normal) > 15 * spread THEN normal ELSE qty END AS clean_qty FROM d
"""

COMPLETE_WEEKS_SQL = f"""
WITH l AS (SELECT *, CAST(substr(yearweek, 1, 4) AS INTEGER) * 52 + {WEEK_INT_SQL} - 1 AS w
           FROM ({_latest_sql(f"{WEEK_INT_SQL} BETWEEN 1 AND 52", tidy=True)}) t),
span AS (SELECT regionid, product, unnest(range(min(w), max(w) + 1)) AS w FROM l GROUP BY regionid, product),
b AS (SELECT s.*, p.w AS w0, p.qty AS q0 FROM span s ASOF JOIN l p
      ON s.regionid = p.regionid AND s.product = p.product AND s.w >= p.w),
a AS (SELECT b.*, n.w AS w1, n.qty AS q1 FROM b ASOF JOIN l n
      ON b.regionid = n.regionid AND b.product = n.product AND b.w <= n.w)
SELECT regionid, product, printf('%04d%02d', w // 52, w % 52 + 1) AS yearweek,
       CASE WHEN w0 = w1 THEN q0 ELSE q0 + (q1 - q0) * (w - w0) / (w1 - w0) END AS qty, w0 <> w1 AS filled FROM a
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH l AS ({_latest_sql(f"{WEEK_INT_SQL} <= 52", tidy=True, group="productgroup,")}),
o AS (SELECT *, substr(yearweek, 5) AS w FROM l WHERE yearweek LIKE '{GROWTH_YEAR - 1}%'),
n AS (SELECT *, substr(yearweek, 5) AS w FROM l WHERE yearweek LIKE '{GROWTH_YEAR}%'),
m AS (SELECT regionid, productgroup, o.qty AS a, n.qty AS b FROM o FULL JOIN n USING (regionid, productgroup, product, w))
SELECT regionid, productgroup, coalesce(sum(a), 0) AS before, coalesce(sum(a) FILTER (b IS NULL), 0) AS lost,
       coalesce(sum(b - a), 0) AS change, coalesce(sum(b) FILTER (a IS NULL), 0) AS gained, coalesce(sum(b), 0) AS after,
       CASE WHEN sum(a) FILTER (b IS NOT NULL) <> 0 THEN sum(b - a) / sum(a) FILTER (b IS NOT NULL) END AS growth
FROM m GROUP BY regionid, productgroup
"""

PRICE_ELASTICITY_SQL = f"""
WITH p AS (SELECT regionid, product_id AS product, yearweek, net FROM (
    SELECT *, price - price * CASE WHEN isfinite(discount_rate) THEN discount_rate ELSE 0 END AS net FROM price_quotes
    WHERE upper({_TRIM('channel')}) = 'STORE') q WHERE isfinite(net) AND net > 0
  QUALIFY row_number() OVER (PARTITION BY regionid, product_id, yearweek ORDER BY quote_id DESC) = 1),
o AS (SELECT regionid, product, net, ln(net) AS x, ln(qty) AS y
      FROM (SELECT * FROM ({_latest_sql()}) t WHERE qty > 0) l JOIN p USING (regionid, product, yearweek)),
d AS (SELECT *, x - avg(x) OVER s AS dx, y - avg(y) OVER s AS dy, max(net) OVER s AS high, min(net) OVER s AS low
      FROM o WINDOW s AS (PARTITION BY regionid, product))
SELECT product, count(DISTINCT regionid) AS n_series, count(*) AS n_weeks, sum(dx * dy) / sum(dx * dx) AS elasticity
FROM d WHERE high - low >= 1e-6 * high GROUP BY product
"""

LATE_SALES_CURVE_SQL = f"""
WITH l AS (SELECT DISTINCT idx, regionid, product, yearweek, loaded_at, {QTY_NUM_SQL} AS qty FROM weekly_sellout WHERE {USABLE_SQL}),
g AS (SELECT *, CAST((epoch_us(loaded_at) - min(epoch_us(loaded_at)) OVER (PARTITION BY yearweek)) // 604800000000 AS INTEGER) AS age FROM l),
a AS (SELECT yearweek, age, count(*) AS n_loads FROM g GROUP BY yearweek, age),
k AS (SELECT a.yearweek, a.age, a.n_loads, g.qty FROM a JOIN g ON a.yearweek = g.yearweek AND g.age <= a.age
      QUALIFY row_number() OVER (PARTITION BY a.yearweek, a.age, regionid, product, CASE WHEN regionid IS NULL THEN idx END
                                 ORDER BY loaded_at DESC, idx DESC) = 1),
t AS (SELECT yearweek, age, n_loads, sum(qty) AS known_qty FROM k GROUP BY ALL),
f AS (SELECT *, last_value(known_qty) OVER (PARTITION BY yearweek ORDER BY age
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS final_qty FROM t)
SELECT *, CASE WHEN final_qty <> 0 THEN known_qty / final_qty END AS share FROM f
"""


def _unlisted_sql(kind: str, column: str, master: str, listed: str) -> str:
    return f"""
SELECT '{kind}' AS kind, {column} AS id, count(*) AS n_loads, sum(q) AS qty,
       (SELECT min({listed}) FROM {master} WHERE upper({_TRIM(listed)}) = upper({_TRIM('l.' + column)})) AS suggestion
FROM l WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {master} m WHERE m.{listed} = l.{column}) GROUP BY {column}
"""


UNLISTED_IDS_SQL = f"""
WITH l AS (SELECT DISTINCT idx, product, regionid, CASE WHEN {NUMBER_OK_SQL} THEN {QTY_NUM_SQL} END AS q FROM weekly_sellout)
{_unlisted_sql('product', 'product', 'product_master', 'product_id')}
UNION ALL {_unlisted_sql('region', 'regionid', 'region_master', 'regionid')}
"""
