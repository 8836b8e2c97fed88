"""Cleaning, filtering and reshaping jobs over the raw sales tables.

These are narrow jobs: projections and filters that Spark fuses into the Parquet scan, with
predicates on stored columns pushed down. The few that shuffle say so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions import parse_number, week_number, year_number
from weekcast.operators import cleaning, enrich, filters, reshape
from weekcast.plans.common import (
    NUMBER_OK_SQL,
    QTY_NUM_SQL,
    USABLE_SQL,
    WEEK_INT_SQL,
    overwrite_table,
    written,
)
from weekcast.settings import run_folder
from weekcast.sources.results import publish_run
from weekcast.sources.tables import read_table

CAP = 700000.0
FACTOR = 1.2
MIN_YEAR = 2016
# Products, region and week used by the product and segment extracts: the best-selling product,
# a runner-up and a product of the smallest scale, in one of the largest regions.
CHOSEN_PRODUCTS = ("P34015", "P51139", "P14624")
SEGMENT_REGION = "A000001"
SEGMENT_WEEK = "201710"
RANGE_START, RANGE_END = "201501", "201652"
FIRST_ROWS = 20

RAW_COLUMNS = ["regionid", "product", "yearweek", "qty", "idx"]

# Declared layout of the promotion table, by position, for conform_sales_schema.
PROMO_LAYOUT = T.StructType([
    T.StructField("region_id", T.StringType()),
    T.StructField("product_group", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("year_no", T.IntegerType()),
    T.StructField("week_no", T.IntegerType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("holiday_flag", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("promo_flag", T.StringType()),
    T.StructField("promo_share", T.DoubleType()),
])

# Declared layout of the uplift extract table.
EXTRACT_LAYOUT = T.StructType([
    T.StructField("regionid", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("yearweek", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("qty_new", T.DoubleType()),
])


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weekly_sellout")


def _promo(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "promo_weekly")


def project_working_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sell-out in the working layout: key, account, product, period, qty text, name."""
    return cleaning.project_sales(_sales(spark, folder))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion week, quantity and promotion share as doubles."""
    promo = _promo(spark, folder).select("regionid", "product", "yearweek", "week", "qty",
                                         "pro_percent")
    return cleaning.cast_measures(promo, {"week": "double", "qty": "double",
                                          "pro_percent": "double"})


def uplift_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Every sell-out row with its parsed quantity and 1.2 times that quantity."""
    sales = _sales(spark, folder).withColumn("qty_num", parse_number(F.col("qty")))
    return cleaning.uplift(sales, "qty_num", FACTOR).select(
        "regionid", "product", "yearweek", "idx", "qty_num", "qty_new")


def encode_promo_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion and holiday flags as 1/0 codes (only an exact 'Y' is 1)."""
    promo = _promo(spark, folder).select("regionid", "product", "yearweek", "promotion",
                                         "holiday")
    return cleaning.encode_flags(promo, {"promotion": "promotioncode", "holiday": "holidaycode"})


def cap_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed quantity capped at 700000 from above."""
    sales = _sales(spark, folder).withColumn("qty", parse_number(F.col("qty")))
    return cleaning.cap_values(sales, "qty", CAP).select(
        "regionid", "product", "yearweek", "idx", "qty")


def cap_qty_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Original and capped quantity side by side."""
    sales = _sales(spark, folder).withColumn("qty", parse_number(F.col("qty")))
    return cleaning.cap_with_audit(sales, "qty", CAP).select(
        "regionid", "product", "yearweek", "idx", "org_qty", "new_qty")


def conform_sales_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The promotion table renamed and typed by position to its declared layout."""
    return cleaning.conform_schema(_promo(spark, folder), PROMO_LAYOUT)


def export_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """The region master with upper-case column names."""
    return cleaning.normalize_columns(read_table(spark, folder, "region_master"), "upper")


def valid_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows whose period label has six characters."""
    return filters.valid_period_rows(_sales(spark, folder)).select(*RAW_COLUMNS)


def drop_abnormal_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Six-digit sell-out rows with week at most 52."""
    return filters.drop_weeks_above(_sales(spark, folder), 52).select(*RAW_COLUMNS)


def exclude_weeks(spark: SparkSession, folder: str, weeks: Sequence[str] = ("53",)) -> DataFrame:
    """Sell-out rows outside the named weeks of the year."""
    return filters.exclude_weeks(_sales(spark, folder), weeks).select(*RAW_COLUMNS)


def sales_from_year(spark: SparkSession, folder: str, year: int = MIN_YEAR) -> DataFrame:
    """Sell-out rows from ``year`` onwards."""
    return filters.from_year(_sales(spark, folder), year).select(*RAW_COLUMNS)


def filter_products(spark: SparkSession, folder: str,
                    products: Sequence[str] = CHOSEN_PRODUCTS) -> DataFrame:
    """Sell-out rows of the listed products, matched exactly."""
    return filters.only_members(_sales(spark, folder), "product", products).select(*RAW_COLUMNS)


def segment_slice(spark: SparkSession, folder: str) -> DataFrame:
    """One region, a set of products and one week."""
    chosen = filters.segment(_sales(spark, folder), {
        "regionid": SEGMENT_REGION, "product": list(CHOSEN_PRODUCTS), "yearweek": SEGMENT_WEEK})
    return chosen.select(*RAW_COLUMNS)


def period_range_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows with a label between 201501 and 201652 as text."""
    return filters.period_range(_sales(spark, folder), RANGE_START, RANGE_END).select(*RAW_COLUMNS)


def lookback_years(spark: SparkSession, folder: str, delta: int = 0) -> DataFrame:
    """Six-digit sell-out rows of the most recent years (all years when ``delta`` is 0)."""
    return filters.lookback(_sales(spark, folder), delta).select(*RAW_COLUMNS)


def sort_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The promotion table ordered by period, region, product and item."""
    promo = _promo(spark, folder).select("regionid", "product", "item", "yearweek", "qty")
    return reshape.sort_by_period(promo, ["regionid", "product", "item"])


def first_rows(spark: SparkSession, folder: str, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` sell-out rows in load order, ties broken by every other column."""
    sales = _sales(spark, folder)
    order = ["loaded_at", "idx"] + [c for c in sales.columns if c not in ("loaded_at", "idx")]
    return reshape.first_rows(sales, n, order).select(
        "idx", "loaded_at", "regionid", "product", "yearweek", "qty")


def _named_usable(spark: SparkSession, folder: str) -> DataFrame:
    sales = cleaning.usable_sales(_sales(spark, folder))
    rows = filters.drop_weeks_above(sales.select("regionid", "product", "yearweek", "qty"), 52)
    return enrich.join_product(rows, read_table(spark, folder, "product_master"), "left")


def product_extract_named(spark: SparkSession, folder: str,
                          products: Sequence[str] = CHOSEN_PRODUCTS) -> DataFrame:
    """Named sell-out rows of chosen products in the six-column working layout."""
    named = filters.only_members(_named_usable(spark, folder), "product", products)
    return named.select(
        F.concat(F.col("regionid"), F.lit("_"), F.col("product")).alias("keycol"),
        F.col("regionid").alias("accountid"),
        "product", "yearweek", "qty", "product_name")


def build_uplift_extract(spark: SparkSession, sales: DataFrame, out: str,
                         products: Sequence[str], min_year: int = MIN_YEAR,
                         weeks: Sequence[str] = ("52",), factor: float = FACTOR) -> DataFrame:
    """Writes the uplift extract (five declared columns) and its rejected rows under ``out``.

    The view ``uplift_extract`` then shows the newest extract.
    """
    checked = cleaning.check_sales(sales)
    rejected = checked.where(F.col("reason").isin(cleaning.BAD_PERIOD, cleaning.BAD_QTY))
    overwrite_table(rejected, f"{out}/rejected", few_rows=True)
    rows = cleaning.usable_sales(sales)
    rows = filters.from_year(rows, min_year)
    rows = filters.exclude_weeks(rows, weeks)
    rows = filters.only_members(rows, "product", products)
    rows = cleaning.uplift(rows, "qty", factor)
    extract = cleaning.conform_schema(
        rows.select("regionid", "product", "yearweek", "qty", "qty_new"), EXTRACT_LAYOUT)
    stored = written(spark, extract, f"{out}/extract")
    publish_run(spark, out, "uplift_extract", "extract")
    return stored


def uplift_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen products from 2016 without week 52, with a 1.2 uplift column."""
    return build_uplift_extract(spark, _sales(spark, folder),
                                run_folder(spark, "uplift_extract"), CHOSEN_PRODUCTS)


def stack_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and planned quantity stacked into MEASURE / SALES rows."""
    sales = _sales(spark, folder).select(
        F.col("productgroup").alias("PRODUCTGROUP"), F.col("product").alias("PRODUCT"),
        F.col("item").alias("ITEM"), F.col("yearweek").alias("YEARWEEK"),
        parse_number(F.col("qty")).alias("REAL-QTY"),
        F.col("target").cast("double").alias("TARGET-QTY"))
    return reshape.stack_measures(sales, ["PRODUCTGROUP", "PRODUCT", "ITEM", "YEARWEEK"],
                                  ["REAL-QTY", "TARGET-QTY"])


def build_series_key(spark: SparkSession, folder: str) -> DataFrame:
    """Region and product joined into one key with '_'."""
    sales = _sales(spark, folder)
    return reshape.build_series_key(sales, ["regionid", "product"]).select(
        "idx", "regionid", "product", "keycol")


def split_series_key(spark: SparkSession, folder: str) -> DataFrame:
    """The key split again on '_' into region and product parts.

    A region id that itself holds '_' comes out split in the wrong place; that is what splitting
    such keys does, and the job shows it.
    """
    keyed = reshape.build_series_key(_sales(spark, folder), ["regionid", "product"])
    return reshape.split_series_key(keyed, ["region_part", "product_part"]).select(
        "idx", "keycol", "region_part", "product_part")


def split_yearweek(spark: SparkSession, folder: str) -> DataFrame:
    """Integer year (characters 1-4) and week (5-6) of the label, null unless all digits."""
    return _sales(spark, folder).select(
        "idx", "yearweek",
        year_number(F.col("yearweek")).alias("year"),
        week_number(F.col("yearweek")).alias("week"))


def normalize_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct period label parsed into year, week and canonical ``YYYYWW``."""
    labels = _sales(spark, folder).select(F.col("yearweek").alias("label")).distinct()
    return reshape.with_parsed_labels(labels, "label")


# Reference SQL (DuckDB) ------------------------------------------------------------------------

_RAW = "regionid, product, yearweek, qty, idx"
_IN_PRODUCTS = "(" + ", ".join(f"'{p}'" for p in CHOSEN_PRODUCTS) + ")"
_QTY_OR_NULL = f"CASE WHEN {NUMBER_OK_SQL} THEN {QTY_NUM_SQL} END"

PROJECT_WORKING_LAYOUT_SQL = """
SELECT regionid || '_' || product AS keycol, regionid AS accountid, product, yearweek, qty,
       'test' AS productname
FROM weekly_sellout
"""

CAST_MEASURES_SQL = """
SELECT regionid, product, yearweek, TRY_CAST(week AS DOUBLE) AS week,
       TRY_CAST(qty AS DOUBLE) AS qty, TRY_CAST(pro_percent AS DOUBLE) AS pro_percent
FROM promo_weekly
"""

UPLIFT_QTY_SQL = f"""
SELECT regionid, product, yearweek, idx, q AS qty_num, q * {FACTOR} AS qty_new
FROM (SELECT *, {_QTY_OR_NULL} AS q FROM weekly_sellout) s
"""

ENCODE_PROMO_FLAGS_SQL = """
SELECT regionid, product, yearweek, promotion, holiday,
       CAST(CASE WHEN promotion = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS promotioncode,
       CAST(CASE WHEN holiday = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS holidaycode
FROM promo_weekly
"""

CAP_QTY_SQL = f"""
SELECT regionid, product, yearweek, idx, CASE WHEN q > {CAP} THEN {CAP} ELSE q END AS qty
FROM (SELECT *, {_QTY_OR_NULL} AS q FROM weekly_sellout) s
"""

CAP_QTY_AUDIT_SQL = f"""
SELECT regionid, product, yearweek, idx, q AS org_qty,
       CASE WHEN q > {CAP} THEN {CAP} ELSE q END AS new_qty
FROM (SELECT *, {_QTY_OR_NULL} AS q FROM weekly_sellout) s
"""

CONFORM_SALES_SCHEMA_SQL = """
SELECT regionid AS region_id, productgroup AS product_group, product AS product_id,
       item AS item_id, yearweek AS period, TRY_CAST(year AS INTEGER) AS year_no,
       TRY_CAST(week AS INTEGER) AS week_no, qty, holiday AS holiday_flag,
       hclus AS cluster, promotion AS promo_flag, pro_percent AS promo_share
FROM promo_weekly
"""

EXPORT_COLUMN_NAMES_SQL = """
SELECT regionid AS REGIONID, regionname AS REGIONNAME, ap1id AS AP1ID, ap1name AS AP1NAME
FROM region_master
"""

VALID_PERIOD_ROWS_SQL = f"SELECT {_RAW} FROM weekly_sellout WHERE length(yearweek) = 6"

DROP_ABNORMAL_WEEKS_SQL = f"""
SELECT {_RAW} FROM weekly_sellout
WHERE regexp_matches(yearweek, '^[0-9]{{6}}$') AND {WEEK_INT_SQL} <= 52
"""

EXCLUDE_WEEKS_SQL = f"""
SELECT {_RAW} FROM weekly_sellout
WHERE substr(yearweek, 5, 2) IS NULL OR substr(yearweek, 5, 2) NOT IN ('53')
"""

SALES_FROM_YEAR_SQL = f"""
SELECT {_RAW} FROM weekly_sellout
WHERE regexp_matches(substr(yearweek, 1, 4), '^[0-9]+$')
  AND CAST(substr(yearweek, 1, 4) AS INTEGER) >= {MIN_YEAR}
"""

FILTER_PRODUCTS_SQL = f"SELECT {_RAW} FROM weekly_sellout WHERE product IN {_IN_PRODUCTS}"

SEGMENT_SLICE_SQL = f"""
SELECT {_RAW} FROM weekly_sellout
WHERE regionid = '{SEGMENT_REGION}' AND product IN {_IN_PRODUCTS} AND yearweek = '{SEGMENT_WEEK}'
"""

PERIOD_RANGE_SLICE_SQL = f"""
SELECT {_RAW} FROM weekly_sellout
WHERE yearweek COLLATE "C" BETWEEN '{RANGE_START}' AND '{RANGE_END}'
"""

LOOKBACK_YEARS_SQL = f"""
WITH six AS (SELECT *, CAST(substr(yearweek, 1, 4) AS INTEGER) AS y FROM weekly_sellout
             WHERE regexp_matches(yearweek, '^[0-9]{{6}}$'))
SELECT {_RAW} FROM six WHERE y >= (SELECT min(y) FROM six)
"""

SORT_BY_PERIOD_SQL = """
SELECT regionid, product, item, yearweek, qty FROM promo_weekly
ORDER BY yearweek NULLS FIRST, regionid NULLS FIRST, product NULLS FIRST, item NULLS FIRST
"""

FIRST_ROWS_SQL = f"""
SELECT idx, loaded_at, regionid, product, yearweek, qty FROM weekly_sellout
ORDER BY loaded_at NULLS FIRST, idx NULLS FIRST, regionid NULLS FIRST, productgroup NULLS FIRST,
         product NULLS FIRST, item NULLS FIRST, yearweek NULLS FIRST, year NULLS FIRST,
         week NULLS FIRST, qty NULLS FIRST, target NULLS FIRST
LIMIT {FIRST_ROWS}
"""

PRODUCT_EXTRACT_NAMED_SQL = f"""
SELECT u.regionid || '_' || u.product AS keycol, u.regionid AS accountid, u.product,
       u.yearweek, u.qty, p.product_name
FROM (SELECT regionid, product, yearweek, {QTY_NUM_SQL} AS qty FROM weekly_sellout
      WHERE {USABLE_SQL} AND {WEEK_INT_SQL} <= 52) u
LEFT JOIN product_master p ON u.product = p.product_id
WHERE u.product IN {_IN_PRODUCTS}
"""

UPLIFT_EXTRACT_SQL = f"""
SELECT regionid, product, yearweek, qty, qty * {FACTOR} AS qty_new
FROM (SELECT regionid, product, yearweek, {QTY_NUM_SQL} AS qty FROM weekly_sellout
      WHERE {USABLE_SQL}) u
WHERE CAST(substr(yearweek, 1, 4) AS INTEGER) >= {MIN_YEAR}
  AND substr(yearweek, 5, 2) NOT IN ('52') AND product IN {_IN_PRODUCTS}
"""

STACK_MEASURES_SQL = f"""
SELECT 'REAL-QTY' AS MEASURE, productgroup AS PRODUCTGROUP, product AS PRODUCT, item AS ITEM,
       yearweek AS YEARWEEK, {_QTY_OR_NULL} AS SALES FROM weekly_sellout
UNION ALL
SELECT 'TARGET-QTY', productgroup, product, item, yearweek, target FROM weekly_sellout
"""

BUILD_SERIES_KEY_SQL = """
SELECT idx, regionid, product, regionid || '_' || product AS keycol FROM weekly_sellout
"""

SPLIT_SERIES_KEY_SQL = """
SELECT idx, keycol, split_part(keycol, '_', 1) AS region_part,
       split_part(keycol, '_', 2) AS product_part
FROM (SELECT idx, regionid || '_' || product AS keycol FROM weekly_sellout) k
"""

SPLIT_YEARWEEK_SQL = """
SELECT idx, yearweek,
       CASE WHEN regexp_matches(substr(yearweek, 1, 4), '^[0-9]+$')
            THEN CAST(substr(yearweek, 1, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_matches(substr(yearweek, 5, 2), '^[0-9]+$')
            THEN CAST(substr(yearweek, 5, 2) AS INTEGER) END AS week
FROM weekly_sellout
"""


def parsed_labels_sql(source: str) -> str:
    """Reference SQL of the label parser over a relation with one ``label`` column."""
    t = "trim(label)"
    forms = r"'^[0-9]{4}([0-9]{1,2}|;[0-9]{1,2}|[0-9]{2}W|-W[0-9]{2})$'"
    week = rf"TRY_CAST(regexp_extract({t}, '^[0-9]{{4}}(?:;|-W)?([0-9]{{1,2}})W?$', 1) AS INTEGER)"
    year = f"TRY_CAST(substr({t}, 1, 4) AS INTEGER)"
    ok = f"(regexp_matches({t}, {forms}) AND {week} BETWEEN 1 AND 53)"
    return f"""
SELECT label, CASE WHEN ok THEN y END AS year, CASE WHEN ok THEN w END AS week,
       CASE WHEN ok THEN lpad(CAST(y AS VARCHAR), 4, '0') || lpad(CAST(w AS VARCHAR), 2, '0')
       END AS canonical, ok AS valid
FROM (SELECT label, {year} AS y, {week} AS w, coalesce({ok}, false) AS ok FROM ({source}) s) p
"""


NORMALIZE_PERIODS_SQL = parsed_labels_sql(
    "SELECT DISTINCT yearweek AS label FROM weekly_sellout")
