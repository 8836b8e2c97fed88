"""Master-data joins, validation and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions import parse_number
from weekcast.operators import cleaning, enrich
from weekcast.plans.common import NUMBER_OK_SQL, QTY_NUM_SQL
from weekcast.settings import run_folder
from weekcast.sources.results import publish_run
from weekcast.sources import catalog, files
from weekcast.sources.jdbc import write_jdbc
from weekcast.sources.tables import read_table

RAW_COLUMNS = ["regionid", "product", "yearweek", "qty", "idx"]
SELLOUT_COLUMNS = ["regionid", "productgroup", "product", "item", "yearweek", "year", "week",
                   "qty", "target", "idx", "loaded_at"]
REGION_COLUMNS = ["regionid", "regionname", "ap1id", "ap1name"]
ENRICHED_TABLE = "enriched_sales"
QUOTE_COLUMNS = ["quote_id", "product_id", "regionid", "yearweek", "channel", "price",
                 "discount_rate"]


def _joined_products(spark: SparkSession, folder: str, how: str) -> DataFrame:
    sales = read_table(spark, folder, "weekly_sellout").select(*RAW_COLUMNS)
    products = read_table(spark, folder, "product_master")
    return enrich.join_product(sales, products, how).select(*RAW_COLUMNS, "product_name")


def _joined_regions(spark: SparkSession, folder: str, how: str) -> DataFrame:
    sales = read_table(spark, folder, "weekly_sellout").select(*RAW_COLUMNS)
    regions = read_table(spark, folder, "region_master")
    return enrich.join_region(sales, regions, how).select(*RAW_COLUMNS, "regionname")


def join_product_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows with product names; rows of unknown products are dropped."""
    return _joined_products(spark, folder, "inner")


def join_product_left(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows with product names; rows of unknown products keep a null name."""
    return _joined_products(spark, folder, "left")


def join_region_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows with region names; rows of unknown regions are dropped."""
    return _joined_regions(spark, folder, "inner")


def join_region_left(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out rows with region names; rows of unknown regions keep a null name."""
    return _joined_regions(spark, folder, "left")


def build_validated_sales(spark: SparkSession, sales: DataFrame, out: str) -> DataFrame:
    """Checks every row once and writes clean and rejected rows as two tables in one pass.

    The rows are written once, with all their columns, split by status into ``out/validated/status=clean`` (the clean
    table) and ``out/validated/status=quarantine`` (rejected rows with their reason). Returns
    both together.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    checked = cleaning.check_sales(sales).withColumn("status", status)
    # With a file open per status, tasks need not sort their rows by status first.
    files_open = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(files_open)
    spark.conf.set(files_open, "2")
    try:
        checked.write.mode("overwrite").partitionBy("status").parquet(f"{out}/validated")
    finally:
        spark.conf.set(files_open, before)
    return spark.read.schema(checked.schema).parquet(f"{out}/validated").select(
        "regionid", "product", "yearweek", "qty", "idx", "loaded_at", "qty_num", "reason")


def validate_sellout(spark: SparkSession, folder: str) -> DataFrame:
    """Every sell-out row with its parsed quantity and rejection reason (null when clean)."""
    sales = read_table(spark, folder, "weekly_sellout")
    return build_validated_sales(spark, sales, run_folder(spark, "validate_sellout"))


def build_enriched_export(spark: SparkSession, sales: DataFrame, regions: DataFrame, out: str,
                          table: str | None = None, jdbc: dict | None = None) -> DataFrame:
    """Region names added to sell-out, computed once and exported three ways.

    The join is written once to ``out/enriched``. That stored copy becomes the table (catalog
    table ``table`` is pointed at it, replacing the previous one, and a database table is
    overwritten from it when ``jdbc`` gives ``url``, ``table`` and ``properties``), and the single
    UTF-8 CSV file with header (``out/csv``) and the comma-joined text parts (``out/text``) are
    written from it, so the join never runs twice.
    """
    rows = sales.select("regionid", "product", "yearweek", parse_number(F.col("qty")).alias("qty"))
    joined = enrich.join_region(rows, regions, "left")
    enriched = cleaning.normalize_columns(
        joined.select("regionid", "product", "yearweek", "qty", "regionname"), "upper")
    enriched.write.mode("overwrite").parquet(f"{out}/enriched")
    stored = spark.read.parquet(f"{out}/enriched")
    if table:
        catalog.publish_table(spark, table, f"{out}/enriched")
    if jdbc:
        write_jdbc(stored, jdbc["url"], jdbc["table"], jdbc["properties"])
    files.write_large_csv(stored, f"{out}/csv")
    files.write_text(stored, f"{out}/text")
    return stored


def export_enriched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sell-out with region names, exported as a table, one CSV file and text parts."""
    return build_enriched_export(spark, read_table(spark, folder, "weekly_sellout"),
                                 read_table(spark, folder, "region_master"),
                                 run_folder(spark, "export_enriched_sales"),
                                 table=ENRICHED_TABLE)


def export_csv_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The sell-out table written as CSV parts with a header, read back as text.

    Each run has a folder of its own; the newest complete one is the current export (see
    :mod:`weekcast.sources.results`).
    """
    run = run_folder(spark, "export_csv_parts")
    out = f"{run}/csv"
    files.write_csv(files.as_text(read_table(spark, folder, "weekly_sellout")), out, header=True)
    publish_run(spark, run)
    return files.read_back_csv(spark, out, SELLOUT_COLUMNS)


def export_single_csv(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """The region master written as exactly one CSV file with a header, read back."""
    out = run_folder(spark, "export_single_csv", "csv")
    files.write_csv(read_table(spark, folder, "region_master"), out, header=True,
                    encoding=encoding, single_file=True)
    return files.read_back_csv(spark, out, REGION_COLUMNS, encoding=encoding)


def export_delimited_text(spark: SparkSession, folder: str) -> DataFrame:
    """Price quotes written as comma-joined text lines (no quoting, null as null), read back."""
    out = run_folder(spark, "export_delimited_text", "text")
    files.write_text(read_table(spark, folder, "price_quotes").select(*QUOTE_COLUMNS), out)
    return spark.read.text(out).select(F.col("value").alias("line"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------

_RAW_S = "s.regionid, s.product, s.yearweek, s.qty, s.idx"

JOIN_PRODUCT_INNER_SQL = f"""
SELECT {_RAW_S}, p.product_name FROM weekly_sellout s JOIN product_master p
ON s.product = p.product_id
"""
JOIN_PRODUCT_LEFT_SQL = JOIN_PRODUCT_INNER_SQL.replace(" JOIN ", " LEFT JOIN ")
JOIN_REGION_INNER_SQL = f"""
SELECT {_RAW_S}, r.regionname FROM weekly_sellout s JOIN region_master r
ON s.regionid = r.regionid
"""
JOIN_REGION_LEFT_SQL = JOIN_REGION_INNER_SQL.replace(" JOIN ", " LEFT JOIN ")

VALIDATE_SELLOUT_SQL = f"""
SELECT regionid, product, yearweek, qty, idx, loaded_at, q AS qty_num,
       CASE WHEN NOT coalesce(regexp_matches(yearweek, '^[0-9]{{6}}$'), false) THEN 'bad_period'
            WHEN q IS NULL THEN 'bad_qty'
            WHEN CAST(substr(yearweek, 5, 2) AS INTEGER) > 52 THEN 'week_53' END AS reason
FROM (SELECT *, CASE WHEN {NUMBER_OK_SQL} THEN {QTY_NUM_SQL} END AS q FROM weekly_sellout) s
"""

EXPORT_ENRICHED_SALES_SQL = f"""
SELECT s.regionid AS REGIONID, s.product AS PRODUCT, s.yearweek AS YEARWEEK,
       CASE WHEN {NUMBER_OK_SQL.replace('qty', 's.qty')} THEN {QTY_NUM_SQL.replace('qty', 's.qty')}
       END AS QTY, r.regionname AS REGIONNAME
FROM weekly_sellout s LEFT JOIN region_master r ON s.regionid = r.regionid
"""

EXPORT_SINGLE_CSV_SQL = "SELECT regionid, regionname, ap1id, ap1name FROM region_master"

EXPORT_DELIMITED_TEXT_SQL = """
SELECT concat_ws(',', """ + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in QUOTE_COLUMNS) + """) AS line
FROM price_quotes
"""

COPY_SALES_TABLE_SQL = "SELECT " + ", ".join(SELLOUT_COLUMNS) + " FROM weekly_sellout"
