"""Demand regression jobs over the promotion table.

Rows from 201501 to 201652; training up to 201630, test after it; features are week, promotion
share and holiday code; the label is the weekly quantity.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators import cleaning, filters, forecast, reshape
from weekcast.plans.common import written
from weekcast.settings import run_folder
from weekcast.sources.results import publish_run
from weekcast.sources.tables import read_table

START, END, CUTOFF = "201501", "201652", "201630"
SCORED_COLUMNS = ["regionid", "productgroup", "product", "item", "yearweek", "qty", "prediction"]
REPORT_TABLE = "forecast_report"


def _inputs(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.model_input(read_table(spark, folder, "promo_weekly"), START, END)


def split_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Promotion rows of the modelling range labelled ``train`` or ``test`` by the cutoff."""
    promo = read_table(spark, folder, "promo_weekly")
    rows = filters.period_range(promo, START, END)
    return forecast.label_split(rows, CUTOFF).select(
        "regionid", "product", "yearweek", F.col("qty").cast("double").alias("qty"), "split")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature vector ``[week, pro_percent, holidaycode]`` and label of each model row."""
    rows = forecast.vector_as_array(forecast.assemble_features(_inputs(spark, folder)))
    return rows.select("regionid", "product", "yearweek", F.col("qty").alias("label"), "features")


def _scored(spark: SparkSession, folder: str, model: str):
    train, test = forecast.split_by_period(_inputs(spark, folder), CUTOFF)
    fitted, scored = forecast.fit_and_score(train, test, model)
    return fitted, scored.select(*SCORED_COLUMNS)


def forecast_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Regression-tree predictions for the held-out weeks."""
    return _scored(spark, folder, "decision_tree")[1]


def forecast_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions for the held-out weeks."""
    return _scored(spark, folder, "linear_regression")[1]


def forecast_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random-forest predictions for the held-out weeks."""
    return _scored(spark, folder, "random_forest")[1]


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out size, RMSE and MAE of the least-squares forecast."""
    return forecast.regression_metrics(_scored(spark, folder, "linear_regression")[1])


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE and MAE of the tree, least-squares and forest forecasts.

    The model rows, cut to the period, features and label, are kept in memory (spilling to
    disk) while the three models train, and the metrics are stored before that copy is released.
    """
    needed = ["yearweek", *forecast.FEATURES, forecast.LABEL]
    inputs = _inputs(spark, folder).select(*needed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = forecast.split_by_period(inputs, CUTOFF)
        results = []
        for name in forecast.REGRESSORS:
            _, scored = forecast.fit_and_score(train, test, name)
            metrics = forecast.regression_metrics(scored)
            results.append(metrics.select(F.lit(name).alias("model"), "rmse", "mae"))
        table = results[0].unionByName(results[1]).unionByName(results[2])
        return written(spark, table, run_folder(spark, "compare_models", "metrics"))
    finally:
        inputs.unpersist()


def describe_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted regression tree as one row per node."""
    fitted, _ = _scored(spark, folder, "decision_tree")
    return forecast.tree_nodes(spark, fitted, run_folder(spark, "describe_tree", "model"))


def build_forecast_report(spark: SparkSession, promo: DataFrame, out: str) -> DataFrame:
    """Tree forecast report: writes metrics, tree description and the long-form report table.

    * ``out/metrics``: hold-out size, RMSE and MAE;
    * ``out/tree.txt``: the tree's splits and leaf values in readable form;
    * ``out/report``: ``MEASURE`` (``REAL-QTY`` or ``PREDICTION-QTY``), ``PRODUCTGROUP``,
      ``PRODUCT``, ``ITEM``, ``YEARWEEK``, ``SALES``; the view ``forecast_report`` shows the
      newest one.
    """
    inputs = forecast.model_input(promo, START, END)
    train, test = forecast.split_by_period(inputs, CUTOFF)
    fitted, scored = forecast.fit_and_score(train, test, "decision_tree")
    scored = written(spark, scored.select(*SCORED_COLUMNS), f"{out}/scored")
    forecast.regression_metrics(scored).write.mode("overwrite").parquet(f"{out}/metrics")
    description = spark.createDataFrame([(fitted.stages[-1].toDebugString,)], "value string")
    description.coalesce(1).write.mode("overwrite").text(f"{out}/tree.txt")
    wide = scored.select(
        F.col("productgroup"), F.col("product"), F.col("item"), F.col("yearweek"),
        F.col("qty").alias("REAL-QTY"), F.col("prediction").alias("PREDICTION-QTY"))
    wide = cleaning.normalize_columns(wide, "upper")
    report = reshape.stack_measures(wide, ["PRODUCTGROUP", "PRODUCT", "ITEM", "YEARWEEK"],
                                    ["REAL-QTY", "PREDICTION-QTY"])
    stored = written(spark, report, f"{out}/report")
    publish_run(spark, out, REPORT_TABLE, "report")
    return stored


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Actual and tree-predicted quantity of the held-out weeks in long form."""
    return build_forecast_report(spark, read_table(spark, folder, "promo_weekly"),
                                 run_folder(spark, "forecast_report"))


# Reference SQL (DuckDB) ------------------------------------------------------------------------

SPLIT_BY_PERIOD_SQL = f"""
SELECT regionid, product, yearweek, CAST(qty AS DOUBLE) AS qty,
       CASE WHEN yearweek <= '{CUTOFF}' THEN 'train' ELSE 'test' END AS split
FROM promo_weekly WHERE yearweek BETWEEN '{START}' AND '{END}'
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT regionid, product, yearweek, qty AS label,
       [TRY_CAST(week AS DOUBLE), pro_percent,
        CASE WHEN holiday = 'Y' THEN 1.0 ELSE 0.0 END] AS features
FROM promo_weekly
WHERE yearweek BETWEEN '{START}' AND '{END}'
  AND qty IS NOT NULL AND TRY_CAST(week AS DOUBLE) IS NOT NULL AND pro_percent IS NOT NULL
"""

# Least squares with an intercept, solved from population covariances by Cramer's rule:
# slopes b solve S b = c with S the feature covariance matrix and c the feature-label
# covariances; the intercept is mean(y) - b . mean(x).
_LEAST_SQUARES_SQL = f"""
WITH m AS ({ASSEMBLE_FEATURES_SQL}),
t AS (SELECT features[1] AS x1, features[2] AS x2, features[3] AS x3, label AS y
      FROM m WHERE yearweek <= '{CUTOFF}'),
s AS (SELECT covar_pop(x1, x1) a11, covar_pop(x1, x2) a12, covar_pop(x1, x3) a13,
             covar_pop(x2, x2) a22, covar_pop(x2, x3) a23, covar_pop(x3, x3) a33,
             covar_pop(x1, y) c1, covar_pop(x2, y) c2, covar_pop(x3, y) c3,
             avg(x1) m1, avg(x2) m2, avg(x3) m3, avg(y) my FROM t),
d AS (SELECT *, a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13)
                + a13 * (a12 * a23 - a22 * a13) AS det FROM s),
b AS (SELECT *,
        (c1 * (a22 * a33 - a23 * a23) - a12 * (c2 * a33 - a23 * c3)
         + a13 * (c2 * a23 - a22 * c3)) / det AS b1,
        (a11 * (c2 * a33 - a23 * c3) - c1 * (a12 * a33 - a23 * a13)
         + a13 * (a12 * c3 - c2 * a13)) / det AS b2,
        (a11 * (a22 * c3 - c2 * a23) - a12 * (a12 * c3 - c2 * a13)
         + c1 * (a12 * a23 - a22 * a13)) / det AS b3 FROM d)
SELECT p.regionid, p.productgroup, p.product, p.item, p.yearweek, p.qty,
       (b.my - b.b1 * b.m1 - b.b2 * b.m2 - b.b3 * b.m3)
       + b.b1 * TRY_CAST(p.week AS DOUBLE) + b.b2 * p.pro_percent
       + b.b3 * (CASE WHEN p.holiday = 'Y' THEN 1.0 ELSE 0.0 END) AS prediction
FROM promo_weekly p, b
WHERE p.yearweek > '{CUTOFF}' AND p.yearweek <= '{END}'
  AND p.qty IS NOT NULL AND TRY_CAST(p.week AS DOUBLE) IS NOT NULL AND p.pro_percent IS NOT NULL
"""

FORECAST_LINEAR_SQL = _LEAST_SQUARES_SQL

REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS n_test, sqrt(avg((qty - prediction) * (qty - prediction))) AS rmse,
       avg(abs(qty - prediction)) AS mae
FROM ({_LEAST_SQUARES_SQL}) f
"""
